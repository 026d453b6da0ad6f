"""Directory ingest: match new files to per-directory load settings and decide what to register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.columns import glob_to_regex, merge_options, retired_path
from seagrid.functions.joins import bounded_broadcast
from seagrid.session import checkpoint_root

# Settings every load starts from; a load's own settings override them key by key.
LOAD_DEFAULTS = {"area_id": "12", "status_id": "3", "provenance": "dir_load_v1", "duplicates_ok": "false"}

# Loads: (directory, whole-name glob, own settings, how the data time is found).
#   'name_yday': the 7 digits YYYYjjj (year, day of year) right after the glob's prefix, 00:00 UTC
#   'mtime':     the file's modification time
DIRECTORY_LOADS = [
    ("/data/incoming/png_weekly/", "chl_7d_*.png", {"product_id": "43"}, "name_yday"),
    ("/data/incoming/png_weekly/", "sst_7d_*.png", {"product_id": "44"}, "name_yday"),
    ("/data/incoming/png_weekly/", "abi_7d_*.png", {"product_id": "45"}, "name_yday"),
    ("/data/incoming/png_weekly/", "rgb_7d_*.png", {"product_id": "46"}, "name_yday"),
    ("/data/incoming/ftp_drop/", "drop_*.zip", {"product_id": "6", "area_id": "1"}, "mtime"),
]

def load_table(spark: SparkSession, loads=DIRECTORY_LOADS, defaults=LOAD_DEFAULTS) -> DataFrame:
    """Load settings as a small table with merged options (the load's value wins).

    Built from literals on the JVM side (no Python workers are started for it)."""
    def opts(o):
        if not o:
            return F.create_map().cast("map<string,string>")
        return F.create_map(*[x for k, v in o.items() for x in (F.lit(k), F.lit(v))])

    rows = F.array(*[F.struct(F.lit(d).alias("dir"), F.lit(g).alias("glob"), opts(o).alias("options"),
                              F.lit(r).alias("date_rule")) for d, g, o, r in loads])
    df = spark.range(1).select(F.inline(rows))
    dflt = F.create_map(*[x for k, v in defaults.items() for x in (F.lit(k), F.lit(v))])
    return df.select("dir", "glob", merge_options(dflt, F.col("options")).alias("opts"), "date_rule",
                     glob_to_regex(F.col("glob")).alias("glob_re"),
                     F.length(F.split("glob", r"\*").getItem(0)).alias("prefix_len"))


def match_loads(listing: DataFrame, loads: DataFrame) -> DataFrame:
    """Listing rows that are direct children of a load directory and match its glob.

    The equi-join on the parent directory keeps this a broadcast hash join; the glob is a
    filter on the few rows of each directory."""
    files = listing.select("path", "length", "modification_time", "content_hash",
                           F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("dir"),
                           F.regexp_extract("path", r"([^/]*)$", 1).alias("fname"))
    j = files.join(bounded_broadcast(loads), "dir").where(F.regexp_like(F.col("fname"), F.col("glob_re")))
    yday = F.substring(F.col("fname"), F.col("prefix_len") + 1, F.lit(7))
    yday_ts = F.when(yday.rlike(r"^\d{7}$"), F.try_to_timestamp(yday, F.lit("yyyyDDD")))
    date_time = F.when(F.col("date_rule") == "mtime", F.col("modification_time")).otherwise(yday_ts)
    return j.select("path", "length", "content_hash", date_time.alias("date_time"),
                    F.col("opts")["product_id"].cast("int").alias("product_id"),
                    F.col("opts")["area_id"].cast("int").alias("area_id"),
                    F.col("opts")["status_id"].cast("int").alias("status_id"),
                    F.col("opts")["provenance"].alias("provenance"),
                    (F.lower(F.col("opts")["duplicates_ok"]) == "true").alias("duplicates_ok"))


def held_values(catalog_col: DataFrame, probe: DataFrame, col: str, flag: str) -> DataFrame:
    """(col, flag=True) for the values of ``probe[col]`` that the catalog column holds.

    The catalog is semi-joined to the probe's values before it is de-duplicated, so only
    catalog rows that can match are shuffled; the probe (new files) is the small side. A stream
    cannot be the probe of a semi join, so against a stream the catalog column is de-duplicated
    as a whole once (it is static) and joined to each micro-batch."""
    held = catalog_col.where(F.col(col).isNotNull())
    if not probe.isStreaming:
        keys = probe.select(col).where(F.col(col).isNotNull()).distinct()
        held = held.join(keys, col, "left_semi")
    return held.distinct().withColumn(flag, F.lit(True))


def catalog_flags(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per matched file: is its path catalogued (_have_path), is its content held (_have_hash).

    Depends only on the file and the catalog, so it can run on a stream of new files."""
    paths = held_values(catalog.select(F.col("filepath").alias("path")), matched, "path", "_have_path")
    hashes = held_values(catalog.select(F.col("multihash").alias("content_hash")), matched, "content_hash",
                         "_have_hash")
    m = matched.join(paths, "path", "left").join(hashes, "content_hash", "left")
    return (m.withColumn("_have_path", F.coalesce("_have_path", F.lit(False)))
            .withColumn("_have_hash", F.coalesce("_have_hash", F.lit(False))))


def reject_identical(files: DataFrame, catalog: DataFrame, hash_col: str = "content_hash",
                     nohash: bool = False) -> DataFrame:
    """Files a load may register: those whose content hash is not held by any catalog row,
    plus files of loads that allow duplicates (``duplicates_ok``) and files without a hash.
    ``nohash`` turns the check off. A left anti join on the hash; the catalog side is the
    distinct held hashes."""
    if nohash:
        return files
    allowed = F.col("duplicates_ok") if "duplicates_ok" in files.columns else F.lit(False)
    probe = files.where(~allowed & F.col(hash_col).isNotNull())
    held = held_values(catalog.select(F.col("multihash").alias(hash_col)), probe, hash_col, "_held")
    j = files.join(held, hash_col, "left")
    return j.where(allowed | F.col(hash_col).isNull() | F.col("_held").isNull()).drop("_held").select(*files.columns)


def resolve_outcomes(flagged: DataFrame) -> DataFrame:
    """Outcome per matched file: already (path catalogued), identical (content held already or by
    a new file with a smaller path, unless the load allows duplicates), else loaded.

    New files sharing a content hash are resolved with a per-hash minimum joined back."""
    fresh = flagged.where(~F.col("_have_path") & F.col("content_hash").isNotNull())
    first = fresh.groupBy("content_hash").agg(F.min("path").alias("_first"))
    m = flagged.join(first, "content_hash", "left")
    identical = (~F.col("duplicates_ok")) & (
        F.col("_have_hash") | (F.col("_first").isNotNull() & (F.col("path") > F.col("_first"))))
    outcome = (F.when(F.col("_have_path"), "already").when(identical, "identical").otherwise("loaded"))
    loaded = F.col("outcome") == "loaded"
    return (m.withColumn("outcome", outcome)
            .select("path", "outcome", "product_id", "area_id", "date_time", "status_id", "provenance",
                    F.when(loaded, F.col("content_hash")).alias("multihash"),
                    F.when(loaded, F.col("length").cast("string")).alias("n_bytes"),
                    F.when(loaded, retired_path(F.col("path"))).alias("retired_path")))


def ingest_directory(listing: DataFrame, catalog: DataFrame, loads: DataFrame) -> DataFrame:
    """Outcome of every listed file that a load matches.

    The matched files feed three lookups (paths, hashes, first copy of new content); in a batch
    run they are materialized once with a reliable checkpoint in the session's checkpoint
    folder, so the listing is scanned and matched once."""
    matched = match_loads(listing, loads)
    if not matched.isStreaming:
        checkpoint_root(matched.sparkSession)
        matched = matched.checkpoint()
    return resolve_outcomes(catalog_flags(matched, catalog))
