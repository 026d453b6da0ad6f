"""File checks: presence, size, content hash, duplicates, metadata synonyms, validation status.

Duplicate partners are the two latest rows of each key group, ranked with a limit that every task
applies to its own rows first, and joined back; rows of very large groups are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seagrid.functions.columns import outside_tolerance, parse_whole, strip_blanks
from seagrid.functions.ranks import group_row_numbers

DUP_KEYS = ["product_id", "date_time", "area_id"]
NITF_PRODUCTS = (11, 24)
SYNONYM_KEY_PREFIXES = ("NITF_FDT", "NITF_FTITLE", "NITF_IID2")

HOT_GROUP = 100_000  # rows of a group that one task may hold
PARTS = 256          # the rows of larger groups are dealt into as many

STATUS_STD, STATUS_WRONG_SIZE, STATUS_DUPLICATE, STATUS_LOST = 1, 6, 7, 8


def _recency(lp: str = "last_processed", id_col: str = "id") -> Column:
    """Sort key: last_processed ascending with nulls first, then id (max = latest)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp")
    return F.struct(F.col(lp).isNotNull().alias("o1"), F.coalesce(F.col(lp), epoch).alias("o2"),
                    F.col(id_col).alias("o3"))


def presence(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Catalog rows with the listing's facts: present, length, content_hash (left join on path)."""
    lst = listing.select(F.col("path").alias("_path"), F.col("length").alias("disk_length"),
                         "content_hash", F.lit(True).alias("_seen"))
    return (catalog.join(lst, catalog["filepath"] == lst["_path"], "left")
            .withColumn("present", F.coalesce("_seen", F.lit(False))).drop("_path", "_seen"))


def presence_check(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    return (presence(catalog.select("id", "filepath"), listing)
            .select("id", "filepath", "present", (~F.col("present")).alias("lost")))


def size_check(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored byte count versus listing length at 5 % tolerance (present files only)."""
    lst = listing.select(F.col("path").alias("filepath"), "length")
    j = catalog.select("id", "filepath", "n_bytes").join(lst, "filepath")
    db = parse_whole(F.col("n_bytes"))
    return j.select("id", db.alias("db_bytes"), "length",
                    F.coalesce(outside_tolerance(F.col("length"), db), F.lit(False)).alias("wrong_size"))


def hash_check(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Stored content hash versus the listing's hash, for rows with a stored hash."""
    lst = listing.select(F.col("path").alias("filepath"), F.col("content_hash").alias("actual"))
    rows = catalog.where(F.col("multihash").isNotNull() & (F.col("multihash") != "")).select(
        "id", "filepath", F.col("multihash").alias("stored"))
    return rows.join(lst, "filepath").select(
        "id", "stored", "actual", F.coalesce(F.col("stored") == F.col("actual"), F.lit(False)).alias("hash_ok"))


def reconcile_listing(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Every path of catalog or listing: ok (both), lost (catalog only) or orphan (listing only)."""
    cat = (catalog.where(F.col("filepath").isNotNull()).groupBy(F.col("filepath").alias("path"))
           .agg(F.count("*").alias("n_catalog_rows")))
    lst = listing.where(F.col("path").isNotNull()).select("path", "length", F.lit(True).alias("in_listing"))
    j = cat.join(lst, "path", "full")
    in_listing = F.coalesce("in_listing", F.lit(False))
    n = F.coalesce("n_catalog_rows", F.lit(0)).cast("long")
    return j.select("path", n.alias("n_catalog_rows"), in_listing.alias("in_listing"),
                    F.when(in_listing & (n > 0), "ok").when(n > 0, "lost").otherwise("orphan").alias("kind"),
                    "length")


def order_group(catalog: DataFrame) -> DataFrame:
    """Position of each row inside its (product, date_time, area) group, in processing-recency
    order: last_processed ascending with nulls first, then id; with the group size.

    The position is exact however large a group is (see ``group_row_numbers``)."""
    rows = catalog.select("id", *DUP_KEYS, "last_processed")
    order = [F.col("last_processed").asc_nulls_first(), F.col("id").asc()]
    numbered = group_row_numbers(rows, DUP_KEYS, order, "pos")
    sizes = rows.groupBy(*DUP_KEYS).agg(F.count("*").alias("n_in_group"))
    j = numbered.join(sizes.select(*[F.col(k).alias(f"_s_{k}") for k in DUP_KEYS], "n_in_group"),
                      [numbered[k].eqNullSafe(F.col(f"_s_{k}")) for k in DUP_KEYS])
    return j.select("id", *DUP_KEYS, "last_processed", "pos", F.col("n_in_group").cast("long"))


def duplicate_partners(catalog: DataFrame, hot: int = HOT_GROUP) -> DataFrame:
    """Add partner_id and partner_hash: the latest-processed other row of the same key group.

    Group order is last_processed ascending (nulls first), then id. The partner of every row but
    the group's last is the last row; the last row's partner is the second-to-last. The two rows are
    ranked in one pass: every task hands on its own two latest rows of a group and no more. Groups
    above ``hot`` rows are dealt out over many tasks, each with its own copy of the two rows.
    """
    keyed = catalog.where(F.col("product_id").isNotNull() & F.col("date_time").isNotNull()
                          & F.col("area_id").isNotNull())
    rank = F.row_number().over(Window.partitionBy(*DUP_KEYS).orderBy(F.col("_k").desc()))
    latest = (keyed.select(*DUP_KEYS, _recency().alias("_k"), F.struct("id", F.col("multihash").alias("hash")).alias("_row"))
              .withColumn("_rank", rank).where("_rank <= 2")
              .groupBy(*DUP_KEYS).agg(F.max(F.when(F.col("_rank") == 1, F.col("_row"))).alias("_last"),
                                      F.max(F.when(F.col("_rank") == 2, F.col("_row"))).alias("_second")))
    # At most one group per ``hot`` rows of the catalog, so this is small enough for every task.
    large = F.broadcast(keyed.groupBy(*DUP_KEYS).count().where(F.col("count") > hot).select(*DUP_KEYS, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64("id"), F.lit(PARTS))).otherwise(0)
    parts = F.explode(F.when(F.col("_hot"), F.expr(f"sequence(0L, {PARTS - 1}L)")).otherwise(F.expr("array(0L)")))
    j = catalog.join(large, DUP_KEYS, "left").withColumn("_part", part).join(
        latest.join(large, DUP_KEYS, "left").select(*DUP_KEYS, "_last", "_second", parts.alias("_part")),
        [*DUP_KEYS, "_part"], "left")
    partner = F.when(F.col("id") == F.col("_last.id"), F.col("_second")).otherwise(F.col("_last"))
    return j.select(*catalog.columns, partner["id"].alias("partner_id"), partner["hash"].alias("partner_hash"))


def _lines(info: Column) -> Column:
    return F.array_distinct(F.transform(F.split(info, "\n", -1), strip_blanks))


def differing_lines(info_a: Column, info_b: Column) -> Column:
    """Distinct trimmed lines occurring in one text but not the other."""
    a, b = _lines(info_a), _lines(info_b)
    return F.array_union(F.array_except(a, b), F.array_except(b, a))


def allowed_key(line: Column) -> Column:
    cond = F.lit(False)
    for p in SYNONYM_KEY_PREFIXES:
        cond = cond | line.startswith(p)
    return cond


def synonymous(info: Column, length: Column, present: Column,
               partner_info: Column, partner_length: Column, partner_present: Column) -> Column:
    """Two metadata dumps are synonyms: both known and on disk, the kept (partner) file at most one
    byte larger (signed rule), and every differing line starts with an allowed key."""
    ok = (info.isNotNull() & partner_info.isNotNull() & F.coalesce(present, F.lit(False))
          & F.coalesce(partner_present, F.lit(False)) & ((partner_length - length) <= 1))
    return F.coalesce(ok & F.forall(differing_lines(info, partner_info), allowed_key), F.lit(False))


def _pair_facts(withp: DataFrame, images: DataFrame, metadata: DataFrame, cond: Column) -> DataFrame:
    """(id, partner_id, info, disk_length, present, partner_info, partner_length, partner_present) of
    the rows of ``withp`` (catalog rows with partners) that satisfy ``cond``.

    ``images`` are the image-product catalog rows with their disk facts (a partner always has the
    same product). Metadata dumps can be long, so they are joined to image files only, not carried
    through the whole catalog's shuffles."""
    cand = withp.where(cond).select("id", "partner_id")
    md = metadata.select(F.col("filepath").alias("_mdpath"), "info")
    files = images.join(md, images["filepath"] == md["_mdpath"], "left").select("id", "info", "disk_length", "present")
    me = files.select(F.col("id").alias("_me"), "info", "disk_length", "present")
    other = files.select(F.col("id").alias("_other"), F.col("info").alias("partner_info"),
                         F.col("disk_length").alias("partner_length"), F.col("present").alias("partner_present"))
    return (cand.join(me, cand["id"] == me["_me"], "left").join(other, cand["partner_id"] == other["_other"], "left")
            .drop("_me", "_other"))


def _images(catalog: DataFrame, listing: DataFrame) -> DataFrame:
    """Image-product catalog rows (id, filepath) with present and disk_length."""
    rows = catalog.where(F.col("product_id").isin(*NITF_PRODUCTS)).select("id", "filepath")
    return presence(rows, listing)


def _synonym_of(pairs: DataFrame) -> Column:
    return synonymous(F.col("info"), F.col("disk_length"), F.col("present"),
                      F.col("partner_info"), F.col("partner_length"), F.col("partner_present"))


def validated(catalog: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """All catalog columns plus present, disk_length, content_hash, partner_id, partner_hash, dup_kind,
    size_ok and the new status_id (as new_status). The stored status plays no part.

    A duplicate is exact when the two content hashes are equal (nulls equal); an image pair that is
    not exact is a synonym when its metadata dumps are synonyms; any other duplicate is a conflict.
    Precedence of the new status: duplicate (7), wrong size (6), lost (8), else 1."""
    withp = duplicate_partners(presence(catalog, listing))
    is_nitf = F.col("product_id").isin(*NITF_PRODUCTS)
    exact = F.col("multihash").eqNullSafe(F.col("partner_hash"))
    maybe_syn = is_nitf & F.col("partner_id").isNotNull() & ~exact
    syn = _pair_facts(withp, _images(catalog, listing), metadata, maybe_syn)
    syn = syn.select(F.col("id").alias("_sid"), _synonym_of(syn).alias("_syn"))
    full = withp.join(syn, withp["id"] == syn["_sid"], "left")
    dup_kind = (F.when(F.col("partner_id").isNull(), "none").when(exact, "exact")
                .when(is_nitf & F.coalesce("_syn", F.lit(False)), "synonym").otherwise("conflict"))
    db = parse_whole(F.col("n_bytes"))
    wrong = F.col("present") & db.isNotNull() & outside_tolerance(F.col("disk_length"), db)
    size_ok = ~F.coalesce(wrong, F.lit(False))
    new_status = (F.when(F.col("dup_kind").isin("exact", "synonym"), STATUS_DUPLICATE)
                  .when(~F.col("size_ok"), STATUS_WRONG_SIZE)
                  .when(~F.col("present"), STATUS_LOST).otherwise(STATUS_STD))
    return (full.withColumn("dup_kind", dup_kind).drop("_sid", "_syn").withColumn("size_ok", size_ok)
            .withColumn("new_status", new_status.cast("int")))


def validate_files(catalog: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    return validated(catalog, listing, metadata).select(
        "id", "present", "size_ok", "dup_kind", F.col("new_status").alias("status_id"))


def check_duplicates(catalog: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    return validated(catalog, listing, metadata).select("id", "partner_id", "dup_kind")


def _image_pairs(catalog: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Image files with a duplicate partner, with both files' metadata and disk facts."""
    withp = duplicate_partners(catalog.where(F.col("product_id").isin(*NITF_PRODUCTS)))
    return _pair_facts(withp, _images(catalog, listing), metadata, F.col("partner_id").isNotNull())


def info_synonyms(catalog: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Image files with a duplicate partner: are the two metadata dumps synonyms?"""
    p = _image_pairs(catalog, listing, metadata)
    return p.select("id", "partner_id", _synonym_of(p).alias("synonym"))


def metadata_diff(catalog: DataFrame, listing: DataFrame, metadata: DataFrame) -> DataFrame:
    """Keys of the metadata lines that differ between an image file and its partner."""
    p = _image_pairs(catalog, listing, metadata).where(
        F.col("info").isNotNull() & F.col("partner_info").isNotNull())
    diff = differing_lines(F.col("info"), F.col("partner_info"))
    keys = F.array_sort(F.array_distinct(F.transform(diff, lambda l: F.substring_index(l, "=", 1))))
    return (p.select("id", "partner_id", diff.alias("_diff"), keys.alias("keys"))
            .select("id", "partner_id", F.size("_diff").cast("long").alias("n_diff_lines"), "keys",
                    F.forall("keys", allowed_key).alias("only_allowed")))


def keep_latest(catalog: DataFrame) -> DataFrame:
    """One kept row per copy set (product, time, area, multihash; nulls equal to nulls):
    the latest last_processed (nulls last), ties to the larger id."""
    keys = DUP_KEYS + ["multihash"]
    sets = catalog.groupBy(*keys).agg(F.max(_recency()).alias("_k"), F.count("*").alias("n_copies"))
    s = sets.select(*[F.col(k).alias("_" + k) for k in keys], "_k", "n_copies")
    cond = None
    for k in keys:
        c = catalog[k].eqNullSafe(s["_" + k])
        cond = c if cond is None else cond & c
    j = catalog.select("id", *keys).join(s, cond, "left")
    return j.select("id", F.col("_k.o3").alias("keep_id"), (F.col("id") == F.col("_k.o3")).alias("keep"),
                    F.col("n_copies").cast("long").alias("n_copies"))
