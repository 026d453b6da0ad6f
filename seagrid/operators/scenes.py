"""Sentinel-3 OLCI scene names: parse, search windows, gaps, and catalog registration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import day_window, glob_regex_text
from seagrid.operators.ingest import held_values

# Whole scene name: S3{sat}_OL_1_EFR____{start}_{end}_{ingest}_{duration}_{cycle}_{orbit}_{frame}_
# {location}_{platform}_{timeliness}_{base collection}.zip
SCENE_NAME_RE = (r"^S3(\p{L})_OL_1_EFR____(\d{8}T\d{6})_(\d{8}T\d{6})_(\d{8}T\d{6})_(\d{4})_(\d{3})_(\d{3})"
                 r"_(\d{4})_([^_]+)_([^_]+)_([^_]+)_(\d{3})\.zip\z")
SCENE_TIME_FORMAT = "yyyyMMdd'T'HHmmss"

SCENE_GLOBS = {"A": "S3A_OL_1_EFR__*.zip", "B": "S3B_OL_1_EFR__*.zip"}
SCENE_PRODUCTS = {"A": 36, "B": 52}
SCENE_AREA = 12
SCENE_PROVENANCE = "s3_dl_v01"
SCENE_ROOT = "/data/s3/"

_FIELDS = [("sat_id", 1, "string"), ("start_ts", 2, "ts"), ("end_ts", 3, "ts"), ("ingest_ts", 4, "ts"),
           ("duration", 5, "int"), ("cycle", 6, "int"), ("orbit", 7, "int"), ("frame", 8, "int"),
           ("proc_location", 9, "string"), ("platform", 10, "string"), ("timeliness", 11, "string"),
           ("base_collection", 12, "int")]


def parse_scene_name(scenes: DataFrame, name_col: str = "name") -> DataFrame:
    """Typed fields of each name; all null (matched false) when the name or a time is invalid."""
    name = F.col(name_col)
    raw = {}
    for fname, group, kind in _FIELDS:
        g = F.regexp_extract(name, SCENE_NAME_RE, group)
        if kind == "ts":
            raw[fname] = F.try_to_timestamp(g, F.lit(SCENE_TIME_FORMAT))
        elif kind == "int":
            raw[fname] = g.try_cast("int")
        else:
            raw[fname] = g
    ok = name.rlike(SCENE_NAME_RE)
    for t in ("start_ts", "end_ts", "ingest_ts"):
        ok = ok & raw[t].isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return scenes.select("*", ok.alias("matched"),
                         *[F.when(ok, raw[f]).alias(f) for f, _, _ in _FIELDS])


def scene_fields(scenes: DataFrame) -> DataFrame:
    cols = ["name", "matched"] + [f for f, _, _ in _FIELDS]
    return parse_scene_name(scenes.select("name")).select(*cols)


def search_scenes(scenes: DataFrame) -> DataFrame:
    """Daily search run holding each scene: run of day D searches [D-1 00:00, D 00:00) UTC."""
    p = parse_scene_name(scenes.select("name")).where("matched")
    run_day = F.date_add(F.to_date("start_ts"), 1)
    start, end = day_window(run_day)
    return p.select("name", "sat_id", "start_ts", run_day.alias("run_day"),
                    start.alias("window_start"), end.alias("window_end"))


def scene_gaps(scenes: DataFrame) -> DataFrame:
    """Days without a scene per satellite between its first and last scene day."""
    days = (parse_scene_name(scenes.select("name")).where("matched")
            .select("sat_id", F.to_date("start_ts").alias("day")).distinct())
    spans = days.groupBy("sat_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = spans.select("sat_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    return spine.join(days, ["sat_id", "day"], "left_anti")


def match_file_pattern(files: DataFrame, globs=tuple(SCENE_GLOBS.values()), name_col: str = "name") -> DataFrame:
    """Rows whose file name matches any of the whole-name globs ('*' = any run of characters;
    case-sensitive, so lower-case names and other extensions are left out)."""
    cond = F.lit(False)
    for g in globs:
        cond = cond | F.col(name_col).rlike(glob_regex_text(g))
    return files.where(cond)


def map_satellite_product(sat_id: Column, products=SCENE_PRODUCTS) -> Column:
    """Catalog product id of a satellite letter (A -> 36, B -> 52); null for others."""
    m = F.create_map(*[x for k, v in products.items() for x in (F.lit(k), F.lit(v))])
    return m[sat_id].cast("int")


def scene_candidates(scenes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Downloaded names matching the L1 globs, parsed, with outcome bad_name / already / loaded.

    Columns: filepath, outcome, product_id, area_id, date_time, provenance, n_bytes (+ sat, size)."""
    p = parse_scene_name(match_file_pattern(scenes))
    p = p.withColumn("filepath", F.concat(F.lit(SCENE_ROOT), F.col("name")))
    paths = held_values(catalog.select("filepath"), p, "filepath", "_have")
    p = p.join(paths, "filepath", "left")
    good = F.col("matched")
    outcome = F.when(~good, "bad_name").when(F.col("_have"), "already").otherwise("loaded")
    return p.select(
        "filepath", outcome.alias("outcome"),
        F.when(good, map_satellite_product(F.col("sat_id"))).alias("product_id"),
        F.when(good, F.lit(SCENE_AREA)).cast("int").alias("area_id"),
        F.when(good, F.col("start_ts")).alias("date_time"),
        F.when(good, F.lit(SCENE_PROVENANCE)).alias("provenance"),
        F.when(good, F.col("size").cast("string")).alias("n_bytes"),
        "sat_id")


def ingest_scenes(scenes: DataFrame, catalog: DataFrame) -> DataFrame:
    return scene_candidates(scenes, catalog).drop("sat_id")


def union_loads(*loads: DataFrame) -> DataFrame:
    """Several loads into one append; columns matched by name, missing ones null."""
    out = loads[0]
    for df in loads[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
