"""Catalog selections, lookups and consistency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seagrid.functions.joins import bounded_broadcast

VALID_STATUSES = (1, 2, 3)


def distinct_config(config: DataFrame, key: str, list_col: str, item: str) -> DataFrame:
    """(key, item) for every item of a configured list; a list with repeats acts as a set."""
    return (config.select(key, F.explode(F.array_distinct(list_col)).alias(item))
            .where(F.col(item).isNotNull()).distinct())


def watch_claims(watches: DataFrame) -> DataFrame:
    """(watch, product_id) for every claimed product; repeats inside one list count once."""
    return distinct_config(watches, "watch", "product_ids", "product_id")


def selectable(status: str = "status_id"):
    return F.col(status).isNull() | F.col(status).isin(*VALID_STATUSES)


def status_gate(df: DataFrame, status: str = "status_id") -> DataFrame:
    """Rows whose status (after the checks) lets them trigger runs: 1, 2 or 3."""
    return df.where(F.col(status).isin(*VALID_STATUSES))


def area_allowed(area_name: str = "area_name", allowed: str = "area_names"):
    """The area name occurs exactly (case-sensitive) in the allow-list column."""
    return F.col(area_name).isNotNull() & F.coalesce(F.array_contains(allowed, F.col(area_name)), F.lit(False))


def area_gate(df: DataFrame, area_name: str = "area_name", allowed: str = "area_names") -> DataFrame:
    """Rows whose area name is in their allow-list."""
    return df.where(area_allowed(area_name, allowed))


def select_watched(catalog: DataFrame, watches: DataFrame, keep_cols: list[str] | None = None) -> DataFrame:
    """Files each watch may process: claimed product and status 1, 2, 3 or null.

    The claims table is tiny configuration and is broadcast; the catalog is filtered on status
    before the join so the filter reaches the Parquet scan.
    """
    cols = keep_cols or ["id", "product_id", "status_id"]
    claims = bounded_broadcast(watch_claims(watches))
    files = catalog.where(selectable()).select(*dict.fromkeys(cols + ["product_id"]))
    return files.join(claims, "product_id").select("watch", *cols)


def area_lookup(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach area_name (short name as stored) to every catalog row; null when unknown."""
    names = bounded_broadcast(areas.select(F.col("id").alias("_aid"), F.col("short_name").alias("area_name")))
    return (catalog.join(names, catalog["area_id"] == names["_aid"], "left").drop("_aid"))


def processing_order():
    return [F.col("proc_counter").asc_nulls_first(), F.col("last_processed").asc_nulls_first(),
            F.col("id").asc()]


def next_files(catalog: DataFrame, watches: DataFrame, n: int = 3) -> DataFrame:
    """The next n files per watch by processing priority.

    ``row_number() <= n`` is planned as a WindowGroupLimit: each map task keeps only its own top
    n per watch before the shuffle, so a watch with a huge backlog sends n rows per task.
    """
    sel = select_watched(catalog, watches, ["id", "proc_counter", "last_processed"])
    w = Window.partitionBy("watch").orderBy(*processing_order())
    return (sel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("watch", "id", F.col("rank").cast("int").alias("rank")))


def top_k(catalog: DataFrame, product_ids: list[int], k: int = 1) -> DataFrame:
    """ORDER BY proc_counter, last_processed (nulls first), id LIMIT k over one selection."""
    return (catalog.where(selectable() & F.col("product_id").isin(*product_ids))
            .orderBy(*processing_order()).limit(k))


def unique_check(catalog: DataFrame) -> DataFrame:
    """Groups of (product_id, date_time, area_id) with more than one row; nulls group together."""
    keys = ["product_id", "date_time", "area_id"]
    return (catalog.groupBy(*keys).agg(
                F.count("*").alias("n_rows"),
                F.sort_array(F.collect_list("id")).alias("ids"),
                (F.count_distinct("multihash")
                 + F.max(F.col("multihash").isNull().cast("long"))).alias("n_hashes"))
            .where(F.col("n_rows") > 1))


def claims_check(watches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products claimed by several watches, and catalog products claimed by none."""
    claims = (watch_claims(watches).groupBy("product_id")
              .agg(F.sort_array(F.collect_set("watch")).alias("watches")))
    files = catalog.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count("*").alias("n_files"))
    out = claims.join(files, "product_id", "full")
    watches_col = F.coalesce("watches", F.array().cast("array<string>"))
    return out.select(
        "product_id",
        watches_col.alias("watches"),
        F.size(watches_col).cast("long").alias("n_watches"),
        (F.size(watches_col) > 1).alias("over_claimed"),
        (F.size(watches_col) == 0).alias("unclaimed"),
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"))


def watch_backlog(catalog: DataFrame, watches: DataFrame) -> DataFrame:
    """Per watch: files waiting, never-processed ones, oldest and newest data time."""
    sel = select_watched(catalog, watches, ["id", "proc_counter", "date_time"])
    agg = sel.groupBy("watch").agg(
        F.count("*").alias("n_waiting"),
        F.sum(F.when(F.coalesce("proc_counter", F.lit(0)) == 0, 1).otherwise(0)).alias("n_never"),
        F.min("date_time").alias("oldest"), F.max("date_time").alias("newest"))
    return (watches.select("watch").join(agg, "watch", "left")
            .select("watch",
                    F.coalesce("n_waiting", F.lit(0)).cast("long").alias("n_waiting"),
                    F.coalesce("n_never", F.lit(0)).cast("long").alias("n_never"),
                    "oldest", "newest"))


def status_changes(versions: DataFrame) -> DataFrame:
    """First row of each file over the catalog's versions, and every row whose status or counter differs from the one
    before. Versions that lack the file are passed over."""
    before = Window.partitionBy("id").orderBy("version")
    rows = versions.select(
        "id", "version", F.lag("version").over(before).alias("prev_version"),
        F.lag("status_id").over(before).alias("old_status"), "status_id",
        F.lag("proc_counter").over(before).alias("old_counter"), "proc_counter", "last_processed")
    same = F.col("old_status").eqNullSafe(F.col("status_id")) & F.col("old_counter").eqNullSafe(F.col("proc_counter"))
    return rows.where(F.col("prev_version").isNull() | ~same)
