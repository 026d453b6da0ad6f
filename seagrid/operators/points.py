"""Metric points (metric, ts, value): summaries, reshaping helpers and event records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seagrid.functions.columns import metric_name


def melt_points(rows: DataFrame, prefix: Column, fields: list[str] | tuple[str, ...], ts: Column,
                keep: list[str] | tuple[str, ...] = (), keep_row: Column | None = None) -> DataFrame:
    """Wide rows -> one point per field: metric = prefix + '.' + field, value as double.

    ``keep`` columns ride along (e.g. the source line for de-duplication). Rows where
    ``keep_row`` is not true give no points. The condition is evaluated once, with the row's
    other columns, and rows failing it are dropped after the explode, by a test on the generated
    column: a filter on parsed columns (or the non-empty filter Spark infers for a plain explode)
    would be pushed below the parsing and make every field be parsed twice. The explode is a
    Generate in the same stage as the scan; nothing is shuffled."""
    ok = F.lit(True) if keep_row is None else F.coalesce(keep_row, F.lit(False))
    items = F.array(*[F.struct(F.lit(f).alias("_f"), F.col(f).cast("double").alias("_v")) for f in fields])
    staged = rows.select(*keep, prefix.alias("_prefix"), ts.alias("ts"), F.when(ok, items).alias("_items"))
    long = (staged.select(*keep, "_prefix", "ts", F.explode_outer("_items").alias("_p"))
            .where(F.col("_p").isNotNull()))
    return long.select(metric_name(F.col("_prefix"), F.col("_p._f")).alias("metric"), "ts",
                       F.col("_p._v").alias("value"), *keep)


def latest_point(points: DataFrame) -> DataFrame:
    """Per metric: number of points, latest time, and the latest value that is not NaN."""
    real = ~F.isnan("value") & F.col("value").isNotNull()
    return points.groupBy("metric").agg(
        F.count("*").alias("n_points"), F.max("ts").alias("last_ts"),
        F.max(F.when(real, F.col("ts"))).alias("last_value_ts"),
        F.max_by(F.when(real, F.col("value")), F.when(real, F.col("ts"))).alias("last_value"))


def flatten_metric_map(df: DataFrame, col: str = "metrics") -> DataFrame:
    """map<metric, struct<value, ts>> -> one point per entry; a missing time becomes now."""
    e = df.select(F.explode(col).alias("metric", "_v"))
    return e.select("metric", default_time(F.col("_v.ts")).alias("ts"), F.col("_v.value").cast("double").alias("value"))


def flatten_metric_list(df: DataFrame, col: str = "points") -> DataFrame:
    """array<struct<metric, ts, value>> -> one point per element."""
    return df.select(F.inline(col)).select("metric", "ts", F.col("value").cast("double").alias("value"))


def default_time(ts: Column, zero_is_missing: bool = False) -> Column:
    """A missing time is the current time (optionally also the epoch 0)."""
    if zero_is_missing:
        ts = F.when(F.unix_micros(ts) != 0, ts)
    return F.coalesce(ts, F.current_timestamp())


def event_json(df: DataFrame, what: str = "what", when: str = "when", data: str = "data", tags: str = "tags",
               keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Event records as JSON text (column ``event``): fields left null are omitted, text is
    escaped, ``when`` (epoch seconds) defaults to now. ``keep`` columns ride along."""
    w = F.coalesce(F.col(when).cast("double"), F.unix_micros(F.current_timestamp()) / F.lit(1e6))
    return df.select(*keep, F.to_json(F.struct(F.col(what).alias("what"), w.alias("when"),
                                               F.col(data).alias("data"), F.col(tags).alias("tags"))).alias("event"))
