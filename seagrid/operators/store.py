"""The metric point store: which loads count, the points they give, and which loads can go.

A load writes the whole content of one source, so a source's newest finished load replaces all its earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seagrid.functions.joins import is_small

SALTS = 32  # parts of a load's points when they meet a long list of current loads; one load may hold most points


def newest_finished(loads: DataFrame) -> DataFrame:
    """(source, newest): the finished load with the largest batch_id of each source."""
    return loads.where("finished_at IS NOT NULL").groupBy("source").agg(F.max("batch_id").alias("newest"))


def _in_loads(points: DataFrame, listed: DataFrame) -> DataFrame:
    """Points of the listed loads. The points stay where they are, unless the list is too long to send to every task."""
    if is_small(listed):
        return points.join(F.broadcast(listed), "batch_id", "left_semi")
    salted = points.withColumn("_salt", F.pmod(F.hash("metric", "ts"), F.lit(SALTS)))
    spread = listed.select("batch_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    return salted.join(spread, ["batch_id", "_salt"], "left_semi")


def current_points(loads: DataFrame, points: DataFrame) -> DataFrame:
    """Current value of every (metric, ts), with the batch_id of the load it comes from.

    Of several sources that hold the same point, the one loaded last wins."""
    kept = _in_loads(points, newest_finished(loads).select(F.col("newest").alias("batch_id")))
    return kept.groupBy("metric", "ts").agg(
        F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id"))


def plan_compaction(loads: DataFrame, points: DataFrame) -> DataFrame:
    """Per load: its source, points, current points, and whether to 'keep' or 'drop' it.

    Kept are each source's newest finished load and unfinished loads begun after it, which may still run. Loads that
    the load log does not know are dropped."""
    stored = points.groupBy("batch_id").agg(F.count("*").alias("n_points"))
    used = current_points(loads, points).groupBy("batch_id").agg(F.count("*").alias("n_current"))
    known = loads.join(newest_finished(loads), "source", "left").select(
        "batch_id", "source", F.when(F.col("finished_at").isNull(), F.col("newest").isNull() | (
            F.col("batch_id") > F.col("newest"))).otherwise(F.col("batch_id") == F.col("newest")).alias("_keep"))
    return known.join(stored, "batch_id", "full").join(used, "batch_id", "left").select(
        "batch_id", "source", F.coalesce("n_points", F.lit(0)).alias("n_points"),
        F.coalesce("n_current", F.lit(0)).alias("n_current"),
        F.when(F.col("_keep"), "keep").otherwise("drop").alias("outcome"))


def latest_in_source(points: DataFrame) -> DataFrame:
    """Points of each source (path, metric, ts, value, line_no) with the last line's value where lines repeat a time."""
    return points.groupBy(F.col("path").alias("source"), "metric", "ts").agg(F.max_by("value", "line_no").alias("value"))


def changed_points(before: DataFrame, after: DataFrame) -> DataFrame:
    """Points that differ between two states of the store: metric, ts, change ('new', 'gone', 'changed'), both values."""
    old = before.select("metric", "ts", F.col("value").alias("old_value"), F.lit(True).alias("_old"))
    new = after.select("metric", "ts", "value", F.lit(True).alias("_new"))
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").when(
        ~F.col("old_value").eqNullSafe(F.col("value")), "changed")  # NaN equals NaN here
    return old.join(new, ["metric", "ts"], "full").select("metric", "ts", change.alias("change"), "old_value", "value").where(
        "change IS NOT NULL")
