"""Jobs over the metric point store: its current points, and its compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.ids import assign_ids
from seagrid.operators import buoys as bu
from seagrid.operators import series as se
from seagrid.operators import store as st
from seagrid.sinks.points import add_loads, last_addition, read_store, write_store
from seagrid.sinks.store import write_next
from seagrid.sources.tables import read_table


def point_store_current(spark, base):
    """Current value of every metric point across all loads, as dashboards read it."""
    return st.current_points(read_table(spark, base, "point_batches"), read_table(spark, base, "stored_points"))


def compact_point_store(spark, base):
    """Loads of the point store that matter, and those that can go without changing any current point."""
    return st.plan_compaction(read_table(spark, base, "point_batches"), read_table(spark, base, "stored_points"))


def _store(spark: SparkSession, base: str, root: str) -> tuple[DataFrame, DataFrame]:
    return read_store(spark, root, (read_table(spark, base, "point_batches"), read_table(spark, base, "stored_points")))


def compact_point_store_job(spark: SparkSession, base: str, out_root: str) -> str:
    """Write the load log and the points anew without the dropped loads; `read_store` then reads both from there."""
    added = last_addition(spark, out_root)
    loads, points = _store(spark, base, out_root)
    dropped = st.plan_compaction(loads, points).where(F.col("outcome") == "drop").select("batch_id").checkpoint()
    return write_store(loads.join(dropped, "batch_id", "left_anti"), points.join(dropped, "batch_id", "left_anti"),
                       out_root, added)


def _new_loads(spark: SparkSession, base: str, loads: DataFrame, points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One load of every configured series file and every buoy file, with its points; later paths have larger batch_ids."""
    lines, buoys = read_table(spark, base, "series_lines"), read_table(spark, base, "buoy_lines")
    named = se.expand_series_config(read_table(spark, base, "series_config")).select("path", "metric_prefix").distinct()
    lines = lines.join(named.select("path").distinct(), "path", "left_semi")
    first = max(df.agg(F.max("batch_id")).first()[0] or 0 for df in (loads, points)) + 1
    sources = lines.select("path").union(buoys.select("path")).distinct().withColumnRenamed("path", "source")
    new = assign_ids(sources, "source", first, "batch_id").select(
        "batch_id", "source", F.current_timestamp().alias("finished_at")).checkpoint()
    found = se.series_points(se.read_timeseries_csv(lines), named.where("metric_prefix IS NOT NULL")).unionByName(
        bu.buoy_points(bu.read_buoy_text(buoys)))
    return new, st.latest_in_source(found).join(new, "source").select("batch_id", "metric", "ts", "value")


def refresh_point_store(spark: SparkSession, base: str) -> DataFrame:
    """Values that dashboards would show differently after loading all configured series files and all buoy files."""
    loads, points = read_table(spark, base, "point_batches"), read_table(spark, base, "stored_points")
    new_loads, new_points = _new_loads(spark, base, loads, points)
    return st.changed_points(st.current_points(loads, points), st.current_points(
        loads.unionByName(new_loads), points.unionByName(new_points)))


def refresh_point_store_job(spark: SparkSession, base: str, out_root: str) -> DataFrame:
    """Load all files into the store and return what changed. Loads count from their common commit on.

    Rows that give no point are kept in ``rejects`` with their path and line number."""
    loads, points = _store(spark, base, out_root)
    before = st.current_points(loads, points).checkpoint()
    for name, bad in (("series", se.series_rejects(read_table(spark, base, "series_lines"))),
                      ("buoys", bu.buoy_rejects(read_table(spark, base, "buoy_lines")))):
        write_next(bad, f"{out_root}/rejects/source={name}", "load")
    add_loads(*_new_loads(spark, base, loads, points), out_root)
    return st.changed_points(before, st.current_points(*_store(spark, base, out_root)))
