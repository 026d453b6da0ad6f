"""Point store: metric points as Parquet partitioned by day.

A load writes all points of its source as the next ``points/source=S/load=N``. Readers take the
latest committed load of a source, so a rerun replaces earlier points: corrected values show, and
points that left the source are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.sinks.store import committed_children, read_latest, read_once, write_next, write_once


def write_points(points: DataFrame, root: str, source: str) -> str:
    """Write (metric, ts, value) as the next load of ``source``, partitioned by UTC day.

    Rows are dealt by (day, metric) first: few files per day, and a day with many points is still
    written by several tasks."""
    rows = points.select("metric", "ts", "value", F.to_date("ts").alias("day")).repartitionByRange("day", "metric")
    return write_next(rows, f"{root.rstrip('/')}/source={source}", "load", ["day"])


def read_points(spark: SparkSession, root: str, source: str) -> DataFrame | None:
    """Current points of a source (metric, ts, value), or None before its first load."""
    df = read_latest(spark, f"{root.rstrip('/')}/source={source}", "load")
    return None if df is None else df.select("metric", "ts", "value")


def _store_rows(loads: DataFrame, points: DataFrame) -> DataFrame:
    return loads.withColumn("kind", F.lit("load")).unionByName(
        points.withColumn("kind", F.lit("point")), allowMissingColumns=True)


def write_store(loads: DataFrame, points: DataFrame, root: str, added: int = 0) -> str:
    """Write a load log and its points as the store's next version, committed as one folder.

    ``added`` is the number of the last addition (see ``add_loads``) that the version already holds."""
    rows = _store_rows(loads, points).unionByName(
        loads.sparkSession.range(added, added + 1).select(F.col("id").alias("batch_id"), F.lit("added").alias("kind")),
        allowMissingColumns=True)
    return write_next(rows, root, "version", ["kind"])


def add_loads(loads: DataFrame, points: DataFrame, root: str) -> str:
    """Add finished loads with their points to the store; readers see all of them from the commit on."""
    return write_next(_store_rows(loads, points), f"{root.rstrip('/')}/added", "load", ["kind"])


def read_store(spark: SparkSession, root: str, first: tuple[DataFrame, DataFrame] | None = None
               ) -> tuple[DataFrame, DataFrame] | None:
    """Load log and points of the store: its latest version, or ``first`` before there is one, and the loads added since."""
    df, done = read_latest(spark, root), 0
    if df is not None:
        done = df.where("kind = 'added'").agg(F.max("batch_id")).first()[0] or 0
        first = _loads_and_points(df)
    later = [n for n in committed_children(spark, f"{root.rstrip('/')}/added", "load") if int(n) > done]
    for number in later:
        new = _loads_and_points(read_once(spark, f"{root.rstrip('/')}/added/load={number}"))
        first = new if first is None else (first[0].unionByName(new[0]), first[1].unionByName(new[1]))
    return first


def last_addition(spark: SparkSession, root: str) -> int:
    """Number of the latest loads added to the store, 0 if there are none."""
    return max(map(int, committed_children(spark, f"{root.rstrip('/')}/added", "load")), default=0)


def _loads_and_points(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (df.where("kind = 'load'").select("batch_id", "source", "finished_at"),
            df.where("kind = 'point'").select("batch_id", "metric", "ts", "value"))


def write_events(events: DataFrame, root: str, tag: str) -> str:
    """Write event records (one JSON text per row, column ``event``) as text for run ``tag``, once."""
    path = f"{root.rstrip('/')}/batch={tag}"
    write_once(events.select("event"), path, fmt="text")
    return path
