"""Catalog appends: new rows go to write-once batch folders beside the base catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.ids import assign_ids, next_id, reserve_ids
from seagrid.sinks.store import committed, read_committed, write_once
from seagrid.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA


def catalog_with_appends(spark: SparkSession, catalog: DataFrame, root: str, exclude: tuple = ()) -> DataFrame:
    """Base catalog plus every committed append batch under ``root`` (minus excluded batches)."""
    extra = read_committed(spark, root, "batch", CATALOG_SCHEMA, exclude=exclude)
    if extra is None:
        return catalog
    return catalog.unionByName(extra.select(*CATALOG_COLUMNS))


def batch_name(source: str, tag: str) -> str:
    """Name of the batch that the job ``source`` appends in run ``tag``; jobs may share a tag."""
    return f"{source}-{tag}"


def to_catalog_rows(df: DataFrame) -> DataFrame:
    """Fill the catalog columns a new registration does not set."""
    cols = []
    for f in CATALOG_SCHEMA.fields:
        cols.append((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_catalog(spark: SparkSession, rows: DataFrame, catalog: DataFrame, root: str, batch: str,
                   order_col: str = "filepath") -> bool:
    """Append ``rows`` (with a filepath, without ids) as batch ``batch`` (see ``batch_name``) with
    fresh ids above all ids of ``catalog`` and of other jobs. A committed batch is never written twice."""
    path = f"{root.rstrip('/')}/batch={batch}"
    if committed(spark, path):
        return False
    with_ids = assign_ids(rows.drop("id") if "id" in rows.columns else rows, order_col, 1).checkpoint()
    start = reserve_ids(spark, f"{root.rstrip('/')}/reserved_ids", next_id(catalog), with_ids.count())
    with_ids = with_ids.withColumn("id", F.col("id") + (start - 1))
    return write_once(to_catalog_rows(with_ids), path)


def write_trigger_runs(planned: DataFrame, root: str, tag: str) -> bool:
    """Append the run-log rows of planned runs as batch ``tag`` (written once)."""
    return write_once(planned.select("dag_id", "execution_date", "run_id"), f"{root.rstrip('/')}/batch={tag}")
