"""Batch log: each micro-batch writes its rows to its own folder ``batch=<id>``.

A batch folder is written once (see ``store``): a micro-batch replayed after a restart finds its
folder committed and writes nothing, so a restart neither loses nor doubles rows. Readers combine
the batches (sums of partial counts, newest point set per file, all planned runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.sinks.store import committed_children, read_committed, write_once


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    return write_once(df.withColumn("_batch", F.lit(batch_id).cast("long")), batch_path(root, batch_id), partition_by)


def has_batches(spark: SparkSession, root: str) -> bool:
    return bool(committed_children(spark, root, "batch"))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All committed batches of the log (column ``_batch`` holds the batch id)."""
    df = read_committed(spark, root, "batch")
    if df is None:
        raise FileNotFoundError(f"no committed batch under {root}")
    return df.drop("batch")


def summed(spark: SparkSession, root: str, keys: list[str], sums: list[str]) -> DataFrame:
    """Per key, the sums of ``sums`` over every committed batch of the log.

    Starts from the latest consolidated version (``consolidate``) and adds only the batches after
    it, so reading does not grow with the age of the log."""
    sum_root = f"{root.rstrip('/')}_sums"
    versions = committed_children(spark, sum_root, "upto")
    parts = []
    after = -1
    if versions:
        last = versions[-1]
        after = int(last)
        parts.append(read_committed(spark, sum_root, "upto").where(F.col("upto") == after).select(*keys, *sums))
    batches = read_committed(spark, root, "batch")
    if batches is not None:
        parts.append(batches.where(F.col("_batch") > after).select(*keys, *sums))
    if not parts:
        raise FileNotFoundError(f"no committed batch under {root}")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def consolidate(spark: SparkSession, root: str, keys: list[str], sums: list[str]) -> int | None:
    """Write the sums up to the newest committed batch as version ``upto=<batch id>`` beside the
    log (once). Earlier batches stay where they are; readers simply start from the version.
    Returns the batch id consolidated up to, or None when there is nothing to do."""
    vals = committed_children(spark, root, "batch")
    if not vals:
        return None
    upto = int(vals[-1])
    # Pin the batch range: only batches up to ``upto`` go into this version.
    sum_root = f"{root.rstrip('/')}_sums"
    prior = committed_children(spark, sum_root, "upto")
    after = int(prior[-1]) if prior else -1
    if after >= upto:
        return upto
    parts = read_committed(spark, root, "batch").where((F.col("_batch") > after) & (F.col("_batch") <= upto))
    if prior:
        base = read_committed(spark, sum_root, "upto").where(F.col("upto") == after).select(*keys, *sums)
        parts = parts.select(*keys, *sums).unionByName(base)
    total = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    write_once(total, f"{sum_root}/upto={upto:012d}")
    return upto
