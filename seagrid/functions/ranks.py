"""Exact row numbers inside groups without sorting a whole group in one task.

A window ``row_number() OVER (PARTITION BY keys ORDER BY ...)`` gathers every row of a group into
one task. When one group can hold a large share of all rows, that task is the whole job. Here the
rows are range-partitioned on (keys, order) instead, so a hot group is split over many tasks;
each task numbers its rows, and a per-(group, partition) count table - at most one row per
partition a group touches - gives each piece its offset.

The partitioned rows are a checkpoint: range bounds are sampled, so working them out twice could
cut the rows differently for the numbering and for the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seagrid.session import checkpoint_root


def group_row_numbers(df: DataFrame, keys: list[str], order: list[Column], out: str = "pos",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... per group of ``keys`` in ``order`` (which must be total, e.g. end
    with a unique id). Null keys form their own group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    tagged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())).checkpoint()
    blocks = tagged.groupBy(*keys, "_pid").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("_pid").alias("_b_pid"), "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    cond = tagged["_pid"] == blocks["_b_pid"]
    for k in keys:
        cond = cond & tagged[k].eqNullSafe(blocks[f"_b_{k}"])
    j = tagged.join(blocks, cond)
    pos = (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return j.withColumn(out, pos).drop("_pid", "_mid", "_first", "_before", "_b_pid", *[f"_b_{k}" for k in keys])
