"""Dense, deterministic row ids for appends to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.functions.ranks import group_row_numbers
from seagrid.sinks.store import committed_attempt, committed_children, mark


def next_id(catalog: DataFrame) -> int:
    """First id above every existing catalog id (one aggregate; a single number comes back)."""
    top = catalog.agg(F.max("id")).first()[0]
    return int(top or 0) + 1


def reserve_ids(spark: SparkSession, root: str, first: int, n: int) -> int:
    """First of ``n`` ids, at least ``first``, that no other job gets: reservations are numbered markers below ``root``.

    Two jobs that want the same number cannot both create its marker; the later one starts behind the other's ids. The
    ids of a job that stops before it commits stay unused."""
    while True:
        taken = committed_children(spark, root, "range")
        last = f"{root.rstrip('/')}/range={taken[-1]}" if taken else None
        start = max(first, int(committed_attempt(spark, last))) if last else first
        number = int(taken[-1]) + 1 if taken else 1
        if mark(spark, f"{root.rstrip('/')}/range={number:09d}", str(start + n)):
            return start


def assign_ids(df: DataFrame, order_col: str, start: int, id_col: str = "id") -> DataFrame:
    """Number rows start, start+1, ... in ``order_col`` order without gathering them in one task.

    The rows are range-partitioned on the order column and numbered inside each partition, with
    per-partition counts giving the offsets (see ``group_row_numbers``). Ids equal start + rank of
    the row by ``order_col`` whatever the partitioning, so a rerun produces the same ids."""
    numbered = group_row_numbers(df, [], [F.col(order_col).asc()], "_pos")
    return numbered.withColumn(id_col, (F.lit(start) - 1 + F.col("_pos")).cast("long")).drop("_pos")
