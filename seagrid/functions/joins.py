"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration tables (watches, areas, log rules, load settings) are small by nature; beyond this
# many rows they are joined by shuffle instead of being copied to every executor.
CONFIG_ROW_LIMIT = 100_000


def is_small(df: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> bool:
    """Whether a table has at most ``max_rows`` rows; no more than these are counted."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> DataFrame:
    """Mark a configuration table for broadcast after checking its row count.

    The count is a cheap job over a small table. Larger inputs are returned unmarked, so the
    planner falls back to a shuffle join (or an adaptive broadcast decided at run time).
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
