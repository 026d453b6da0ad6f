"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); component is the smallest id that can be reached.

    Every round takes the smallest label among the neighbours and then that label's own label, so the number of
    rounds grows with the logarithm of the longest chain. Each round is a checkpoint: no executor's loss costs more.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("component"))
    while True:
        labels = labels.checkpoint()
        near = (both.join(labels, both["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        closer = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("closer"))
        ends = labels.select(F.col("id").alias("closer"), F.col("component").alias("end"))
        after = closer.join(ends, "closer").select("id", "component", F.least("closer", "end").alias("after"))
        after = after.checkpoint()
        if after.where("after <> component").isEmpty():
            return labels
        labels = after.select("id", F.col("after").alias("component"))
