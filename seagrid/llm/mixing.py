"""Mixing sources to target weights.

Every source gets a share of the mix in proportion to its weight, but no source is repeated more than a given
number of times: sources above that limit are clamped to it, and what they leave is shared again among the others
by weight until no source is above its limit (capped water-filling). A source's target is then reached by whole
repetitions of all its documents, one more repetition of documents in a seeded random order, and a part of one last
document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.llm.tables import read

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096  # parts of a source's random order; only one part of each source is ever sorted


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add `weight`: 1, 2, ... `cycle`, repeating over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def fill_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add `target` to (source, source_size, weight): the source's share of all sizes, clamped and reshared.

    Sources are clamped in the order of limit / weight: with the k first clamped, the others share what is left by
    weight, and the right k is the smallest at which no other source is above its limit. A source without a word
    has target 0.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onwards)  # per unit of weight, if this source and all after it are free
    levels = sources.withColumn("level", level).withColumn(
        "free", F.col("level") * F.col("weight") <= limit)
    level = F.min(F.when(F.col("free"), F.struct(limit / F.col("weight"), F.col("level")))).over(everything)["level"]
    return (levels.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit)))
            .drop("level", "free"))


def mix(sized: DataFrame, weights: DataFrame, seed: int = 0, max_repeats: float = 3.0) -> DataFrame:
    """How often the mix takes each document of (doc_id, source, size).

    `weights` has (source, source_size, weight). Returns doc_id, size, source_size, target, `copies` (whole
    repetitions), `part` (words of one more repetition that is cut short, for at most one document of a source) and
    `taken` = copies * size + part. The taken words of a source add up to its target, rounded. Null is a source like
    any other; documents without words are taken 0 times.
    """
    targets = fill_targets(weights, max_repeats).withColumn(
        "whole", F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))).withColumn(
        "rest", F.round(F.col("target")).cast("long") - F.col("whole") * F.col("source_size"))
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = sized.select("doc_id", "source", "size", place.alias("place"), F.pmod(place, F.lit(SLICES)).alias("slice"))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
    s, t = slices.alias("s"), targets.alias("t")
    plan = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "slice", "slice_size", "before", "source_size", "target", "whole", "rest")
    # The slice in which the random order reaches the rest of the target: one for each source.
    cut = plan.where("before < rest and before + slice_size > rest").select("source", "slice", "before", "rest")
    inside = rows.alias("r").join(cut.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source"))
                                  & (F.col("r.slice") == F.col("c.slice")))
    order = Window.partitionBy("r.source").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    partly = inside.select("doc_id", F.greatest(F.lit(0), F.least("size", F.col("rest") - start)).alias("extra"))
    rest = F.coalesce("extra", F.when(F.col("before") + F.col("slice_size") <= F.col("rest"), F.col("r.size"))
                      .otherwise(0))
    full = (rest == F.col("r.size")) & (rest > 0)
    out = (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))
                                & (F.col("r.slice") == F.col("p.slice")))
           .join(partly.alias("x"), F.col("r.doc_id") == F.col("x.doc_id"), "left"))
    return out.select(
        "r.doc_id", "r.size", "source_size", "target", (F.col("whole") * F.col("r.size") + rest).alias("taken"),
        F.when(F.col("r.size") > 0, F.col("whole") + full.cast("long")).otherwise(0).alias("copies"),
        F.when(full, 0).otherwise(rest).alias("part"))


def plan_mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Repetitions of every document in a mix whose sources weigh 1, 2, 3 in turn, each repeated 3 times at most.

    The words are counted once; everything after works on the counts.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    weights = cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return mix(sized, weights, seed)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of all documents by source."""
    return plan_mix(read(spark, folder, "documents"))


def draw(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the documents' rows as often as the mix takes them, numbered by `repetition`.

    A repetition that is cut short has the document's first words, joined by one space.
    """
    chosen = plan_mix(documents, seed).where("taken > 0").select(
        "doc_id", F.col("copies").alias("_copies"), F.col("part").alias("_part"))
    rows = documents.join(chosen, "doc_id").withColumn(
        "repetition", F.explode(F.sequence(F.lit(1), (F.col("_copies") + F.least(F.col("_part"), F.lit(1)))
                                           .cast("int"))))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("_part").cast("int"))
    cut = F.col("repetition") > F.col("_copies")
    return (rows.withColumn("text", F.when(cut, F.array_join(words, " ")).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(cut, F.char_length("text")).otherwise(F.col("n_chars")))
            .drop("_copies", "_part"))
