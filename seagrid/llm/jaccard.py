"""Joining documents whose sets of word n-grams are nearly equal.

Jaccard distance (1 - intersection / union) is a metric, so the distances of two sets to a third one, a pivot, differ
by no more than their own distance. The join uses this inside regions:

1. Equal sets are one document from here on.
2. Regions: sets that agree in a group of minwise hashes are near each other; what hangs together this way is a
   region. Most documents are alone and need no comparison. (Document pivots cannot cut up the whole corpus: nearly
   all documents have distance 1 to any of them.)
3. Inside a region, the most central sets are pivots. A set is compared with a pivot exactly, and with another set
   only if their distances to all pivots so far, and their sizes, allow a link and they do not hang together yet.
4. A region too large for one task is dealt over cells, each with the region's pivots. Sets that do not hang together
   with the first pivot are replicated to all cells, in blocks, so that no link is lost.

Two linked sets miss each other in step 2 with a probability of 6e-7 at a similarity of 0.8, and 7e-10 at 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.links import components
from seagrid.llm.tables import read
from seagrid.llm.words import Words, mix, pieces, powers, runs, split_words

BANDS, ROWS = 36, 5
CELL = 1000   # documents compared in one task
PIVOTS = 8
SLOTS = 1 << 18  # rows of the table that says which texts a join may need, 64 marks in each


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's word n-grams, and where each text's begin; a shorter text is one n-gram."""
    words = split_words(texts, lower=True)
    keys, at = runs(words, length)
    text = words.text_of[at]
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    whole = [_sequence(words, i) for i in short]
    keys, text = np.concatenate([keys, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = (np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(text, prepend=-1) != 0)
    return keys[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sequence(words: Words, text: int) -> np.uint64:
    hashes = words.hash[words.first[text]:words.first[text + 1]]
    return mix((hashes * powers(0x94D049BB133111EB, len(hashes) + 1)[1:]).sum(keepdims=True))[0]


def linked(sets: np.ndarray, first: np.ndarray, percent: int, known: int = 0) -> np.ndarray:
    """Component numbers of the sets of one cell, by links of at least `percent` % of the union.

    Links between two of the first `known` sets are not looked for.
    """
    n, size = len(first) - 1, np.diff(first)
    unique, value, often = np.unique(sets, return_inverse=True, return_counts=True)
    central = np.add.reduceat(often[value], first[:-1]) / size
    label, distances, waiting = np.arange(n), [], np.ones(n, bool)
    mark = np.zeros(len(unique), bool)
    for pivot in np.argsort(-central, kind="stable"):
        waiting[pivot] = False
        near = waiting & (label != label[pivot])
        near &= (100 * size >= percent * size[pivot]) & (100 * size[pivot] >= percent * size)
        if pivot < known:
            near[:known] = False
        for d in distances:
            near &= np.abs(d - d[pivot]) <= 1 - percent / 100 + 1e-9
        if not near.any():
            continue
        wide = len(distances) < PIVOTS
        chosen = np.arange(n) if wide else np.flatnonzero(near)
        mine = value[first[pivot]:first[pivot + 1]]
        mark[mine] = True
        counts = size[chosen]
        begin = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(first[chosen] - begin, counts)
        common = np.add.reduceat(mark[value[at]], begin, dtype=np.int64)
        mark[mine] = False
        union = size[chosen] + size[pivot] - common
        if wide:
            distances.append(1 - common / union)
        for other in np.unique(label[chosen[near[chosen] & (100 * common >= percent * union)]]):
            label[label == other] = label[pivot]
    return label


def join_near(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose sets of `length`-word n-grams share at least `percent` % of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links, itself included. Case of A-Z
    does not matter. A text with fewer words is one n-gram; without words (or null) its set is empty and it links with
    nothing. doc_id must be unique and not null; extra columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * 2 + 1

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            keys, first = shingle_sets(batch.column("text"), length)
            size = np.diff(first)
            some = np.flatnonzero(size)
            begin = first[:-1][some]
            bands = np.zeros((len(size), BANDS), np.uint64)
            total = np.zeros((2, len(size)), np.uint64)
            if len(some):
                for k, factor in enumerate(factors):
                    bands[some, k // ROWS] += np.minimum.reduceat(keys * factor, begin) * factors[k // ROWS - k]
                total[0, some] = np.add.reduceat(keys, begin)
                total[1, some] = np.add.reduceat(mix(keys ^ factors[0]), begin)
            bands = mix(bands + factors[:BANDS])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": size,
                "set_a": total[0].view(np.int64), "set_b": total[1].view(np.int64),
                "bands": pa.FixedSizeListArray.from_arrays(bands.ravel().view(np.int64), BANDS).cast(
                    pa.list_(pa.int64()))})

    signed = texts.mapInArrow(signatures, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                                          "bands array<bigint>").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    sets = signed.groupBy(*same).agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    keys = sets.where("n_shingles > 0").select("first", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n"), F.min("first").alias("b")).where("n > 1")
    # One link from each set to the smallest of its neighbours, and from its other neighbours to that one.
    around = keys.join(shared, "band").groupBy(F.col("first").alias("a")).agg(
        F.min("b").alias("b"), F.collect_set("b").alias("others")).checkpoint()
    regions = components(around.select("a", "b").union(around.select(F.explode("others"), "b").distinct()))
    sizes = regions.groupBy("component").agg(F.count("*").alias("members"))
    placed = regions.join(sizes, "component").select(
        F.col("id").alias("doc_id"), F.col("component").alias("region"),
        F.ceil(F.col("members") / CELL).cast("int").alias("cells")).checkpoint()
    # In a region of several cells, every cell also gets the same few documents, so that cells hang together.
    pivots = (placed.where("cells > 1").groupBy("region", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS)))
              .agg(F.min("doc_id").alias("pivot")).groupBy("region").agg(F.collect_list("pivot").alias("pivots")))
    near = _likely(texts, placed).join(placed, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        """Component of each document among those of one cell, named by its smallest doc_id."""
        table = table.sort_by([("fixed", "descending"), ("doc_id", "ascending")])
        known = int(np.count_nonzero(table["fixed"]))
        keys, first = shingle_sets(table["text"].combine_chunks(), length)
        label = linked(keys, first, percent, known if known < table.num_rows else 0)
        ids = np.asarray(table["doc_id"])
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, label, ids)
        return pa.table({"a": ids, "b": smallest[label], "region": table["region"]})

    cell = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("cells")).cast("int")
    found = "a bigint, b bigint, region bigint"
    spread = near.join(pivots, "region", "left").withColumn("cell", F.explode(F.when(
        F.array_contains("pivots", F.col("doc_id")), F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array(cell))))
    first_links = (spread.select("doc_id", "text", "region", "cell", F.lit(False).alias("fixed"))
                   .groupBy("region", "cell").applyInArrow(compare, found).checkpoint())
    links = first_links.where("a <> b")
    large = placed.where("cells > 1")
    if not large.isEmpty():
        links = links.union(_across_cells(texts, large, links, compare, found).where("a <> b"))
    reached = components(links)
    named = sets.select(*same, "first").join(reached, F.col("first") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", *same).join(named, same).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All texts whose doc_id is in `wanted`, and a few others, so that a join need not shuffle the whole corpus.

    Ids are hashed to marks. The table of marks is broadcast; it has SLOTS rows at most, whatever the number of ids.
    """
    def hashed(rows: DataFrame) -> DataFrame:
        place = F.xxhash64("doc_id")
        return rows.withColumns({"slot": F.pmod(place, F.lit(SLOTS)),
                                 "bit": F.pmod(F.shiftrightunsigned(place, 32), F.lit(64)).cast("int")})

    marks = hashed(wanted.select("doc_id")).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return (hashed(texts).join(F.broadcast(marks), "slot").where(F.getbit("marks", F.col("bit")) == 1)
            .select(texts.columns))


def _across_cells(texts: DataFrame, large: DataFrame, links: DataFrame, compare, found: str) -> DataFrame:
    """Links between documents of different cells, in regions that have several.

    In each region, the largest component so far needs no comparison inside itself. All other documents are dealt
    into blocks, and each block is compared with every cell of the region.
    """
    joined = large.join(components(links), F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "region", "cells", F.coalesce("component", "doc_id").alias("component"))
    main = joined.groupBy("region", "component").agg(F.count("*").alias("n")).groupBy("region").agg(
        F.max_by("component", "n").alias("main"))
    open_ = joined.join(main, "region").where("component <> main").select("doc_id", "region", "cells")
    blocks = open_.groupBy("region").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks"))
    cell = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("cells")).cast("int")
    block = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")).cast("int")
    moving = open_.join(blocks, "region").select(
        "doc_id", "region", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), block.alias("block"),
        F.lit(False).alias("fixed"))
    staying = joined.join(blocks, "region").select(
        "doc_id", "region", cell.alias("cell"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("fixed"))
    rows = moving.union(staying).groupBy("doc_id", "region", "cell", "block").agg(F.min("fixed").alias("fixed"))
    return (_likely(texts, rows).join(rows, "doc_id").groupBy("region", "cell", "block").applyInArrow(
        lambda table: compare(table.drop(["cell", "block"])), found).checkpoint())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are linked by 85 % common 4-word shingles."""
    return join_near(read(spark, folder, "documents"), length=4, percent=85)
