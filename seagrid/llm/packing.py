"""Packing token sequences of one length from documents of any length, with little padding and few cuts.

How pieces share sequences is a cutting-stock problem over a histogram of their lengths, which stays small however many
documents there are. Column generation solves it: a linear program weighs patterns (how many pieces of each length make
up a sequence), and a knapsack over its prices finds patterns worth adding. Rounded patterns are then filled with the
pieces of each length class in the order of their ranks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.functions.ranks import group_row_numbers
from seagrid.llm.tables import read
from seagrid.llm.tokens import Encoder
from seagrid.llm.words import pieces

LENGTH = 2048    # tokens of a sequence
END_ID = 1       # follows every document
EXACT = 256      # shorter pieces have a class per length; above, a class spans at most 1/128 of its length
GAP = 5e-4       # stop when the linear program is proven this close to its best value
LOOSE = 0.01      # sequences per class that may be missing besides: rounding leaves far more to be filled up
ROUNDS = 40      # searches for patterns at most; what is found by then is used
VOCABULARY = "word_bpe_49k.json"
_encoders: dict[str, Encoder] = {}  # of this Python worker, so that later tasks know the words of earlier ones


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text (doc_id, text) and an end id, cut into pieces of `length` ids and what is left over.

    `tokenizer` is the path of a tokenizer's JSON file, read here and sent to the tasks. Returns doc_id, start (ids of
    the document before the piece), length, doc_tokens and ids (unsigned 32-bit, little-endian). A null text counts as
    empty: it has the end id alone. Repeated rows are documents of their own; other columns are left out.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        encoder = _encoders.setdefault(definition, Encoder(definition))
        for batch in pieces(batches, size=8 << 20):
            ids, offsets = encoder.encode(batch.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            first = offsets + np.arange(len(offsets))  # each text is one id longer now
            sizes = np.diff(first)
            parts = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), parts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)) * length
            edges = np.append(first[row] + start, first[-1]) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(np.diff(edges) // 4),
                pa.array(sizes[row]), pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(edges), pa.py_buffer(ids)]).cast(pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def class_sizes(length: int = LENGTH) -> np.ndarray:
    """Largest piece length of every class, ascending."""
    sizes = np.arange(1, length + 1)
    step = 1 << np.maximum(np.log2(sizes).astype(int) - EXACT.bit_length() + 2, 0)
    return sizes[(sizes % step == 0) | (sizes == length)]


def knapsack(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to `room`: the best total price of pieces that fit, and the last piece taken (-1: none)."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for r in range(1, room + 1):
        best[r], last[r] = best[r - 1], -2  # leave one token free
        if fitting[r]:
            value = best[r - sizes[:fitting[r]]] + prices[:fitting[r]]
            k = int(value.argmax())
            if value[k] > best[r]:
                best[r], last[r] = value[k], k
    return best, last


def _patterns(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[np.ndarray, float]:
    """For each class the dearest pattern that has a piece of it, one per column, and the highest price of all."""
    best, last = knapsack(sizes, prices, room)
    found = np.eye(len(sizes))
    for k in range(len(sizes)):
        r = room - sizes[k]
        while r > 0:
            if last[r] < 0:
                r -= 1
            else:
                found[last[r], k] += 1
                r -= sizes[last[r]]
    return found, best[room]


def fill(sizes: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """One sequence filled from the longest piece that fits to the shortest, with no more pieces than are left."""
    pattern = np.zeros(len(sizes), np.int64)
    for k in np.flatnonzero(left >= 1)[::-1]:
        pattern[k] = min(left[k], room // sizes[k])
        room -= pattern[k] * sizes[k]
    return pattern


def _first_basis(sizes: np.ndarray, demand: np.ndarray, room: int) -> np.ndarray:
    """Patterns that use up one class after the other; one column for each class, none a mixture of others."""
    basis, left = np.eye(len(sizes)), demand.astype(float)
    while (left > 0).any():
        pattern = fill(sizes, np.where(left > 0, np.maximum(left, 1), 0), room)
        used = np.flatnonzero(pattern)
        times = (left[used] / pattern[used]).min()
        last = used[(left[used] / pattern[used]).argmin()]
        basis[:, last] = pattern
        left[used] -= times * pattern[used]
        left[last] = 0
    return basis


def solve(sizes: np.ndarray, demand: np.ndarray, room: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how many sequences of each meet the demand with the fewest sequences in all.

    New patterns are sought at prices halfway to the best ones so far, beginning with a price per token: the program's
    own prices swing widely at first.
    """
    demand = demand + np.random.default_rng(0).random(len(sizes)) * 1e-6  # ties could make the pivots go in circles
    basis = _first_basis(sizes, demand, room)
    centre, bound, share = sizes / room, 0.0, 1.0
    for _ in range(ROUNDS):
        inverse = np.linalg.inv(basis)
        amounts = np.maximum(inverse @ demand, 0)
        own = inverse.sum(axis=0)
        prices = np.maximum(share * centre + (1 - share) * own, 0)
        pool, dearest = _patterns(sizes, prices, room)
        if prices @ demand / dearest > bound:  # no solution needs fewer sequences
            bound, centre = prices @ demand / dearest, prices / dearest
        if amounts.sum() <= bound * (1 + GAP) + LOOSE * len(sizes):
            return basis, amounts
        entered = 0
        while entered < len(sizes):
            worth = own @ pool
            enter = int(worth.argmax())
            if worth[enter] <= 1 + 1e-7:
                break
            change = inverse @ pool[:, enter]
            ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
            leave = int(ratio.argmin())
            amounts = np.maximum(amounts - ratio[leave] * change, 0)
            amounts[leave] = ratio[leave]
            basis[:, leave] = pool[:, enter]
            pivot = inverse[leave] / change[leave]
            inverse -= np.outer(change, pivot)
            inverse[leave] = pivot
            own = inverse.sum(axis=0)
            entered += 1
        if not entered:
            if not share:
                break
            share = 0.0 if share < 0.05 else share / 2  # nothing to gain at these prices: go nearer to the program's own
    return basis, np.maximum(np.linalg.inv(basis) @ demand, 0)


def plan(sizes: np.ndarray, demand: np.ndarray, room: int = LENGTH) -> list[tuple[np.ndarray, int]]:
    """Patterns and how many sequences take each: exactly as many places in all as there are pieces of every class.

    The solution's amounts are rounded down. What is left, less than a sequence per pattern, fills further sequences
    from the longest piece that fits to the shortest.
    """
    basis, amounts = solve(sizes, demand, room)
    left = demand.astype(np.int64)
    out = []
    for k in np.argsort(-amounts):
        pattern = basis[:, k].astype(np.int64)
        used = pattern > 0
        times = min(int(amounts[k] + 1e-5), int((left[used] // pattern[used]).min()))
        if times:
            out.append((pattern, times))
            left -= times * pattern
    while left.any():
        pattern = fill(sizes, left, room)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        out.append((pattern, times))
        left -= times * pattern
    return out


def places(sizes: np.ndarray, demand: np.ndarray, room: int = LENGTH) -> np.ndarray:
    """Where the pieces of each class go, in rows of: class, first rank, pieces per sequence, first sequence."""
    used = np.flatnonzero(demand)
    rows, taken, sequence = [], np.zeros(len(used), np.int64), 0
    for pattern, times in plan(sizes[used], demand[used], room):
        rows += [(used[k], taken[k], pattern[k], sequence) for k in np.flatnonzero(pattern)]
        taken += pattern * times
        sequence += times
    return np.array(rows, np.int64).reshape(-1, 4)


def pack(parts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Give every piece (doc_id, start, length, any others) its sequence_id and its offset there.

    Sequences hold whole pieces only, and nothing lies between them; no pieces give no rows. One task solves the linear
    program: its numbers of classes and patterns depend on `length` alone.
    """
    sizes = class_sizes(length)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("class", pa.array(np.searchsorted(sizes, np.asarray(batch.column("length")))))

    def share_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        demand = np.zeros(len(sizes), np.int64)
        for batch in batches:
            demand[np.asarray(batch.column("class"))] = np.asarray(batch.column("count"))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in places(sizes, demand, length).T], ["class", "rank", "each", "sequence"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema) + ", class bigint"
    ranked = group_row_numbers(parts.mapInArrow(classify, schema), ["class"],
                               [F.col("doc_id").asc_nulls_first(), F.col("start")], "rank")
    table = np.array(sorted(ranked.groupBy("class").count().coalesce(1).mapInArrow(
        share_out, "class bigint, rank bigint, each bigint, sequence bigint").collect()), np.int64).reshape(-1, 4)
    key = table[:, 0] << 44 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = np.asarray(batch.column("rank")) - 1
            at = np.searchsorted(key, np.asarray(batch.column("class")) << 44 | rank, "right") - 1
            _, first, each, sequence = table[at].T
            yield batch.append_column("sequence_id", pa.array(sequence + (rank - first) // each))

    placed = ranked.mapInArrow(place, schema + ", rank bigint, sequence_id bigint")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("class", "rank")


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents; each piece comes with a checksum of its ids. The tokenizer is by default that of TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    parts = cut_documents(read(spark, folder, "documents"), tokenizer)
    return pack(parts.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens").checkpoint())
