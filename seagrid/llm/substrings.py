"""Removing word passages that an earlier document already has.

A passage of `length` words that two documents share holds at least one whole block of about half as many words that
starts at a multiple of the block length in the first document. So the search has two steps:

1. Anchors: the non-overlapping blocks of every document are the index; every rolling block of every document probes
   it. Short hashes do, as a false hit only costs work later.
2. Extension: around every anchor, on both sides, all runs of `length` words that hold the anchor are compared by
   64-bit hashes. Overlapping runs make up the maximal repeats.

Entries are shuffled as packed arrays. The texts are dealt once, by document, and meet the hits of both steps there;
no pair of documents is ever built, so a passage in a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.packed import bucket_count, deal, gather, text_size
from seagrid.llm.tables import read
from seagrid.llm.words import PIECE_BYTES, pieces, runs, split_words

ENTRIES = "bucket int, key binary, doc binary, place binary"
HITS = "bucket int, doc binary, place binary"
SHORT = {"width": 3}
STEPS = {"steps": True}


def _first(is_new: np.ndarray) -> np.ndarray:
    """For sorted groups marked by their first entries: the number of each entry's group."""
    return np.cumsum(is_new) - 1


def _entries(words, ids: np.ndarray, keys: np.ndarray, at: np.ndarray, buckets: int, how: dict) -> pa.RecordBatch:
    """Runs starting at word `at` as packed rows, dealt by their hash."""
    text = words.text_of[at]
    return deal(((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32), {
        "key": (keys, how), "doc": (ids[text], STEPS), "place": ((at - words.first[text]).astype(np.int32), {})})


def _read_entries(table: pa.Table, how: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and place of a bucket's entries, ordered by hash."""
    key = np.concatenate(gather(table, "key", "uint64", **how))
    doc = np.concatenate(gather(table, "doc", "int64", **STEPS))
    place = np.concatenate(gather(table, "place", "int32"))
    order = np.argsort(key, kind="stable")
    return key[order], doc[order], place[order]


def _hits(doc: np.ndarray, place: np.ndarray, parts: int) -> pa.Table:
    return pa.Table.from_batches([deal((doc % parts).astype(np.int32), {"doc": (doc, STEPS), "place": (place, {})})])


def _hit_words(words, ids: np.ndarray, hits: pa.Table) -> np.ndarray:
    """Word numbers of the hits among the words of a group of texts."""
    if not hits.num_rows:
        return np.zeros(0, np.int64)
    doc = np.concatenate(gather(hits, "doc", "int64", **STEPS))
    place = np.concatenate(gather(hits, "place", "int32"))
    order = np.argsort(ids, kind="stable")
    return words.first[order[np.searchsorted(ids, doc, sorter=order)]] + place


def _spread(at: np.ndarray, size: int, before: int, after: int) -> np.ndarray:
    """Mask of the words from `before` words before each hit to `after` words after it."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, size), -1)
    return np.cumsum(change[:-1]) > 0


def drop_repeats(documents: DataFrame, length: int = 13, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every word that lies in a run of `length` words that an earlier document (smaller doc_id) has too.

    Runs are judged on the given texts, not on what is left of them, and lie in one document. Returns doc_id,
    n_words, n_removed and `kept` (the words that stay, joined by one space), and the columns named in `carry` as they
    are. A null text has no words; other columns are ignored; doc_id must be unique and not null.
    """
    block = (length + 1) // 2
    size = text_size(documents)
    buckets, parts = bucket_count(size), bucket_count(size, PIECE_BYTES)
    texts = documents.select("doc_id", "text", *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)])

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            yield _entries(words, np.asarray(batch.column("doc_id")), *runs(words, block), buckets, SHORT)

    def match_anchors(table: pa.Table) -> pa.Table:
        key, doc, place = _read_entries(table, SHORT)
        new = np.diff(key, prepend=~key[:1]) != 0
        group, starts = _first(new), np.flatnonzero(new)
        indexed = place % block == 0
        first = np.minimum.reduceat(np.where(indexed, doc, np.iinfo(np.int64).max), starts)[group]
        last = np.maximum.reduceat(doc, starts)[group]
        hit = (doc > first) | (indexed & (doc < last))
        return _hits(doc[hit], place[hit], parts)

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        if not (texts.num_rows and hits.num_rows):
            return empty
        words = split_words(texts.column("text").combine_chunks())
        ids = np.asarray(texts.column("doc_id"))
        near = _spread(_hit_words(words, ids, hits), len(words.hash), length - block, 0)
        keys, at = runs(words, length)
        return pa.Table.from_batches([_entries(words, ids, keys[near[at]], at[near[at]], buckets, {})])

    def match_runs(table: pa.Table) -> pa.Table:
        key, doc, place = _read_entries(table, {})
        new = np.diff(key, prepend=~key[:1]) != 0
        hit = doc > np.minimum.reduceat(doc, np.flatnonzero(new))[_first(new)]
        return _hits(doc[hit], place[hit], parts)

    def cut(texts: pa.Table, hits: pa.Table) -> pa.Table:
        column = texts.column("text").combine_chunks()
        words = split_words(column)
        ids = np.asarray(texts.column("doc_id"))
        keep = ~_spread(_hit_words(words, ids, hits), len(words.hash), 0, length - 1)
        kept = []
        for text, a, b in zip(column, words.first[:-1], words.first[1:]):
            found = text.as_buffer().to_pybytes().split() if b > a else []
            kept.append(b" ".join(found if keep[a:b].all() else compress(found, keep[a:b])))
        total = np.concatenate([[0], np.cumsum(~keep)])
        return pa.table({"doc_id": ids, "n_words": np.diff(words.first),
                         "n_removed": total[words.first[1:]] - total[words.first[:-1]],
                         "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                         **{c: texts.column(f"carry_{i}") for i, c in enumerate(carry)}})

    empty = pa.Table.from_batches([deal(np.zeros(0, np.int32), {
        "key": (np.zeros(0, np.uint64), {}), "doc": (np.zeros(0, np.int64), {}), "place": (np.zeros(0, np.int32), {})})])
    dealt = texts.withColumn("bucket", F.expr(f"cast(pmod(doc_id, {parts}) as int)")).groupBy("bucket")
    found = texts.select("doc_id", "text").mapInArrow(anchors, ENTRIES).groupBy("bucket").applyInArrow(match_anchors, HITS)
    longer = dealt.cogroup(found.groupBy("bucket")).applyInArrow(extend, ENTRIES)
    repeats = longer.groupBy("bucket").applyInArrow(match_runs, HITS)
    extra = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)
    return dealt.cogroup(repeats.groupBy("bucket")).applyInArrow(
        cut, f"doc_id bigint, n_words bigint, n_removed bigint, kept string{extra}")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat an earlier document, and a digest of the words that stay."""
    kept = drop_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
