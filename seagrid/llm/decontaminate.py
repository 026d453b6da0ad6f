"""Finding benchmark passages in documents, also when they are reworded.

Passages are TF-IDF vectors over hashed words. A randomised singular value decomposition of benchmark passages and all
documents, worked out in Spark's tasks, gives a latent space in which every stretch of every document is compared with
every passage of the items by cosine. A space has as many dimensions as passages at least, so that it keeps each of them
whole; more passages get more spaces. Long items are several passages, as a short stretch is never near to a long text.
Where a passage is near, the whole item is checked word by word: the longest common subsequence must hold most of the
item, and most of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.tables import read
from seagrid.llm.words import Words, pieces, split_words

FEATURES = 1 << 15
RANK = 256             # dimensions of a latent space, and the most passages that share one
STEP = 16              # words; a stretch is two steps long
LONGEST = 4 * STEP     # words of an item in one passage; a stretch inside a copy then has a cosine of about 0.7
COSINE = 0.3
COMMON = 0.6           # share of an item's words in the common subsequence
SHARE = 0.25           # weight of all documents together in a latent space, if its passages together weigh 1
PASSAGES = 1024        # of items, compared in one pass over the documents
PIECE = 1 << 16        # bytes of text handled at once; the products of its steps with a space's passages fit a core's cache


@dataclass
class Item:
    id: int
    words: list[int]
    answer: set[int]   # words that must mostly be there
    different: set[int]


@dataclass
class Space:
    """Some of the items' passages in a latent space of their own."""

    passages: list[tuple[int, int]]  # number of the item, and the passage's first word in it
    columns: np.ndarray    # row in `nearness` of each feature, or -1
    nearness: np.ndarray   # what each feature adds to a stretch's product with each passage


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature and sign of every word."""
    return ((words.hash >> np.uint64(16)) % np.uint64(FEATURES)).astype(np.int64), np.where(
        words.hash & np.uint64(1 << 40), 1.0, -1.0)


def _steps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each step of STEP words, and the text it lies in."""
    counts = -(-np.diff(words.first) // STEP)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words.first[text] + number * STEP, text


def _vectors(words: Words, first: np.ndarray, weights: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1 of the stretches that begin at `first`, each up to the next one's begin.

    `columns` has the column of each feature, or -1 for features that only count for the length.
    """
    feature, sign = _features(words)
    row = np.repeat(np.arange(len(first)), np.diff(first, append=len(feature)))
    size = np.sqrt(np.bincount(row, weights[feature] ** 2, len(first)))
    width = columns.max(initial=0) + 1
    kept = columns[feature] >= 0
    flat = np.bincount(row[kept] * width + columns[feature[kept]], (sign * weights[feature])[kept], len(first) * width)
    return (flat.reshape(len(first), width) / np.maximum(size, 1e-9)[:, None]).astype(np.float32)


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in pieces(batches):
            words = split_words(batch.column("text"), lower=True, plain=True)
            feature, _ = _features(words)
            pairs = np.sort(words.text_of * FEATURES + feature)  # np.unique hashes them, which takes much longer
            total += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % FEATURES, minlength=FEATURES)
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES + 1), "n": np.append(total, n)})

    rows = documents.select("text").mapInArrow(count, "feature bigint, n bigint").groupBy("feature").agg(
        F.sum("n").alias("n")).toArrow()
    found = np.zeros(FEATURES + 1)
    found[np.asarray(rows["feature"])] = np.asarray(rows["n"])
    return np.log((found[-1] + 1) / (found[:-1] + 1)) + 0.01


def first_basis(rows: np.ndarray) -> np.ndarray:
    """Start of the subspace iteration [column, RANK]: the passages' own directions, and random ones if they are fewer."""
    width = rows.shape[1]
    random = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(RANK, width))))[0].astype(np.float32)
    return np.linalg.qr(rows.T @ (rows @ random) + 0.01 * random)[0].astype(np.float32)


def corpus_products(documents: DataFrame, weights: np.ndarray, starts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """X'X times the basis for each (columns, basis), where X has the TF-IDF vectors of all documents; divided by their number.

    Every task multiplies its own rows, and Spark adds the products up; one matrix for each basis reaches the driver.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, n = [np.zeros(basis.shape, np.float32) for _, basis in starts], 0
        for batch in pieces(batches, size=1 << 20):
            words = split_words(batch.column("text"), lower=True, plain=True)
            first = words.first[:-1][np.diff(words.first) > 0]
            n += len(first)
            for total, (columns, basis) in zip(totals, starts):
                for a in range(0, len(first), 500):
                    end = first[a + 500] if a + 500 < len(first) else len(words.hash)
                    part = Words(words.data, words.start[first[a]:end], words.end[first[a]:end], words.first, words.hash[first[a]:end])
                    rows = _vectors(part, first[a:a + 500] - first[a], weights, columns)
                    total += rows.T @ (rows @ basis)
        for i, total in enumerate(totals):
            for a in range(0, len(total), RANK):
                yield pa.RecordBatch.from_pydict({"space": [i], "row": [a], "n": [n], "total": [total[a:a + RANK].astype(float).tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table["total"])
        return pa.table({"space": table["space"][:1], "row": table["row"][:1], "n": [sum(table["n"].to_pylist())],
                         "total": [total.tobytes()]})

    schema = "space bigint, row bigint, n bigint, total binary"
    sums = documents.select("text").mapInArrow(multiply, schema).groupBy("space", "row").applyInArrow(add, schema)
    products = [np.zeros(basis.shape) for _, basis in starts]
    for r in sums.collect():
        part = np.frombuffer(r["total"]).reshape(-1, products[r["space"]].shape[1])
        products[r["space"]][r["row"]:r["row"] + len(part)] = part / max(r["n"], 1)
    return products


def _products(space: Space, feature: np.ndarray, sign: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Product of each step's words with each passage of a space."""
    known = np.flatnonzero(space.columns[feature] >= 0)
    column, plus = space.columns[feature[known]], sign[known].astype(np.float32)
    begin = np.searchsorted(known, first)
    size = np.diff(begin, append=len(known))
    order = np.argsort(-size, kind="stable")  # steps with more known words first, so that those with a k-th one are in a row
    begin, steps = begin[order], len(first) - np.cumsum(np.bincount(size))
    sums = np.zeros((len(first), space.nearness.shape[1]), np.float32)
    for k, n in enumerate(steps[:-1]):  # the k-th known word of every step
        at = begin[:n] + k
        sums[:n] += space.nearness.take(column[at], axis=0) * plus[at, None]
    found = np.empty_like(sums)
    found[order] = sums
    return found


def common_words(item: list[int], text: list[int]) -> tuple[int, list[int]]:
    """Length of the longest common subsequence, and the item's words in it."""
    masks: dict[int, int] = {}
    for i, w in enumerate(item):
        masks[w] = masks.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text:
        hit = row & masks.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count(), [w for i, w in enumerate(item) if not row >> i & 1]


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text and, if there is one, `answer`) whose passage is in a document.

    Returns one row per document and item: doc_id, item_id, similarity (best cosine), common (share of the item's
    words in the longest common subsequence) and first_word (where the stretch begins). An item without an answer is
    checked by the rarer half of its words. Letter case and punctuation do not matter. Null or empty texts match
    nothing. Each pass over the documents compares them with about PASSAGES passages of items.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null").distinct()
    weights = word_weights(documents)
    # Some six characters a word; a pass may have a few passages more or less.
    total = items.select(F.sum(1 + F.floor(F.length("text") / (6 * LONGEST)))).first()[0] or 0
    passes = -(-total // PASSAGES) or 1
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(passes)))
    found = [_search(documents, numbered.where(F.col("block") == b), weights)
             for b in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _cut(words: Words, kept: np.ndarray) -> tuple[list[tuple[int, int]], pa.Array]:
    """Passages of about equal length of each kept text: its number among them and the first word; and their texts."""
    passages, texts = [], []
    for j, i in enumerate(kept):
        begin, end = int(words.first[i]), int(words.first[i + 1])
        size = -(-(end - begin) // -(-(end - begin) // LONGEST))
        for a in range(begin, end, size):
            passages.append((j, a - begin))
            texts.append(words.data[words.start[a]:words.end[min(a + size, end) - 1]].tobytes())
    return passages, pa.array(texts, pa.binary()).cast(pa.string())


def _spaces(documents: DataFrame, groups: list[tuple[list[tuple[int, int]], pa.Array]], weights: np.ndarray) -> list[Space]:
    """A latent space for each group of at most RANK passages and their texts."""
    starts, passages = [], []
    for _, texts in groups:
        words = split_words(texts, lower=True, plain=True)
        # Words that no item has cannot bring a stretch nearer to one; they count for its length only.
        own = np.unique(_features(words)[0])
        columns = np.full(FEATURES, -1, np.int32)
        columns[own] = np.arange(len(own))
        passages.append((own, _vectors(words, words.first[:-1], weights, columns)))
        starts.append((columns, first_basis(passages[-1][1])))
    spaces = []
    for (places, _), (columns, basis), (own, rows), corpus in zip(
            groups, starts, passages, corpus_products(documents, weights, starts) if groups else []):
        basis = np.linalg.qr(rows.T @ (rows @ basis) + SHARE * len(rows) * corpus)[0].astype(np.float32)
        spaces.append(Space(places, columns, (basis * weights[own][:, None].astype(np.float32)) @ (rows @ basis).T))
    return spaces


def _search(documents: DataFrame, block: DataFrame, weights: np.ndarray) -> DataFrame:
    table = block.orderBy("item_id", "text").toArrow()
    words = split_words(table["text"].combine_chunks(), lower=True, plain=True)
    answers = split_words(table["answer"].combine_chunks(), lower=True, plain=True)
    kept = np.flatnonzero(np.diff(words.first))
    items, feature = [], _features(words)[0]
    for i in kept:
        part = slice(words.first[i], words.first[i + 1])
        mine = words.hash[part]
        given = answers.hash[answers.first[i]:answers.first[i + 1]]
        rare = mine[weights[feature[part]] >= np.median(weights[feature[part]])]
        items.append(Item(int(table["item_id"][int(i)].as_py()), mine.tolist(),
                          set((given if len(given) else rare).tolist()), set(mine.tolist())))
    passages, texts = _cut(words, kept)
    share = -(-len(passages) // (-(-len(passages) // RANK) or 1)) or 1
    spaces = _spaces(documents, [(passages[i:i + share], texts.slice(i, share)) for i in range(0, len(passages), share)], weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=PIECE):
            words = split_words(batch.column("text"), lower=True, plain=True)
            first, text = _steps(words)
            if not len(first) or not len(items):
                continue
            feature, sign = _features(words)
            length = np.add.reduceat(weights[feature] ** 2, first)
            follows = np.flatnonzero(text[:-1] == text[1:])
            length[follows] += length[follows + 1]
            # Where items may begin, to a quarter of their length: all passages of a copy lead to about the same place.
            places: dict[tuple[int, int, int], tuple[float, int]] = {}
            for space in spaces:
                near = _products(space, feature, sign, first)
                near[follows] += near[follows + 1]
                near /= np.sqrt(length)[:, None]
                for s, k in zip(*np.nonzero(near >= COSINE)):
                    (j, offset), t = space.passages[k], int(text[s])
                    at = int(first[s] - words.first[t])
                    place = t, j, (at - offset) // -(-len(items[j].words) // 4)
                    places[place] = max(places.get(place, (0, 0)), (min(1.0, float(near[s, k])), -at))
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for (t, j, place), (cosine, at) in places.items():
                item = items[j]
                size, quarter = len(item.words), -(-len(item.words) // 4)
                begin = int(words.first[t]) + place * quarter
                a, b = max(int(words.first[t]), begin - size), begin + quarter + 2 * STEP + size
                around = words.hash[a:min(int(words.first[t + 1]), b)].tolist()
                if size - len(item.different.difference(around)) < COMMON * size:
                    continue  # too many of its words are not there at all
                n, shared = common_words(item.words, around)
                if n >= COMMON * size and 2 * len(item.answer & set(shared)) >= len(item.answer):
                    best[t, j] = max(best.get((t, j), (0, 0, 0)), (n / size, cosine, at))
            ids = batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[int(t)].as_py() for t, _ in best], pa.int64()),
                "item_id": pa.array([items[j].id for _, j in best], pa.int64()),
                "similarity": pa.array([v[1] for v in best.values()], pa.float64()),
                "common": pa.array([v[0] for v in best.values()], pa.float64()),
                "first_word": pa.array([-v[2] for v in best.values()], pa.int64())})

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, item_id bigint, similarity double, common double, first_word bigint")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
