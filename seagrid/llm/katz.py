"""Scoring texts with a Katz backoff language model of word bigrams.

Tokens are words and one end per text. The probability of a word after another is

    P(word | previous) = d * n(previous, word) / n(previous)    if the pair was seen in training
                       = a(previous) * P(word)                  if not

The discounts d come from Good-Turing's estimate, a(previous) hands what they take off to the words not seen after
`previous`, and P(word) is a discounted word frequency; what its discounts take off is shared by the words never seen,
whose number is estimated from the words seen once and twice (Chao's estimate).

Pairs are as many as the corpus has tokens, so they are counted in a shuffle: all pairs with the same previous word meet
in one task, which then knows n(previous) and a(previous). Pairs with one of the few very frequent previous words are
dealt to all tasks, and only sums for these words are collected. P(word) is at hand everywhere for common words; pairs
that end in one of the others pass by a task that counted it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.packed import bucket_count, deal, gather, text_size
from seagrid.llm.tables import read
from seagrid.llm.words import Words, mix, pieces, split_words

MIN_SHARE = 5e-4       # of all tokens: pairs with such a previous word are dealt to all tasks
COMMON_BYTES = 8 << 20  # a word is common if it occurs once in so many bytes of text; this bounds their number
DISCOUNTED = 5  # counts up to this are discounted, larger ones are taken as reliable
STEPS = {"steps": True}
HELD = 1 << 20  # different words that a task holds before it passes them on
RARE = np.uint64(1 << 63)
PAIRS = "bucket int, previous binary, word binary, doc binary, n binary, count binary"
# What a text's pair adds to its score. `previous`: training count, or -1 - number of a very frequent word. `pair`: training
# count, negative if all pairs of the previous word are too frequent for a discount. For pairs not seen: `few` has how many
# pairs of the previous word were seen 1, 2, ... times, `rest` the logarithm of all that does not depend on the discounts.
PART = np.dtype([("n", "i4"), ("previous", "i8"), ("pair", "i8"), ("few", "i4", DISCOUNTED), ("rest", "f8")])


@dataclass
class Vocabulary:
    """Training counts of single words. Common words have numbers by falling count, after 0 for the end (or start)."""

    words: np.ndarray    # sorted hashes of the common words
    numbers: np.ndarray  # their numbers
    counts: np.ndarray   # training tokens by number
    tokens: int          # all training tokens
    types: np.ndarray    # how many different tokens were seen 0, 1, 2, ... times; the last entry is for all above

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each common word; the hash of any other, with the highest bit set."""
        if not len(self.words):
            return hashes | RARE
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.numbers[at], hashes | RARE)

    def count(self, tokens: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Training counts of tokens as `of` gives them, with `others` for those that are not common."""
        common = tokens < RARE
        return np.where(common, self.counts[np.where(common, tokens, 0).astype(np.int64)], others)

    def share(self) -> Callable[[np.ndarray], np.ndarray]:
        """P(word) from the word's training count."""
        factors = good_turing(self.types)
        r = np.arange(1, DISCOUNTED + 1)
        left = float((r * self.types[1:DISCOUNTED + 1] * (1 - factors[1:])).sum())
        total = self.tokens + (not left)  # nothing was taken off: leave room for one unseen token
        unseen = (left or 1.0) / (1 + self.types[1] ** 2 / (2.0 * max(self.types[2], 1)))
        return lambda counts: np.where(counts > 0, discounted(counts, factors), unseen) / total


def good_turing(types: np.ndarray) -> np.ndarray:
    """Discount factors for counts 0 to DISCOUNTED, from the numbers of types seen 0, 1, 2, ... times.

    Where the numbers do not allow Good-Turing's estimate (too few types), half a count is taken off instead.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = types[1:DISCOUNTED + 2].astype(float)
    out = (r - 0.5) / r
    if n[0] and n.all():
        top = (DISCOUNTED + 1) * n[-1] / n[0]
        factor = ((r + 1) * n[1:] / n[:-1] / r - top) / (1 - top) if top < 1 else out
        out = np.where((factor > 0) & (factor < 1), factor, out)
    return np.concatenate([[1.0], out])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def backoff_table(counts: np.ndarray) -> np.ndarray:
    """Log10 P(next | previous) for a small vocabulary's matrix of bigram counts; every row of probabilities adds up to 1."""
    single = counts.sum(0) + 0.5
    single = single / single.sum()
    factors = good_turing(np.bincount(np.minimum(counts, DISCOUNTED + 2).ravel(), minlength=DISCOUNTED + 3))
    kept = discounted(counts, factors)
    total = counts.sum(1, keepdims=True).astype(float)
    total += total - kept.sum(1, keepdims=True) < 0.5  # nothing was taken off: leave room for one unseen token
    seen = counts > 0
    left = 1 - kept.sum(1, keepdims=True) / total
    unseen = np.where(seen, 0, single).sum(1, keepdims=True)
    full = seen.all(1, keepdims=True)  # no class to back off to
    kept = np.where(full, kept / np.maximum(1 - left, 1e-300), kept)
    weight = np.where(full, 1.0, left / np.where(full, 1.0, unseen))
    return np.log10(np.where(seen, kept / total, weight * single)).astype(np.float32)


def _starts(values: np.ndarray) -> np.ndarray:
    """Whether a value differs from the one before it."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _sum_up(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different words, ascending, and the sum of each one's counts."""
    word, of = np.unique(np.concatenate(words), return_inverse=True)
    return word, np.bincount(of, np.concatenate(counts), len(word)).astype(np.int64)


def _word_rows(word: np.ndarray, n: np.ndarray, buckets: int) -> pa.RecordBatch:
    return deal(((word >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32), {"word": (word, STEPS), "n": (n, {})})


def count_words(training: DataFrame, buckets: int) -> DataFrame:
    """Training count of every word, packed: bucket, word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in pieces(batches):
            word, n = np.unique(split_words(batch.column("text"), lower=True).hash, return_counts=True)
            words.append(word)
            counts.append(n)
            if sum(map(len, words)) > HELD:
                word, n = _sum_up(words, counts)
                if len(word) > HELD // 2:
                    yield _word_rows(word, n, buckets)
                    word, n = word[:0], n[:0]
                words, counts = [word], [n]
        yield _word_rows(*_sum_up(words, counts), buckets)

    def merge(table: pa.Table) -> pa.Table:
        word, n = _sum_up(gather(table, "word", "uint64", **STEPS), gather(table, "n", "int64"))
        return pa.Table.from_batches([_word_rows(word, n, buckets)])

    rows = training.select("text").mapInArrow(count, "bucket int, word binary, n binary")
    return rows.groupBy("bucket").applyInArrow(merge, "bucket int, word binary, n binary").checkpoint()


def learn_words(counted: DataFrame, texts: int, least: int) -> Vocabulary:
    """The vocabulary of `texts` training texts; common words occur `least` times."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for word, n in zip(gather(table, "word", "uint64", **STEPS), gather(table, "n", "int64")):
                often = n >= least
                types = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
                yield pa.RecordBatch.from_pydict({"word": [word[often].tobytes()], "n": [n[often].tobytes()],
                                                  "tokens": [int(n.sum())], "types": [types.tolist()]})

    found = counted.mapInArrow(common, "word binary, n binary, tokens bigint, types array<bigint>").toArrow()
    word = np.frombuffer(b"".join(found["word"].to_pylist()), np.uint64)
    n = np.frombuffer(b"".join(found["n"].to_pylist()), np.int64)
    order = np.lexsort((word, -n))
    numbers = np.empty(len(word), np.uint64)
    numbers[order] = np.arange(1, len(word) + 1)
    ascending = np.argsort(word)
    types = np.array(found["types"].to_pylist(), np.int64).reshape(-1, DISCOUNTED + 3).sum(0)
    types[min(texts, DISCOUNTED + 2)] += texts > 0
    return Vocabulary(word[ascending], numbers[ascending], np.concatenate([[texts], n[order]]),
                      sum(found["tokens"].to_pylist()) + texts, types)


def _tokens(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token before each token, the token itself and its text; the end of one text is the start of the next."""
    sizes = np.diff(words.first) + 1
    token = np.zeros(int(sizes.sum()), np.uint64)
    inside = np.ones(len(token), bool)
    inside[np.cumsum(sizes) - 1] = False
    token[inside] = vocabulary.of(words.hash)
    return np.roll(token, 1), token, np.repeat(np.arange(len(sizes)), sizes)


def score(documents: DataFrame, training: Column, min_share: float = MIN_SHARE,
          common_bytes: int = COMMON_BYTES) -> DataFrame:
    """Learn from the rows of (doc_id, text) where `training` holds, and score every row.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (unigram model with 0.1
    added to every count and one unknown word) and score, both log10 probabilities of the whole text. A null text is
    one end token. doc_id must be unique and not null; extra columns are ignored. `min_share` and `common_bytes` only
    decide how the work is dealt out.
    """
    rows = documents.select("doc_id", "text", training.alias("training"))
    size = text_size(rows)
    buckets = bucket_count(size)
    learnt = rows.where("training")
    counted = count_words(learnt, buckets)
    vocabulary = learn_words(counted, learnt.count(), 1 + size // common_bytes)
    frequent = 1 + int((vocabulary.counts[1:] >= min_share * vocabulary.tokens).sum())  # the start is one of them
    share = vocabulary.share()

    def by_previous(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        key = mix(np.where(previous < frequent, previous + mix(word), previous))
        return (key % np.uint64(buckets)).astype(np.int32)

    def pairs(common: bool):
        """Different pairs of each text with their number, minus the number in training texts."""

        def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                previous, word, text = _tokens(split_words(batch.column("text"), lower=True), vocabulary)
                at = np.flatnonzero((word < RARE) == common)
                previous, word, text = previous[at], word[at], text[at]
                order = np.lexsort((text, word, previous) if common else (text, previous, word))
                previous, word, text = previous[order], word[order], text[order]
                new = np.flatnonzero(_starts(previous) | _starts(word) | _starts(text))
                n = np.diff(new, append=len(word)).astype(np.int32)
                previous, word, text = previous[new], word[new], text[new]
                n = np.where(np.asarray(batch.column("training").cast(pa.int8()))[text] == 1, -n, n)
                doc = np.asarray(batch.column("doc_id"))[text]
                to = by_previous(previous, word) if common else (
                    ((word & ~RARE) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                yield deal(to, {"previous": (previous, STEPS if common else {}), "word": (word, {} if common else STEPS),
                                "doc": (doc, {}), "n": (n, {}), "count": (np.zeros(len(n), np.int32), {})})

        return rows.mapInArrow(pair_up, PAIRS)

    def add_counts(table: pa.Table) -> pa.Table:
        """Pairs that end in a word that is not common, with the word's training count."""
        previous = np.concatenate(gather(table, "previous", "uint64"))
        word = np.concatenate(gather(table, "word", "uint64", **STEPS))
        doc, n = np.concatenate(gather(table, "doc", "int64")), np.concatenate(gather(table, "n", "int32"))
        _, of = np.unique(word, return_inverse=True)
        count = np.bincount(of, np.maximum(-n, 0)).astype(np.int32)[of]
        order = np.argsort(previous, kind="stable")
        return pa.Table.from_batches([deal(by_previous(previous, word)[order], {
            "previous": (previous[order], STEPS), "word": (word[order], {}), "doc": (doc[order], {}),
            "n": (n[order], {}), "count": (count[order], {})})])

    def count_pairs(table: pa.Table) -> pa.Table:
        """What each pair adds to its text, dealt by text, and sums over the pairs: how many were seen 0, 1, ... times;
        for each very frequent previous word how many were seen 1, 2, ... times, and P(word) of all seen."""
        previous = np.concatenate(gather(table, "previous", "uint64", **STEPS))
        word = np.concatenate(gather(table, "word", "uint64"))
        order = np.lexsort((word, previous))
        previous, word = previous[order], word[order]
        doc, n, count = (np.concatenate(gather(table, name, kind))[order]
                         for name, kind in (("doc", "int64"), ("n", "int32"), ("count", "int32")))
        starts = _starts(previous)
        new = starts | _starts(word)
        group, pair = np.cumsum(starts) - 1, np.cumsum(new) - 1
        learnt = np.maximum(-n, 0)
        seen = np.bincount(pair, learnt).astype(np.int64)
        own, chance = group[new], share(vocabulary.count(word[new], count[new]))
        few = np.stack([np.bincount(own, seen == r) for r in range(1, DISCOUNTED + 1)], 1).astype(np.int32)
        met = np.bincount(own, chance * (seen > 0))
        key = previous[starts]
        total = vocabulary.count(key, np.bincount(group, learnt).astype(np.int64))
        split = key < frequent
        sums = np.zeros((frequent, DISCOUNTED + 1))
        sums[key[split].astype(np.int64)] = np.column_stack([few, met])[split]
        room = ~few.any(1) & (total > 0) & ~split

        part = np.zeros(len(n), PART)
        part["n"] = np.abs(n)
        part["previous"] = np.where(split, -1 - key.astype(np.int64), total)[group]
        part["pair"] = np.where(room[group], -seen[pair], seen[pair])
        open_ = np.flatnonzero(seen[pair] == 0)
        to = group[open_]
        whole = split[to] | (total[to] == 0)  # nothing to divide by, or not known here
        part["few"][open_] = np.where(whole[:, None], 0, few[to])
        part["rest"][open_] = np.log10(chance[pair[open_]]) - np.where(
            whole, 0, np.log10(np.maximum(1 - met[to], 1e-12) * np.maximum(total[to] + room[to], 1)))
        order = np.argsort(doc, kind="stable")
        batch = deal((doc % buckets).astype(np.int32)[order], {"doc": (doc[order], STEPS), "part": (part[order], {})})
        types = np.bincount(np.minimum(seen, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        extra = [np.concatenate([types, sums.ravel()]) if i == 0 else None for i in range(batch.num_rows)]
        return pa.Table.from_batches([batch]).append_column("sums", pa.array(extra, pa.list_(pa.float64())))

    others = pairs(False).groupBy("bucket").applyInArrow(add_counts, PAIRS)
    parts = (pairs(True).union(others).groupBy("bucket")
             .applyInArrow(count_pairs, "bucket int, doc binary, part binary, sums array<double>").checkpoint())
    found = parts.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toArrow()
    sums = np.zeros(DISCOUNTED + 3 + frequent * (DISCOUNTED + 1))
    sums[np.asarray(found["at"])] = np.asarray(found["x"])
    factors = good_turing(sums[:DISCOUNTED + 3])
    taken = np.arange(1, DISCOUNTED + 1) * (1 - factors[1:])  # off a pair seen 1, 2, ... times
    sums = sums[DISCOUNTED + 3:].reshape(frequent, DISCOUNTED + 1)
    counts = vocabulary.counts[:frequent]
    left = sums[:, :-1] @ taken
    totals = np.maximum(counts + (left == 0), 1)  # nothing was taken off: leave room for one unseen token
    backoff = np.where(counts > 0, np.log10(np.where(left > 0, left, 1) / totals / np.maximum(1 - sums[:, -1], 1e-12)), 0)
    tokens = vocabulary.tokens
    base = np.log10(tokens + 0.1 * (int(vocabulary.types[1:].sum()) + 1))

    def add_up(table: pa.Table) -> pa.Table:
        doc = np.concatenate(gather(table, "doc", "int64", **STEPS))
        part = np.concatenate(gather(table, "part", PART))
        ids, of = np.unique(doc, return_inverse=True)
        n, seen = part["n"], np.abs(part["pair"])
        split = part["previous"] < 0
        at = np.where(split, -1 - part["previous"], 0)
        count = np.where(split, counts[at], part["previous"])
        total = np.where(split, totals[at], np.maximum(count + (part["pair"] < 0), 1))
        left = part["few"] @ taken
        value = np.where(seen > 0, np.log10(np.where(seen > 0, discounted(seen, factors), 1) / total),
                         part["rest"] + np.log10(np.where(left > 0, left, 1)) + np.where(split, backoff[at], 0))
        # Each word is the previous one of one token, and the start stands for the end.
        return pa.table({"doc_id": ids, "n_tokens": np.bincount(of, n).astype(np.int64),
                         "n_known": np.bincount(of, n * (count > 0)).astype(np.int64),
                         "train_tokens": np.full(len(ids), tokens),
                         "base_score": np.bincount(of, n * (np.log10(count + 0.1) - base)),
                         "score": np.bincount(of, n * value)})

    return parts.select("bucket", "doc", "part").groupBy("bucket").applyInArrow(
        add_up, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of nine tenths of them; the others are held out to judge it by."""
    documents = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                              "train_tokens", "base_score", "score")
