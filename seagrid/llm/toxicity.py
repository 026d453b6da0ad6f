"""Scoring toxicity by weak supervision.

Voters are rules that may call a text toxic: one for every group of lexicon terms, and patterns of its form. The lexicon
is a list of insults and the word beginnings that labelled toxic texts have and others do not. A generative model finds
from the votes alone how accurate each voter is, and how far voters repeat each other; its posterior labels train a
linear classifier over the lexicon terms and patterns, which scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.tables import read
from seagrid.llm.words import pieces, prefixes, split_words

# English insults that mark a text on their own.
INSULTS = ["idiot", "moron", "scum", "loser", "worthless", "pathetic", "trash", "disgusting", "stupid", "clown"]
LENGTHS = (4, 5, 6, 7, 8, 24)  # bytes of a word that make up a term
LEARN = 50_000                 # labelled texts the classifier is fitted on, at most; chosen by a hash of the id
SEEN, PURE = 4, 0.9            # toxic texts a term must be in, and their share of all texts with it
GROUPS = 12


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the beginnings of all words, and the text each is in."""
    words = split_words(texts, lower=True, plain=True)
    long = words.end - words.start >= LENGTHS[0]
    text = words.text_of[long]
    found = [hashes[long] for hashes in prefixes(words, LENGTHS)]
    return np.concatenate(found), np.tile(text, len(LENGTHS))


def counts(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """[text, group] number of lexicon terms of each group; the last column is the number of all words' terms."""
    found, text = terms(texts)
    out = np.zeros((len(texts), GROUPS + 1))
    out[:, GROUPS] = np.bincount(text, minlength=len(texts))
    if len(lexicon) and len(found):
        at = np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)
        hit = lexicon[at] == found
        group = (found[hit] >> np.uint64(20)) % np.uint64(GROUPS)
        np.add.at(out, (text[hit], group.astype(np.int64)), 1)
    return out


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of toxic for each row of 0/1 votes, by expectation maximisation.

    Every voter has its own rate of votes on toxic and on other texts. Voters that agree more often than these rates
    explain are correlated; each counts only as much as it adds, one over one plus its correlation with the others.
    """
    chance = np.where(votes.any(1), 0.9, prior / 10)
    weight = np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic = (chance @ votes + 0.5) / (chance.sum() + 1)
        other = ((1 - chance) @ votes + 0.05) / ((1 - chance).sum() + 1)
        rest = votes - np.outer(chance, toxic) - np.outer(1 - chance, other)
        spread = np.sqrt((rest ** 2).sum(0) + 1)  # what the rates explain wholly is no correlation
        together = np.abs(rest.T @ rest / np.outer(spread, spread))
        weight = 1 / np.maximum(together.sum(0), 1)
        odds = np.log(prior / (1 - prior)) + votes @ (weight * np.log(toxic / other)) + (1 - votes) @ (
            weight * np.log((1 - toxic) / (1 - other)))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def features(found: np.ndarray) -> np.ndarray:
    """Classifier inputs: which groups are there, how many terms in all, and their density."""
    hits = found[:, :GROUPS].sum(1)
    return np.column_stack([found[:, :GROUPS] > 0, np.log1p(hits), 100 * hits / np.maximum(found[:, GROUPS], 100),
                            np.ones(len(found))])


def fit(found: np.ndarray, share: float, rounds: int = 3000) -> np.ndarray:
    """Weights of a logistic regression on the label model's posterior labels."""
    target = label_model((found[:, :GROUPS] > 0).astype(float), min(max(share, 0.01), 0.5))
    x = features(found)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        weights += 0.5 * (x.T @ (target - 1 / (1 + np.exp(-x @ weights))) / len(x) - 1e-4 * weights)
    return weights


def score(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Learn from `labels` (doc_id, toxic) of the documents where `training` holds, and score every text.

    Returns doc_id, score (0 to 1) and predicted (1 if score >= 0.5). Null and empty texts get the score of a text
    without any vote. Without labels, the voters are the insults alone.
    """
    labelled = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = labelled.where(training).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, text = terms(batch.column("text"))
            order = np.lexsort((text, found))
            found, text = found[order], text[order]
            new = (np.diff(found, prepend=~found[:1]) != 0) | (np.diff(text, prepend=-1) != 0)
            found, text = found[new], text[new]
            toxic = np.asarray(batch.column("toxic"))[text] > 0
            term, of = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "term": term.view(np.int64), "toxic": np.bincount(of, toxic, len(term)).astype(np.int64),
                "n": np.bincount(of, minlength=len(term))})

    learned = rows.mapInArrow(count_terms, "term bigint, toxic bigint, n bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(
        (F.col("toxic") >= SEEN) & (F.col("toxic") >= PURE * F.col("n"))).select("term").toArrow()
    insults = split_words(pa.array(INSULTS))
    lexicon = np.unique(np.concatenate([np.asarray(learned["term"], np.int64).view(np.uint64),
                                        *prefixes(insults, LENGTHS[-1:])]))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = counts(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_pydict({"found": pa.array(list(found), pa.list_(pa.float64())),
                                              "toxic": batch.column("toxic")})

    votes = rows.mapInArrow(vote, "found array<double>, toxic int").toArrow()
    if votes.num_rows:
        found = np.array(votes["found"].to_pylist())
        weights = fit(found, float(np.mean(np.asarray(votes["toxic"]) > 0)))
    else:
        weights = np.concatenate([np.full(GROUPS, 3.0), [0.0, 0.0, -2.0]])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            chance = 1 / (1 + np.exp(-features(counts(batch.column("text"), lexicon)) @ weights))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": chance,
                                              "predicted": (chance >= 0.5).astype(np.int32)})

    return documents.select("doc_id", "text").mapInArrow(classify, "doc_id bigint, score double, predicted int")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth is held out from learning to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = score(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
