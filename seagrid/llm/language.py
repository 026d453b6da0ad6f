"""Naming the language of texts.

Every run of three bytes of a text is hashed to a row of an embedding table; the average of these rows goes through a
linear softmax. Both are trained together by stochastic gradient descent on labelled texts. A temperature makes the
probabilities agree with how often they are right on texts kept aside, and a threshold rejects texts that look like
none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seagrid.llm.tables import read
from seagrid.llm.words import pieces, text_bytes

ROWS = 4096           # of the embedding table
WIDTH = 16
PER_LANGUAGE = 500    # labelled texts to learn from, at most; chosen by a hash of the id
REJECTED = 0.001      # share of right predictions that the threshold may reject
UNKNOWN = "und"
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_FOLDED = np.array([ord(chr(b).lower()) if b < 0x80 and chr(b).isalpha() else b if b >= 0x80 else 0x20
                    for b in range(256)], np.uint32)


@dataclass
class Model:
    languages: list[str]
    table: np.ndarray      # [row, language]: embeddings times softmax weights, over the temperature
    threshold: float       # least probability of an accepted prediction


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all byte triples around a letter, and where each text's begin."""
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    signs = _FOLDED[data]
    code = signs[:-2] << 16 | signs[1:-1] << 8 | signs[2:]
    inside = _LETTER[data[1:-1]]
    for edge in (-1, -2):  # no triple reaches over two texts
        inside[offsets[1:-1][(offsets[1:-1] + edge >= 0) & (offsets[1:-1] + edge < len(inside))] + edge] = False
    rows = (code[inside] * np.uint32(2654435761)) >> np.uint32(20)
    return rows.astype(np.int64), np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, len(inside))]


def averages(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Mean of the table's rows over the subwords of each text; 0 for a text without any."""
    rows, first = subwords(texts)
    size = np.diff(first)
    some = np.flatnonzero(size)
    out = np.zeros((len(size), table.shape[1]))
    for k in range(table.shape[1]):
        if len(some):
            out[some, k] = np.add.reduceat(table[:, k][rows], first[:-1][some]) / size[some]
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: pa.Array, languages: list[str], seed: int = 0, rounds: int = 60) -> Model:
    """Train on labelled texts; every fifth is kept aside for the temperature and the threshold."""
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages], np.int64)
    x = np.zeros((len(label), ROWS), np.float32)
    for i in range(len(label)):
        rows, _ = subwords(texts.slice(i, 1))
        x[i] = np.bincount(rows, minlength=ROWS) / max(len(rows), 1)
    random = np.random.default_rng(seed)
    aside = np.arange(len(label)) % 5 == 4
    train = np.flatnonzero(~aside)
    embedding = random.normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
    weights = random.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32)
    for done in range(rounds):
        random.shuffle(train)
        for batch in np.array_split(train, max(1, len(train) // 32)):
            rate = 20.0 * (1 - done / rounds)
            mean = x[batch] @ embedding
            error = (softmax(mean @ weights) - np.eye(len(names), dtype=np.float32)[label[batch]]) / len(batch)
            step = x[batch].T @ (error @ weights.T)
            weights -= rate / 20 * mean.T @ error
            embedding -= rate * step
    logits = x[aside] @ embedding @ weights if aside.any() else x @ embedding @ weights
    truth = label[aside] if aside.any() else label
    heats = np.geomspace(0.1, 10, 41)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(truth)), truth], 1e-9)).mean()
            for t in heats]
    heat = heats[int(np.argmin(loss))]
    sure = softmax(logits / heat)
    right = sure.max(1)[sure.argmax(1) == truth]
    threshold = min(float(np.quantile(right, REJECTED)) if len(right) else 0.0, 0.5)
    return Model(names, embedding @ weights / heat, threshold)


def learn(documents: DataFrame, training: Column) -> Model | None:
    """Fit on at most PER_LANGUAGE texts per language of the rows where `training` holds; None if there is no label."""
    labelled = documents.where(training & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= PER_LANGUAGE).select("doc_id")
    rows = documents.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    if not rows.num_rows:
        return None
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def identify(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the labelled rows where `training` holds, and predict every row from its text alone.

    Returns doc_id, lang_pred, score (the calibrated probability of lang_pred) and `accepted` (score reaches the
    threshold). A text that is null or has no letter is `und`, with score 0, and rejected; so is every text if nothing
    is labelled.
    """
    model = learn(documents, training)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text")
            known = np.asarray(batch.column("letters").cast(pa.int8())) == 1
            if model is None:
                known[:] = False
                likely = np.zeros((len(known), 1))
            else:
                likely = softmax(averages(texts, model.table))
            names = np.array([*(model.languages if model else []), UNKNOWN], dtype=object)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(names[np.where(known, likely.argmax(1), len(names) - 1)], pa.string()),
                "score": np.where(known, likely.max(1), 0.0),
                "accepted": known & (likely.max(1) >= (model.threshold if model else 1))})

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", letters).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, accepted boolean")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; a quarter of them is held out from learning to judge the predictions by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
