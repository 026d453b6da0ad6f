"""Merkle fingerprints of documents.

A text is a tree: sections of paragraphs of pieces of a few words. Every node's hash is made of its children's, so equal
roots mean equal texts, and where two trees differ, following the branches with different hashes leads to the edits.
Sections and pieces end where the text itself says so (a blank line, a hash, a letter), not at fixed distances, so an
insertion changes its own surroundings only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seagrid.llm.packed import bucket_count, text_size
from seagrid.llm.tables import read

# Where no white space comes for long, a piece ends after one of these: common in digits, hexadecimal, Base64 and Latin
# text, and about every 16th character of other scripts.
ENDS = "0AaQq" + "".join(chr(c) for c in range(0xA1, 0xD800) if c * 0x9E3779B1 >> 16 & 15 == 0)
PIECE = re.compile(rf".{{8,64}}?[aeiou.,;:!?|]?(?:\s+|$)|.{{1,7}}$|.{{8,63}}?[{ENDS}]|.{{1,64}}", re.S)
SECTION = 8  # paragraphs in a section, on average, where no blank line ends it


def _hash(parts: list[bytes]) -> bytes:
    return blake2b(b"".join(parts), digest_size=16).digest()


@dataclass
class Tree:
    """Hashes from the root down: sections, their paragraphs, and the pieces of each paragraph."""

    root: str
    sections: list[tuple[bytes, list[tuple[bytes, list[str]]]]]

    @property
    def size(self) -> int:
        return sum(len(pieces) for _, paragraphs in self.sections for _, pieces in paragraphs)


def build(text: str) -> Tree:
    """The tree of a text; its leaves are kept as text, as they are shorter than two hashes."""
    sections, open_ = [], []
    for line in text.split("\n"):
        pieces = PIECE.findall(line)
        digest = blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        open_.append((digest, pieces))
        if not line.strip() or digest[0] % SECTION == 0:
            sections.append((_hash([d for d, _ in open_]), open_))
            open_ = []
    if open_:
        sections.append((_hash([d for d, _ in open_]), open_))
    return Tree(_hash([d for d, _ in sections]).hex(), sections)


def likeness(a: Tree, b: Tree) -> float:
    """Share of the larger tree's pieces that the other has too; only branches with different hashes are opened."""
    if a.root == b.root:
        return 1.0
    common, rest = 0, []
    left = {d for d, _ in a.sections} & {d for d, _ in b.sections}
    for tree in (a, b):
        rest.append([p for d, paragraphs in tree.sections if d not in left for p in paragraphs])
    counts = [Counter(d for d, _ in tree.sections) for tree in (a, b)]
    sizes = {d: sum(len(p) for _, p in paragraphs) for d, paragraphs in a.sections}
    common += sum(min(counts[0][d], counts[1][d]) * sizes[d] for d in left)
    pieces = [Counter(x for _, found in part for x in found) for part in rest]
    common += sum((pieces[0] & pieces[1]).values())
    return common / max(a.size, b.size, 1)


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare it with that and with the next document.

    The next document is the one with the next smaller doc_id; after the smallest comes the largest. The edited text has
    its last third replaced by as many first characters of the next document, or all of them. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A null text counts as empty; doc_id must
    be unique and not null; a single document is its own next one.

    Texts are dealt once, into ranges of doc_id; the first document after each range goes to that range as well.
    """
    ranges = bucket_count(text_size(documents))
    cuts = np.unique(np.array(documents.approxQuantile(
        "doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges), np.int64))

    @F.pandas_udf("bigint")
    def range_of(ids: pd.Series) -> pd.Series:  # a search by halving: the work for a row hardly grows with the ranges
        return pd.Series(np.searchsorted(cuts, ids))

    found = documents.groupBy(range_of("doc_id").alias("range")).agg(F.max("doc_id").alias("top")).orderBy("range").collect()
    if not found:
        return documents.select("doc_id").mapInArrow(lambda batches: iter(()), _COLUMNS)
    tops = np.array([r["top"] for r in found], np.int64)  # of the ranges that hold documents, numbered anew

    @F.pandas_udf("range bigint, above bigint")
    def places(ids: pd.Series) -> pd.DataFrame:
        """A document's range. The largest id of each range is the next document of the range above it as well; that of
        the last range, of the lowest."""
        at = np.searchsorted(tops, ids)
        return pd.DataFrame({"range": at, "above": pd.Series((at + 1) % len(tops), dtype="Int64").where(tops[at] == ids)})

    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), places("doc_id").alias("place")).select(
        "doc_id", "text", "place.range", "place.above")
    own = F.struct(F.col("range"), F.lit(False).alias("extra"))
    extra = F.struct(F.col("above").alias("range"), F.lit(True).alias("extra"))
    dealt = rows.select("doc_id", "text", F.explode(F.when(F.col("above").isNull(), F.array(own))
                                                    .otherwise(F.array(own, extra))).alias("to"))
    dealt = dealt.select("doc_id", "text", "to.range", "to.extra").repartition(len(tops), "range")
    return dealt.sortWithinPartitions("range", "extra", F.desc("doc_id")).mapInArrow(_follow, _COLUMNS)


_COLUMNS = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's next document is the next row; a range ends with the extra copy of the document after it."""
    before = None
    for batch in batches:
        out = []
        for doc, text, extra in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "extra"))):
            tree = build(text)
            if before:
                out.append(_row(*before, text, tree))
            before = None if extra else (doc, text, tree)
        names = [c.split()[0] for c in _COLUMNS.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=_SCHEMA)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _row(doc: int, text: str, tree: Tree, following: str, next_tree: Tree) -> tuple:
    third = len(text) // 3
    edited = text[:len(text) - third] + following[:third]
    changed = build(edited)
    return (doc, len(text), sha256(edited.encode()).hexdigest(), tree.root, changed.root, likeness(tree, changed),
            likeness(tree, next_tree))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return compare_with_next(read(spark, folder, "documents"))
