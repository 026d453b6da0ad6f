"""Fill-in-the-middle training texts: a model sees the beginning and the end of a document and then writes its middle.

A document is a piece table: descriptors of byte ranges in buffers that never change, namely its text and the
sentinels. Cutting splits a descriptor, an arrangement permutes descriptors, and digests run over the described bytes.
The text itself is copied only where the arranged text is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seagrid.llm.tables import read
from seagrid.llm.words import pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ARRANGED = 90      # of 100 documents get another order of their parts
SUFFIX_FIRST = 20  # of 100 of these begin with the suffix
SEED = 1
ORDERS = {  # which parts of the document (0 prefix, 1 middle, 2 suffix) follow which sentinels
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}


@dataclass(frozen=True)
class Piece:
    """Bytes `start` to `end` of a buffer."""

    buffer: memoryview
    start: int
    end: int

    @property
    def bytes(self) -> memoryview:
        return self.buffer[self.start:self.end]

    def cut(self, *places: int) -> list[Piece]:
        """Consecutive pieces, cut at the ascending `places` of the buffer."""
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]


def whole(buffer: bytes | memoryview) -> Piece:
    return Piece(memoryview(buffer), 0, len(buffer))


def digest(table: list[Piece]) -> str:
    """SHA-256 of the text that a piece table stands for."""
    state = sha256()
    for piece in table:
        state.update(piece.bytes)
    return state.hexdigest()


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Sentinels and parts (prefix, middle, suffix) in the order of a form."""
    return [piece for mark, part in ORDERS[form] for piece in (whole(mark), parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """Piece table of the document that an arranged text was made from; needs nothing but the text and its form."""
    if form == "plain":
        return [whole(output)]
    marks = [mark for mark, _ in ORDERS[form]]
    found = [output.index(mark) for mark in marks]  # no document that holds a sentinel is arranged
    ends = [*found[1:], len(output)]
    parts = {part: Piece(memoryview(output), at + len(mark), end)
             for (mark, part), at, end in zip(ORDERS[form], found, ends)}
    return [parts[0], parts[1], parts[2]]


def draws(doc_id: int | None, seed: int = SEED) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(drawn[i:i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, texts: bool = True, seed: int = SEED) -> DataFrame:
    """Cut every text (doc_id, text) at two places and put its middle last.

    Returns doc_id, n (code points), form, prefix_chars, middle_chars, output (unless `texts` is false), output_sha256
    and restored_sha256, the digest of the text that `restore` makes from output and form. A null text counts as
    empty. Empty texts and texts that hold a sentinel stay plain, as do 10 % of all; their lengths of parts are null.
    Cuts depend on the id: repeated rows give equal results, and null ids share their draws. Other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of every code point
            first = np.searchsorted(starts, offsets)
            buffer = memoryview(data)
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                n, text = int(first[i + 1] - first[i]), Piece(buffer, int(offsets[i]), int(offsets[i + 1]))
                h1, h2, h3, h4 = draws(doc_id, seed)
                held = bytes(text.bytes)
                if not n or h3 % 100 >= ARRANGED or any(mark in held for mark in (PREFIX, SUFFIX, MIDDLE)):
                    form, sizes, table = "plain", (None, None), [text]
                else:
                    form = "spm" if h4 % 100 < SUFFIX_FIRST else "psm"
                    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
                    sizes = a, b - a
                    places = [int(starts[first[i] + at]) if at < n else text.end for at in (a, b)]
                    table = arrange(text.cut(*places), form)
                output = b"".join(piece.bytes for piece in table)
                rows.append((doc_id, n, form, *sizes, output if texts else None, digest(table),
                             digest(restore(output, form))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            columns[5] = columns[5].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string(), pa.string()]
    done = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, "
             "output_sha256 string, restored_sha256 string")
    return done if texts else done.drop("output")


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' arranged texts and of what can be restored from them."""
    return fill_in_middle(read(spark, folder, "documents"), texts=False)
