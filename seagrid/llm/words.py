"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D) in the UTF-8 text. Every word gets a
64-bit hash of its bytes; hashes of word runs are built from the word hashes. All arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20  # text handled at once in a task; the arrays over its bytes take some 30 times as much
BYTE_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: dict[int, np.ndarray] = {}
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PLAIN = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])  # letters, digits and bytes of other signs
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of a batch of texts: byte range, text number and hash of each, and where each text's words begin."""

    data: np.ndarray      # bytes of all texts, one after the other
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # index of each text's first word; one more entry for the total
    hash: np.ndarray      # uint64 per word

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and each text's offset (null counts as empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8, size, int(offsets[0])), offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about `size` bytes of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.binary_length(batch.column(text)).fill_null(0), dtype=np.int64))
        a = 0
        while a < len(ends):
            done = ends[a - 1] if a else 0
            b = max(a + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(a, b - a)
            a = b


def split_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Words of every text, with A-Z lower-cased first if `lower`; `plain` takes ASCII punctuation as white space."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = (_PLAIN if plain else ~_SPACE)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word ends with its text
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    # Sum of code(byte) * factor**(place in the word) over each word.
    sizes = end - start
    if len(start):
        begin = np.cumsum(sizes) - sizes  # of each word among the bytes of words
        place = np.arange(int(sizes.sum()), dtype=np.int32) - np.repeat(begin.astype(np.int32), sizes)
        terms = _BYTE_CODES[data[inside]]
        terms *= powers(BYTE_FACTOR, int(sizes.max()))[place]
        value = np.add.reduceat(terms, begin)
    else:
        value = np.zeros(0, np.uint64)
    return Words(data, start, end, first, mix(value))


def prefixes(words: Words, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the ascending `lengths`: hash of so many first bytes of each word (of all, if it is shorter)."""
    value = np.zeros(len(words.start), np.uint64)
    longer = np.arange(len(value))  # words that have a byte at place k
    found = []
    for k, factor in enumerate(powers(BYTE_FACTOR, lengths[-1])):
        longer = longer[words.start[longer] + k < words.end[longer]]
        value[longer] += _BYTE_CODES[words.data[words.start[longer] + k]] * factor
        if k + 1 in lengths:
            found.append(mix(value ^ np.uint64(k + 1)))
    return found


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `length` words inside one text, and the index of its first word."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(0xC2B2AE3D27D4EB4F, length)):
        value += words.hash[k:k + n] * factor
    last = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(n) + length <= last)
    return mix(value[at]), at
