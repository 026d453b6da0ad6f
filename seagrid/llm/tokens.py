"""Token ids of whole texts, with every distinct word looked up once.

A byte-pair tokenizer works on one word at a time, and most words of a corpus come back. Texts are cut into chunks where
no token can reach across: around ASCII white space, and between ASCII letters or digits and common punctuation. Each
distinct chunk is then encoded by the tokenizer itself, and the ids of a text are those of its chunks in a row.
This holds for tokenizers that split at white space and punctuation and lower-case their input.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa

from seagrid.llm.words import _LOWER, text_bytes

KEEP_BYTES = 32 << 20  # of chunks whose ids a task remembers; it starts afresh beyond that
SPACE, WORD, SIGN, OTHER = range(4)
_KIND = np.full(256, OTHER, np.uint8)  # OTHER sticks to its neighbours: it may join them to one token
_KIND[[0x20, *range(0x09, 0x0E)]] = SPACE
_KIND[[b for b in range(128) if chr(b).isalnum()]] = WORD
_KIND[list(b'.,;:!?()[]{}"$%&*+=-/#')] = SIGN


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the chunks of all texts (first bytes, and the end), and the number of chunks before each text."""
    kind = _KIND[data]
    cut = kind[1:] != kind[:-1]
    cut &= ((kind[1:] != OTHER) & (kind[:-1] != OTHER)) | (kind[1:] == SPACE) | (kind[:-1] == SPACE)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = cut
    edge[offsets] = True
    edge[[0, -1]] = True
    edges = np.flatnonzero(edge)
    return edges, np.searchsorted(edges, offsets)


@dataclass
class Encoder:
    """Ids of texts by a tokenizer given as JSON; remembers the ids of chunks."""

    definition: str
    known: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        suffix = json.loads(self.definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.specials = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known.clear()
        self.size = 0
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)  # ids of chunk k: first[k] to first[k + 1]

    def _learn(self, new: list[bytes]) -> None:
        texts = [chunk.decode() for chunk in new]
        words = [k for k, text in enumerate(texts) if text.isalpha()]
        # Plain words need no call of their own: each ends at a token that ends a word.
        ids = np.array(self._encode([" ".join([texts[k] for k in words])])[0], np.uint32)
        edges = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        if len(edges) != len(words) + 1 or edges[-1] != len(ids):
            words, ids, edges = [], ids[:0], edges[:1]
        alone = set(range(len(texts))).difference(words)
        found = self._encode([texts[k] for k in alone])
        counts = np.concatenate([np.diff(edges), np.fromiter(map(len, found), np.int64, len(found))])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        for k in chain(words, alone):
            self.known[new[k]] = len(self.known)
            self.size += len(new[k])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and each text's offset among them (null counts as empty)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        lower = _LOWER[data]
        raw = lower.tobytes()
        if not any(special in raw for special in self.specials):  # these are told from other text by their case
            data = lower
        edges, first = chunks(data, offsets)
        column = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        column = column.dictionary_encode()
        distinct = column.dictionary.to_numpy(zero_copy_only=False)
        if self.size > KEEP_BYTES:
            self._forget()
        new = [chunk for chunk in distinct if chunk not in self.known]
        if new:
            self._learn(new)
        slot = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(column.indices)]
        begin = self.first[slot]
        counts = self.first[slot + 1] - begin
        before = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(before[-1]) + np.repeat(begin - before[:-1], counts)
        return self.ids[at], before[first]
