"""Shuffling hundreds of millions of small entries as a few compressed arrays.

A task turns a batch of texts into parallel arrays (say: hash, document, position), deals them into buckets and
writes one row per bucket; Spark shuffles these rows by bucket, and the task that gets a bucket reads the arrays
back. An entry then costs a few bytes instead of a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 8 << 20  # text whose entries make up one bucket
_CODEC = pa.Codec("zstd", compression_level=1)


def text_size(df: DataFrame, text: str | Column = "text") -> int:
    """Bytes of all texts. Numbers of buckets follow it, so that a bucket stays small at any size."""
    return df.agg(F.sum(F.octet_length(text))).first()[0] or 0


def bucket_count(size: int, each: int = BUCKET_BYTES) -> int:
    """Buckets for `size` bytes of text."""
    return 64 + size // each


def encode(values: np.ndarray, width: int | None = None, steps: bool = False) -> bytes:
    """Bytes of an integer array: steps between values on request (short where they are close), only the low `width` bytes if given."""
    if steps:
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    planes = np.ascontiguousarray(planes[:, :width].T)
    raw = planes.tobytes()
    return len(raw).to_bytes(5, "little") + _CODEC.compress(raw, asbytes=True)


def decode(data: bytes, dtype: str, width: int | None = None, steps: bool = False) -> np.ndarray:
    """The array that `encode` got, with the bytes above `width` as 0."""
    dtype = np.dtype(dtype)
    raw = _CODEC.decompress(data[5:], int.from_bytes(data[:5], "little"), asbytes=True)
    planes = np.frombuffer(raw, np.uint8).reshape(width or dtype.itemsize, -1)
    out = np.zeros((planes.shape[1], dtype.itemsize), np.uint8)
    out[:, :planes.shape[0]] = planes.T
    values = out.view(dtype).ravel()
    return np.cumsum(values, dtype=dtype) if steps else values


def deal(bucket: np.ndarray, columns: dict[str, tuple[np.ndarray, dict]]) -> pa.RecordBatch:
    """One row per bucket that has entries; `columns` maps a name to an array and how to encode it.

    Entries keep their order inside a bucket.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, np.int64)
    pairs = list(zip(edges[:-1], edges[1:]))
    arrays = [pa.array(bucket[edges[:-1]] if pairs else [], pa.int32())]
    for values, how in columns.values():
        values = values[order]
        arrays.append(pa.array([encode(values[a:b], **how) for a, b in pairs], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def gather(table: pa.Table, name: str, dtype: str, **how) -> list[np.ndarray]:
    """The decoded arrays of one column, one per row."""
    return [decode(x, dtype, **how) for x in table.column(name).to_pylist()]
