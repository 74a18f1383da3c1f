"""Numpy helpers for text in Arrow batches: whole texts as bytes, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; numpy needs several times as much memory for its intermediate arrays.
BLOCK_BYTES = 2_000_000


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `size` bytes of text each, and one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a zero byte after each, and the place where each starts (and the end)."""
    values = [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
    starts = np.zeros(len(values) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in values], out=starts[1:])
    return np.frombuffer(b"\0".join([*values, b""]), np.uint8), starts


MULTIPLIER = 0x9E3779B97F4A7C15
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the hash multiplier and of its inverse, modulo 2**64."""
    both = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 2**64)):
        table = np.full(n, base, np.uint64)
        table[0] = 1
        both.append(np.cumprod(table, dtype=np.uint64))
    return both[0], both[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every bit spread over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings data[start:end], which depend on nothing but their bytes."""
    forth, back = powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * forth[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * back[start])


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]
