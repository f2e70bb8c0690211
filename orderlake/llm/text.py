"""Shared text helpers: column-adding Arrow maps and words of many texts as numpy arrays.

Texts are joined into blocks of bounded size, so that memory follows the block and not the
table. Words are found and hashed for a whole block at once; no word crosses a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 2 << 20
#: Rows handled and passed on at once, so that results of a large batch are never held together.
STEP_ROWS = 2000

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Texts `first` to `last` (exclusive) of a column, each followed by one space."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Start, end, text number in the block, and 64-bit hash of each word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def add_columns(
    docs: DataFrame, added: str, compute: Callable[..., list[pa.Array]], inputs: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Append the columns that `compute` derives from `inputs`, one Arrow batch at a time.

    `added` is a DDL list. An input column with the name of an added one is replaced.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = (batch.slice(i, STEP_ROWS) for batch in batches for i in range(0, len(batch), STEP_ROWS))
        for batch in steps:
            made = compute(*(batch.column(name) for name in inputs))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *made], names=[f.name for f in kept] + new.names
            )

    return docs.mapInArrow(run, T.StructType(kept + new.fields))


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 20) -> Iterator[Block]:
    """Cut a text column into blocks; null is an empty text, a longer text is its own block."""
    texts = [text or b"" for text in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]
    ends = np.cumsum([len(text) + 1 for text in texts]) if texts else np.zeros(0, int)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = min(first + max_rows, max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right"))))
        data = np.frombuffer(b" " + b" ".join(texts[first:last]) + b" ", np.uint8)
        yield Block(first, last, data, np.concatenate(([1], ends[first:last] - done + 1)))
        first = last


_powers: list[np.ndarray] = []


def power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (1 << 16))
        _powers[:] = [
            np.cumprod(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return [table[:n] for table in _powers]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (each output bit depends on every input bit)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(block: Block, separators: np.ndarray = SPACES, lower: bool = True) -> Words:
    """The words of a block: maximal runs of bytes that are no separators.

    `lower` hashes A-Z as a-z. Equal words have equal hashes in every block.
    """
    inside = ~separators[block.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    rows = np.repeat(np.arange(len(block.bounds) - 1), np.diff(np.searchsorted(starts, block.bounds)))
    power, inverse = power_tables(len(block.data))
    values = _VALUES[LOWER] if lower else _VALUES
    sums = np.cumsum(values[block.data] * power)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts])
    return Words(starts, ends, rows, hashes)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word number and hash of each run of `size` words within one text."""
    count = max(0, len(found.rows) - size + 1)
    hashes = found.hashes[:count].copy()
    for k in range(1, size):
        hashes = mix(hashes * np.uint64(0xD6E8FEB86659FD93) + found.hashes[k : k + count])
    at = np.flatnonzero(found.rows[:count] == found.rows[size - 1 : size - 1 + count])
    return at, hashes[at]


def per_row(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of `values` for each of n rows, as int64."""
    return np.bincount(rows, weights=values, minlength=n).astype(np.int64)
