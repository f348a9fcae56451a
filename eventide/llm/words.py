"""Words of whole texts as numpy arrays, a block of documents at a time.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``, which is
also how ``bytes.split()`` cuts.  Words are known by a 64-bit hash of their
bytes, computed for all words of a block at once from running sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; a longer single text forms a block alone.
BLOCK_BYTES = 1 << 19
#: For ``bytes.translate``: A-Z in lower case, and all ASCII but letters and digits a space.
PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
_HASH_BYTES = 1 << 16
_IN_WORD = np.ones(256, np.int8)
_IN_WORD[list(BLANKS)] = 0
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, whatever its place."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(_BASE, -1, 2**64), len(total))[start]
               + (end - start).astype(np.uint64))


def split_words(texts: list[bytes | None]) -> Words:
    """Words of every text; a null text has none."""
    data = b"\n".join([b"", *(t or b"" for t in texts), b""])
    inside = _IN_WORD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    first = np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]) + 1)
    hashes, i = np.empty(len(start), np.uint64), 0
    raw = np.frombuffer(data, np.uint8)
    while i < len(start):
        lo = start[i]
        j = max(i + 1, int(np.searchsorted(end, lo + _HASH_BYTES)))
        hashes[i:j] = span_hashes(_BYTE_VALUES[raw[lo:end[j - 1]]], start[i:j] - lo, end[i:j] - lo)
        i = j
    return Words(data, start, end, hashes, first)


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """One hash for all the given word hashes in their order."""
    return span_hashes(hashes, np.zeros(1, np.int64), np.full(1, len(hashes)))[0]


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...`` (``count[i]`` numbers) for every ``i`` in turn."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(int(count.sum()))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window of ``size`` words of one text, and all hashes.

    The second array holds a hash for each word at which a window of ``size``
    words fits into the block; index it with the first.
    """
    count = np.maximum(np.diff(words.first) - size + 1, 0)
    at = np.arange(max(len(words.hash) - size + 1, 0))
    return ranges(words.first[:-1], count), span_hashes(words.hash, at, at + size)


def cuts(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of rows with about ``size`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, size + (ends[i - 1] if i else 0), side="right")))
        yield slice(i, j)
        i = j


def text_function(compute: Callable[..., pa.Array], returns: str, column: str,
                  *others: str) -> Column:
    """A column that ``compute`` makes from whole texts, a block at a time.

    ``compute`` takes the UTF-8 bytes of some texts (None for null), and the
    Arrow arrays of the ``others`` for the same rows, and returns an Arrow
    array with one value for each.  ``returns`` is its SQL type.
    """
    def run(texts: pa.Array, *rest: pa.Array) -> pa.Array:
        made = [compute(texts[part].to_pylist(), *(x[part] for x in rest)) for part in cuts(texts)]
        return pa.concat_arrays(made or [compute([], *rest)])

    if others:
        @F.arrow_udf(returns)
        def with_others(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return (run(*columns) for columns in batches)
        return with_others(F.col(column).cast("binary"), *others)

    @F.arrow_udf(returns)
    def alone(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(run, batches)
    return alone(F.col(column).cast("binary"))


def struct_array(**columns: np.ndarray | pa.Array) -> pa.Array:
    """An Arrow struct array with the given fields."""
    return pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], list(columns))


def read_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of the folder ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")
