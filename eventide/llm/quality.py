"""Quality rules: word and line repetition, symbols, and compression bands.

Ordinary prose compresses to between roughly a quarter and two thirds of its
size.  Text that repeats itself compresses far better, random or encoded data
hardly at all.  How far a text compresses also depends on its length, so each
length has its own band of accepted ratios.  Ratios are taken over the whole
text and over each of its chunks of fixed size; the chunks show a text that is
good prose in one half and junk in the other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import (
    BLANKS, mix, read_rows, split_words, struct_array, text_function, windows,
)

SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = BLANKS + bytes(range(0x80, 0xC0))  # later bytes of a character


class Band(NamedTuple):
    """Accepted compressed size, as a share of the size, of texts up to ``max_bytes``."""

    max_bytes: float
    least: float
    most: float


#: From short to long texts.  The first band is wide: headers weigh most there.
BANDS = (Band(512, 0.30, 1.30), Band(2048, 0.25, 0.90), Band(8192, 0.20, 0.80),
         Band(32768, 0.17, 0.75), Band(float("inf"), 0.15, 0.72))
CHUNK_BYTES = 4096
#: Most of a text's chunks that may lie outside their band.
MAX_BAD_CHUNKS = 0.3
ZSTD_LEVEL = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "compression_ratio", "bad_chunk_share", "in_band")


def _in_band(size: int, packed: int, bands: tuple[Band, ...]) -> bool:
    band = next(b for b in bands if size <= b.max_bytes)
    return band.least <= packed / size <= band.most


def _compression(text: bytes, packer: zstandard.ZstdCompressor, bands: tuple[Band, ...],
                 chunk_bytes: int, max_bad_chunks: float) -> tuple[float, float, bool]:
    """Ratio of the whole text, share of chunks outside their band, and the verdict."""
    if not text:
        return 0.0, 0.0, False
    packed = len(packer.compress(text))
    whole = _in_band(len(text), packed, bands)
    if len(text) <= chunk_bytes:
        return packed / len(text), float(not whole), whole
    cuts = [*range(0, len(text) - chunk_bytes + 1, chunk_bytes), len(text)]
    chunks = [text[a:b] for a, b in zip(cuts, cuts[1:])]  # the last takes the rest
    bad = sum(not _in_band(len(c), len(packer.compress(c)), bands) for c in chunks) / len(chunks)
    return packed / len(text), bad, whole and bad <= max_bad_chunks


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _words_in_repeats(words, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice in it."""
    at, hashes = windows(words, size)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    key = hashes[at] ^ mix(text[at].astype(np.uint64))  # equal only within one text
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    found = at[order[(np.append(same, False) | np.insert(same, 0, False))[:len(at)]]]
    covered = np.zeros(len(words.start), bool)
    for i in range(size):
        covered[found + i] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[words.first[1:]] - total[words.first[:-1]]


def with_quality(docs: DataFrame, text_col: str = "text", bands: tuple[Band, ...] = BANDS,
                 chunk_bytes: int = CHUNK_BYTES, max_bad_chunks: float = MAX_BAD_CHUNKS,
                 level: int = ZSTD_LEVEL) -> DataFrame:
    """Add quality signals and the verdict ``kept`` to every document.

    Columns added: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``compression_ratio``, ``bad_chunk_share``, ``in_band``, ``base_failed``
    (too short, or mostly repeats) and ``kept`` (``in_band`` and not
    ``base_failed``).  Columns of these names in ``docs`` are replaced.

    A null or empty text has no words, ratio 0 and is not kept.  Every row is
    judged alone, so repeated rows get equal results.
    """
    def compute(texts: list[bytes | None]) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=level)
        texts = [t or b"" for t in texts]
        words = split_words(texts)
        ratio, bad, good = zip(*(_compression(t, packer, bands, chunk_bytes, max_bad_chunks)
                                 for t in texts)) if texts else ((), (), ())
        count = lambda f: np.array([f(t) for t in texts], np.int64)
        return struct_array(
            n_words=np.diff(words.first).astype(np.int64),
            word_chars=count(lambda t: len(t.translate(None, _NOT_COUNTED))),
            n_symbols=count(lambda t: len(t) - len(t.translate(None, SYMBOLS))),
            n_dup_lines=count(_repeated_lines),
            n_repeat_words=_words_in_repeats(words).astype(np.int64),
            compression_ratio=np.array(ratio, float), bad_chunk_share=np.array(bad, float),
            in_band=np.array(good, bool))

    returns = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
               "n_repeat_words:bigint,compression_ratio:double,bad_chunk_share:double,"
               "in_band:boolean>")
    made = docs.withColumn("_quality", text_function(compute, returns, text_col))
    made = made.withColumns({x: F.col("_quality")[x] for x in _FIELDS}).drop("_quality")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return made.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.col("in_band"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality signals and verdict of every document."""
    docs = read_rows(spark, root, "documents").select("doc_id", "text")
    return with_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "compression_ratio", "bad_chunk_share")
