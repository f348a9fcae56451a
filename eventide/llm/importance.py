"""Importance resampling: a sample of a corpus that looks like a target set.

Texts become counts of hashed words.  How much more frequent a word is in the
target than in the corpus is its gain; a text's weight is the sum over its
words.  With random noise of the right shape added, the highest scores are a
sample drawn without replacement with chances in proportion to the weights.

The highest ``k`` scores of a corpus are found without sorting it: counts of
rows above and at random pivots narrow down where the ``k``-th score lies, and
only the rows from there upwards are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.ordering import saved, with_rank
from eventide.llm.words import PLAIN, cuts, read_rows, struct_array, text_function

BUCKETS = 10_000
WORD_RUN = 1
MIN_WORDS = 20
PERCENT = 10
#: Pivots that one pass over the scores counts.
PIVOTS = 24
_REMEMBERED = 400_000


class _Buckets(dict):
    """The bucket of each feature; features are hashed once and remembered for a while."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self[feature] = crc32(feature) % self.buckets
        return found


def features(text: bytes | None, longest: int, buckets: _Buckets) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of up to ``longest`` words."""
    words = text.translate(PLAIN).split() if text else []
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), np.fromiter(map(buckets.__getitem__, runs), np.int32, len(runs))


def feature_counts(docs: DataFrame, text_col: str = "text", longest: int = WORD_RUN,
                   buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for part in cuts(texts):
                for text in texts[part].to_pylist():
                    total += np.bincount(features(text, longest, known)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    total = np.zeros(buckets, np.int64)
    for row in (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[row["bucket"]] = row["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the corpus."""
    everywhere, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * everywhere / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def with_weights(docs: DataFrame, gain: np.ndarray, text_col: str = "text",
                 longest: int = WORD_RUN) -> DataFrame:
    """Add ``weighed``: ``n_words``, ``n_features`` and their ``weight``; 0 for null and empty texts."""
    known: list[_Buckets] = []

    def weigh(texts: list[bytes | None]) -> pa.Array:
        if not known:
            known.append(_Buckets(len(gain)))
        found = [features(text, longest, known[0]) for text in texts]
        return struct_array(n_words=np.array([n for n, _ in found], np.int64),
                            n_features=np.array([len(b) for _, b in found], np.int64),
                            weight=np.array([gain[b].sum() for _, b in found], np.int64))

    return docs.withColumn("weighed", text_function(
        weigh, "struct<n_words:bigint,n_features:bigint,weight:bigint>", text_col))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, always the same for one key and seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"),
                                      256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _before(a: str, b: list[Column]) -> Column:
    """Whether the row's key ``a`` = (score, id, tie) comes before ``b`` in the ranking."""
    score, key, tie = (F.col(f"{a}.{x}") for x in ("score", "id", "tie"))
    return (score > b[0]) | ((score == b[0]) & ((key < b[1]) | ((key == b[1]) & (tie < b[2]))))


def split_at(rows: DataFrame, k: int, seed: int = 0) -> tuple[int, int, int] | None:
    """The ``k``-th key (from 1) of ``rows`` in the order of scores, by quickselect.

    ``rows`` has ``key``, a struct of a whole-number ``score`` (highest first),
    ``id`` and ``tie`` (lowest first) that no two rows share.  Each pass takes
    random keys of the rows still in question as pivots and counts exactly how
    many rows come before each, which leaves about one in ``PIVOTS`` rows.
    """
    before, left = 0, rows
    while k:
        pivots = [tuple(r["key"]) for r in left.select("key").orderBy(
            F.xxhash64("key", F.lit(seed)), "key").limit(PIVOTS).collect()]
        if not pivots:
            return None
        pivots.sort(key=lambda p: (-p[0], p[1], p[2]))
        literal = [[F.lit(x) for x in p] for p in pivots]
        counts = left.agg(*(F.count_if(_before("key", p)).alias(f"n{i}")
                            for i, p in enumerate(literal))).first()
        low = high = None
        for pivot, values, n in zip(pivots, literal, counts):
            # Three parts: before the pivot, the pivot itself, and after it.
            if before + n == k - 1:
                return pivot
            if before + n < k - 1:
                low, skipped = values, n + 1
            elif high is None:
                high = values
        if low is not None:
            left = left.where(~_before("key", low) & (F.col("key.tie") != low[2]))
            before += skipped
        if high is not None:
            left = left.where(_before("key", high))
        seed += 1
    return None


def resample(docs: DataFrame, target: DataFrame, id_col: str, text_col: str = "text",
             percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = WORD_RUN,
             buckets: int = BUCKETS, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents so that their words are spread as in ``target``.

    One row per document: ``id_col``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts the drawn ones from 1 and is null for the others.
    Documents under ``min_words`` words (null and empty ones, too) are never
    drawn and do not count.  Ids are whole numbers; equal scores go by id, and
    null ids come last.  Rows that share an id are drawn separately.
    """
    gain = gains(feature_counts(docs, text_col, longest, buckets),
                 feature_counts(target, text_col, longest, buckets))
    last_id = F.lit(2**63 - 1)
    weighed = with_weights(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                           gain, "text", longest)
    scored = saved(weighed.select("id", "weighed.*").withColumn(
        "key", F.struct((F.col("weight") + noise(F.coalesce(F.col("id").cast("string"), F.lit("")), seed)).alias("score"),
                        F.coalesce(F.col("id").cast("long"), last_id).alias("id"),
                        F.monotonically_increasing_id().alias("tie"))), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    last = split_at(able, able.count() * percent // 100, seed)
    drawn = F.lit(False)
    if last:
        drawn = (F.col("n_words") >= min_words) & (
            _before("key", [F.lit(x) for x in last]) | (F.col("key.tie") == last[2]))
    ranked = with_rank(scored.where(drawn), [F.desc("key.score"), F.col("key.id")])
    columns = [F.col("id").alias(id_col), "n_features", "weight", F.col("key.score").alias("score")]
    return ranked.select(*columns, (F.col("rank") + 1).alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_rows(spark, root, "documents"), read_rows(spark, root, "benchmark"),
                    "doc_id", seed=2024)
