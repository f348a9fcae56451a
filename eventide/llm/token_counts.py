"""Token counts of whole texts by rank-synchronous merging.

Words that a task has not met before are segmented together.  Their symbols lie
one after another in a single array; in each round every word merges its pair of
lowest rank, all words at once, until no pair can be merged.  What is left of a
word is its number of tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.merging import Merges, load_merges, merge_words
from eventide.llm.vocabulary import (
    REMEMBERED_WORDS, SPACE_MARK, default_model, load_vocabulary,
)
from eventide.llm.words import read_rows, text_function

TOKEN_LIMIT = 4096


def count_tokens(words: list[str], merges: Merges) -> np.ndarray:
    """Number of tokens of each (non-empty) word."""
    word, size, symbol, _ = merge_words(words, merges)
    result = np.zeros(len(words), np.int64)
    if len(words):
        result[word] = np.add.reduceat(merges.tokens[symbol], np.cumsum(size) - size)
    return result


def with_token_counts(docs: DataFrame, model_file: str | None = None,
                      text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text_col``, without begin or end tokens.

    Equals what the sentence-piece library gives.  Null and empty texts have 0.
    """
    path = model_file or default_model()

    def compute(texts: list[bytes | None]) -> pa.Array:
        word, merges = load_vocabulary(path).word, load_merges(path)
        known = _known_words(path)
        cut = [word.findall(f" {t.decode()}".replace(SPACE_MARK, " ")) if t else [] for t in texts]
        new = list(set().union(*cut).difference(known))
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list(set().union(*cut))
        if new:
            known.update(zip(new, count_tokens(new, merges).tolist()))
        return pa.array([sum(map(known.__getitem__, words)) for words in cut], pa.int64())

    return docs.withColumn(name, text_function(compute, "bigint", text_col))


@lru_cache(maxsize=4)
def _known_words(model_file: str) -> dict[str, int]:
    return {}


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the limit."""
    docs = read_rows(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
