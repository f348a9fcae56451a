"""Language identification by nearest centroid.

A text becomes a vector of hashed three-byte sequences, weighted by how often
each occurs in it and how rare it is among documents, and scaled to length 1.
Each language has a few centroids, found by clustering labelled texts, so that
one language may cover several kinds of writing.  A text takes the language of
the centroid with the largest cosine, and is rejected when it is further from
that centroid than the texts the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import cuts, read_rows, struct_array, text_function

N_FEATURES = 4096
#: Labelled texts of each language that are clustered, about; the document
#: frequencies come from all labelled texts.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 3
#: A text is rejected when its cosine is below this share of what nearly all
#: texts of the centroid reach.
REJECT_BELOW = 0.35
#: Texts counted at once; each needs a number for every feature.
BLOCK_ROWS = 256
UNKNOWN = "und"

# Lower-case letters and bytes of other scripts stand for themselves, all else is a gap.
_LETTERS = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                 for b in range(256))


class LanguageModel(NamedTuple):
    """What :func:`with_language` needs; its size depends on the languages only."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: np.ndarray


def sequence_counts(texts: list[bytes | None], n_features: int = N_FEATURES) -> np.ndarray:
    """Counts of hashed three-byte sequences, a row for each text."""
    data = b"  ".join([b"", *((t or b"").translate(_LETTERS) for t in texts), b""])
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    key = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) \
        + raw[2:] * np.uint32(0xC2B2AE3D)
    key = ((key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    sizes = np.fromiter((len(t or b"") + 2 for t in texts), np.int64, len(texts))
    row = np.repeat(np.arange(len(texts)), sizes)
    seen = raw[1:-1] != 32  # a letter in the middle
    cell = row[seen[:len(row)]] * n_features + key[:len(row)][seen[:len(row)]] % n_features
    return np.bincount(cell, minlength=len(texts) * n_features).reshape(-1, n_features)


def _few(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """The texts, few enough at a time for their counts."""
    return (texts[i:i + BLOCK_ROWS] for i in range(0, len(texts), BLOCK_ROWS))


def _vectors(texts: list[bytes | None], idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(sequence_counts(texts, len(idf))).astype(np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids by cosine, started from texts far from each other."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) <= min(k, len(vectors)):
        nearest = (vectors @ np.array(chosen).T).max(axis=1)
        chosen.append(vectors[nearest.argmin()])
    centroids = np.array(chosen[1:])
    for _ in range(passes):
        owner = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[owner == c].mean(axis=0) for c in np.unique(owner)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids


def _document_frequencies(texts: DataFrame, n_features: int) -> np.ndarray:
    """In how many texts each feature occurs; summed in each task before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_features, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for part in cuts(texts):
                for few in _few(texts[part].to_pylist()):
                    total += (sequence_counts(few, n_features) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(n_features), "texts": total})

    found = (texts.mapInArrow(count, "feature bigint, texts bigint")
             .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    total = np.zeros(n_features)
    total[found["feature"]] = found["texts"]
    return total


def fit_languages(labelled: DataFrame, id_col: str, text_col: str = "text",
                  lang_col: str = "lang", n_features: int = N_FEATURES,
                  sample_per_language: int = SAMPLE_PER_LANGUAGE,
                  centroids_per_language: int = CENTROIDS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model from texts with a language label.

    Rows without text or label are left out.  ``id_col`` only spreads the
    choice of the texts that are clustered.  Without any labelled text the
    model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                           F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(np.zeros(n_features, np.float32),
                             np.zeros((0, n_features), np.float32), [], np.zeros(0))
    seen = _document_frequencies(rows.select("text"), n_features)
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)).astype(np.float32) + np.float32(1)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cuts(batch["text"]):
                langs, start = batch["lang"][part], 0
                for few in _few(batch["text"][part].to_pylist()):
                    yield pa.record_batch({"lang": langs[start:start + len(few)],
                                           "vector": pa.array(list(_vectors(few, idf)), pa.list_(pa.float32()))})
                    start += len(few)

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_list())
        centroids = _cluster(vectors, centroids_per_language)
        cosine = vectors @ centroids.T
        owner = cosine.argmax(axis=1)
        least = [np.quantile(cosine[owner == c, c], 0.01) if (owner == c).any() else 1.0
                 for c in range(len(centroids))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centroids),
                             "least": least})

    share = reduce(lambda rest, x: F.when(F.col("lang") == x[0], sample_per_language / x[1])
                   .otherwise(rest), sizes.items(), F.lit(0.0))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    vectors = sample.select("lang", "text").mapInArrow(vectorise, "lang string, vector array<float>")
    made = (vectors.groupBy("lang").applyInPandas(
        cluster, "lang string, centroid array<float>, least double").toPandas()
        .sort_values(["lang", "least"], kind="stable"))
    return LanguageModel(idf, np.array(made["centroid"].tolist(), np.float32).reshape(-1, n_features),
                         made["lang"].tolist(), REJECT_BELOW * made["least"].to_numpy(float))


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted`` to every document.

    A null text, one without a letter, and every text under a model without
    languages is ``und`` with score 0 and not accepted.  Columns of these names
    in ``docs`` are replaced.
    """
    def compute(texts: list[bytes | None]) -> pa.Array:
        if not model.languages:
            return struct_array(lang=pa.array([UNKNOWN] * len(texts), pa.string()),
                                score=np.zeros(len(texts)), near=np.zeros(len(texts), bool))
        cosine = np.concatenate([np.zeros((0, len(model.languages)), np.float32), *(
            _vectors(few, model.idf) @ model.centroids.T for few in _few(texts))])
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best].astype(float), 0, 1)
        return struct_array(lang=pa.array([model.languages[i] for i in best], pa.string()),
                            score=score, near=score >= model.least_cosine[best])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    guess = text_function(compute, "struct<lang:string,score:double,near:boolean>", text_col)
    return docs.withColumn("_guess", guess).withColumns({
        "lang_pred": F.when(letters, F.col("_guess.lang")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("_guess.score")).otherwise(0.0),
        "accepted": letters & F.col("_guess.near")}).drop("_guess")


def held_out(id_col: str) -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_rows(spark, root, "documents")
    model = fit_languages(docs.where(~held_out("doc_id")), "doc_id")
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")
