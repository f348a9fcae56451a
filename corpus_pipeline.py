"""From raw documents to packed training sequences.

Each stage takes what the one before it kept:

1. *language*: documents whose language is not recognised go;
2. *quality*: documents that are too short, repetitive or incompressible go;
3. *near duplicates*: one document of each group stays;
4. *repeated passages*: passages shared by documents are cut out;
5. *packing*: the remaining text is placed in training sequences.

``run`` applies all stages in one go.  A job that can be resumed writes each
stage's result as a table and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.language import fit_languages, with_language
from eventide.llm.near_duplicates import near_duplicate_groups
from eventide.llm.packing import pack
from eventide.llm.passages import without_repeats
from eventide.llm.quality import with_quality
from eventide.llm.token_counts import with_token_counts
from eventide.session import shared_dir


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all columns but the text in ``document``.

    Operators add columns; under names of their own, those of the documents stay as they are.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("document"), "doc_id", "text")


def _together(made: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' own columns in their order, with the text that was made."""
    return made.select(*(F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c)
                         for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near to one of the languages that the labelled ones among them show.

    Null texts and texts without letters go.  Without any label no language is
    known, and nothing stays.
    """
    judged = with_language(_apart(docs), fit_languages(docs, "doc_id"))
    return _together(judged.where("accepted"), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts go."""
    return _together(with_quality(_apart(docs)).where("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without an id stay, for no group can name them.  Rows with the same id and text are
    one document, of which one row stays; different texts under one id stay or go together.
    Null and empty texts are like no other and stay.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), "doc_id").where("kept").select(
        "doc_id").distinct()
    named = docs.join(groups, "doc_id").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that occur elsewhere.

    Null, empty and short texts stay as they are.  A column ``n_chars`` is counted anew.
    """
    made = _together(without_repeats(_apart(docs), "doc_id"), docs)
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return made


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences.

    Null and empty texts have one row of length 0 and no sequence.
    """
    return pack(with_token_counts(docs.select("doc_id", "text")).drop("text"), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, each written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
