"""Removal of passages that occur more than once, in one document or several.

A passage repeats when a window of ``window`` consecutive words occurs at two
places.  Hashing and shuffling every window would move many times the corpus,
so the search has two steps:

1. *Anchors.*  Shorter windows are hashed only where the word number modulo a
   period lies in a difference cover.  For any two places there is a shift
   below the period that puts both on the cover, so two equal windows always
   share an anchor.
2. *Extension.*  Only windows around anchors found at two places are hashed in
   full.  Those found at two places are the repeats.

In both steps what repeats inside one task is settled there, and the task sends
one row for it, so a passage shared by a third of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import (
    Words, cuts, ranges, read_rows, split_words, struct_array, text_function, windows,
)

#: For each period, places whose differences give every number below it.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
WINDOW_WORDS = 50
#: Places of one document whose hash is in the slot; a negative length marks
#: those already known to repeat.
_ROW = "slot bigint, doc bigint, start int, length int"
_SPANS = "array<struct<start:int,length:int>>"


def cover_of(window: int) -> tuple[int, tuple[int, ...]]:
    """Period and cover for a window; anchors keep at least two fifths of its words."""
    period = max(p for p in COVERS if p == 1 or 5 * p <= 3 * window)
    return period, COVERS[period]


def _spans(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive places in a document: documents, first places, lengths."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))
                         [:len(doc)])
    return doc[new], start[new], np.diff(np.append(new, len(doc)))


def _offer(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows that let equal hashes of different tasks meet.

    Each distinct hash gets one row in the slot of that hash.  Further places
    of a hash are known to repeat; they go to their document's slot, as runs.
    Rows keep the order of documents, so that they compress well on their way.
    """
    key, doc, start = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(key, kind="stable")
    key, doc, start = key[order], doc[order], start[order]
    again = np.append(False, key[1:] == key[:-1])[:len(key)]
    more_doc, more_start, more_length = _spans(doc[again], start[again])
    length = np.where(np.append(again[1:], False)[:len(key)], -1, 1)
    lead = np.flatnonzero(~again)
    lead = lead[np.argsort(order[lead])]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (
        np.append(key[lead].view(np.int64), more_doc), np.append(doc[lead], more_doc),
        np.append(start[lead], more_start).astype(np.int32),
        np.append(length[lead], -more_length).astype(np.int32))],
        ["slot", "doc", "start", "length"])


def _repeating(rows: DataFrame, name: str) -> DataFrame:
    """Per document the runs of places whose hash occurs at two places, as ``name``."""
    slot = Window.partitionBy("slot")
    return (rows.withColumn("places", F.count(F.lit(1)).over(slot))
            .withColumn("least", F.min("length").over(slot))
            .where("places > 1 or least < 0")
            .groupBy(F.col("doc").alias("_doc"))
            .agg(F.collect_set(F.struct("start", F.abs("length").alias("length"))).alias(name)))


def _covered(words: Words, spans: pa.ListArray, before: int, after: int) -> np.ndarray:
    """Words from ``before`` words ahead of each span to ``after`` words behind it."""
    count = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    begin, end = words.first[:-1].repeat(count), words.first[1:].repeat(count)
    start = begin + flat.field("start").to_numpy(zero_copy_only=False)
    stop = start + flat.field("length").to_numpy(zero_copy_only=False)
    step = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(step, np.maximum(start - before, begin), 1)
    np.add.at(step, np.minimum(stop + after, end), -1)
    return np.cumsum(step)[:-1] > 0


def without_repeats(docs: DataFrame, id_col: str, text_col: str = "text",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """Cut every repeated passage out of ``text_col``, at all its places.

    A word goes if a window of ``window`` words that covers it also starts
    elsewhere, in the same or another document.  Adds ``n_words`` and
    ``n_removed``.  White space around kept words stays.  Null texts stay null
    and have no words; texts shorter than the window never change.  Repeated
    rows are copies of each other, so long ones lose all their words.
    """
    period, cover = cover_of(window)
    anchor = window - period + 1
    on_cover = np.isin(np.arange(period), cover)
    keyed = docs.withColumn("_doc", F.xxhash64(F.col(id_col), F.col(text_col)))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(text_col).cast(pa.binary()), []
            for part in cuts(texts):
                words = split_words(texts[part].to_pylist())
                at, hashes = windows(words, anchor)
                doc = np.searchsorted(words.first, at, side="right") - 1
                place = at - words.first[doc]
                chosen = on_cover[place % period]
                keys = batch.column("_doc")[part].to_numpy()
                found.append((hashes[at[chosen]], keys[doc[chosen]], place[chosen]))
            if found:
                yield _offer(found)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(text_col).cast(pa.binary()), []
            for part in cuts(texts):
                words = split_words(texts[part].to_pylist())
                near = _covered(words, batch.column("_anchors")[part], period - 1, 0)
                at, hashes = windows(words, window)
                at = at[near[at]]
                doc = np.searchsorted(words.first, at, side="right") - 1
                keys = batch.column("_doc")[part].to_numpy()
                found.append((hashes[at], keys[doc], at - words.first[doc]))
            if found:
                yield _offer(found)

    def cut(texts: list[bytes | None], spans: pa.ListArray) -> pa.Array:
        words = split_words(texts)
        gone = _covered(words, spans, 0, window - 1)
        total = np.concatenate([[0], np.cumsum(gone)])
        removed = total[words.first[1:]] - total[words.first[:-1]]
        kept = list(texts)
        for i in np.flatnonzero(removed):
            here = slice(words.first[i], words.first[i + 1])
            begin = np.append(words.start[here], words.end[here][-1])
            edges = np.flatnonzero(np.diff(gone[here], prepend=True, append=True))
            kept[i] = b"".join(words.data[begin[a]:begin[b]]
                               for a, b in zip(edges[::2], edges[1::2]))
        return struct_array(text=pa.array(kept, pa.binary()).cast(pa.string()),
                            n_words=np.diff(words.first), n_removed=removed)

    shared = _repeating(keyed.select("_doc", text_col).mapInArrow(anchors, _ROW), "_anchors")
    repeats = _repeating(keyed.join(shared, "_doc").mapInArrow(extended, _ROW), "_spans")
    made = text_function(cut, "struct<text:string,n_words:bigint,n_removed:bigint>",
                         text_col, "_spans")
    return (keyed.join(repeats, "_doc", "left").withColumn("_cut", made)
            .withColumns({text_col: F.col("_cut.text"), "n_words": F.col("_cut.n_words"),
                          "n_removed": F.col("_cut.n_removed")})
            .drop("_doc", "_spans", "_cut"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat.

    ``kept_sha256`` is the digest of the kept words, joined by single spaces.
    """
    docs = read_rows(spark, root, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "), F.lit(" "))
    return without_repeats(docs, "doc_id", window=35).select(
        "doc_id", "n_words", "n_removed",
        F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
