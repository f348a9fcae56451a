"""Passages of test items inside documents, found by a prefix-filtered set join.

An item is read in windows of some words, each a set of shingles (short runs of
words) with their places.  A document holds a window if, at one place, it has
enough of these shingles.  If it may lack ``d`` of them, it has one of any
``d + 1``; so only the ``d + 1`` shingles that are rarest in all documents are
looked up.  Where one is found, the window's place in the document follows.  It
has to fit into the text, and is then compared in full.

Items are dealt with in blocks of bounded size, which go to every task; any
number of items is searched in as many passes as there are blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.ordering import saved
from eventide.llm.words import (
    PLAIN, Words, cuts, ranges, read_rows, span_hashes, split_words, struct_array, text_function,
    windows,
)

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Words of items that one pass over the documents searches for, about.
BLOCK_WORDS = 1 << 20
_COMPARED = 1 << 20
_SLOT_BITS = 22
_FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,item_ids:array<string>>"


class Wanted(NamedTuple):
    """Distinct windows of a block of items.

    Window ``w`` has ``words[w]`` words, and its shingles, of ``size[w]`` words
    each, are ``shingles[first[w]:first[w + 1]]``.  It stands in the items
    ``owners[owned[w]:owned[w + 1]]``.
    """

    ids: np.ndarray
    words: np.ndarray
    size: np.ndarray
    first: np.ndarray
    shingles: np.ndarray
    owned: np.ndarray
    owners: np.ndarray


class Lookup:
    """Places of 64-bit hashes in a sorted array; most misses need one look at a bit table."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << _SLOT_BITS, bool)
        self.seen[keys >> np.uint64(64 - _SLOT_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which hashes are among the keys, and the first and last place of each."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _SLOT_BITS)])
        low = np.searchsorted(self.keys, hashes[at])
        high = np.searchsorted(self.keys, hashes[at], side="right")
        hit = high > low
        return at[hit], low[hit], high[hit]


def plain_words(texts: list[bytes | None]) -> Words:
    """Runs of letters and digits (any character beyond ASCII is one), with A-Z in lower case."""
    return split_words([t and t.translate(PLAIN) for t in texts])


def windows_of(ids: list[str], texts: list[bytes | None], window: int, shingle: int) -> Wanted:
    """All windows of the items; an item shorter than ``window`` words is one."""
    words = plain_words(texts)
    n = np.diff(words.first)
    count = np.where(n < window, n > 0, n - window + 1)
    item, start = np.repeat(np.arange(len(n)), count), ranges(words.first[:-1], count)
    length = np.minimum(n, window)[item]
    _, once, which = np.unique(span_hashes(words.hash, start, start + length),
                               return_index=True, return_inverse=True)
    pairs = np.unique(np.stack([which, item]), axis=1)
    start, length = start[once], length[once]
    size = np.minimum(length, shingle)
    held = length - size + 1
    at = ranges(start, held)
    return Wanted(np.array(ids, object), length, size, np.append(0, np.cumsum(held)),
                  span_hashes(words.hash, at, at + np.repeat(size, held)),
                  np.searchsorted(pairs[0], np.arange(len(once) + 1)), pairs[1])


def _blocks(items: DataFrame) -> Iterator[tuple[list[str], list[bytes]]]:
    """Ids and texts of the items, about ``BLOCK_WORDS`` words at a time."""
    ids, texts, held = [], [], 0
    for key, text in items.toLocalIterator():
        ids.append(key)
        texts.append(bytes(text))
        held += len(text.translate(PLAIN).split())
        if held >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def shingle_frequencies(docs: DataFrame, text_col: str, shared: Broadcast,
                        sizes: list[int]) -> np.ndarray:
    """How often each key of the shared :class:`Lookup` occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = shared.value
        total = np.zeros(len(lookup.keys), np.int64)
        for batch in batches:
            for part in cuts(batch.column(0)):
                words = plain_words(batch.column(0)[part].to_pylist())
                for size in sizes:
                    at, hashes = windows(words, size)
                    total += np.bincount(lookup.find(hashes[at])[1], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch({"place": used, "n": total[used]})

    total = np.zeros(len(shared.value.keys), np.int64)
    for row in (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "place long, n long")
                .groupBy("place").agg(F.sum("n").alias("n")).collect()):
        total[row["place"]] = row["n"]
    return total


def prefixes(wanted: Wanted, frequency: np.ndarray, lacking: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``lacking + 1`` rarest shingles of each window: window and place, by shingle hash."""
    held = np.diff(wanted.first)
    window = np.repeat(np.arange(len(held)), held)
    order = np.lexsort((wanted.shingles, frequency, window))
    nth = np.arange(len(order)) - wanted.first[window]
    chosen = order[nth <= lacking[window]]
    chosen = chosen[np.argsort(wanted.shingles[chosen], kind="stable")]
    return wanted.shingles[chosen], window[chosen], chosen - wanted.first[window[chosen]]


def _search(docs: DataFrame, text_col: str, wanted: Wanted, min_containment: float) -> DataFrame:
    """Add ``found``: number of words, spans of words that are hit, and ids of the items."""
    spark = docs.sparkSession.sparkContext
    keys, place = np.unique(wanted.shingles, return_inverse=True)
    sizes = np.unique(wanted.size).tolist() or [1]
    frequency = shingle_frequencies(docs, text_col, spark.broadcast(Lookup(keys)), sizes)[place]
    held = np.diff(wanted.first)
    needed = np.ceil(held * min_containment - 1e-9).astype(np.int64)
    key, window, offset = prefixes(wanted, frequency, held - needed)
    shared = spark.broadcast((Lookup(key), window, offset, wanted, needed))

    def matches(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First words and windows of all matches."""
        lookup, window, offset, wanted, needed = shared.value
        for size in sizes:
            usable, hashes = windows(words, size)
            found, low, high = lookup.find(hashes[usable])
            count = high - low
            # Many windows can share a shingle: take a bounded number at a time.
            parts = np.flatnonzero(np.diff(np.cumsum(count) // _COMPARED))
            for i in np.split(np.arange(len(found)), parts + 1):
                entry = ranges(low[i], count[i])
                w, start = window[entry], np.repeat(usable[found[i]], count[i]) - offset[entry]
                doc = np.repeat(np.searchsorted(words.first, usable[found[i]], side="right") - 1, count[i])
                fits = ((start >= words.first[doc]) & (wanted.size[w] == size)
                        & (start + wanted.words[w] <= words.first[doc + 1]))
                w, start = w[fits], start[fits]
                held = wanted.first[w + 1] - wanted.first[w]
                same = hashes[ranges(start, held)] == wanted.shingles[ranges(wanted.first[w], held)]
                if len(w):
                    agreeing = np.add.reduceat(same, np.cumsum(held) - held, dtype=np.int64)
                    start, w = start[agreeing >= needed[w]], w[agreeing >= needed[w]]
                yield start, w

    def find(texts: list[bytes | None]) -> pa.Array:
        wanted = shared.value[3]
        words = plain_words(texts)
        start, window = (np.concatenate(x) for x in zip(*matches(words)))
        step = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(step, start, 1)
        np.add.at(step, start + wanted.words[window], -1)
        hit = np.cumsum(step)[:-1] > 0
        border = np.zeros(len(hit) + 1, bool)
        border[words.first] = True
        begin = np.flatnonzero(hit & (~np.append(False, hit[:-1]) | border[:-1]))
        stop = np.flatnonzero(hit & (~np.append(hit[1:], False) | border[1:])) + 1
        doc = np.searchsorted(words.first, begin, side="right") - 1
        spans = pa.ListArray.from_arrays(
            np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32),
            struct_array(start=begin - words.first[doc], stop=stop - words.first[doc]))
        owner = np.searchsorted(words.first, start, side="right") - 1
        pair = np.unique(np.stack([owner, window]), axis=1)
        count = wanted.owned[pair[1] + 1] - wanted.owned[pair[1]]
        held = np.unique(np.stack([np.repeat(pair[0], count),
                                   wanted.owners[ranges(wanted.owned[pair[1]], count)]]), axis=1)
        items = pa.ListArray.from_arrays(
            np.searchsorted(held[0], np.arange(len(texts) + 1)).astype(np.int32),
            pa.array(wanted.ids[held[1]], pa.string()))
        return struct_array(n_words=np.diff(words.first), spans=spans, item_ids=items)

    return docs.withColumn("found", text_function(find, _FOUND, text_col))


def find_items(docs: DataFrame, items: DataFrame, id_col: str, item_col: str,
               text_col: str = "text", item_text_col: str = "text", window: int = WINDOW_WORDS,
               min_containment: float = 1.0, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Where documents repeat ``window`` or more words of an item.

    One row per document: ``id_col``, ``n_words``, ``n_hit`` (words inside a
    match), ``spans`` (their word numbers, from 0) and ``item_ids`` (as text,
    sorted).  With ``min_containment`` below 1, windows also match when that
    share of their shingles stands at the right places, so a word or two may
    differ.  Null and empty texts have no words, items without words match
    nothing, and rows of items that share an id are one item.
    """
    blocks = _blocks(items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")),
                                  F.coalesce(F.col(item_text_col).cast("binary"), F.lit(b""))))
    first, second = next(blocks, ([], [])), next(blocks, None)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if second is None:
        found = _search(rows, "text", windows_of(*first, window, shingle), min_containment).select(
            "id", "found.*")
    else:
        rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "documents")
        passes = [_search(rows, "text", windows_of(*block, window, shingle), min_containment)
                  .drop("text") for block in chain([first, second], blocks)]
        found = (reduce(DataFrame.union, passes).groupBy("row").agg(
            F.first("id").alias("id"), F.first("found.n_words").alias("n_words"),
            F.flatten(F.collect_list("found.spans")).alias("spans"),
            F.flatten(F.collect_list("found.item_ids")).alias("item_ids")))
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        F.array_sort("spans"), F.struct(zero.alias("hit"), zero.alias("until")),
        lambda at, s: F.struct((at["hit"] + F.greatest(zero, s["stop"] - F.greatest(s["start"], at["until"])))
                               .alias("hit"), F.greatest(at["until"], s["stop"]).alias("until")),
        lambda at: at["hit"])
    return found.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "spans",
                        F.array_sort(F.array_distinct("item_ids")).alias("item_ids"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items of which documents repeat ten words or more."""
    found = find_items(read_rows(spark, root, "documents"), read_rows(spark, root, "benchmark"),
                       "doc_id", "item_id")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
