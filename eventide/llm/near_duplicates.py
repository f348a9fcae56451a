"""Near-duplicate documents by min-max hashing and exact confirmation.

Two documents are linked when their sets of word shingles are similar enough
(Jaccard similarity); groups are what links connect.

Candidates come from min-max hashing: every permutation of the shingle hashes
gives two signature values, its minimum and its maximum, so half as many
permutations are evaluated as with minima alone.  Values are combined into
bands, and documents that agree in a band share a bucket.  With the default 32
bands of 6 values, a pair at similarity 0.8 shares a bucket with a chance of
0.9999, and more similar pairs almost surely.

Every bucket's members are first compared with its first document; what that
links is one component.  Only buckets that still hold several components are
searched further: documents outside the main component against all members.
Comparisons run on full shingle sets in cells of bounded size, and only links
leave a cell, so a group of many copies never turns into all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected
from eventide.llm.words import (
    mix, ranges, read_rows, sequence_hash, split_words, struct_array, text_function, windows,
)
from eventide.session import checkpoint_root

BANDS = 32
VALUES_PER_BAND = 6
SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Documents on each side of one comparison cell, about.
CELL_ROWS = 500


def distinct_shingles(texts: list[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, text by text, and how many each has.

    A shingle is ``size`` consecutive words with A-Z in lower case; a text of
    fewer words has one, all of them.
    """
    words = split_words([t and t.lower() for t in texts])
    n = np.diff(words.first)
    count = np.where(n < size, n > 0, n - size + 1).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), count)
    at, hashes = ranges(words.first[:-1], count), windows(words, size)[1]
    key = np.append(hashes, np.zeros(size, np.uint64))[at]
    for i in np.flatnonzero((n > 0) & (n < size)):
        key[np.searchsorted(owner, i)] = sequence_hash(words.hash[words.first[i]:words.first[i + 1]])
    inside = key ^ mix(owner.astype(np.uint64))  # equal only within one text
    order = np.argsort(inside)
    inside = inside[order]
    again = order[1:][inside[1:] == inside[:-1]]
    return np.delete(key, again), count - np.bincount(owner[again], minlength=len(texts))


def with_signatures(docs: DataFrame, text_col: str, shingle_words: int,
                    bands: int = BANDS, values_per_band: int = VALUES_PER_BAND) -> DataFrame:
    """Add ``n_shingles``, ``set_key`` (equal for equal shingle sets) and ``bands``.

    ``bands`` is an even number: minima and maxima of the same permutations
    form two bands.
    """
    seeds = np.random.default_rng(7).integers(0, 2**31, (bands // 2, values_per_band),
                                              dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def compute(texts: list[bytes | None]) -> pa.Array:
        key, count = distinct_shingles(texts, shingle_words)
        full = np.flatnonzero(count)
        made = np.zeros((len(texts), bands), np.uint64)
        sums = np.zeros((2, len(texts)), np.uint64)
        if len(full):
            begin = (np.cumsum(count) - count)[full]
            short = (key >> np.uint64(32)).astype(np.uint32)
            for b, group in enumerate(seeds):
                low, high = np.full(len(full), 2 * b, np.uint64), np.full(len(full), 2 * b + 1, np.uint64)
                for seed in group:
                    permuted = short * seed
                    low = mix(low + np.minimum.reduceat(permuted, begin))
                    high = mix(high + np.maximum.reduceat(permuted, begin))
                made[full, 2 * b], made[full, 2 * b + 1] = low, high
            sums[0, full] = np.add.reduceat(mix(key), begin)
            sums[1, full] = np.add.reduceat(mix(~key), begin)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * bands
        return struct_array(
            n_shingles=count, a=sums[0].view(np.int64), b=sums[1].view(np.int64),
            bands=pa.ListArray.from_arrays(pa.array(offsets), pa.array(made.view(np.int64).ravel())))

    sig = text_function(compute, "struct<n_shingles:bigint,a:bigint,b:bigint,bands:array<bigint>>",
                        text_col)
    return docs.withColumn("_sig", sig).withColumns({
        "n_shingles": F.col("_sig.n_shingles"), "set_key": F.struct("_sig.a", "_sig.b"),
        "bands": F.col("_sig.bands")}).drop("_sig")


def _links(probes: DataFrame, members: DataFrame, texts: DataFrame, size: int,
           min_percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of a probe and a similar member of its bucket.

    Both inputs have ``bucket``, ``id`` and ``part``; pairs within one part
    are not looked for.  A bucket is cut into cells that take up to
    ``CELL_ROWS`` probes and members, about, and each pair meets in one cell.
    """
    blocks_of = lambda rows, name: rows.groupBy("bucket").agg(
        F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias(name))
    cut = blocks_of(probes, "rows").join(blocks_of(members, "columns"), "bucket")

    def dealt(rows: DataFrame, own: str, other: str, probe: bool) -> DataFrame:
        return (rows.join(cut, "bucket")
                .withColumn(own, F.pmod(F.hash("id"), F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("bucket", "rows", "columns", "id", "part", F.lit(probe).alias("probe")))

    cells = dealt(probes, "rows", "columns", True).unionByName(
        dealt(members, "columns", "rows", False)).join(texts, "id")

    def compare(cell: pa.Table) -> pa.Table:
        ids, part = cell["id"].to_numpy(), cell["part"].to_numpy()
        probe = cell["probe"].to_numpy()
        key, count = distinct_shingles(cell["text"].to_pylist(), size)
        code = np.unique(key, return_inverse=True)[1]
        begin, a, b = np.cumsum(count) - count, [], []
        marked = np.zeros(len(code), np.int32)
        for i in np.flatnonzero(probe):
            own = code[begin[i]:begin[i] + count[i]]
            marked[own] = 1
            both = np.add.reduceat(marked[code], begin)
            marked[own] = 0
            near = 100 * both >= min_percent * (count[i] + count - both)
            found = ids[near & ~probe & (part != part[i])]
            a.append(np.full(len(found), ids[i]))
            b.append(found)
        join = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
        return pa.table({"a": join(a), "b": join(b)})

    return cells.groupBy("bucket", "rows", "columns").applyInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                          bands: int = BANDS, values_per_band: int = VALUES_PER_BAND) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the document's group, and ``kept``
    marks the document with that id.  Ids are whole numbers.  Texts without
    words (or null) have no shingles and form groups of their own.  Rows that
    share an id are one document with several texts.  A row without an id is
    kept and has no group.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    signed = (with_signatures(texts, "text", shingle_words, bands, values_per_band)
              .select("id", F.col("n_shingles").alias("n"), "set_key", "bands").checkpoint())
    linkable = signed.where((F.col("n") > 0) & F.col("id").isNotNull())

    # Documents with equal sets are one from here on, named by their smallest id.
    first = linkable.groupBy("set_key").agg(F.min("id").alias("first"))
    placed = linkable.join(first, "set_key")
    same = placed.where("id != first").select("id", "first")
    member = (placed.where("id = first").dropDuplicates(["set_key"])
              .select("id", "n", F.explode("bands").alias("bucket")))
    hub = (member.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("hub"),
                                        F.count(F.lit(1)).alias("members"))
           .where("members > 1").select("bucket", "hub"))
    shared = member.join(hub, "bucket").checkpoint()
    needed = texts.join(shared.select("id").distinct(), "id").distinct().checkpoint()

    near_size = (100 * F.least("n", "hub.n") >= min_percent * F.greatest("n", "hub.n"))
    others = (shared.where((F.col("id") != F.col("hub.id")) & near_size)
              .select(F.col("hub.id").alias("bucket"), "id", F.lit(1).alias("part")).distinct())
    hubs = others.select("bucket", F.col("bucket").alias("id"), F.lit(0).alias("part")).distinct()
    links = _links(hubs, others, needed, shingle_words, min_percent)
    group = connected(links, "part")

    # Buckets that still hold several components: search across them.
    parts = shared.join(group, "id", "left").select(
        "bucket", "id", F.coalesce("part", "id").alias("part"))
    main = (parts.groupBy("bucket").agg(F.min("part").alias("main"), F.max("part").alias("last"))
            .where("main != last").select("bucket", "main"))
    mixed = parts.join(main, "bucket").checkpoint()
    more = _links(mixed.where("part != main").drop("main"), mixed.drop("main"), needed,
                  shingle_words, min_percent)
    group = connected(more.union(group).union(same), "component")

    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", "n").join(group, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of two words."""
    return near_duplicate_groups(read_rows(spark, root, "documents"), "doc_id", shingle_words=2)
