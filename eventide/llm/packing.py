"""Best-fit packing of documents into training sequences of several lengths.

A sequence costs a fixed amount, its length, and a part that grows with the
square of its length, as attention does.  Pieces are placed from long to short:
each goes where the least room is left; if it fits nowhere, the length that
costs least for what it can still take is opened.  At the end each sequence
shrinks to the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.token_counts import with_token_counts
from eventide.llm.words import read_rows
from eventide.session import checkpoint_root

CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces packed together, about.  Larger groups fill a little better.
GROUP_PIECES = 20_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on one sequence of this length."""
    return 256 + capacity + capacity ** 2 / 32768


def best_fit(lengths: np.ndarray,
             capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset in it and its capacity, for lengths sorted from long to short."""
    rest = np.cumsum(lengths[::-1])[::-1].tolist()  # tokens not yet placed
    room: list[tuple[int, int]] = []  # of each open sequence
    opened: list[int] = []
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left = min((c for c in capacities if c >= length),
                       key=lambda c: sequence_cost(c) / min(c, rest[i]))
            number = len(opened)
            opened.append(left)
        bins[i], offsets[i] = number, opened[number] - left
        if left > length:
            insort(room, (left - length, number))
    filled = np.bincount(bins, weights=lengths, minlength=len(opened))
    sizes = np.array(capacities)[np.searchsorted(capacities, filled)] if len(opened) else filled
    return bins, offsets, sizes[bins] if len(bins) else bins


def pack(items: DataFrame, id_col: str, length_col: str = "n_tokens",
         capacities: tuple[int, ...] = CAPACITIES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every token of every document in a sequence.

    Documents longer than the largest capacity are cut.  One row a piece:
    ``id_col``, ``start`` (its first token in the document), ``length``,
    ``sequence_id``, ``offset`` (in the sequence) and ``capacity``.  A document
    without tokens (or with a null length) has one row of length 0 and no
    sequence.  Rows that share an id are packed one by one.
    """
    capacities = tuple(sorted(capacities))
    largest = capacities[-1]
    checkpoint_root(items.sparkSession)
    length = F.coalesce(F.col(length_col).cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(length - 1, F.lit(0)), F.lit(largest))
    pieces = (items.select(F.col(id_col).alias("id"), length.alias("total"),
                           F.explode(starts).alias("start"))
              .select("id", "start", F.least(F.col("total") - F.col("start"), F.lit(largest))
                      .alias("length")).checkpoint())
    groups = max(1, -(-pieces.count() // group_pieces))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values(["length", "id", "start"], ascending=[False, True, True],
                                 kind="stable")
        bins, offsets, sizes = best_fit(rows["length"].to_numpy(), capacities)
        return rows.assign(sequence_id=rows["part"] * 2**32 + bins, offset=offsets,
                           capacity=sizes).drop(columns="part")

    # The checkpoint fixes the order of rows, so a repeated task draws the same groups.
    full = pieces.withColumn("part", F.floor(F.rand(11) * groups)).where("length > 0")
    placed = full.groupBy("part").applyInPandas(
        place, f"id {pieces.schema['id'].dataType.simpleString()}, start bigint, length bigint, "
               "sequence_id bigint, offset bigint, capacity bigint")
    empty = pieces.where("length <= 0").select("id", "start", F.lit(0).cast("long").alias("length"))
    return (placed.unionByName(empty, allowMissingColumns=True)
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences, by its token count."""
    docs = read_rows(spark, root, "documents").select("doc_id", "text")
    return pack(with_token_counts(docs).drop("text"), "doc_id")
