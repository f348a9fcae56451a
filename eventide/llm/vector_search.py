"""Exact top-k inner products over whole-number vectors.

Candidates are dealt into shards and queries into blocks.  A task searches one
shard for one block: it builds a ball tree over the shard and opens balls in the
order of the largest inner product they could hold.  A ball, with all below it,
is skipped for every query whose k-th best score is beyond that bound.  The search runs twice:
first each block meets one shard, and the k-th scores found there are handed to
all other shards, which can skip from the start.
"""

from __future__ import annotations

from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.words import read_rows
from eventide.session import checkpoint_root

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 512
_NONE = np.iinfo(np.int64).min


class Ball(NamedTuple):
    """A ball around some rows; an inner node has two halves, a leaf has none."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    halves: tuple[Ball, ...]


def ball_tree(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """Balls over ``rows``, cut in halves along the line between two far points."""
    part = vectors[rows]
    center = part.mean(axis=0)
    distance = ((part - center) ** 2).sum(axis=1)
    halves: tuple[Ball, ...] = ()
    if len(rows) > LEAF_ROWS:
        far = part[distance.argmax()]
        other = part[((part - far) ** 2).sum(axis=1).argmax()]
        order, half = np.argsort(part @ (other - far), kind="stable"), len(rows) // 2
        halves = tuple(ball_tree(vectors, rows[x]) for x in (order[:half], order[half:]))
    return Ball(rows, center, float(np.sqrt(distance.max(initial=0))), halves)


def search_shard(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int, visited: list[int] | None = None) -> tuple[np.ndarray, ...]:
    """Up to ``k`` best rows of ``vectors`` (sorted by id) for each query.

    ``least`` is a score that k other candidates are known to reach.  Returns
    query numbers, vector rows and scores.  Scores are whole and exact as long
    as they stay below 2**48.  ``visited`` takes the number of rows of each ball
    that was opened.
    """
    n = len(ids)
    # Score and row in one number: larger is better, ties go to the smaller id.
    best = np.full((len(queries), k), _NONE)
    floor = np.where(least == _NONE, _NONE, least * n)
    lengths = np.linalg.norm(queries, axis=1)
    agenda: list[tuple] = []

    def offer(ball: Ball, asking: np.ndarray) -> None:
        """Put a ball on the agenda for the queries that it could still help."""
        bound = queries[asking] @ ball.center + lengths[asking] * ball.radius
        most = np.floor(bound * (1 + 1e-9 * np.sign(bound)) + 1e-3).astype(np.int64) * n + n - 1
        hopeful = most >= np.maximum(best[asking, -1], floor[asking])
        if hopeful.any():
            heappush(agenda, (-most[hopeful].max(), ball.rows[0], len(ball.rows), ball,
                              asking[hopeful], most[hopeful]))

    offer(ball_tree(vectors, np.arange(n)), np.arange(len(queries)))
    while agenda:
        *_, ball, asking, most = heappop(agenda)
        goal = np.maximum(best[:, -1], floor)
        asking = asking[most >= goal[asking]]
        if not len(asking):
            continue
        if visited is not None:
            visited.append(len(ball.rows))
        if ball.halves:
            for half in ball.halves:
                offer(half, asking)
            continue
        rows = ball.rows
        score = np.rint(queries[asking] @ vectors[rows].T).astype(np.int64) * n + (n - 1 - rows)
        score[query_ids[asking, None] == ids[rows]] = _NONE
        better = (score >= goal[asking, None]).any(axis=1)
        found = np.concatenate([best[asking[better]], score[better]], axis=1)
        best[asking[better]] = -np.sort(-np.partition(found, -k, axis=1)[:, -k:], axis=1)
    query, place = np.nonzero((best != _NONE) & (best >= floor[:, None]))
    value = best[query, place]
    return query, n - 1 - value % n, value // n


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if one is missing or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(queries: DataFrame, vectors: DataFrame, id_col: str, vector_col: str,
                       k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Columns: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``.  Both
    inputs hold whole-number ids and vectors of one length.  A query never finds
    its own id.  Ties go to the smaller id.  Rows without id or vector take no
    part; rows with the same id and vector count once, and an id with several
    vectors is found by its best one.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    tidy = lambda rows: (rows.select(F.col(id_col).cast("long").alias("id"),
                                     F.col(vector_col).alias("vector")).dropna().distinct())
    candidates, asked = tidy(vectors).checkpoint(), tidy(queries).checkpoint()
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = candidates.select("*", deal(shards).alias("shard"), to_all(blocks).alias("block"))
    home = F.col("shard") == F.col("block") % shards

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().astype(
            float).reshape(t.num_rows, -1)
        result = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            asked_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            least = left["least"].fill_null(int(_NONE)).to_numpy()
            query, row, score = search_shard(matrix(left), asked_ids, least, matrix(right), ids, k)
            result = [asked_ids[query], ids[row], score]
        return pa.table(dict(zip(("query_id", "id", "score"), result)))

    def searched(questions: DataFrame, where: Column) -> DataFrame:
        dealt = (questions.withColumn("block", deal(blocks))
                 .withColumn("shard", to_all(shards)).where(where))
        return (dealt.groupBy("block", "shard").cogroup(cells.where(where).groupBy("block", "shard"))
                .applyInArrow(search, "query_id bigint, id bigint, score bigint")
                .groupBy("query_id", "id").agg(F.max("score").alias("score")))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    near = ranked(searched(asked.withColumn("least", F.lit(None).cast("long")), home)).checkpoint()
    least = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"),
                                                  F.col("score").alias("least"))
    far = searched(asked.join(least, "id", "left"), ~home)
    every = near.drop("rank").union(far).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return ranked(every).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_rows(spark, root, "embeddings").select(
        "vec_id", whole_vector(F.col("embedding"), 64).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "vector", 20)
