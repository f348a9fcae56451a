"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with ``m``, the smallest of ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least.select("u", F.least("u", "m").alias("m")), "u")


def _measure(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first())


def connected(links: DataFrame, name: str) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``name``.

    ``links`` holds two whole-number ids a row.  Two steps alternate until
    nothing changes: every node points its larger neighbours, then its smaller
    ones, to the smallest node it knows.  That takes about as many passes as
    the logarithm of the largest component.  Each pass is checkpointed.
    """
    links = links.toDF("u", "v").where("u != v").distinct().checkpoint()
    before = None
    while before != (before := _measure(links)):
        both = links.union(links.select("v", "u"))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u != v").select(F.greatest("u", "v").alias("u"),
                                            F.least("u", "v").alias("v")).distinct()
        small = _smallest(down)
        links = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(small.select("u", F.col("m").alias("v")))
                 .where("u != v").distinct().checkpoint())
    return links.select(F.col("u").alias("id"), F.col("v").alias(name))
