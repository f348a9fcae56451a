"""Top-N per group and the printable ranking report.

``top_n`` is ``row_number() <= n`` over a window partitioned by the group.
Spark plans it as a ``WindowGroupLimit`` that keeps only ``n`` rows per
group in every map task before the shuffle, so a group with millions of
candidates ships ``n`` rows per task, not all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import format_utc


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group by ``order`` and number them 1..n.

    ``order`` must end in a unique tie-breaker for a deterministic result.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("long"))
            .where(F.col(rank) <= n))


def ranking_report(ranked: DataFrame, group: str, rank: str,
                   line: Column, title: str = "window end: ") -> DataFrame:
    """One text block per group: a title line, then one ``line`` per rank.

    Lines are joined by ``\\n`` with no trailing newline; ranks ascend.  The
    group holds at most ``n`` ranked rows, so gathering them is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"),
                                                   line.alias("t"))))
    return (ranked.groupBy(group)
            .agg(entries.alias("_e"))
            .select(group, F.concat_ws(
                "\n", F.concat(F.lit(title), format_utc(F.col(group))),
                F.transform("_e", lambda e: e["t"])).alias("report")))
