"""Keyed state machines in batch, split into independent segments.

A per-key state machine (a reconciliation queue, say) reads its
rows in order.  Running it per key would put a hot key in one task, so each
operator first finds *reset points*: rows after which the state is known
no matter what came before (a quiet gap longer than the tolerance empties
a matching queue).  Reset points cut each
key's rows into segments that start from a known state; the segment id is a
running count of resets (see :mod:`eventide.operators.sequence`), and each
``(key, segment)`` runs the machine (see :mod:`eventide.operators.machines`) over
hash-partitioned, sorted segments in one ``mapInPandas`` pass.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.machines import Machine, Reconcile
from eventide.operators.sequence import (
    previous_row, running_agg, time_bucket, time_bucket_seconds,
)


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


_END_OF_INPUT = 1 << 62


def run_segments(prepared: DataFrame, key: str, order: list[str], fields: list[str],
                 machine: type[Machine], output_schema: str) -> DataFrame:
    """Run ``machine`` over each ``(key, _segment)`` of ``prepared`` in order.

    ``prepared`` holds ``key``, ``_segment``, ``_t`` (event time in
    microseconds), the ``order`` tie-breakers and ``fields``.  Segments are
    hash-partitioned and sorted within partitions, then one ``mapInPandas``
    pass walks each partition, so the cost per segment is a few Python
    calls rather than a task-side group.  A segment spanning Arrow batches
    keeps its machine across them.
    """
    names = [f.strip().split()[0] for f in output_schema.split(",")]
    cols = list(dict.fromkeys([key, "_segment", "_t", *order, *fields]))
    ordered = (prepared.select(*cols).repartition(key, "_segment")
               .sortWithinPartitions(key, "_segment", "_t", *order))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, m = None, None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                seg = (rec[key], rec["_segment"])
                if seg != current:
                    if m is not None:
                        out.extend((current[0], *o) for o in m.flush(_END_OF_INPUT))
                    current = seg
                    m = machine()
                row = {f: (None if isinstance(v, float) and v != v else v)
                       for f, v in rec.items()}
                row["t"] = int(row.pop("_t"))
                out.extend((current[0], *o) for o in m.step(row))
            if out:
                yield pd.DataFrame(out, columns=names)
        if m is not None:
            tail = [(current[0], *o) for o in m.flush(_END_OF_INPUT)]
            if tail:
                yield pd.DataFrame(tail, columns=names)
    return ordered.mapInPandas(run, output_schema)


def keyed_process(df: DataFrame, key: str, ts: str, order: list[str], fields: list[str],
                  machine: type[Machine], output_schema: str,
                  segment: str | None = None) -> DataFrame:
    """Run a user state machine over each key's rows in ``(ts, *order)`` order.

    ``machine`` subclasses :class:`eventide.operators.machines.Machine`;
    ``output_schema`` starts with the key column.  Without ``segment`` a key
    is one sequence (one task per key); pass a column of reset-point
    segments, as :func:`reconcile` does, to split hot keys.
    """
    seg = F.col(segment) if segment else F.lit(0).cast("long")
    prepared = df.select(key, seg.alias("_segment"), F.unix_micros(F.col(ts)).alias("_t"),
                         *[c for c in dict.fromkeys([*order, *fields]) if c != ts])
    return run_segments(prepared, key, order, fields, machine, output_schema)


def resumable_process(df: DataFrame, key: str, ts: str, order: list[str], fields: list[str],
                      machine: type[Machine], output_schema: str, until: int) -> DataFrame:
    """:func:`keyed_process` up to the time ``until``, to go on from later.

    Machines are flushed at ``until``, in microseconds.  Adds ``_state``: it is
    null in results, and rows that hold it are the states of keys that are not
    done.  Such rows, given again ahead of a key's later ones, continue it.
    """
    names = [f.split()[0] for f in output_schema.split(",")] + ["_state"]
    inner = list(dict.fromkeys([*order, *fields]))
    rows = (df.select(key, "_state", F.unix_micros(ts).alias("_t"), *(c for c in inner if c != ts))
            .repartition(key).sortWithinPartitions(key, F.col("_state").isNull(), "_t", *order))

    def end(current: object, m: Machine) -> Iterator[tuple]:
        yield from ((current, *o, None) for o in m.flush(until))
        if m.state:
            yield (current, *[None] * (len(names) - 2), json.dumps(m.state))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, m = None, None
        for pdf in batches:
            out = []
            for row in pdf.astype(object).where(pdf.notna(), None).to_dict("records"):
                if m is None or row[key] != current:
                    if m is not None:
                        out.extend(end(current, m))
                    current, m = row[key], machine()
                if row["_state"]:
                    m.state = json.loads(row["_state"])
                else:
                    out.extend((current, *o, None) for o in m.step(row | {"t": int(row["_t"])}))
            yield pd.DataFrame(out, columns=names)
        if m is not None:
            yield pd.DataFrame(end(current, m), columns=names)
    return rows.mapInPandas(run, f"{output_schema}, _state string")


def co_process(left: DataFrame, right: DataFrame, key: str, ts: str, order: list[str],
               fields: list[str], machine: type[Machine], output_schema: str,
               segment: str | None = None) -> DataFrame:
    """:func:`keyed_process` over two inputs sharing per-key state.

    Rows carry ``_side`` (0 left, 1 right), which ties go by after ``ts``.
    """
    both = left.withColumn("_side", F.lit(0)).unionByName(
        right.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    return keyed_process(both, key, ts, ["_side", *order],
                         list(dict.fromkeys(["_side", *fields])), machine, output_schema,
                         segment)


# -------------------------------------------------------------- reconciliation

def reconcile(left: DataFrame, right: DataFrame, key: str, ts: str, seq: str,
              tolerance_seconds: float = 5.0, bucket_seconds: float | None = None
              ) -> DataFrame:
    """Pair left and right rows of equal key, oldest first, within a tolerance.

    Rows of both sides are taken in ``(ts, side, seq)`` order (left first on
    ties).  Each row pairs with the oldest waiting row of the other side
    whose time is at least its own minus the tolerance, else it waits; an
    unpaired row is reported at its time plus the tolerance.  Returns
    ``key, status, order_seq, payment_seq, ts`` with status ``matched``,
    ``unmatched_order`` or ``unmatched_payment``; every input row appears once.

    A gap longer than the tolerance between consecutive rows of a key
    empties both queues, so segments split there.
    """
    tol = _micros(tolerance_seconds)
    rows = (left.select(key, ts, seq, F.lit(0).alias("_side"))
            .unionByName(right.select(key, ts, seq, F.lit(1).alias("_side"))))
    order = [F.col(ts), F.col("_side"), F.col(seq)]
    bucket = time_bucket(ts, bucket_seconds or time_bucket_seconds(rows, ts))
    rows = previous_row(rows, [key], order, [ts], bucket, prefix="_prev_")
    gap = F.coalesce(F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_prev_{ts}")) > tol,
                     F.lit(True)).cast("long")
    rows = running_agg(rows, [key], order, gap, "sum", "_segment", bucket)
    prepared = rows.select(key, "_segment", F.unix_micros(F.col(ts)).alias("_t"),
                           "_side", seq)

    class Matcher(Reconcile):
        tolerance_us = tol

    out = run_segments(prepared, key, ["_side", seq], ["_side", seq], Matcher,
                       f"{key} long, status string, order_seq long, payment_seq long, "
                       f"_ts long")
    return out.select(key, "status", "order_seq", "payment_seq",
                      F.timestamp_micros("_ts").alias("ts"))


# ------------------------------------------------------------------ changelog

def retract_changelog(counted: DataFrame, count_col: str, keep: list[str]) -> DataFrame:
    """Turn a running count into retract/add changes.

    The first row of a key adds count 1; each later row with running count
    ``c`` retracts ``c - 1`` and adds ``c``.
    """
    c = F.col(count_col)
    changes = F.when(c == 1, F.array(F.struct(F.lit(True).alias("is_add"),
                                              c.alias("count")))).otherwise(
        F.array(F.struct(F.lit(False).alias("is_add"), (c - 1).alias("count")),
                F.struct(F.lit(True).alias("is_add"), c.alias("count"))))
    return counted.select(*keep, F.explode(changes).alias("_ch")).select(
        *keep, "_ch.is_add", F.col("_ch.count").cast("long").alias("count"))

