"""Order-dependent jobs on streams, run piece by piece in event-time order.

Rows arrive late and out of order.  Each micro-batch writes its rows to a table;
when all inputs have moved ``delay`` past a time, the rows up to it are released
and the batch form of the job runs on them, with its buckets and segments, so no
task holds all rows of a key.  A few rows a key are carried over: those that a
later row can still belong to.  Results become certain, and are written, when
no later row can change them.

Everything a micro-batch writes is named by its number and made from what the
one before it left, so a repeated micro-batch replaces its own work, and a
stopped job goes on where it was.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.machines import Machine
from eventide.operators.stateful import resumable_process
from eventide.streaming.runner import read_batches, run_available, work_dir

#: Microseconds of the years 1 and 10000: before the first and after the last row.
START, END = -62_135_596_800_000_000, 253_402_300_800_000_000
#: Number under which the end of input is written.
_LAST = 1 << 62


class OrderedJob(NamedTuple):
    """A job on rows in event-time order that can stop anywhere and go on later.

    ``find(rows, until)`` gives results from the released and the carried rows;
    ``until`` is the time up to which rows were released, in microseconds.  The
    timestamp column ``time`` of a result says when it is certain: it must not
    change by rows later than that.  ``carry(rows, open, until)`` gives the
    rows to see again next time, with the columns of ``rows``; ``open`` holds
    the results that are not certain yet.
    """

    find: Callable[[DataFrame, int], DataFrame]
    time: str
    carry: Callable[[DataFrame, DataFrame, int], DataFrame]


class _Progress(NamedTuple):
    until: int
    latest: dict[str, int]   # by input
    waiting: dict[str, int]  # latest row of each micro-batch that still has rows to release


def at(micros: int) -> Column:
    """A time as a constant."""
    return F.timestamp_micros(F.lit(micros))


def run_ordered(spark: SparkSession, inputs: list[DataFrame], job: OrderedJob, name: str,
                delay_seconds: float, ts: str = "ts", out_dir: str | None = None,
                finish: bool = True) -> DataFrame:
    """Run ``job`` on the streams ``inputs`` and return all its certain results.

    Rows carry ``_input``, the number of their stream.  A row that is more than
    ``delay_seconds`` behind an earlier one of its stream may be ignored, as are
    rows without a time.  With ``finish``, the data at hand are taken as all
    there are, and everything waiting is released; otherwise a later run with
    the same ``out_dir`` goes on from there.
    """
    out, delay = work_dir(spark, name, out_dir), int(delay_seconds * 1_000_000)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [s.withColumn("_input", F.lit(i)) for i, s in enumerate(inputs)])

    def read(session: SparkSession, kind: str, *numbers: int | str) -> DataFrame:
        return session.read.schema(rows.schema).parquet(*(f"{out}/{kind}/{n}" for n in numbers))

    def advance(session: SparkSession, number: int, before: _Progress, now: _Progress) -> None:
        released = (read(session, "arrived", *now.waiting) if now.waiting
                    else session.createDataFrame([], rows.schema)).where(
            (F.col(ts) > at(before.until)) & (F.col(ts) <= at(now.until)))
        if before.until > START:
            released = released.unionByName(read(session, "carried", before_number(number, session)))
        found = job.find(released, now.until)
        path = f"{out}/found/batch={number}"
        found.withColumn("certain", (F.col(job.time) > at(before.until))
                         & (F.col(job.time) <= at(now.until))).write.mode("overwrite").parquet(path)
        still_open = session.read.schema(found.schema).parquet(path).where(F.col(job.time) > at(now.until))
        if number != _LAST:
            (job.carry(released, still_open, now.until).select(rows.columns)
             .write.mode("overwrite").parquet(f"{out}/carried/{number}"))
        left = {n: t for n, t in now.waiting.items() if t > now.until}
        session.createDataFrame([(json.dumps(now._replace(waiting=left)),)], "progress string").write.mode(
            "overwrite").parquet(f"{out}/progress/batch={number}")

    def before_number(number: int, session: SparkSession) -> int:
        if number != _LAST:
            return number - 1
        done = read_batches(session, f"{out}/progress", "progress string").where(F.col("batch") < _LAST)
        return done.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def progress(session: SparkSession, number: int) -> _Progress:
        if number < 0:
            return _Progress(START, {}, {})
        return _Progress(*json.loads(session.read.parquet(f"{out}/progress/batch={number}").first()[0]))

    def write(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{out}/arrived/{number}")
        seen = {str(r["_input"]): r["latest"] for r in read(session, "arrived", number).groupBy(
            "_input").agg(F.max(F.unix_micros(ts)).alias("latest")).collect() if r["latest"] is not None}
        before = progress(session, number - 1)
        latest = {i: max(t) for i in {*seen, *before.latest}
                  if (t := [x[i] for x in (seen, before.latest) if i in x])}
        until = min(latest.values()) - delay if len(latest) == len(inputs) else START
        waiting = before.waiting | ({str(number): max(seen.values())} if seen else {})
        advance(session, number, before, _Progress(max(until, before.until), latest, waiting))

    run_available(rows, out, foreach_batch=write)
    if finish:
        before = progress(spark, before_number(_LAST, spark))
        advance(spark, _LAST, before, before._replace(until=END))
    found = spark.read.parquet(f"{out}/found")
    return found.where("certain").drop("certain", "batch")


def run_machine(spark: SparkSession, inputs: list[DataFrame], machine: type[Machine], key: str,
                order: list[str], fields: list[str], output_schema: str, name: str,
                delay_seconds: float, ts: str = "ts", out_dir: str | None = None,
                finish: bool = True) -> DataFrame:
    """Run a user's state machine on each key's rows, of one or several streams.

    A key's machine sees its rows one after another, so only its state is kept
    in memory and carried over.  Arguments are those of
    :func:`eventide.operators.stateful.keyed_process` and :func:`run_ordered`;
    ``_input`` can be one of ``fields`` and ``order``.
    """
    def find(rows: DataFrame, until: int) -> DataFrame:
        made = resumable_process(rows, key, ts, order, fields, machine, output_schema, until)
        return made.withColumn("_at", at(until) + F.when(F.col("_state").isNull(), F.expr("INTERVAL 0 SECOND"))
                               .otherwise(F.expr("INTERVAL 1 SECOND")))

    def carry(rows: DataFrame, still_open: DataFrame, until: int) -> DataFrame:
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema
                 if f.name not in (key, ts, "_state")]
        return still_open.select(key, "_state", at(until).alias(ts), *empty)

    inputs = [s.withColumn("_state", F.lit(None).cast("string")) for s in inputs]
    return run_ordered(spark, inputs, OrderedJob(find, "_at", carry), name, delay_seconds, ts, out_dir,
                       finish).drop("_state", "_at")
