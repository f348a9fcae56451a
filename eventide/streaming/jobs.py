"""Streaming jobs over the event tables read as file streams.

Each ``*_stream`` function builds the stream from ``root``, runs it to the
end of the available input under a checkpoint in the session's shared
folder (or ``out_dir``), and returns what the stream emitted as a batch
DataFrame.  Calling it again with the same ``out_dir`` resumes the query.
The ``*_of`` functions are the reusable stream transformations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import WHITESPACE, split_tokens
from eventide.operators.ranking import top_n
from eventide.plans.sensors import low_temperature_outputs
from eventide.sources.lines import (
    Parsed, parse_access_log, parse_behavior_lines, parse_key_time,
)
from eventide.sources.tables import stream_table
from eventide.sources.topics import subscribe
from eventide.functions.time import whole_steps, window_bounds
from eventide.operators.lateness import event_timers
from eventide.operators.sequence import position_bucket, running_count
from eventide.operators.stateful import retract_changelog
from eventide.streaming.runner import (
    batch_folder_writer, frontier, move_frontier, read_batches, run_available, work_dir,
)
from eventide.streaming.windows import run_ranked, run_windowed, window_aggregate


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def _valid_rows(parsed: Parsed, out: str) -> DataFrame:
    """The stream of valid rows; lines that do not parse go to ``out/rejects/data``."""
    run_available(parsed.rejects, f"{out}/rejects")
    return parsed.rows


def _behavior_lines(spark: SparkSession, root: str, lines: DataFrame | None,
                    topic: dict | None) -> DataFrame:
    if lines is not None:
        return lines
    if topic is not None:
        return subscribe(spark, topic).withColumnRenamed("position", "line_no")
    return stream_table(spark, root, "behavior_lines")


# ------------------------------------------------------------ ranked windows

def hot_items_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                     lines: DataFrame | None = None, topic: dict | None = None) -> DataFrame:
    """Top three items per sliding hour from a stream of clickstream lines.

    The lines come from ``lines`` (``line_no, value``), else from the topic
    named by ``topic`` settings (see :mod:`eventide.sources.topics`), else
    from the ``behavior_lines`` table read as a file stream.
    """
    src = _behavior_lines(spark, root, lines, topic)
    out_dir = work_dir(spark, "hot_items_stream", out_dir)
    rows = _valid_rows(parse_behavior_lines(src), out_dir).where(F.col("behavior") == "pv")
    return run_ranked(spark, rows, "hot_items_stream", "item_id", 3, 3600.0, 300.0, out_dir=out_dir)


def hot_urls_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Top three URLs per minute sliding by five seconds, five seconds of disorder."""
    out_dir = work_dir(spark, "hot_urls_stream", out_dir)
    log = _valid_rows(parse_access_log(stream_table(spark, root, "access_log_lines")), out_dir)
    return run_ranked(spark, log, "hot_urls_stream", "url", 3, 60.0, 5.0, 5.0, out_dir)


# ------------------------------------------------------------ plain windows

def page_views_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hourly page views, each window emitted once after the watermark passes it."""
    pv = stream_table(spark, root, "user_behavior").where(F.col("behavior") == "pv")
    agg = window_aggregate(pv, [], "ts", 3600.0, 0.0, [_count("pv")])
    return run_windowed(spark, agg, "page_views_stream", ["window_end", "pv"], out_dir)


def unique_visitors_stream(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Exact hourly unique visitors: distinct (window, user) first, then counted."""
    pv = stream_table(spark, root, "user_behavior").where(F.col("behavior") == "pv")
    pairs = (pv.withWatermark("ts", "0 seconds")
             .groupBy(F.window("ts", "1 hour").alias("w"), "user_id").count())
    agg = pairs.groupBy("w").agg(_count("uv")).select(
        F.col("w.end").alias("window_end"), "uv")
    return run_windowed(spark, agg, "unique_visitors_stream", ["window_end", "uv"], out_dir)


def channel_counts_stream(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """Marketing actions per channel and behavior per five seconds, uninstalls excluded."""
    ev = stream_table(spark, root, "marketing_events").where(F.col("behavior") != "UNINSTALL")
    agg = window_aggregate(ev, ["channel", "behavior"], "ts", 5.0, 0.0,
                           [_count("count")])
    return run_windowed(spark, agg, "channel_counts_stream",
                        ["channel", "behavior", "count", "window_end"], out_dir)


def tick_window_counts_stream(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Ten-second counts per key over 'key seconds' lines, five seconds of disorder."""
    out_dir = work_dir(spark, "tick_window_counts_stream", out_dir)
    ticks = _valid_rows(parse_key_time(stream_table(spark, root, "tick_lines")), out_dir)
    agg = window_aggregate(ticks, ["key"], "ts", 10.0, 5.0, [_count("count")])
    return run_windowed(spark, agg, "tick_window_counts_stream",
                        ["key", "window_start", "window_end", "count"], out_dir)


def sensor_window_avg_stream(spark: SparkSession, root: str,
                             out_dir: str | None = None) -> DataFrame:
    """Five-second mean temperature per sensor, five seconds of disorder."""
    r = stream_table(spark, root, "sensor_readings")
    agg = window_aggregate(r, ["sensor_id"], "ts", 5.0, 5.0,
                           [F.avg("temperature").alias("avg")]).withColumnRenamed(
        "sensor_id", "id")
    return run_windowed(spark, agg, "sensor_window_avg_stream",
                        ["id", "avg", "window_start", "window_end"], out_dir)


def sensor_window_min_max_stream(spark: SparkSession, root: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Five-second low and high temperature per sensor, five seconds of disorder."""
    r = stream_table(spark, root, "sensor_readings")
    agg = window_aggregate(r, ["sensor_id"], "ts", 5.0, 5.0,
                           [F.min("temperature").alias("min"),
                            F.max("temperature").alias("max")]).withColumnRenamed(
        "sensor_id", "id")
    return run_windowed(spark, agg, "sensor_window_min_max_stream",
                        ["id", "min", "max", "window_end"], out_dir)


def url_unique_clients_stream(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Per-minute requests and distinct clients per URL on the access-log stream.

    Streams cannot count distinct values directly, so requests are first
    counted per (URL, window, client) and then summed and counted per
    (URL, window): two chained append-mode aggregates under one watermark.
    """
    log = parse_access_log(stream_table(spark, root, "access_log_lines")).rows
    per_client = (log.withWatermark("ts", "5 seconds")
                  .groupBy("url", F.window("ts", "1 minute").alias("w"), "ip")
                  .agg(_count("n")))
    agg = per_client.groupBy("url", "w").agg(F.sum("n").alias("requests"),
                                             _count("clients")).select(
        F.col("w.end").alias("window_end"), "url", "requests", "clients")
    return run_windowed(spark, agg, "url_unique_clients_stream",
                        ["window_end", "url", "requests", "clients"], out_dir)


# ------------------------------------------------------------ joins and totals

def browse_before_buy_of(stream: DataFrame, delay: str = "10 minutes",
                         lookback_seconds: int = 500) -> DataFrame:
    """Stream-stream interval join; watermarks on both sides bound the join state.

    Both sides also join on time buckets as long as the lookback: a purchase
    meets the views of its own bucket and the one before, so a busy user is
    spread over many tasks.
    """
    bucket = lambda ts: whole_steps(F.unix_micros(ts), lookback_seconds * 1_000_000)
    buys = stream.where(F.col("behavior") == "buy").select(
        F.col("user_id").alias("b_user"), F.col("log_offset").alias("buy_offset"),
        F.col("ts").alias("buy_ts"), F.col("item_id").alias("buy_item_id"),
        F.explode(F.array(bucket("ts") - 1, bucket("ts"))).alias("b_bucket")
    ).withWatermark("buy_ts", delay)
    views = stream.where(F.col("behavior") == "pv").select(
        F.col("user_id").alias("v_user"), F.col("log_offset").alias("view_offset"),
        F.col("ts").alias("view_ts"), F.col("item_id").alias("view_item_id"), bucket("ts").alias("v_bucket")
    ).withWatermark("view_ts", delay)
    cond = F.expr(f"b_user = v_user AND b_bucket = v_bucket AND view_ts >= buy_ts - INTERVAL {lookback_seconds} "
                  f"SECONDS AND view_ts <= buy_ts")
    return buys.join(views, cond, "inner").select(
        F.col("b_user").alias("user_id"), "buy_offset", "view_offset", "buy_ts", "view_ts",
        "buy_item_id", "view_item_id")


def browse_before_buy_stream(spark: SparkSession, root: str,
                             out_dir: str | None = None) -> DataFrame:
    """Each purchase with the user's views in the 500 s before it, on a stream."""
    out = work_dir(spark, "browse_before_buy_stream", out_dir)
    run_available(browse_before_buy_of(stream_table(spark, root, "user_behavior")), out)
    return spark.read.parquet(f"{out}/data")


def word_totals_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Word totals kept up to date as lines arrive (update mode).

    Each micro-batch's changed totals are written under its batch id; the
    current table is the latest total per word.
    """
    out = work_dir(spark, "word_totals_stream", out_dir)
    lines = stream_table(spark, root, "text_lines")
    words = lines.select(F.explode(split_tokens(F.col("value"), WHITESPACE)).alias("word"))
    totals = words.groupBy("word").agg(_count("count"))
    run_available(totals, out, output_mode="update",
                  foreach_batch=batch_folder_writer(f"{out}/updates"))
    updates = read_batches(spark, f"{out}/updates", "word string, count long")
    return updates.groupBy("word").agg(F.max_by("count", "batch").alias("count"))


def behavior_topic_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                          lines: DataFrame | None = None, topic: dict | None = None) -> DataFrame:
    """Parse a stream of clickstream lines into a typed table plus a rejects table.

    The lines come from ``lines``, ``topic`` or the table, as in :func:`hot_items_stream`.
    One query writes both tables per micro-batch, each under the batch id,
    so a retried batch neither loses nor duplicates rows.
    """
    out = work_dir(spark, "behavior_topic_ingest", out_dir)
    src = _behavior_lines(spark, root, lines, topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_behavior_lines(batch)
        parsed.rows.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        parsed.rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        batch.unpersist()
    run_available(src.select("line_no", "value"), out, foreach_batch=write)
    return read_batches(spark, f"{out}/rows",
                        "line_no long, user_id long, item_id long, category_id long, "
                        "behavior string, ts timestamp").drop("batch")


# ------------------------------------------------------------------- timers

def tick_event_timer_stream(spark: SparkSession, root: str,
                            out_dir: str | None = None) -> DataFrame:
    """Event-time timers ten seconds after each tick, one per key and time.

    The stream keeps no state: each micro-batch writes its distinct timers, and
    timers set again in a later one are counted once when they are read.
    """
    out = work_dir(spark, "tick_event_timer_stream", out_dir)
    ticks = parse_key_time(stream_table(spark, root, "tick_lines")).rows
    run_available(ticks.select("key", "ts"), out, foreach_batch=batch_folder_writer(
        f"{out}/timers", lambda batch: event_timers(batch, ["key"], "ts", 10.0)))
    return read_batches(spark, f"{out}/timers", "key string, fire_ts timestamp").drop(
        "batch").distinct()


def tick_late_rows_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                          buckets: int | None = None) -> DataFrame:
    """Route tick lines behind the watermark to a late output, as they arrive.

    Lines are spread over hash buckets (by default one per shuffle
    partition) with ``applyInPandasWithState`` and no timeout, the one
    stateful form that still sees late rows together with the current
    watermark; each bucket's rows stream through in Arrow chunks.  A line is late when its time is more than 1 ms
    below the watermark of its micro-batch (zero delay).  Both outputs are
    written per micro-batch; the returned frame is all lines with ``late``.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    out = work_dir(spark, "tick_late_rows_stream", out_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ticks = parse_key_time(stream_table(spark, root, "tick_lines")).rows.withWatermark(
        "ts", "0 seconds")

    def tag(key, batches, state):
        wm_us = state.getCurrentWatermarkMs() * 1000
        for pdf in batches:
            t_us = pdf["_t"]
            yield pdf.assign(late=(wm_us > 0) & (t_us < wm_us - 1000)).drop(columns=["_t"])

    tagged = (ticks.withColumn("_bucket", F.pmod(F.xxhash64("line_no"), F.lit(buckets)))
              .withColumn("_t", F.unix_micros("ts"))
              .groupBy("_bucket")
              .applyInPandasWithState(tag, "_bucket long, line_no long, key string, "
                                      "ts timestamp, late boolean", "unused long",
                                      "append", GroupStateTimeout.NoTimeout)
              .drop("_bucket"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(~F.col("late")).write.mode("overwrite").parquet(
            f"{out}/on_time/batch={batch_id}")
        batch.where(F.col("late")).write.mode("overwrite").parquet(
            f"{out}/late/batch={batch_id}")
        batch.unpersist()
    run_available(tagged, out, foreach_batch=write)
    schema = "line_no long, key string, ts timestamp, late boolean"
    return (read_batches(spark, f"{out}/on_time", schema)
            .unionByName(read_batches(spark, f"{out}/late", schema)).drop("batch"))


def hot_categories_stream(spark: SparkSession, root: str,
                          out_dir: str | None = None) -> DataFrame:
    """Top three categories per sliding hour over the clickstream stream."""
    rows = stream_table(spark, root, "user_behavior").where(
        (F.col("behavior") == "pv") & F.col("category_id").isNotNull())
    return run_ranked(spark, rows, "hot_categories_stream", "category_id", 3, 3600.0, 300.0, out_dir=out_dir)


def window_join_of(creates: DataFrame, payments: DataFrame, size_seconds: float = 10.0,
                   delay: str = "1 minute") -> DataFrame:
    """Stream-stream equi-join on order id and tumbling window start."""
    left = creates.withWatermark("order_ts", delay).withColumn(
        "l_start", window_bounds(F.col("order_ts"), size_seconds)[0]
    ).withColumnRenamed("order_id", "l_order")
    right = payments.withWatermark("payment_ts", delay).withColumn(
        "r_start", window_bounds(F.col("payment_ts"), size_seconds)[0])
    cond = F.expr(f"l_order = order_id AND l_start = r_start AND "
                  f"payment_ts >= order_ts - INTERVAL {int(size_seconds)} SECONDS AND "
                  f"payment_ts <= order_ts + INTERVAL {int(size_seconds)} SECONDS")
    return left.join(right, cond, "inner").select(
        F.col("l_order").alias("order_id"), F.col("l_start").alias("window_start"),
        "order_seq", "payment_seq", "order_ts", "payment_ts")


def order_payment_window_join_stream(spark: SparkSession, root: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Creates and payments of one order sharing a ten-second window, on two streams.

    The time-range condition (implied by sharing a window) lets Spark drop
    join state once both watermarks pass it.
    """
    creates = stream_table(spark, root, "order_events").where(
        F.col("event_type") == "create").select(
        "order_id", F.col("seq").alias("order_seq"), F.col("ts").alias("order_ts"))
    payments = stream_table(spark, root, "payment_events").select(
        "order_id", F.col("seq").alias("payment_seq"), F.col("ts").alias("payment_ts"))
    out = work_dir(spark, "order_payment_window_join_stream", out_dir)
    run_available(window_join_of(creates, payments), out)
    return spark.read.parquet(f"{out}/data")


def allowed_lateness_of(rows: DataFrame, key: str, ts: str, size_seconds: float,
                        delay_seconds: float, lateness_seconds: float, out: str) -> DataFrame:
    """Window firings with allowed lateness on a stream: ``key, window_end, kind, count``.

    The frontier is the latest time of the micro-batches so far, less the delay.
    A window fires ``first`` in the micro-batch that moves the frontier to its
    end, then ``update`` for each row that comes before its lateness has passed.
    Open windows are kept in ``out/windows``, one row for each key and window.
    """
    delay, lateness = int(delay_seconds * 1_000_000), int(lateness_seconds * 1_000_000)
    state = f"{key} string, window_end timestamp, held long, new long, fired boolean, fires boolean"

    def write(batch: DataFrame, number: int) -> None:
        session, used = batch.sparkSession, batch.persist()
        before = frontier(session, f"{out}/clock", number)
        now = move_frontier(session, f"{out}/clock", number, used.agg(F.max(F.unix_micros(ts))).first()[0])

        def passed(latest: int | None, wait: int = 0):
            return F.lit(False) if latest is None else F.unix_micros("window_end") <= latest - delay - wait
        new = (used.select(key, window_bounds(F.col(ts), size_seconds)[1].alias("window_end"))
               .groupBy(key, "window_end").agg(_count("new"))
               .select(key, "window_end", F.lit(0).cast("long").alias("held"), "new", F.lit(False).alias("fired")))
        stored = read_batches(session, f"{out}/windows", state)
        kept = stored.where(F.col("batch") == number - 1).select(
            key, "window_end", (F.col("held") + F.col("new")).alias("held"), F.lit(0).cast("long").alias("new"),
            (F.col("fired") | F.col("fires")).alias("fired"))
        (new.unionByName(kept).where(~passed(before, lateness)).groupBy(key, "window_end")
         .agg(F.sum("held").alias("held"), F.sum("new").alias("new"), F.bool_or("fired").alias("fired"))
         .withColumn("fires", ~F.col("fired") & passed(now))
         .write.mode("overwrite").parquet(f"{out}/windows/batch={number}"))
        used.unpersist()
        total = F.col("held") + F.col("new")
        counts = F.when(F.col("fires"), F.array(total)).when(
            F.col("fired") & (F.col("new") > 0), F.sequence(F.col("held") + 1, total))
        (session.read.schema(state).parquet(f"{out}/windows/batch={number}")
         .select(key, "window_end", F.when(F.col("fires"), "first").otherwise("update").alias("kind"),
                 F.explode(counts).alias("count"))
         .write.mode("overwrite").parquet(f"{out}/fired/batch={number}"))
    run_available(rows.select(key, ts), out, foreach_batch=write)
    return read_batches(rows.sparkSession, f"{out}/fired",
                        f"{key} string, window_end timestamp, kind string, count long").drop("batch")


def tick_allowed_lateness_stream(spark: SparkSession, root: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Allowed-lateness firings over the tick stream (size, delay, lateness 5 s)."""
    ticks = parse_key_time(stream_table(spark, root, "tick_lines")).rows
    out = work_dir(spark, "tick_allowed_lateness_stream", out_dir)
    return allowed_lateness_of(ticks, "key", "ts", 5.0, 5.0, 5.0, out)


def sensor_count_changelog_stream(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Log of changes of each sensor's count of readings, in arrival order.

    Each reading withdraws the count so far and adds the next one.  Only the
    counts are kept between micro-batches; within one, readings are numbered
    in buckets, so a busy sensor is spread over tasks.
    """
    out = work_dir(spark, "sensor_count_changelog_stream", out_dir)
    schema = "sensor_id string, before long"

    def write(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, batch.select("seq", "sensor_id").persist()
        kept = (session.read.schema(schema).parquet(f"{out}/counts/batch={batch_id - 1}")
                if batch_id else session.createDataFrame([], schema))
        counted = running_count(rows, ["sensor_id"], [F.col("seq")], "here", position_bucket(rows, "seq"))
        total = F.col("here") + F.coalesce("before", F.lit(0))
        changes = retract_changelog(counted.join(kept, "sensor_id", "left").withColumn("total", total),
                                    "total", ["seq", "sensor_id"])
        changes.write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")
        (kept.unionByName(rows.groupBy("sensor_id").agg(_count("before")))
         .groupBy("sensor_id").agg(F.sum("before").alias("before"))
         .write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}"))
        rows.unpersist()
    run_available(stream_table(spark, root, "sensor_readings"), out, foreach_batch=write)
    return read_batches(spark, f"{out}/changes",
                        "seq long, sensor_id string, is_add boolean, count long").drop("batch")


def sensor_continuous_count_stream(spark: SparkSession, root: str,
                                   out_dir: str | None = None,
                                   sensor: str = "sensor_1") -> DataFrame:
    """Readings of one sensor counted as they arrive (update mode).

    Each micro-batch writes the changed count under its batch id; the
    current value is the latest one.
    """
    out = work_dir(spark, "sensor_continuous_count_stream", out_dir)
    counts = (stream_table(spark, root, "sensor_readings")
              .where(F.col("sensor_id") == sensor).groupBy("sensor_id")
              .agg(_count("count")).select(F.col("sensor_id").alias("id"), "count"))
    run_available(counts, out, output_mode="update",
                  foreach_batch=batch_folder_writer(f"{out}/updates"))
    updates = read_batches(spark, f"{out}/updates", "id string, count long")
    return updates.groupBy("id").agg(F.max_by("count", "batch").alias("count"))


def sensor_low_temp_alerts_stream(spark: SparkSession, root: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Alerts on readings below freezing, as they arrive, however late.

    Every reading goes to ``readings`` and every alert to ``alerts``, each under
    its micro-batch's id.  Returns the alerts.
    """
    out = work_dir(spark, "sensor_low_temp_alerts_stream", out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        readings, alerts = low_temperature_outputs(batch.persist())
        readings.write.mode("overwrite").parquet(f"{out}/readings/batch={batch_id}")
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        batch.unpersist()
    run_available(stream_table(spark, root, "sensor_readings"), out, foreach_batch=write)
    return read_batches(spark, f"{out}/alerts", "seq long, sensor_id string, ts timestamp, "
                                                "temperature double, alert string").drop("batch")


def sensor_top2_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each sensor's two highest temperatures, kept up to date by a log of changes.

    A micro-batch's own top two meet those kept so far (``top``, two rows a
    sensor).  What no longer holds is withdrawn in ``changes`` and what is new is
    added.  Returns additions less withdrawals.
    """
    out = work_dir(spark, "sensor_top2_stream", out_dir)
    columns = ["sensor_id", "temperature", "rank"]
    schema = "sensor_id string, temperature double, rank long"

    def best(rows: DataFrame) -> DataFrame:
        return top_n(rows.select("sensor_id", "temperature"), ["sensor_id"],
                     [F.desc("temperature")], 2)

    def write(batch: DataFrame, batch_id: int) -> None:
        session, here = batch.sparkSession, f"{out}/top/batch={batch_id}"
        kept = (session.read.schema(schema).parquet(f"{out}/top/batch={batch_id - 1}")
                if batch_id else session.createDataFrame([], schema))
        best(best(batch).unionByName(kept)).write.mode("overwrite").parquet(here)
        now = session.read.schema(schema).parquet(here)
        changes = (now.withColumn("change", F.lit(1)).union(kept.withColumn("change", F.lit(-1)))
                   .groupBy(*columns).agg(F.sum("change").alias("change")).where("change != 0"))
        changes.select(*columns, (F.col("change") > 0).alias("is_add")).write.mode(
            "overwrite").parquet(f"{out}/changes/batch={batch_id}")
    readings = stream_table(spark, root, "sensor_readings")
    run_available(readings.where(F.col("temperature").isNotNull()), out, foreach_batch=write)
    log = read_batches(spark, f"{out}/changes", f"{schema}, is_add boolean")
    return log.groupBy(*columns).agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias(
        "left")).where("left > 0").drop("left")

