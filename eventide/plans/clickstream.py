"""Shop clickstream jobs: hot items, page views, unique visitors, browse-before-buy.

Input is ``user_behavior`` (typed rows) or ``behavior_lines`` (raw CSV text).
Behaviour values are compared exactly: ``'PV'`` and ``'pv '`` are not page
views.  Every row counts, redelivered copies and late rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.joins import interval_join
from eventide.operators.ranking import ranking_report, top_n
from eventide.operators.windows import sliding_count, tumbling_agg
from eventide.sources.lines import ingest, lines_of, parse_behavior_lines
from eventide.sources.tables import read_table
from eventide.operators.sequence import previous_row, running_agg, scan_by_key_size
from eventide.session import shared_dir

HOUR = 3600.0
FIVE_MINUTES = 300.0


def page_view_rows(behavior: DataFrame) -> DataFrame:
    return behavior.where(F.col("behavior") == "pv")


def hot_items_of(rows: DataFrame, size: float = HOUR, slide: float = FIVE_MINUTES,
                 n: int = 3, key: str = "item_id") -> DataFrame:
    """Top ``n`` keys by count per sliding window: ``window_end, key, count, rank``."""
    counts = sliding_count(rows.select(key, "ts"), [key], "ts", size, slide, top=n)
    ranked = top_n(counts, ["window_end"], [F.desc("count"), F.asc(key)], n)
    return ranked.select("window_end", key, "count", "rank")


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed items per one-hour window sliding by five minutes."""
    return hot_items_of(page_view_rows(read_table(spark, root, "user_behavior")))


def hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """The three most viewed categories per one-hour window sliding by five minutes."""
    rows = page_view_rows(read_table(spark, root, "user_behavior")).where(
        F.col("category_id").isNotNull())
    return hot_items_of(rows, key="category_id")


# One statement: hopping counts built from five-minute pane counts (each
# pane adds its count to the twelve one-hour windows containing it), a row
# number per window end, and the rank filter.  Panes are dealt by item and
# stretch of time (a pane near a border to both), so that adding them up
# shuffles nothing more.  The count of a window's n-th item among those seen in
# its last pane is a floor; panes of items with fewer views around them than the
# floors of all their windows are left out before they are added up.
HOT_ITEMS_VIEW_SQL = """
WITH panes AS (
  SELECT item_id, floor(unix_micros(ts) / {slide_us}) AS pane, COUNT(*) AS pane_count
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY item_id, floor(unix_micros(ts) / {slide_us})
), dealt AS (
  SELECT /*+ REPARTITION(item_id, part) */ item_id, part, pane, pane_count
  FROM panes
  LATERAL VIEW explode(sequence(floor((pane + 1) / {stretch}),
                                floor((pane + {panes_per_window}) / {stretch}))) parts AS part
), last_counts AS (
  SELECT pane, part, SUM(pane_count) OVER (
           PARTITION BY item_id, part ORDER BY pane
           RANGE BETWEEN {reach} PRECEDING AND CURRENT ROW) AS item_count
  FROM dealt
), item_counts AS (
  SELECT pane, item_count, COUNT(*) AS items
  FROM last_counts
  WHERE part = floor((pane + 1) / {stretch})
  GROUP BY pane, item_count
), floors AS (
  SELECT pane, MAX(CASE WHEN as_many >= {n} THEN item_count END) AS least
  FROM (SELECT pane, item_count,
               SUM(items) OVER (PARTITION BY pane ORDER BY item_count DESC) AS as_many
        FROM item_counts)
  GROUP BY pane
), needed AS (
  SELECT pane, CASE WHEN COUNT(least) = {panes_per_window} THEN MIN(least) ELSE 0 END AS least
  FROM (SELECT explode(sequence(pane - {reach}, pane)) AS pane, least FROM floors)
  GROUP BY pane
), contenders AS (
  SELECT /*+ BROADCAST(needed) */ item_id, part, near.pane, pane_count
  FROM (SELECT *, SUM(pane_count) OVER (
                 PARTITION BY item_id, part ORDER BY pane
                 RANGE BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS around
        FROM dealt) near
  JOIN needed ON near.pane = needed.pane AND around >= least
)
SELECT item_id, item_count, window_end, row_num FROM (
  SELECT item_id, item_count, window_end,
         ROW_NUMBER() OVER (PARTITION BY window_end
                            ORDER BY item_count DESC, item_id ASC) AS row_num
  FROM (
    SELECT item_id, timestamp_micros(end * {slide_us}) AS window_end,
           SUM(pane_count) AS item_count
    FROM contenders
    LATERAL VIEW explode(sequence(greatest(pane + 1, part * {stretch}),
                                  least(pane + {panes_per_window},
                                        (part + 1) * {stretch} - 1))) ends AS end
    GROUP BY item_id, part, end
  ) counts
) ranked
WHERE row_num <= {n}
"""


def hot_items_sql(spark: SparkSession, root: str, view: str = "user_behavior_view",
                  n: int = 3) -> DataFrame:
    """The flagship ranking as one SQL statement over a temporary view."""
    read_table(spark, root, "user_behavior").createOrReplaceTempView(view)
    statement = HOT_ITEMS_VIEW_SQL.format(view=view, n=int(n), slide_us=300_000_000,
                                          panes_per_window=12, reach=11, stretch=192)
    return spark.sql(statement).select(
        "item_id", "item_count", "window_end", F.col("row_num").cast("long"))


def hot_items_report_of(ranked: DataFrame, key: str = "item_id") -> DataFrame:
    line = F.format_string(f"No.%d: {key}=%d count=%d", F.col("rank"), F.col(key),
                           F.col("count"))
    return ranking_report(ranked, "window_end", "rank", line)


def hot_items_report(spark: SparkSession, root: str) -> DataFrame:
    """One printable text block per window end with its ranked items."""
    return hot_items_report_of(hot_items(spark, root))


def scan_behavior(spark: SparkSession, root: str, out_dir: str | None = None,
                  strict: bool = False, text: str | None = None) -> DataFrame:
    """Typed clickstream rows from raw CSV lines of the table, or of a ``text`` file.

    Invalid lines go to the rejects output under ``out_dir`` (by default a
    fresh folder in the shared folder); ``strict`` fails on the first one.
    """
    out = out_dir or shared_dir(spark, "scan_behavior")
    parsed = parse_behavior_lines(lines_of(spark, root, "behavior_lines", text), strict=strict)
    return ingest(parsed, out).rows


def hot_items_job(spark: SparkSession, root: str, out_dir: str | None = None,
                  strict: bool = False, text: str | None = None) -> DataFrame:
    """The whole flagship job from text lines, writing its outputs.

    The lines come from the table, or from the file or folder ``text``.  They
    are parsed once into ``lines``; ``rejects`` (invalid lines), ``ranked`` (top
    three per window, from the three columns needed) and ``report`` (one text
    block per window) follow under ``out_dir``, a new folder.
    ``strict`` fails the job on the first invalid line instead.
    Returns the ranked table as written.
    """
    out = out_dir or shared_dir(spark, "hot_items_job")
    parsed = parse_behavior_lines(lines_of(spark, root, "behavior_lines", text), strict=strict)
    stored = ingest(parsed, out)
    stored.rejects.write.parquet(f"{out}/rejects")
    valid = stored.rows.select("item_id", "behavior", "ts")
    hot_items_of(page_view_rows(valid)).write.parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    hot_items_report_of(ranked).write.parquet(f"{out}/report")
    return ranked


def page_views_of(behavior: DataFrame, size: float = HOUR) -> DataFrame:
    pv = page_view_rows(behavior).select("ts")
    return tumbling_agg(pv, [], "ts", size, [F.count(F.lit(1)).alias("pv")]).select(
        "window_end", "pv")


def page_views_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Page views per one-hour tumbling window."""
    return page_views_of(read_table(spark, root, "user_behavior"))


def distinct_per_window(rows: DataFrame, column: str, name: str,
                        size: float = HOUR) -> DataFrame:
    """Exact distinct ``column`` values per tumbling window."""
    return tumbling_agg(rows.select(column, "ts"), [], "ts", size,
                        [F.countDistinct(column).alias(name)]).select("window_end", name)


def unique_visitors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users with a page view per hour."""
    pv = page_view_rows(read_table(spark, root, "user_behavior"))
    return distinct_per_window(pv, "user_id", "uv")


def unique_items_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewed items per hour."""
    pv = page_view_rows(read_table(spark, root, "user_behavior"))
    return distinct_per_window(pv, "item_id", "n")


# HyperLogLog sketch size: 2^14 buckets, a relative standard error of
# about 1.04 / sqrt(2^14) = 0.8%.
SKETCH_LG_K = 14


def visitor_sketches(rows: DataFrame, user: str = "user_id", size: float = HOUR,
                     lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of ``user`` per tumbling window.

    Sketches are small binary values: store them per hour and combine any
    set of hours later with :func:`merge_sketches`, without the raw rows.
    """
    return tumbling_agg(rows.select(user, "ts"), [], "ts", size,
                        [F.hll_sketch_agg(user, lg_k).alias("sketch")]).select(
        "window_start", "window_end", "sketch")


def merge_sketches(sketches: DataFrame, group: list[str]) -> DataFrame:
    """Union stored sketches per ``group`` and estimate the distinct count."""
    return sketches.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))


def unique_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Hourly unique visitors estimated from mergeable HyperLogLog sketches."""
    pv = page_view_rows(read_table(spark, root, "user_behavior"))
    return visitor_sketches(pv).select(
        "window_end",
        F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)).cast("long").alias("uv"))


# Bloom filter sizing for 10^8 expected users at a 1% false-positive rate.
BLOOM_BITS = 958_505_838
BLOOM_HASHES = 7


def bloom_positions(user: F.Column, bits: int = BLOOM_BITS,
                    hashes: int = BLOOM_HASHES) -> F.Column:
    """Bit positions of a user: ``(h1 + i*h2) mod bits`` for ``i < hashes``.

    ``h1``/``h2`` are the two unsigned big-endian halves of the MD5 digest of
    the user's decimal text; arithmetic is exact in ``decimal(38,0)``.
    """
    digest = F.md5(user.cast("string"))
    h1 = F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(38,0)")
    h2 = F.conv(F.substring(digest, 17, 16), 16, 10).cast("decimal(38,0)")
    return F.transform(F.sequence(F.lit(0), F.lit(hashes - 1)),
                       lambda i: F.pmod(h1 + i.cast("decimal(38,0)") * h2,
                                        F.lit(bits).cast("decimal(38,0)")).cast("long"))


def bloom_unique_of(rows: DataFrame, user: str, order: str, size: float = HOUR,
                    bits: int = BLOOM_BITS, hashes: int = BLOOM_HASHES) -> DataFrame:
    """Users counted by a per-window Bloom filter filled in ``order``.

    A row counts when one of its bits is still clear, so a user counts once, unless
    users that came earlier in the window have set all their bits.  A user's bits are
    the same in every window, and nobody else sets a bit that only one user has.  So
    only bits that several users share are looked at in each window.
    """
    w = F.window("ts", f"{int(size * 1_000_000)} microseconds")
    first = (rows.where(F.col(user).isNotNull())
             .groupBy(w.end.alias("window_end"), F.col(user).alias("_u"))
             .agg(F.min(order).alias("_o")))
    own_bits = F.array_distinct(bloom_positions(F.col("_u"), bits, hashes))
    same_bit = Window.partitionBy("_bit")
    shared = (first.select("_u").distinct().select("_u", F.explode(own_bits).alias("_bit"))
              .select("_u", "_bit", (F.min("_u").over(same_bit) < F.max("_u").over(same_bit)).alias("_shared"))
              .where("_shared").drop("_shared"))
    setters = Window.partitionBy("window_end", "_bit").orderBy("_o", "_u")
    missed = (first.join(shared, "_u").withColumn("_setter", F.row_number().over(setters))
              .where("_setter > 1").groupBy("window_end", "_u").agg(F.count(F.lit(1)).alias("_set"))
              .where(F.col("_set") == F.size(own_bits)))
    counted = first.select("window_end", F.lit(1).alias("_n")).unionByName(
        missed.select("window_end", F.lit(-1).alias("_n")))
    return counted.groupBy("window_end").agg(F.sum("_n").alias("uv"))


def unique_visitors_bloom(spark: SparkSession, root: str) -> DataFrame:
    """Hourly visitors through a Bloom filter in arrival order (never overcounts)."""
    pv = page_view_rows(read_table(spark, root, "user_behavior"))
    return bloom_unique_of(pv, "user_id", "log_offset")


def behavior_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw behavior text per one-hour window."""
    rows = read_table(spark, root, "user_behavior").select("behavior", "ts")
    return tumbling_agg(rows, ["behavior"], "ts", HOUR,
                        [F.count(F.lit(1)).alias("count")]).select(
        "window_start", "window_end", "behavior", "count")


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each user: a row more than ``gap_seconds`` after the last starts a new one.

    Sessions are numbered by running scans.  Those of a user with very many rows
    go over time buckets, spread over many tasks; all rows of any other user are
    in one task, which also adds up the sessions, so they are shuffled once.
    """
    rows = read_table(spark, root, "user_behavior").select(
        "user_id", "ts", "log_offset", "behavior", "item_id")
    order = [F.col("ts"), F.col("log_offset")]
    pause = F.unix_micros("ts") - F.unix_micros("prev_ts")
    begins = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("long")
    view = F.col("behavior") == "pv"

    def sessions(part: DataFrame, bucket: Column | None) -> DataFrame:
        numbered = running_agg(previous_row(part, ["user_id"], order, ["ts"], bucket), ["user_id"],
                               order, begins, "sum", "session", bucket)
        viewed = numbered.withColumn("viewed", F.when(view, F.col("item_id")))
        seen = previous_row(viewed, ["user_id", "session", "viewed"], order[:1], ["ts"], bucket, "seen_")
        return seen.groupBy("user_id", "session").agg(
            F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("actions"), F.count_if(view).alias("views"),
            F.count_if(F.col("viewed").isNotNull() & F.col("seen_ts").isNull()).alias("items_viewed"),
            F.count_if(F.col("behavior") == "buy").alias("purchases")).drop("session")

    return scan_by_key_size(rows, ["user_id"], "ts", sessions)


USER_SESSIONS_SQL = """
WITH r AS (
  SELECT *, COALESCE(epoch_us(ts) - LAG(epoch_us(ts)) OVER w > 1800000000, true) AS begins
  FROM user_behavior WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_offset)
), s AS (
  SELECT *, SUM(begins::INT) OVER (PARTITION BY user_id ORDER BY ts, log_offset
                                   ROWS UNBOUNDED PRECEDING) AS session FROM r
)
SELECT user_id, make_timestamp(epoch_us(MIN(ts))) AS session_start,
       make_timestamp(epoch_us(MAX(ts))) AS session_end, COUNT(*) AS actions,
       COUNT(*) FILTER (WHERE behavior = 'pv') AS views,
       COUNT(DISTINCT item_id) FILTER (WHERE behavior = 'pv') AS items_viewed,
       COUNT(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM s GROUP BY user_id, session
"""


def browse_before_buy_of(behavior: DataFrame, lookback: float = 500.0) -> DataFrame:
    buys = behavior.where(F.col("behavior") == "buy").select(
        "user_id", F.col("log_offset").alias("buy_offset"), F.col("ts").alias("buy_ts"),
        F.col("item_id").alias("buy_item_id"))
    views = behavior.where(F.col("behavior") == "pv").select(
        "user_id", F.col("log_offset").alias("view_offset"), F.col("ts").alias("view_ts"),
        F.col("item_id").alias("view_item_id"))
    pairs = interval_join(buys, views, ["user_id"], "buy_ts", "view_ts", -lookback, 0.0)
    return pairs.select("user_id", "buy_offset", "view_offset", "buy_ts", "view_ts",
                        "buy_item_id", "view_item_id")


def browse_before_buy(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the same user's page views in the 500 s up to it."""
    return browse_before_buy_of(read_table(spark, root, "user_behavior"))


# --- DuckDB statements stating the same results (tables registered as views) ---

_SLIDING_SQL = """
WITH counts AS (
  SELECT {key}, make_timestamp((epoch_us(ts) // 300000000 + n) * 300000000) AS window_end,
         COUNT(*) AS count
  FROM user_behavior, range(1, 13) AS t(n)
  WHERE behavior = 'pv' {extra}
  GROUP BY ALL
), ranked AS (
  SELECT window_end, {key}, count,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY count DESC, {key}) AS rank
  FROM counts
)
SELECT window_end, {key}, count, rank FROM ranked WHERE rank <= 3
"""

HOT_ITEMS_SQL = _SLIDING_SQL.format(key="item_id", extra="")
HOT_CATEGORIES_SQL = _SLIDING_SQL.format(key="category_id",
                                         extra="AND category_id IS NOT NULL")
HOT_ITEMS_AS_SQL_VIEW_SQL = f"""
SELECT item_id, count AS item_count, window_end, rank AS row_num
FROM ({HOT_ITEMS_SQL}) h
"""
HOT_ITEMS_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rank || ': item_id=' || item_id || ' count=' || count,
                  chr(10) ORDER BY rank) AS report
FROM ({HOT_ITEMS_SQL}) h
GROUP BY window_end
"""

_HOUR_END = "make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000)"

PAGE_VIEWS_HOURLY_SQL = f"""
SELECT {_HOUR_END} AS window_end, COUNT(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""
UNIQUE_VISITORS_HOURLY_SQL = f"""
SELECT {_HOUR_END} AS window_end, COUNT(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""
UNIQUE_ITEMS_HOURLY_SQL = f"""
SELECT {_HOUR_END} AS window_end, COUNT(DISTINCT item_id) AS n
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""
BEHAVIOR_COUNTS_HOURLY_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       {_HOUR_END} AS window_end, behavior, COUNT(*) AS count
FROM user_behavior GROUP BY ALL
"""
UNIQUE_VISITORS_BLOOM_SQL = f"""
WITH firsts AS (
  SELECT {_HOUR_END} AS window_end, user_id, MIN(log_offset) AS first_offset
  FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
), digests AS (
  SELECT window_end, user_id, first_offset,
         ('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT AS h1,
         ('0x' || substr(md5(CAST(user_id AS VARCHAR)), 17, 16))::UBIGINT::HUGEINT AS h2
  FROM firsts
), bits AS (
  SELECT window_end, user_id, first_offset, (h1 + i * h2) % 958505838 AS bit
  FROM digests, range(0, 7) AS t(i)
), owners AS (
  SELECT window_end, bit, arg_min(user_id, first_offset) AS owner
  FROM bits GROUP BY ALL
)
SELECT window_end, COUNT(DISTINCT owner) AS uv FROM owners GROUP BY 1
"""
BROWSE_BEFORE_BUY_SQL = """
SELECT b.user_id, b.log_offset AS buy_offset, v.log_offset AS view_offset,
       make_timestamp(epoch_us(b.ts)) AS buy_ts, make_timestamp(epoch_us(v.ts)) AS view_ts,
       b.item_id AS buy_item_id, v.item_id AS view_item_id
FROM user_behavior b JOIN user_behavior v
  ON b.user_id = v.user_id
 AND epoch_us(v.ts) BETWEEN epoch_us(b.ts) - 500000000 AND epoch_us(b.ts)
WHERE b.behavior = 'buy' AND v.behavior = 'pv'
"""
_CSV_FIELDS = """
  SELECT line_no, string_split(value, ',') AS f FROM behavior_lines
"""
SCAN_BEHAVIOR_SQL = f"""
SELECT line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS BIGINT) AS category_id, f[4] AS behavior,
       make_timestamp(CAST(f[5] AS BIGINT) * 1000000) AS ts
FROM ({_CSV_FIELDS}) s
WHERE len(f) = 5
  AND regexp_full_match(f[1], '-?[0-9]{{1,18}}') AND regexp_full_match(f[2], '-?[0-9]{{1,18}}')
  AND regexp_full_match(f[3], '-?[0-9]{{1,18}}') AND regexp_full_match(f[5], '-?[0-9]{{1,18}}')
"""
HOT_ITEMS_JOB_SQL = HOT_ITEMS_SQL.replace(
    "FROM user_behavior", f"FROM ({SCAN_BEHAVIOR_SQL}) user_behavior")
