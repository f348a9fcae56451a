"""Web access-log jobs: parsing, hot URLs, per-URL distinct clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import ranking_report, top_n
from eventide.operators.windows import sliding_count, tumbling_agg
from eventide.session import shared_dir
from eventide.sources.lines import ingest, lines_of, parse_access_log
from eventide.sources.tables import read_table

MINUTE = 60.0
FIVE_SECONDS = 5.0


def scan_access_log(spark: SparkSession, root: str, out_dir: str | None = None,
                    strict: bool = False, text: str | None = None) -> DataFrame:
    """Typed access-log records of the table, or of a ``text`` file or folder.

    Lines that do not parse go to the rejects output.

    Parsed once into ``out_dir`` (by default a fresh shared folder);
    ``strict`` fails on the first invalid line instead.
    """
    out = out_dir or shared_dir(spark, "scan_access_log")
    parsed = parse_access_log(lines_of(spark, root, "access_log_lines", text), strict=strict)
    return ingest(parsed, out).rows


def access_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid access-log records as a lazy parse, for jobs that aggregate them."""
    return parse_access_log(read_table(spark, root, "access_log_lines")).rows


def hot_urls_of(log: DataFrame, size: float = MINUTE, slide: float = FIVE_SECONDS,
                n: int = 3) -> DataFrame:
    counts = sliding_count(log.select("url", "ts"), ["url"], "ts", size, slide, top=n)
    ranked = top_n(counts, ["window_end"], [F.desc("count"), F.asc("url")], n)
    return ranked.select("window_end", "url", "count", "rank")


def hot_urls(spark: SparkSession, root: str) -> DataFrame:
    """The three most requested URLs per one-minute window sliding by five seconds."""
    return hot_urls_of(access_log(spark, root))


def hot_urls_report_of(ranked: DataFrame) -> DataFrame:
    line = F.concat(F.lit("No."), F.col("rank").cast("string"), F.lit(": url="),
                    F.col("url"), F.lit(" count="), F.col("count").cast("string"))
    return ranking_report(ranked, "window_end", "rank", line)


def hot_urls_report(spark: SparkSession, root: str) -> DataFrame:
    """One printable block per window listing its ranked URLs."""
    return hot_urls_report_of(hot_urls(spark, root))


def url_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct client addresses per URL per one-minute window."""
    log = access_log(spark, root).select("url", "ip", "ts")
    return tumbling_agg(log, ["url"], "ts", MINUTE,
                        [F.count(F.lit(1)).alias("requests"),
                         F.countDistinct("ip").alias("clients")]).select(
        "window_end", "url", "requests", "clients")


SCAN_ACCESS_LOG_SQL = """
WITH s AS (
  SELECT line_no, string_split(value, ' ') AS f FROM access_log_lines
), p AS (
  SELECT line_no, f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t FROM s
  WHERE len(f) >= 7
    AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT line_no, f[1] AS ip, f[3] AS user_id, t AS ts, f[6] AS method, f[7] AS url
FROM p WHERE t IS NOT NULL
"""
HOT_URLS_SQL = f"""
WITH log AS ({SCAN_ACCESS_LOG_SQL}), counts AS (
  SELECT url, make_timestamp((epoch_us(ts) // 5000000 + n) * 5000000) AS window_end,
         COUNT(*) AS count
  FROM log, range(1, 13) AS t(n) GROUP BY ALL
), ranked AS (
  SELECT window_end, url, count,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY count DESC, url) AS rank
  FROM counts
)
SELECT window_end, url, count, rank FROM ranked WHERE rank <= 3
"""
HOT_URLS_REPORT_SQL = f"""
SELECT window_end,
       'window end: ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rank || ': url=' || url || ' count=' || count,
                  chr(10) ORDER BY rank) AS report
FROM ({HOT_URLS_SQL}) h GROUP BY window_end
"""
URL_UNIQUE_CLIENTS_SQL = f"""
SELECT make_timestamp((epoch_us(ts) // 60000000 + 1) * 60000000) AS window_end, url,
       COUNT(*) AS requests, COUNT(DISTINCT ip) AS clients
FROM ({SCAN_ACCESS_LOG_SQL}) log GROUP BY ALL
"""
