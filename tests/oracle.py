"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["user_behavior", "behavior_lines", "access_log_lines", "sensor_readings",
          "gate_commands", "login_events", "order_events", "payment_events",
          "marketing_events", "text_lines", "tick_lines"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", round((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_duckdb(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()),
                  key=_sort_key)


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Equal row lists, floats compared with a relative tolerance of 1e-9."""
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w))
        for g, w in zip(got, want))


def assert_matches_sql(df, root: str, sql: str) -> int:
    got = rows_of_spark(df)
    want = rows_of_duckdb(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert same_rows([g], [w]), f"{g} != {w}"
    return len(got)
