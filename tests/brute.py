"""Sequential single-process versions of order-dependent jobs, for checking.

They read whole (small) tables with pandas and walk rows one by one, the
way the rules are stated, so they share no logic with the Spark plans.
"""

from __future__ import annotations

import os
from collections import defaultdict, deque

import pandas as pd


def _load(root: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    if "ts" in df:
        df["t"] = (df["ts"].astype("int64") // 1000
                   if str(df["ts"].dtype).endswith("[ns, UTC]") or "ns" in str(df["ts"].dtype)
                   else df["ts"].astype("int64"))
    return df


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def rising_alerts(readings: pd.DataFrame, duration_us: int = 1_000_000) -> set:
    out = set()
    r = readings[readings["temperature"].notna()].copy()
    r["t"] = r["ts"].map(_us)
    for sensor, g in r.sort_values(["t", "seq"]).groupby("sensor_id", sort=False):
        p, d = None, None
        for t, v in zip(g["t"], g["temperature"]):
            if d is not None and t > d:
                out.add((sensor, d, p))
                d = None
            if p is not None:
                if v > p and d is None:
                    d = t + duration_us
                elif v < p:
                    d = None
            p = v
        if d is not None:
            out.add((sensor, d, p))
    return out


def reconcile(left: pd.DataFrame, right: pd.DataFrame, tol_us: int = 5_000_000) -> set:
    rows = [(o, _us(ts), 0, s) for o, ts, s in zip(left["order_id"], left["ts"], left["seq"])]
    rows += [(o, _us(ts), 1, s) for o, ts, s in zip(right["order_id"], right["ts"], right["seq"])]
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    out = set()
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        waiting = (deque(), deque())
        for _, t, side, s in rs:
            other = waiting[1 - side]
            candidates = [w for w in other if w[0] >= t - tol_us]
            if candidates:
                w = candidates[0]
                other.remove(w)
                pair = (s, w[1]) if side == 0 else (w[1], s)
                out.add((key, "matched", pair[0], pair[1], t))
            else:
                waiting[side].append((t, s))
        for t, s in waiting[0]:
            out.add((key, "unmatched_order", s, None, t + tol_us))
        for t, s in waiting[1]:
            out.add((key, "unmatched_payment", None, s, t + tol_us))
    return out
