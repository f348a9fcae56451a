"""Windowed counts against plain counting."""

import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventide.operators.windows import sliding_count
from eventide.plans.clickstream import bloom_unique_of, hot_items_of

MINUTE, PER_WINDOW = 60, 6
START = datetime(2024, 11, 25, tzinfo=timezone.utc)


def views(keys: int, seed: int) -> list[tuple]:
    """Made-up views over 200 minutes with a quiet hour: few busy items, many rare ones, no item for some."""
    pick = random.Random(seed)
    rows = []
    for _ in range(3000):
        second = pick.randrange(200 * MINUTE)
        if not 70 <= second // MINUTE < 130 or pick.random() < 0.01:
            item = int(keys * pick.random() ** 4)
            rows.append((item or None, START + timedelta(seconds=second)))
    return rows


def window_counts(rows: list[tuple]) -> dict:
    counts = {}
    for item, ts in rows:
        pane = int(ts.timestamp()) // MINUTE
        for end in range(pane + 1, pane + 1 + PER_WINDOW):
            counts.setdefault(end * MINUTE, Counter())[item] += 1
    return counts


def test_ranking_leaves_out_rare_keys_and_keeps_every_place(spark):
    for keys, n in ((2, 3), (40, 1), (1500, 3)):
        rows = views(keys, seed=keys)
        df = spark.createDataFrame(rows, "item_id long, ts timestamp").repartition(3)
        expected = {(end, item, count, place)
                    for end, items in window_counts(rows).items()
                    for place, (item, count) in enumerate(sorted(
                        items.items(), key=lambda i: (-i[1], i[0] is not None, i[0]))[:n], 1)}
        ranked = hot_items_of(df, PER_WINDOW * MINUTE, MINUTE, n).withColumn(
            "window_end", F.unix_seconds("window_end"))
        found = [tuple(row) for row in ranked.collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_rare_keys_are_not_added_up_for_a_ranking(spark):
    # Made-up views: in each minute five items have ten views, twenty others have one.
    rows = [(item, START + timedelta(minutes=minute)) for minute in range(60)
            for item in [*range(1, 6)] * 10 + [*range(100 + 20 * minute, 120 + 20 * minute)]]
    df = spark.createDataFrame(rows, "item_id long, ts timestamp")
    everything = sliding_count(df, ["item_id"], "ts", PER_WINDOW * MINUTE, MINUTE)
    assert everything.count() == sum(map(len, window_counts(rows).values()))
    contenders = sliding_count(df, ["item_id"], "ts", PER_WINDOW * MINUTE, MINUTE, top=3)
    assert contenders.count() < everything.count() / 2


def filtered_count(firsts: dict, bits: int, hashes: int) -> int:
    """Users that one Bloom filter counts when it is filled one by one, those without an offset first."""
    filled, counted = set(), 0
    for user, _ in sorted(firsts.items(), key=lambda f: (f[1] is not None, f[1] or 0, f[0])):
        digest = hashlib.md5(str(user).encode()).digest()
        h1, h2 = int.from_bytes(digest[:8], "big"), int.from_bytes(digest[8:], "big")
        own = {(h1 + i * h2) % bits for i in range(hashes)}
        counted += not own <= filled
        filled |= own
    return counted


def test_bloom_counts_equal_a_filter_filled_in_order(spark):
    pick = random.Random(6)
    rows = [(pick.choice([None, *range(120)]), pick.choice([None, *range(150)]), pick.randrange(4 * 3600))
            for _ in range(400)]
    rows += rows[:50] + [(None, 1, 5 * 3600), (3, 1, None)]  # delivered twice; an hour without users; no time
    df = spark.createDataFrame(rows, "user long, n long, second long").withColumn("ts", F.timestamp_seconds("second"))
    hours = {}
    for user, n, second in rows:
        if user is not None and second is not None:
            firsts = hours.setdefault((second // 3600 + 1) * 3600, {})
            known = [x for x in (firsts.get(user), n) if x is not None]
            firsts[user] = min(known) if known else None
    for bits, hashes in ((90, 3), (1000, 3), (1 << 40, 7)):  # nearly full, in between, no bit shared
        got = {(int(r.window_end.timestamp()), r.uv) for r in bloom_unique_of(df, "user", "n", 3600.0, bits, hashes).collect()}
        assert got == {(end, filtered_count(firsts, bits, hashes)) for end, firsts in hours.items()}
    assert got == {(end, len(firsts)) for end, firsts in hours.items()}
