"""Skew-safe ordered operators against brute force, with a hot key across slices."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from squall.operators.sequence import consecutive_pairs, long_gaps, running_max_before


def _rows(n=3000, seed=7):
    """Made-up (id, key, time) rows; one hot key holds most of them."""
    rnd = random.Random(seed)
    base = datetime(2026, 6, 1)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(20)}"
        t = base + timedelta(seconds=rnd.randrange(0, 2 * 86400))
        if rnd.random() < 0.05 and rows:
            t = rows[-1][2]  # a repeated time
        rows.append((i, key, t))
    rows.append((n, "k0", None))
    return rows


def test_consecutive_pairs_split_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, key string, t timestamp")
    got = consecutive_pairs(df, ["key"], "t", partitions=7).select("key", "t", "_prev").collect()
    by_key = {}
    for _, k, t in rows:
        if t is not None:
            by_key.setdefault(k, []).append(t)
    expected = []
    for k, ts in by_key.items():
        ts.sort()
        expected += [(k, t, p) for p, t in zip([None] + ts[:-1], ts)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_long_gaps_equals_pairs(spark):
    rows = _rows(800)
    df = spark.createDataFrame(rows, "id long, key string, t timestamp").where(F.col("t").isNotNull())
    limit = 1800.0
    got = sorted((r.key, r.gap_start, r.gap_end) for r in long_gaps(df, "key", "t", limit).collect())
    by_key = {}
    for _, k, t in rows:
        if t is not None:
            by_key.setdefault(k, []).append(t)
    expected = []
    for k, ts in by_key.items():
        ts.sort()
        expected += [(k, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > limit]
    assert got == sorted(expected)


def test_running_max_before(spark):
    rows = [r for r in _rows(2000) if r[2] is not None]
    base = datetime(2026, 6, 1)
    # Arrival order differs from event order; a few arrivals share a time.
    rows = [(i, base + timedelta(seconds=i // 3), t) for i, _, t in rows]
    df = spark.createDataFrame(rows, "id long, arrival timestamp, t timestamp")
    got = {r.id: r.m for r in running_max_before(df, ["arrival", "id"], "t", "m", partitions=6).collect()}
    newest = None
    for i, _, t in sorted(rows, key=lambda r: (r[1], r[0])):
        assert got[i] == newest
        newest = t if newest is None or t > newest else newest


def test_longest_gap(spark):
    from squall.operators.sequence import longest_gap

    rows = _rows(1500)
    df = spark.createDataFrame(rows, "id long, key string, t timestamp")
    got = {r.key: r.max_gap_seconds for r in longest_gap(df, ["key"], "t", partitions=5).collect()}
    by_key = {}
    for _, k, t in rows:
        if t is not None:
            by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        gaps = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        assert got[k] == (max(gaps) if gaps else None)


def test_time_slices_split_a_hot_key(spark):
    from squall.operators.sequence import time_slices

    rnd = random.Random(11)
    base = datetime(2026, 6, 1)
    # Made-up rows: one key holds 80% of them.
    rows = [("hot" if rnd.random() < 0.8 else f"k{rnd.randrange(50)}", base + timedelta(seconds=rnd.randrange(172800)))
            for _ in range(20000)]
    df = spark.createDataFrame(rows, "key string, t timestamp")
    n = 8
    sliced = time_slices(df, "t", partitions=n)
    sizes = [r["count"] for r in sliced.groupBy("_slice", "key").count().where("key = 'hot'").collect()]
    hot = sum(1 for k, _ in rows if k == "hot")
    assert len(sizes) == n and max(sizes) <= 1.5 * hot / n
    assert sliced.where("_slice < 0").count() == 0
