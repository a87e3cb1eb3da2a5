"""Chunked order-dependent operators against brute force on random input."""

import random

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.windows import consecutive_runs, rolling_mean, sessions


def brute_runs(pairs):
    out = []
    for key in sorted({k for k, _ in pairs}):
        ps = sorted({p for k, p in pairs if k == key})
        start = prev = ps[0]
        for p in ps[1:]:
            if p != prev + 1:
                out.append((key, start, prev))
                start = p
            prev = p
        out.append((key, start, prev))
    return sorted(out)


def test_consecutive_runs_match_brute_force(spark):
    rnd = random.Random(3)
    pairs = [(k, p) for k in ("a", "b") for p in range(300) if rnd.random() < 0.7]
    df = spark.createDataFrame(pairs, "k string, p long")
    for chunk in (4, 7, 1000):
        got = sorted((r.k, r.start, r.end) for r in consecutive_runs(df, ["k"], "p", chunk=chunk).collect())
        assert got == brute_runs(pairs)


def brute_sessions(events, gap):
    out = {}
    for key in {k for k, _ in events}:
        ts = sorted(t for k, t in events if k == key)  # None is one key
        start = prev = ts[0]
        for t in ts:
            if t - prev > gap:
                start = t
            out.setdefault((key, start), 0)
            out[(key, start)] += 1
            prev = t
    return out


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    events = []
    for key in ("x", "y", None):
        t = 0
        for _ in range(400):
            t += rnd.choice([10, 60, 200, 900, 1799, 1800, 1801, 4000, 20000])
            events.append((key, t))
    df = spark.createDataFrame(events, "k string, s long").withColumn("t", F.timestamp_seconds("s"))
    want = brute_sessions(events, 1800)
    for chunk in (600, 3600, 86400):
        tagged = sessions(df, ["k"], "t", gap_seconds=1800, chunk_seconds=chunk)
        got = {
            (r.k, int(r.st)): r.n
            for r in tagged.groupBy("k", F.unix_seconds("session_start").alias("st")).agg(F.count("*").alias("n")).collect()
        }
        assert got == want


def test_sessions_tag_repeated_events_and_leave_out_those_without_a_time(spark):
    events = [("x", 5), ("x", 5), ("x", None), (None, None), (None, 5), ("x", 6)]
    df = spark.createDataFrame(events, "k string, s long").withColumn("t", F.timestamp_seconds("s"))
    for gap, starts in ((0, [5, 5, 5, 6]), (1, [5, 5, 5, 5])):
        tagged = sessions(df, ["k"], "t", gap_seconds=gap)
        assert tagged.columns == ["k", "s", "t", "session_start"]
        assert sorted(r[0] for r in tagged.select(F.unix_seconds("session_start")).collect()) == starts


def test_rolling_mean_matches_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(500):
        rows.append((i, rnd.choice(["a", "b", None]), rnd.randrange(0, 5 * 86400), rnd.choice([None, 1.0, 2.0, 5.5])))
    df = spark.createDataFrame(rows, "id long, k string, s long, v double").withColumn("t", F.timestamp_seconds("s"))
    got = {r.id: (r.values, r.mean) for r in rolling_mean(df, ["k"], "t", "v", out_count="values", out_mean="mean").collect()}
    pdf = pd.DataFrame(rows, columns=["id", "k", "s", "v"])
    for i, k, s, _ in rows:
        win = pdf[(pdf.k.isna() if k is None else pdf.k == k) & (pdf.s > s - 86400) & (pdf.s <= s) & pdf.v.notna()]
        n, m = got[i]
        assert n == len(win)
        assert (m is None and len(win) == 0) or abs(m - win.v.mean()) < 1e-9
