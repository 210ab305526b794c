"""Operators against brute-force Python versions on small, odd inputs."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattleaf.operators import (consecutive_gaps, exact_median, gap_sessions, global_running_sum, latest_by,
                                overlapping_spans)

UTC = dt.timezone.utc


def _random_times(rng, n, start, span_hours):
    out = []
    for _ in range(n):
        out.append(start + dt.timedelta(minutes=rng.randrange(span_hours * 60)))
    return out + out[: n // 10]  # repeated timestamps


def test_latest_by_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(5), rng.randrange(20), rng.choice([None, 1.0, 2.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    got = sorted(tuple(r) for r in latest_by(df, ["k"], ["o", "v"]).collect())
    w = Window.partitionBy("k").orderBy(F.desc("o"), F.desc_nulls_last("v"))
    want = sorted(tuple(r) for r in df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn").collect())
    assert got == want


def test_global_running_sum_matches_direct_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3, 12]), rng.choice([None, 1.5, 2.0, -1.0])) for _ in range(200)]
    df = spark.createDataFrame(rows, "m int, v double")
    got = global_running_sum(df, {"c": "v"}, ["m"])
    direct = df.withColumn("c", F.sum("v").over(Window.orderBy(F.col("m").asc_nulls_first())))
    key = lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0.0, r[2] or 0.0)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, direct.collect()), key=key)


def test_consecutive_gaps_matches_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 30, tzinfo=UTC)
    rows = [(m, t) for m in (1, 2, 3) for t in _random_times(rng, 40, start, 96)]
    rows.append((4, start))  # a meter with one reading has no gap
    df = spark.createDataFrame(rows, "meter_id long, ts timestamp")
    got = sorted((r.meter_id, r.gap_start, r.gap_end) for r in consecutive_gaps(df, ["meter_id"], "ts", 3 * 3600).collect())
    want = []
    for m in (1, 2, 3, 4):
        ts = sorted({t for k, t in rows if k == m})
        want += [(m, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 3 * 3600]
    strip = lambda xs: [(m, a.replace(tzinfo=None), b.replace(tzinfo=None)) for m, a, b in xs]
    assert strip(sorted(want)) == [(m, a.replace(tzinfo=None), b.replace(tzinfo=None)) for m, a, b in got]


def test_gap_sessions_match_brute_force(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 3, 1, 22, tzinfo=UTC)
    rows = [(m, t) for m in (1, 2) for t in _random_times(rng, 60, start, 72)]
    rows += [(3, start), (3, start + dt.timedelta(minutes=30)), (3, start + dt.timedelta(minutes=61))]
    df = spark.createDataFrame(rows, "meter_id long, ts timestamp")
    labelled = gap_sessions(df, ["meter_id"], "ts", 30 * 60)
    got = sorted((r.meter_id, r.s, r.e, r.n) for r in labelled.groupBy("meter_id", "session_start").agg(
        F.min("ts").alias("s"), F.max("ts").alias("e"), F.count(F.lit(1)).alias("n")).collect())
    want = []
    for m in (1, 2, 3):
        ts = sorted(t for k, t in rows if k == m)
        cur = [ts[0]]
        for t in ts[1:]:
            if (t - cur[-1]).total_seconds() > 1800:
                want.append((m, cur[0], cur[-1], len(cur)))
                cur = [t]
            else:
                cur.append(t)
        want.append((m, cur[0], cur[-1], len(cur)))
    norm = lambda xs: [(m, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for m, a, b, n in xs]
    assert norm(sorted(want)) == norm(got)


def test_counter_increments_match_brute_force(spark):
    from wattleaf.operators import counter_increments
    rng = random.Random(17)
    start = dt.datetime(2024, 2, 27, 20, tzinfo=UTC)
    rows = []
    for meter in (1, 2):
        value, t = 1000.0, start
        for _ in range(80):
            t += dt.timedelta(minutes=rng.randrange(5, 180))
            value = 3.0 if rng.random() < 0.05 else value + rng.randrange(0, 50)  # made-up readings with resets
            rows.append((meter, t, value))
    df = spark.createDataFrame(rows, "meter_id long, ts timestamp, counter double")
    got = sorted((r.meter_id, r.ts, r.units) for r in counter_increments(df, ["meter_id"], "ts", "counter").collect())
    want = []
    for meter in (1, 2):
        series = sorted((t, v) for m, t, v in rows if m == meter)
        prev = None
        for t, v in series:
            want.append((meter, t.replace(tzinfo=None), None if prev is None else (v - prev if v >= prev else v)))
            prev = v
    assert got == sorted(want)


def test_overlapping_spans_match_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 5, 1)

    def spans(n):
        rows = [(rng.randrange(2), i, rng.randrange(400), rng.choice([0, 0, 1, 5, 30, 300])) for i in range(n)]
        return [(k, i, start + dt.timedelta(hours=a), start + dt.timedelta(hours=a + h)) for i, (k, _, a, h) in enumerate(rows)]

    left, right = spans(40), spans(50)
    got = overlapping_spans(spark.createDataFrame(left, "k long, i long, a timestamp, b timestamp"),
                            spark.createDataFrame(right, "k long, j long, c timestamp, d timestamp"),
                            ["k"], ("a", "b"), ("c", "d")).select("i", "j", "overlap_seconds").collect()
    want = {(i, j, (min(b, d) - max(a, c)).total_seconds()) for k, i, a, b in left for q, j, c, d in right
            if k == q and a < d and b > c}
    assert len(got) == len(want) > 50 and set(map(tuple, got)) == want
    assert any(seconds == 0 for *_, seconds in want) and any(seconds > 4 * 86_400 for *_, seconds in want)


def test_exact_median_of_a_key_with_many_values(spark):
    rng = random.Random(6)
    # Key 0 holds most rows, some values a million times the others.
    values = [(0, rng.choice([round(rng.gauss(50, 9), 3), 7.0, 1e6 * rng.random(), 1e-9])) for _ in range(901)]
    values += [(k, float(rng.randrange(k + 3))) for k in range(1, 9) for _ in range(k * 2)] + [(9, None), (10, 1.0), (10, 4.0)]
    df = spark.createDataFrame(values, "k long, v double")
    for most in (100_000, 5):
        got = {r.k: r.median for r in exact_median(df, "k", "v", most).collect()}
        assert got == {k: statistics.median(v for q, v in values if q == k) for k in range(11) if k != 9}
