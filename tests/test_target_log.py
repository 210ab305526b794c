"""The target log against a replay of one request after the other.

The requests, sites and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re
import uuid
from collections import Counter

import pytest

from wattleaf.operators import next_event
from wattleaf.plans import target_log
from wattleaf.session import shared_dir
from wattleaf.sources.tables import METERS, TARGET_DELETES, TARGET_REQUESTS, WATER_TARGET_REQUESTS

T0 = dt.datetime(2024, 1, 1)


def hour(n):
    return T0 + dt.timedelta(hours=n)


@pytest.fixture(scope="module")
def requests(spark):
    """Meters, stored targets, and requests of two sites, with several at one time."""
    rng = random.Random(8)
    meters = [(s * 10 + i, s, None, code, "water" if code == "WM1" else "electric", "", T0, None, None)
              for s in (1, 2) for i, code in enumerate(["DB2", "DB3", "WM1"])]
    stored = [(kind, m, hour(24 * d), 1.0, 2.0, None) for kind, m in (("electric", 10), ("water", 12), ("electric", 99))
              for d in (0, 0, 3, 40)]
    loads = [(i, rng.choice([1, 2]), hour(rng.randrange(40)), json.dumps(
        [{f"{rng.randrange(1, 33)}/1/2024-DB{rng.choice([2, 3, 9])}": "24"} for _ in range(3)] * rng.choice([1, 2])))
        for i in range(40)]
    water = [(i, rng.choice([1, 2, 3]), hour(rng.randrange(40)), "2024-01-0%d" % rng.randrange(1, 9), "2024-01-09", "5")
             for i in range(15)]
    prefixes = ["2024-01-0", "2024-01-05", "2024", "", None, "2024-01-1_", "%-07", "05/01/2024", "2024-01-06 00", "2024\\", "2023"]
    deletes = [(i, rng.choice([1, 2]), hour(rng.randrange(40)), rng.choice(["electric", "water", "Water"]), p)
               for i, p in enumerate(prefixes * 3)]
    return (spark.createDataFrame(meters, METERS), spark.createDataFrame(stored, target_log.TARGET_DDL),
            spark.createDataFrame(loads, TARGET_REQUESTS), spark.createDataFrame(water, WATER_TARGET_REQUESTS),
            spark.createDataFrame(deletes, TARGET_DELETES))


def folder(spark):
    return f"{shared_dir(spark)}/tests/target-log-{uuid.uuid4().hex}"


def history(spark, root, meters):
    return Counter(map(tuple, target_log.read_history(spark, root, meters).collect()))


def test_clearing_keeps_what_stands(spark, requests):
    meters, root = requests[0], folder(spark)
    target_log.record_requests(spark, root, *requests)
    before = history(spark, root, meters)
    target_log.clear_deleted(spark, root, meters, hour(25))
    target_log.record_requests(spark, root, *requests)
    assert history(spark, root, meters) == Counter(
        {row: n for row, n in before.items() if row[9] is None or row[9] >= hour(25)})


def test_next_event_matches_brute_force(spark):
    rng = random.Random(2)
    points = {(rng.randrange(3), hour(rng.randrange(200))) for _ in range(60)}
    events = [(rng.randrange(3), hour(rng.randrange(150)), i) for i in range(40)]
    got = next_event(spark.createDataFrame(sorted(points), "k long, t timestamp"), "t",
                     spark.createDataFrame(events, "k long, at timestamp, id long"), "at", "id", ["k"]).collect()
    want = {(k, t, *min(((at, i) for q, at, i in events if q == k and at >= t))) for k, t in points
            if any(q == k and at >= t for q, at, _ in events)}
    assert len(got) == len(want) and set(map(tuple, got)) == want
