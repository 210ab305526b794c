"""Target requests, loads and deletes on small hand-built tables with odd rows.

The request bodies, sites and figures below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from wattleaf.session import shared_dir
from wattleaf.sources.tables import (METERS, TARGET_REQUESTS,
                                     )

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture()
def meters(spark):
    rows = [(1, 1, "Site one", "DB2", "electric", "kWh", T0, None, None),
            (2, 1, "Site one", "db3", "electric", "kWh", T0, None, None),
            (3, 1, "Site one", " DB-4 ", " Electric ", "kWh", T0, None, None),
            (4, 1, "Site one", "WM1", "water", "m3", T0, None, None),
            (5, 2, None, "DB2", "electric", "kWh", T0, None, None),
            (6, 2, None, "DB2", "electric", "kWh", T0, None, None),  # two meters share a board
            (7, 2, None, "WM1", "water", "m3", T0, None, None),
            (8, 2, None, "WM-1", "water", "m3", T0, None, None)]  # site 2 has two water meters
    return spark.createDataFrame(rows, METERS)


def _requests(spark, bodies):
    rows = [(i + 1, site, T0, body) for i, (site, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, TARGET_REQUESTS)


def test_registry_clean_laws(spark, meters):
    from wattleaf.plans.registry import meter_registry_clean
    out = meter_registry_clean(meters).collect()
    assert len(out) == meters.count()
    assert all(r.board == r.board.upper() and " " not in r.board and "-" not in r.board for r in out)
    assert {r.meter_id: r.board for r in out}[3] == "DB4" and {r.meter_id: r.kind for r in out}[3] == "Electric"


def test_recover_table_after_a_stop_between_the_moves(spark, monkeypatch):
    from wattleaf.operators import tables
    path = f"{shared_dir(spark)}/tests/recover-{uuid.uuid4().hex}/table"
    spark.range(5).write.parquet(path)
    real, moved = tables._rename, []

    def stop(session, source, target):
        if moved:
            raise OSError("made up: the run stops here")
        moved.append(source)
        real(session, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_rename", stop)
        with pytest.raises(OSError):
            tables.replace_table(spark, spark.read.parquet(path).where("id < 2"), path)
    tables.recover_table(spark, path)
    assert spark.read.parquet(path).count() == 2
