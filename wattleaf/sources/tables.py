"""Declared schemas of the raw metering tables and their readers.

Tables are read with a declared schema, never inferred, so a drifted file
fails loudly instead of silently changing a column type. Each table is one
Parquet file or folder named ``<table>.parquet`` under a base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _TS, _B = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


METERS = _schema(("meter_id", _L), ("site_id", _L), ("site_name", _S), ("meter_code", _S),
                 ("kind", _S), ("unit", _S), ("installed_at", _TS), ("removed_at", _TS),
                 ("description", _S))

METER_READINGS = _schema(("reading_id", _L), ("meter_id", _L), ("ts", _TS), ("units", _D),
                         ("status", _S), ("received_at", _TS))

ELECTRIC_TARGETS = _schema(("meter_id", _L), ("ts", _TS), ("onpeak_target", _D),
                           ("offpeak_target", _D))

WATER_TARGETS = _schema(("meter_id", _L), ("ts", _TS), ("target", _D))

TARGET_REQUESTS = _schema(("request_id", _L), ("site_id", _L), ("received_at", _TS), ("body", _S))

WATER_TARGET_REQUESTS = _schema(("request_id", _L), ("site_id", _L), ("received_at", _TS),
                                ("start_date", _S), ("end_date", _S), ("amount", _S))

TARGET_DELETES = _schema(("request_id", _L), ("site_id", _L), ("received_at", _TS),
                         ("kind", _S), ("date_prefix", _S))

DEVICE_NOTIFICATIONS = _schema(("notification_id", _L), ("meter_id", _L), ("ts", _TS),
                               ("severity", _S), ("code", _S), ("message", _S),
                               ("acknowledged", _B))

SCHEMAS: dict[str, T.StructType] = {
    "meters": METERS,
    "meter_readings": METER_READINGS,
    "electric_targets": ELECTRIC_TARGETS,
    "water_targets": WATER_TARGETS,
    "target_requests": TARGET_REQUESTS,
    "water_target_requests": WATER_TARGET_REQUESTS,
    "target_deletes": TARGET_DELETES,
    "device_notifications": DEVICE_NOTIFICATIONS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
