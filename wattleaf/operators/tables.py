"""Replace a Parquet table folder without ever overwriting the files being read.

Plain Parquet folders have no DELETE. A rewrite writes the new rows to a staged
folder next to the table; only after that write has completed is the old
folder moved aside and the staged folder moved into its place. The old files
are kept under a backup name returned to the caller: a library job never
deletes a path it was given.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _files(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    fs, folder = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs(spark, source)
    if not fs.rename(path, _fs(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def recover_table(spark: SparkSession, path: str) -> None:
    """Finish a replacement that stopped after moving the old table aside."""
    path = path.rstrip("/")
    if path_exists(spark, path):
        return
    parent, name = path.rsplit("/", 1)
    present = _files(spark, parent)
    for entry in present:
        token = entry.removeprefix(f"{name}.staged-")
        if token != entry and f"{name}.replaced-{token}" in present and path_exists(spark, f"{parent}/{entry}/_SUCCESS"):
            _rename(spark, f"{parent}/{entry}", path)
            return


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, str | None]:
    """Write each DataFrame as the new content of the Parquet table at its path.

    They may read these tables themselves: all rows are written completely to
    staged folders before any table moves. Returns for each path the backup folder holding the previous files,
    or None when there was no previous table. After a stop between two
    moves, ``recover_table`` puts a new table into its place.
    """
    token, backups = uuid.uuid4().hex, {}
    for path, df in tables.items():
        df.write.parquet(f"{path.rstrip('/')}.staged-{token}")
    for given in tables:
        path = given.rstrip("/")
        backups[given] = f"{path}.replaced-{token}" if path_exists(spark, path) else None
        if backups[given]:
            _rename(spark, path, backups[given])
        _rename(spark, f"{path}.staged-{token}", path)
    return backups


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str | None:
    """Write ``df`` as the new content of one table, as ``replace_tables`` does."""
    return replace_tables(spark, {path: df})[path]


def finish_appends(spark: SparkSession, paths: list[str]) -> None:
    """Move the files of completely staged appends into their tables.

    An append is complete when its last table is staged. A file is either still staged or
    already moved, so this can stop anywhere and run again.
    """
    for token in _files(spark, f"{paths[-1]}.appends"):
        if not path_exists(spark, f"{paths[-1]}.appends/{token}/_SUCCESS"):
            continue
        for path in paths:
            fs, folder = _fs(spark, path)
            fs.mkdirs(folder)
            for name in _files(spark, f"{path}.appends/{token}"):
                if name.startswith("part-"):
                    _rename(spark, f"{path}.appends/{token}/{name}", f"{path}/{name}")


def append_together(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Append to several Parquet tables: after a stop, ``finish_appends`` leaves all or none of the rows.

    New files lie beside the old ones, so rows stored before stay readable.
    """
    token = uuid.uuid4().hex
    for path, df in tables.items():
        df.write.parquet(f"{path}.appends/{token}")
    finish_appends(spark, list(tables))


# Versioned partitions: a table folder holds ``version=<token>/<partition>`` folders that never change, and
# records that name the live version of each partition. Writing a record is one rename.

def live_partitions(spark: SparkSession, table_root: str) -> dict[str, str]:
    """The version that holds each partition of a versioned table."""
    records = [name for name in _files(spark, f"{table_root}/_live") if name.endswith(".json")]
    if not records:
        return {}
    fs, path = _fs(spark, f"{table_root}/_live/{records[-1]}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_partitions(spark: SparkSession, table_root: str, version: str, partitions: list[str]) -> None:
    """Make a completely written version the live one of ``partitions``, all at once.

    Readers see all old or all new partitions. One without files in the new version is empty from then on.
    """
    live = live_partitions(spark, table_root)
    for part in partitions:
        live.pop(part, None)
        if path_exists(spark, f"{table_root}/version={version}/{part}"):
            live[part] = version
    number = len([name for name in _files(spark, f"{table_root}/_live") if name.endswith(".json")])
    record = f"{table_root}/_live/{number:012d}.json"
    fs, path = _fs(spark, f"{record}.{version}")
    stream = fs.create(path)
    stream.write(bytearray(json.dumps(live).encode()))
    stream.close()
    _rename(spark, f"{record}.{version}", record)


def read_live(spark: SparkSession, table_root: str, schema: str, partitions: list[str] | None = None) -> DataFrame:
    """Read a versioned table, or only the named partitions of it. ``schema`` includes partition columns."""
    live = live_partitions(spark, table_root)
    chosen = live if partitions is None else [part for part in partitions if part in live]
    paths = [f"{table_root}/version={live[part]}/{part}" for part in chosen]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table_root).parquet(*paths).drop("version")
