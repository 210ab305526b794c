"""Writers: partitioned Parquet tables and JSON lines for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", dynamic: bool = False, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, optionally partitioned by columns.

    A partitioned write is preceded by a ``rebalance`` on the partition
    columns: adaptive execution then sizes the write tasks by bytes, merging
    small partition values into one file and splitting a hot value over
    several tasks instead of one. With ``dynamic`` an overwrite replaces only
    the partitions present in ``df``, else the whole table, whatever the session's setting.
    ``sort_by`` orders the rows of each file.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        writer_df = writer_df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = writer_df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON lines with every column on every row, nulls included."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def to_json_rows(df: DataFrame, section: str) -> DataFrame:
    """One JSON text per row, null fields kept, tagged with a section name."""
    return df.select(
        F.lit(section).alias("section"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                  {"ignoreNullFields": "false"}).alias("row"))
