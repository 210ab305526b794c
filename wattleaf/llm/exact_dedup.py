"""Exact deduplication of texts, with frequent texts removed before the shuffle.

A Misra-Gries summary names the digests that fill a noticeable share of the
table. Their winners, recomputed exactly over all rows, are a table of bounded
size and are broadcast, so that copies of a frequent text leave in the task
that read them. All other digests, each of which now fills only a small group,
are shuffled and decided per group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def fold_counts(summary: Counter, more: Counter, counters: int) -> Counter:
    """Merge counts into a Misra-Gries summary that keeps at most ``counters`` entries."""
    summary = summary + more
    if len(summary) <= counters:
        return summary
    floor = sorted(summary.values(), reverse=True)[counters]
    return Counter({key: count - floor for key, count in summary.items() if count > floor})


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them each one that over 2 / (counters + 1) of the rows hold.

    A summary undercounts by 1 / (counters + 1) of its rows at most, so such a
    digest keeps an estimate above 1 / (counters + 1) of all rows, which no
    more than ``counters`` digests can have.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: Counter = Counter()
        for batch in batches:
            summary = fold_counts(summary, Counter(batch["digest"]), counters)
        if summary:
            yield pd.DataFrame({"digest": list(summary), "n": list(summary.values())})

    return (rows.select("digest").mapInPandas(summarise, "digest string, n long")
            .groupBy("digest").agg(F.sum("n").alias("n"))
            .where("n > 1").orderBy(F.desc("n"), "digest").limit(counters).select("digest"))


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def _winners(rows: DataFrame, counters: int) -> DataFrame:
    """digest, keep_id and group_size of the frequent digests, exact over all rows."""
    return (rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")
            .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                counters: int = 1000) -> DataFrame:
    """Decide for every row whether it stays: doc_id, keep_id, group_size, kept, text_sha256.

    Rows with identical text form a group (null counts as empty text) and the
    one with the largest id stays. Null ids come last; ``keep_id`` is null if a
    group has no other. Of repeated rows with the winning id exactly one stays.
    An empty table gives an empty result, and other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), _digest(F.col(text_column)).alias("digest"))
    marked = rows.join(F.broadcast(_winners(rows, counters)), "digest", "left")
    beaten = F.coalesce(F.expr("keep_id is not null and (id is null or id < keep_id)"), F.lit(False))
    lost = marked.where(beaten).withColumn("kept", F.lit(False))
    group = Window.partitionBy("digest")
    best_first = group.orderBy(F.desc_nulls_last("id"))
    rest = (marked.where(~beaten)
            .withColumn("kept", F.row_number().over(best_first) == 1)
            .withColumn("keep_id", F.first("id").over(best_first))
            .withColumn("group_size", F.coalesce("group_size", F.count("*").over(group))))
    return lost.unionByName(rest).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                counters: int = 1000) -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns."""
    rows = docs.select(F.col(id_column).alias("id"), _digest(F.col(text_column)).alias("digest"),
                       F.struct("*").alias("row"))
    winners = _winners(rows.select("id", "digest"), counters)
    best_first = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return (rows.join(F.broadcast(winners), "digest", "left")
            .where("keep_id is null or id = keep_id")
            .withColumn("place", F.row_number().over(best_first))
            .where("place = 1").select("row.*"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all texts of the ``documents`` table."""
    return mark_copies(spark.read.parquet(f"{base}/documents.parquet"))
