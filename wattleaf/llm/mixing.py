"""Mix sources to target weights by systematic sampling.

A source that should give ``target`` of its ``size`` words repeats each of its
documents target / size times on average. Laying these expected copies end to
end and starting at one random offset, a document is emitted once for each
whole number that its stretch crosses: every document gets the rounded-down or
rounded-up number of copies, and the source as a whole hits its target. The
documents lie in order of size, so that the copies spread evenly over short
and long ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeat: float) -> DataFrame:
    """Words each source should give: source, source_size, target.

    ``sizes`` has a row per source: source and source_size. The sources, in order of their names with
    null last, take the ``weights`` in turn and split ``share`` times all
    words accordingly. A target stops at ``repeat`` times its source, and the
    other sources take up the excess by weight. So all unstopped targets are one
    common level times their weight, and with the sources in the order in
    which they stop, that level follows from running sums.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        (place % len(weights) + 1).cast("int")))
                .withColumn("most", F.col("source_size") * float(repeat))
                .withColumn("stops_at", F.col("most") / F.col("weight")))
    order = everything.orderBy("stops_at", F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("stops_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def _copies(rows: DataFrame, weights: Sequence[float], share: float, repeat: float, seed: int,
            rows_per_stretch: int) -> DataFrame:
    """Add source_size, target and copies to rows that have id, source and size.

    A document's place among its source's documents is its place within a
    stretch plus the rows of the stretches before. A stretch holds documents of
    about one size and one residue of their hashed id, so no task orders a whole source.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / rows_per_stretch).cast("long")
    targets = (source_targets(sources.select("source", "source_size"), weights, share, repeat)
               .join(sources.select(F.col("source").alias("name"), parts.alias("parts")),
                     F.expr("source <=> name")).drop("name"))
    band = F.floor(4 * F.log2(F.col("size") + 1))
    placed = (rows.join(targets.withColumnRenamed("source", "name"), F.expr("source <=> name")).drop("name")
              .withColumn("band", band)
              .withColumn("part", F.pmod(F.xxhash64("id", "size"), F.col("parts"))))
    stretches = placed.groupBy("source", "band", "part").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("source").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(F.col("source").alias("s"), F.col("band").alias("b"), F.col("part").alias("p"),
                              F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "band", "part").orderBy("size", "id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return (placed.withColumn("place", F.row_number().over(within))
            .join(starts, F.expr("source <=> s and band = b and part = p"))
            .withColumn("place", F.col("place") + F.col("start"))
            .withColumn("copies", F.floor(F.col("place") * rate + offset)
                        - F.floor((F.col("place") - 1) * rate + offset))
            .drop("s", "b", "p", "n", "start", "place", "band", "part", "parts"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeat: float = 2.0,
             seed: int = 0, rows_per_stretch: int = 200_000) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken, copies.

    ``docs`` needs doc_id, text and source. ``taken`` counts words with repeats.
    Null and empty texts have size 0; null sources form one source; repeated
    rows count as documents of their own; an empty table gives an empty plan.
    The same table and seed always give the same plan.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return _copies(rows, weights, share, repeat, seed, rows_per_stretch).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"), F.col("copies").cast("long"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeat: float = 2.0,
                seed: int = 0, rows_per_stretch: int = 200_000) -> DataFrame:
    """The mixed corpus: every document with all its columns, as often as ``mix_plan`` takes it.

    Second copies come after all first ones of their partition, so that whoever reads on does not meet a text twice in a row.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"),
                       F.struct("*").alias("row"))
    return (_copies(rows, weights, share, repeat, seed, rows_per_stretch).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .sortWithinPartitions("copy").select("row.*"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all sources of the ``documents`` table."""
    return mix_plan(spark.read.parquet(f"{base}/documents.parquet"))
