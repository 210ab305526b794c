"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattleaf.session import run_dir


def _star(links: DataFrame) -> DataFrame:
    """Link every node's neighbours in column v, and the node itself, to the smallest of them all."""
    least = links.groupBy(F.col("u").alias("n")).agg(F.least(F.min("v"), F.min("u")).alias("w"))
    return links.join(least, F.col("u") == F.col("n"))


def _round(links: DataFrame) -> DataFrame:
    """First move larger neighbours to the smallest node around, then smaller ones."""
    both = links.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("s")) \
        .select("s.u", "s.v")
    larger = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("w").alias("v"))
    moved = F.array(F.struct(F.col("v").alias("u"), F.col("w").alias("v")), F.struct("u", F.col("w").alias("v")))
    return _star(larger).select(F.explode(moved).alias("s")).select("s.u", "s.v").where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, component.

    ``links`` has columns a and b. Alternating stars pull every node towards the smallest
    one around it until nothing changes, which takes few rounds even
    for long chains. Each round is written to the shared folder, so lost executors cost no rerun.
    """
    spark = links.sparkSession
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    state = None
    while True:
        folder = run_dir(spark, "components")
        _round(stars).write.parquet(folder)
        stars = spark.read.schema("u long, v long").parquet(folder)
        new = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if new == state:
            break
        state = new
    roots = stars.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
