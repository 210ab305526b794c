"""Exact medians per key when one key may hold more values than a task can.

Equal values are counted first. The place of the median is then narrowed down
for each key: its range of values is cut into parts, a count shows which part
holds the place, and that part becomes the new range. Once a range holds few
distinct values, they are put in order. Only keys with very many distinct values
need any narrowing, and no task ever holds all values of such a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattleaf.session import shared_dir

PARTS = 1000


def _in_range(counts: DataFrame, places: DataFrame, key: str) -> DataFrame:
    return counts.join(places, key).where("value between low and high")


def exact_median(df: DataFrame, key: str, value: str, most: int = 100_000) -> DataFrame:
    """Median of the non-null values of each key: key, median; for an even count the mean of the two middle values.

    ``most`` is the number of distinct values that one task orders.
    """
    shared_dir(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(key, F.col(value).cast("double").alias("value"))
              .agg(F.count("*").alias("n")).checkpoint())
    total = counts.groupBy(key).agg(F.sum("n").alias("_n"), F.count("*").alias("distinct"),
                                    F.min("value").alias("low"), F.max("value").alias("high"))
    middle = F.array_distinct(F.array(F.expr("(_n + 1) div 2"), F.expr("_n div 2 + 1")))
    # One row for each key and middle place: the range that holds it, and how many values lie before that range.
    places = total.select(key, F.explode(middle).alias("place"), "low", "high", "distinct", F.lit(0).cast("long").alias("before"))
    places = places.checkpoint()
    while not (wide := places.where(F.col("distinct") > most)).isEmpty():
        part = F.least(F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * PARTS), F.lit(PARTS - 1))
        parts = _in_range(counts, wide, key).groupBy(key, "place", "before", part.alias("part")).agg(
            F.sum("n").alias("n"), F.count("*").alias("distinct"), F.min("value").alias("low"), F.max("value").alias("high"))
        upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "place").orderBy("part"))  # at most PARTS rows
        narrow = (parts.withColumn("upto", upto).where("place > upto - n and place <= upto")
                  .select(key, "place", "low", "high", "distinct", (F.col("upto") - F.col("n")).alias("before")))
        places = places.where(F.col("distinct") <= most).unionByName(narrow).checkpoint()
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "place").orderBy("value"))
    found = _in_range(counts, places, key).withColumn("upto", upto).where("place <= upto")
    return (found.groupBy(key, "place").agg(F.min("value").alias("value"))
            .groupBy(key).agg(F.avg("value").alias("median")))
