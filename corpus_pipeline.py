"""Turn the raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattleaf.llm.exact_dedup import drop_copies
from wattleaf.llm.mixing import mix_sources
from wattleaf.llm.near_duplicates import drop_near_duplicates
from wattleaf.llm.packing import pack_documents
from wattleaf.llm.quality import keep_good
from wattleaf.session import run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{base}/labels.parquet"))


def drop_exact(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut and pack the documents' tokens into training windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("quality", keep_quality), ("exact copies", drop_exact), ("near duplicates", drop_near), ("mix", mix),
          ("pack", pack)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read again."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
