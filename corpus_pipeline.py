"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import stages
from ledgerlens.sources.tables import work_dir

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("mixture", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``<tables>/documents.parquet`` and return the last one's table.

    Every stage is written to a new folder in the cluster's shared checkpoint
    folder and read back, so a lost executor costs at most the stage at work.
    """
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
