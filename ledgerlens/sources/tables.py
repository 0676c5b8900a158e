"""Reading the stored tables, scratch locations and keyed upserts of Parquet tables."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas

MERGED_AT = "merged_at"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set by ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/ledgerlens/{name}-{uuid.uuid4().hex}"


def upsert(rows: DataFrame, path: str, partition_col: str) -> None:
    """Merge ``rows`` into the keyed Parquet table at ``path`` by appending them.

    Each row carries the time of its merge, and ``read_latest`` returns the
    newest row of every key. So a merge costs the size of ``rows``, touches no
    stored file, and can be stopped at any point and run again. ``rows`` must
    hold each key once and carry ``partition_col``, which the key determines.
    To drop replaced rows, write what ``read_latest`` returns to a new table.
    """
    merged = rows.withColumn(MERGED_AT, F.lit(time.time_ns()))
    merged.write.mode("append").partitionBy(partition_col).parquet(path)


def read_latest(
    spark: SparkSession, path: str, keys: list[str], partition_col: str, schema: T.StructType
) -> DataFrame:
    """The newest row of each key of a table written by ``upsert``.

    Filters on ``keys`` or ``partition_col`` reach the scan.
    """
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(MERGED_AT, T.LongType())])).parquet(path)
    by = list(dict.fromkeys([*keys, partition_col]))
    rest = [name for name in schema.fieldNames() if name not in by]
    newest = stored.groupBy(*by).agg(F.max_by(F.struct(*rest), MERGED_AT).alias("_row"))
    return newest.select(*by, "_row.*").select(*schema.fieldNames())


def day_partition(ts_col: str) -> F.Column:
    """Partition value for a timestamp column: its calendar day as text."""
    return F.col(ts_col).cast("date").cast("string")
