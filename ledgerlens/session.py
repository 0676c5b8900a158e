"""Session settings the checking jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Re-plan at runtime: broadcast a join side only when its measured size is
    # small, coalesce small shuffle partitions and split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after coalescing; with adaptive
    # execution spark.sql.shuffle.partitions is only the starting count, so set
    # it high on a large cluster (input bytes / 256 MB) and let AQE shrink it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows can hold whole documents; keep Arrow batches into Python small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    return builder
