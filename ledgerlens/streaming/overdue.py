"""Warnings of recognition requests that have no final status by their deadline.

Poll responses arrive in any order. Each micro-batch appends a summary of the
requests it holds, and summaries of a request combine by smallest and largest
times, so copies, late rows and replays change nothing. The time that counts is
that of the polls: a request is overdue once any poll is later than its deadline.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import ocr
from ledgerlens.streaming.sinks import start, write_batch_partition

TS = T.TimestampNTZType()
POLLS = T.StructType([
    T.StructField("operation_id", T.StringType()),
    T.StructField("document_path", T.StringType()),
    T.StructField("first_polled_at", TS),
    T.StructField("answered_at", TS),
    T.StructField("last_polled_at", TS),
    T.StructField("poll_day", T.DateType()),
])
WARNINGS = T.StructType([
    T.StructField("operation_id", T.StringType()),
    T.StructField("document_path", T.StringType()),
    T.StructField("first_polled_at", TS),
    T.StructField("due_at", TS),
    T.StructField("answered_at", TS),
])


def _summaries(responses: DataFrame) -> DataFrame:
    """One row per request and day of its polls."""
    final = F.when(F.col("status").isin(ocr.SUCCEEDED, ocr.FAILED), F.col("polled_at"))
    return responses.groupBy("operation_id", F.to_date("polled_at").alias("poll_day")).agg(
        F.min("document_path").alias("document_path"),
        F.min("polled_at").alias("first_polled_at"),
        F.min(final).alias("answered_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def _overdue(polls: DataFrame, latest: Column, deadline: dt.timedelta) -> DataFrame:
    """Requests whose deadline has passed at ``latest`` without a final status."""
    requests = polls.groupBy("operation_id").agg(
        *[F.min(c).alias(c) for c in ("document_path", "first_polled_at", "answered_at")]
    )
    due = requests.withColumn("due_at", F.col("first_polled_at") + F.lit(deadline))
    late = F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))
    return due.where(late & (F.col("due_at") < latest)).select(*WARNINGS.fieldNames())


def overdue_requests_stream(
    spark: SparkSession,
    responses: DataFrame,
    out_dir: str,
    checkpoint: str,
    deadline: dt.timedelta = dt.timedelta(seconds=2),
    look_back: dt.timedelta = dt.timedelta(days=7),
    **trigger,
) -> StreamingQuery:
    """Write one warning for each request that becomes overdue, across restarts.

    A batch looks at the requests it holds and at those whose deadline passed since
    the last one. For that it reads the summaries of the days it touches and of
    ``look_back`` before, which must be longer than a request is polled. Warnings of
    a batch are its own partition, so a replay replaces them.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    polls_path, warnings_path = f"{out_dir}/polls", f"{out_dir}/warnings"

    def write(batch: DataFrame, epoch: int) -> None:
        own = _summaries(batch).checkpoint()
        first = own.agg(F.min("poll_day")).first()[0]
        if first is None:
            return
        own.write.mode("append").partitionBy("poll_day").parquet(polls_path)
        polls = spark.read.schema(POLLS).parquet(polls_path)
        # After a pause, deadlines of the last day before it have passed too.
        before = polls.where(F.col("poll_day") < F.lit(first)).agg(F.max("poll_day")).first()[0]
        recent = polls.where(F.col("poll_day") >= F.lit((before or first) - look_back))
        latest = recent.agg(F.max("last_polled_at")).first()[0]
        write_batch_partition(spark.createDataFrame([], WARNINGS), warnings_path, stream, epoch)
        others = _stored_warnings(spark, warnings_path).where((F.col("stream") != stream) | (F.col("batch") != epoch))
        new = _overdue(recent, F.lit(latest), deadline).join(others.select("operation_id"), "operation_id", "left_anti")
        write_batch_partition(new, warnings_path, stream, epoch)

    return start(responses, write, checkpoint, **trigger)


def _stored_warnings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*WARNINGS, T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())])).parquet(path)


def read_warnings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The warnings as they were given, one per request, each with what was known at the time."""
    return _stored_warnings(spark, f"{out_dir}/warnings").select(*WARNINGS.fieldNames())


def read_overdue_requests(spark: SparkSession, out_dir: str, deadline: dt.timedelta = dt.timedelta(seconds=2)) -> DataFrame:
    """What is overdue by all polls so far: a timely answer that came in late takes a warning back."""
    polls = spark.read.schema(POLLS).parquet(f"{out_dir}/polls")
    latest = polls.agg(F.max("last_polled_at").alias("_latest"))
    return _overdue(polls, F.lit(latest.first()[0]), deadline)
