"""Streaming versions of the checking jobs.

* ``alert_outbox_stream``: outcomes to alert messages, one per failed check.
* ``hourly_check_counts_stream``: running counts per hour over the audit log.
* ``recognition_stream_texts``: each document's final recognised text.
* ``scan_stream_outcomes``: new scanned files checked as they land.

None of them drops late rows or keeps unbounded streaming state: each writes
its micro-batches through ``foreachBatch``, either appended to tables whose
readers take each key once or, where every row arrives once (scanned files),
as the batch's own partition; either way replaying a batch changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.functions.timefn import start_of_hour
from ledgerlens.operators import documents, ocr, outcomes
from ledgerlens.plans import jobs
from ledgerlens.sources.files import empty_files
from ledgerlens.sources.tables import day_partition, read_latest, upsert
from ledgerlens.streaming.sinks import start, write_batch_partition

# ------------------------------------------------------------------ alerts


def alert_outbox_stream(
    spark: SparkSession,
    checked: DataFrame,
    outbox_path: str,
    checkpoint: str,
    sender: str,
    recipient: str,
    **trigger,
) -> StreamingQuery:
    """Alerts for a stream of outcomes; copies and replays merge into one row per check."""

    def write(batch: DataFrame, _epoch: int) -> None:
        jobs.alert_job(spark, batch, outbox_path, sender, recipient)

    return start(checked, write, checkpoint, **trigger)


# ------------------------------------------------------------------ hourly counts

HOURLY = T.StructType([
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("checks", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("hour_month", T.StringType()),
])


ROWS_PER_FILE = 1_000_000
LOG_ROWS = T.StructType(
    [f for f in schemas.VALIDATION_LOG.fields] + [T.StructField("check_day", T.StringType())]
)


def hourly_check_counts_stream(
    spark: SparkSession,
    log: DataFrame,
    output_path: str,
    rows_path: str,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Checks and failures per hour of check time, identical rows counted once.

    No row is dropped for lateness, however late it arrives. Each micro-batch
    appends its rows to a table partitioned by check day, then recounts the
    hours of the days it touched and merges them into the output by hour. Only
    those days are read. Equal rows count once, so replaying a batch changes nothing.
    """
    cols = schemas.VALIDATION_LOG.fieldNames()

    def write(batch: DataFrame, _epoch: int) -> None:
        rows = distinct_rows(batch.where(F.col("date_of_check").isNotNull()).select(*cols))
        rows = rows.withColumn("check_day", day_partition("date_of_check")).checkpoint()
        # One row per calendar day. As a literal filter the days prune the scan.
        sizes = dict(rows.groupBy("check_day").count().collect())
        spread = spread_days(rows, max(sizes.values(), default=0))
        spread.write.mode("append").partitionBy("check_day").parquet(rows_path)
        days = list(sizes)
        upsert(count_hours(read_days(spark, rows_path, days)), output_path, "hour_month")

    return start(log, write, checkpoint, **trigger)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Equal rows once.

    Rows are dealt to the tasks first. Few log rows are equal, so a task that sought
    copies in its part of a file before that would hold nearly all of it in memory.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *rows.columns).distinct()


def spread_days(rows: DataFrame, largest: int) -> DataFrame:
    """Deal days over all tasks, so that many are written at once and each into few files.

    ``largest`` is the row count of the largest day; from a million rows on, days are split.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = F.xxhash64(*schemas.VALIDATION_LOG.fieldNames()) % (largest // ROWS_PER_FILE + 1)
    return rows.repartition(parts, "check_day", piece)


def read_days(spark: SparkSession, rows_path: str, days: list[str]) -> DataFrame:
    return spark.read.schema(LOG_ROWS).parquet(rows_path).where(F.col("check_day").isin(days))


def count_hours(rows: DataFrame) -> DataFrame:
    """Checks and failures per hour, equal rows counted once."""
    vs = F.col("validation_success")
    counts = distinct_rows(rows).groupBy(start_of_hour("date_of_check").alias("hour")).agg(
        F.count(vs).alias("checks"), F.count_if(~vs).alias("failures")
    )
    return counts.withColumn("hour_month", F.substring(F.col("hour").cast("string"), 1, 7))


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return read_latest(spark, output_path, ["hour"], "hour_month", HOURLY).drop("hour_month")


# ------------------------------------------------------------------ recognition

RECOGNITION_STATE = T.StructType([
    T.StructField("document_path", T.StringType()),
    T.StructField("succ", T.StructType([
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("operation_id", T.StringType()),
        T.StructField("text", T.StringType()),
    ])),
    T.StructField("fail", T.StructType([
        T.StructField("polled_at", T.TimestampNTZType()),
        T.StructField("operation_id", T.StringType()),
    ])),
    T.StructField("ops", T.ArrayType(T.StringType())),
])


def _summaries(rows: DataFrame) -> DataFrame:
    """Per document: its latest succeeded poll, latest failed poll and request ids."""
    status = F.col("status")
    succ = F.when(status == ocr.SUCCEEDED, F.struct("polled_at", "operation_id", ocr.assembled_text().alias("text")))
    fail = F.when(status == ocr.FAILED, F.struct("polled_at", "operation_id"))
    return rows.groupBy("document_path").agg(
        F.max(succ).alias("succ"), F.max(fail).alias("fail"),
        F.array_sort(F.collect_set("operation_id")).alias("ops"),
    )


def _combine(parts: DataFrame) -> DataFrame:
    """Merge summaries of one document; max and set union make replays harmless."""
    return parts.groupBy("document_path").agg(
        F.max("succ").alias("succ"), F.max("fail").alias("fail"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ops")))).alias("ops"),
    )


def recognition_stream_texts(
    spark: SparkSession, responses: DataFrame, state_path: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Keep each document's final text current as poll responses arrive, late ones included.

    Each micro-batch appends a summary per document, and reading combines them:
    no stored text is read or written again. Succeeded polls win over failed
    ones, later polls over earlier ones, whatever the arrival order.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        _summaries(batch).write.mode("append").parquet(state_path)

    return start(responses, write, checkpoint, **trigger)


def read_recognised_texts(spark: SparkSession, state_path: str) -> DataFrame:
    """The final text per document from the stored summaries (as in the batch report)."""
    s = _combine(spark.read.schema(RECOGNITION_STATE).parquet(state_path))
    chosen_op = F.coalesce(F.col("succ.operation_id"), F.col("fail.operation_id"))
    status = F.when(F.col("succ").isNotNull(), F.lit(ocr.SUCCEEDED)).when(
        F.col("fail").isNotNull(), F.lit(ocr.FAILED)
    )
    return s.select(
        "document_path",
        chosen_op.alias("operation_id"),
        status.alias("final_status"),
        F.coalesce(F.col("succ.text"), F.lit("")).alias("text"),
        F.size("ops").cast("long").alias("requests"),
    )


# ------------------------------------------------------------------ scans

SCAN_OUTCOMES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("recognition_status", T.StringType()),
    T.StructField("vendor_name", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("validation_success", T.BooleanType()),
    T.StructField("comments", T.StringType()),
    T.StructField("checked_at", T.TimestampNTZType()),
])


def scan_stream_outcomes(
    spark: SparkSession,
    files: DataFrame,
    snapshot_path: str,
    out_dir: str,
    checkpoint: str,
    recogniser_factory: Callable[[], documents.Recogniser] = documents.Utf8TextRecogniser,
    deadline_seconds: float = 60.0,
    sender: str = "invoice-checks@example.com",
    recipient: str = "accounts-payable@example.com",
    folder: str | None = None,
    **trigger,
) -> StreamingQuery:
    """Check new scanned files as they land, each once across restarts.

    ``files`` is a stream of ``path, modification_time, length, content`` rows,
    for example ``sources.files.stream_binary_folder``. The source's
    checkpointed file log hands each file to exactly one micro-batch, so the
    outcomes and audit rows of a batch are written as that batch's own
    partition: a write costs the size of the batch, and a replayed batch
    replaces its partition instead of adding rows. Alerts merge into the
    keyed outbox. The vendor snapshot is read once per batch. A stream is known
    by its checkpoint folder, so a new one adds to the same outputs.

    A stream of real files has no rows for empty ones. Name its ``folder`` to give
    them an outcome too: each batch then adds the empty files that no other batch
    has written. That lists the folder once more, as the stream itself does.
    """
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def write(batch: DataFrame, epoch: int) -> None:
        listed = documents.list_documents(batch.select("path", "length", "content"))
        if folder:
            empty = documents.list_documents(empty_files(spark, folder, recursive=True))
            listed = listed.unionByName(empty.join(_scans_of_other_batches(spark, out_dir, stream, epoch), "path", "left_anti"))
        recognised = documents.recognise(listed, recogniser_factory, deadline_seconds=deadline_seconds)
        # Recognise once per batch: later steps read the checkpointed result.
        recognised = recognised.select("path", "status", "text").checkpoint()
        vendors = jobs.read_vendor_snapshot(spark, snapshot_path)
        checked = jobs.check_invoices(recognised.select("path", "text"), vendors, None, key="path")
        result = checked.join(recognised.select("path", F.col("status").alias("recognition_status")), "path")
        result = result.select(*SCAN_OUTCOMES.fieldNames()).checkpoint()
        write_batch_partition(result, f"{out_dir}/outcomes", stream, epoch)
        as_outcomes = result.select(F.col("path").alias("invoice_ref"), "vendor_name", "status_code", "checked_at")
        write_batch_partition(outcomes.audit_records(as_outcomes), f"{out_dir}/audit_log", stream, epoch)
        jobs.alert_job(spark, as_outcomes, f"{out_dir}/alert_outbox", sender, recipient)

    return start(files, write, checkpoint, **trigger)


def _scans_of_other_batches(spark: SparkSession, out_dir: str, stream: str, epoch: int) -> DataFrame:
    """``path`` of each scan with an outcome, except for those that this batch wrote before a replay."""
    schema = T.StructType([*SCAN_OUTCOMES, T.StructField("stream", T.StringType()), T.StructField("batch", T.LongType())])
    # An empty partition makes sure that there is a table to read before the first batch.
    write_batch_partition(spark.createDataFrame([], SCAN_OUTCOMES), f"{out_dir}/outcomes", stream, epoch)
    stored = spark.read.schema(schema).parquet(f"{out_dir}/outcomes")
    return stored.where((F.col("stream") != stream) | (F.col("batch") != epoch)).select("path")


def read_scan_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCAN_OUTCOMES).parquet(f"{out_dir}/outcomes")


def read_scan_audit_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(schemas.AUDIT_RECORDS).parquet(f"{out_dir}/audit_log")
