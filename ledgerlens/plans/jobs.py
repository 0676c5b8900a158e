"""The checking jobs: each stage as a job that reads its inputs and writes its outputs.

Jobs take every location as a parameter. Where a job writes a table and then
reports it, the report is read back from what was written, so it shows what a
downstream job would see.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.functions import codes
from ledgerlens.operators import amounts, audit_log, documents, extract, ocr, onboarding, outcomes, validate
from ledgerlens.operators.generate import validation_history
from ledgerlens.plans import sqlparts as q
from ledgerlens.plans.extraction import EXTRACT_FEATURES_SQL
from ledgerlens.plans.insight import VALIDATION_HISTORY_SQL
from ledgerlens.plans.recognition import DOCUMENT_RECOGNITION_SQL, LATEST_RECOGNITION_PER_DOCUMENT_SQL
from ledgerlens.plans.reporting import ALERT_OUTBOX_SQL, AUDIT_RECORDS_SQL
from ledgerlens.sources import files, jdbc
from ledgerlens.sources.tables import day_partition, read_latest, read_table, upsert, work_dir

# Check time of the reports over the stored tables, so their rows are reproducible.
# Jobs called without a check time use the time the run starts.
REPORT_CHECKED_AT = "2025-01-01 00:00:00"
OUTBOX_KEY = ["invoice_ref", "checked_at"]
AUDIT_KEY = ["invoice_ref", "date_of_check"]
# Keyed tables are partitioned by the calendar day of their check time, so
# reports over some days read only those.
DAY = T.StructField("check_day", T.StringType())
OUTBOX_TABLE = T.StructType(schemas.ALERTS.fields + [DAY])
AUDIT_TABLE = T.StructType(schemas.AUDIT_RECORDS.fields + [DAY])


def checked_at_column(checked_at: str | dt.datetime | None) -> F.Column:
    """The run's check time: one value for every row of a run (the query start if None)."""
    if checked_at is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(str(checked_at)).cast("timestamp_ntz")


# ---------------------------------------------------------------- vendor master

def refresh_vendor_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    snapshot_path: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 8,
    mode: str = "overwrite",
) -> DataFrame:
    """Copy the vendor table into a Parquet snapshot, reading parallel ranges of vendor_id."""
    vendors = jdbc.read_jdbc(
        spark, url, table, schemas.VENDOR_RECORDS, "vendor_id", num_partitions, properties=properties
    )
    files.write_parquet(vendors, snapshot_path, mode)
    return files.read_parquet(spark, snapshot_path, schemas.VENDOR_RECORDS)


def write_vendor_snapshot(vendors: DataFrame, snapshot_path: str, mode: str = "overwrite") -> None:
    files.write_parquet(vendors.select(*schemas.VENDOR_RECORDS.fieldNames()), snapshot_path, mode)


def read_vendor_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return files.read_parquet(spark, snapshot_path, schemas.VENDOR_RECORDS)


# ---------------------------------------------------------------- split stages

def scan_recognition_job(
    spark: SparkSession,
    listing: DataFrame,
    texts_path: str,
    recogniser_factory: Callable[[], documents.Recogniser] = documents.Utf8TextRecogniser,
    deadline_seconds: float = 60.0,
    partitions: int | None = None,
) -> DataFrame:
    """Scan folder to one stored text per document; failed documents keep an empty text.

    ``texts_path`` must lie outside the scan folder so a rerun never lists its
    own output; a rerun replaces the stored result.
    """
    listed = documents.list_documents(listing)
    recognised = documents.recognise(
        listed, recogniser_factory, deadline_seconds=deadline_seconds, partitions=partitions
    )
    files.write_parquet(recognised.select("path", "status", "text"), texts_path)
    return spark.read.parquet(texts_path)


def feature_extraction_job(spark: SparkSession, texts: DataFrame, features_path: str) -> DataFrame:
    """Stored texts to the feature hand-over file (CSV with header, all strings)."""
    features = extract.invoice_features(texts)
    files.write_features(features, features_path)
    return files.read_features(spark, features_path)


def invoice_validation_job(
    spark: SparkSession,
    features_path: str,
    snapshot_path: str,
    outcomes_path: str,
    checked_at: str | dt.datetime | None = None,
) -> DataFrame:
    """Feature hand-over plus vendor snapshot to the quoted outcome file."""
    features = files.read_features(spark, features_path).distinct()
    vendors = read_vendor_snapshot(spark, snapshot_path)
    checked = validate.validate(features, vendors).select(
        F.col("doc_path").alias("invoice_ref"), "vendor_name", "status_code",
        checked_at_column(checked_at).alias("checked_at"),
    )
    files.write_outcomes(checked, outcomes_path)
    return files.read_outcomes(spark, outcomes_path).withColumnRenamed("invoice_ref", "doc_path")


def audit_upload_job(
    spark: SparkSession,
    checked: DataFrame,
    url: str,
    table: str,
    quarantine_path: str,
    properties: Mapping[str, str] | None = None,
    max_connections: int = 4,
    batch_size: int = 1_000,
) -> DataFrame:
    """Append one audit row per valid outcome; invalid codes go to a quarantine table.

    Delivery is at least once: a retried run may append rows again. Rows
    carry ``invoice_ref`` so that repeats can be found.
    """
    distinct = outcomes.distinct_outcomes(checked)
    rows = outcomes.audit_records(distinct)
    files.write_parquet(outcomes.quarantine(distinct), quarantine_path)
    jdbc.append_jdbc(rows, url, table, properties, max_connections, batch_size)
    return rows


def alert_job(
    spark: SparkSession,
    checked: DataFrame,
    outbox_path: str,
    sender: str,
    recipient: str,
) -> DataFrame:
    """Write one alert per failed check to the outbox table; a rerun replaces, never duplicates."""
    messages = outcomes.alert_messages(outcomes.distinct_outcomes(checked), sender, recipient)
    upsert(messages.withColumn("check_day", day_partition("checked_at")), outbox_path, "check_day")
    return read_outbox(spark, outbox_path)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    return read_latest(spark, outbox_path, OUTBOX_KEY, "check_day", OUTBOX_TABLE).drop("check_day")


def upsert_audit_rows(rows: DataFrame, audit_path: str) -> None:
    """Merge audit rows keyed by (invoice_ref, date_of_check); retrying changes nothing."""
    upsert(rows.withColumn("check_day", day_partition("date_of_check")), audit_path, "check_day")


def read_audit_table(spark: SparkSession, audit_path: str) -> DataFrame:
    return read_latest(spark, audit_path, AUDIT_KEY, "check_day", AUDIT_TABLE).drop("check_day")


def append_audit_rows(rows: DataFrame, audit_path: str) -> None:
    rows.select(*schemas.AUDIT_RECORDS.fieldNames()).write.mode("append").parquet(audit_path)


def history_seed_job(
    spark: SparkSession, profiles: DataFrame, history_path: str, n: int = 100, seed: int = 42
) -> DataFrame:
    """Append generated history rows (five-column history schema) to the history table."""
    rows = validation_history(spark, profiles, n, seed)
    rows.write.mode("append").parquet(history_path)
    return spark.read.schema(schemas.HISTORY).parquet(history_path)


# ---------------------------------------------------------------- whole runs

def check_invoices(
    texts: DataFrame, vendors: DataFrame, checked_at: str | dt.datetime | None = None,
    key: str = "doc_path",
) -> DataFrame:
    """Texts and vendors to one outcome per document: code, flag, comment and check time."""
    features = extract.invoice_features(texts, key=key)
    checked = validate.validate(features, vendors, key=key)
    return validate.with_outcome_columns(checked, checked_at_column(checked_at)).select(
        key, "vendor_name", "status_code", "validation_success", "comments", "checked_at"
    )


def _write_run_outputs(
    spark: SparkSession, checked: DataFrame, key: str, out_dir: str, sender: str, recipient: str
) -> None:
    as_outcomes = checked.select(
        F.col(key).alias("invoice_ref"), "vendor_name", "status_code", "checked_at"
    )
    append_audit_rows(outcomes.audit_records(as_outcomes), f"{out_dir}/audit_log")
    alert_job(spark, as_outcomes, f"{out_dir}/alert_outbox", sender, recipient)


def invoice_check_batch(
    spark: SparkSession,
    texts: DataFrame,
    vendors: DataFrame,
    out_dir: str,
    checked_at: str | dt.datetime | None = None,
    sender: str = "invoice-checks@example.com",
    recipient: str = "accounts-payable@example.com",
) -> DataFrame:
    """Whole batch: snapshot vendors once, write outcomes, append audit rows, write alerts."""
    write_vendor_snapshot(vendors, f"{out_dir}/vendor_snapshot")
    snapshot = read_vendor_snapshot(spark, f"{out_dir}/vendor_snapshot")
    files.write_parquet(check_invoices(texts, snapshot, checked_at), f"{out_dir}/outcomes")
    checked = spark.read.parquet(f"{out_dir}/outcomes")
    _write_run_outputs(spark, checked, "doc_path", out_dir, sender, recipient)
    return checked


def scan_to_outcome_run(
    spark: SparkSession,
    listing: DataFrame,
    vendors: DataFrame,
    out_dir: str,
    checked_at: str | dt.datetime | None = None,
    recogniser_factory: Callable[[], documents.Recogniser] = documents.Utf8TextRecogniser,
    deadline_seconds: float = 60.0,
    sender: str = "invoice-checks@example.com",
    recipient: str = "accounts-payable@example.com",
    partitions: int | None = None,
) -> DataFrame:
    """Scan folder to outcomes, audit rows and alerts.

    Recognition runs once per run: its output is staged to a table apart from
    the scan folder, and every later step reads the staged table, so no action
    re-runs the recogniser.
    """
    staged = scan_recognition_job(spark, listing, f"{out_dir}/recognised", recogniser_factory, deadline_seconds, partitions)
    write_vendor_snapshot(vendors, f"{out_dir}/vendor_snapshot")
    snapshot = read_vendor_snapshot(spark, f"{out_dir}/vendor_snapshot")
    texts = staged.select("path", "text")
    checked = check_invoices(texts, snapshot, checked_at, key="path").join(
        staged.select("path", F.col("status").alias("recognition_status")), "path"
    )
    files.write_parquet(
        checked.select("path", "recognition_status", "vendor_name", "status_code",
                       "validation_success", "comments", "checked_at"),
        f"{out_dir}/outcomes",
    )
    result = spark.read.parquet(f"{out_dir}/outcomes")
    _write_run_outputs(spark, result, "path", out_dir, sender, recipient)
    return result


def text_check_from_results(
    spark: SparkSession,
    responses: DataFrame,
    vendors: DataFrame,
    out_dir: str,
    checked_at: str | dt.datetime | None = None,
) -> DataFrame:
    """Recogniser responses to one outcome per document, written keyed by document_path.

    Documents whose requests never reached a final status are kept with a null
    final status and code 0, and are also written to a report of their own.
    """
    # Stage the chosen texts once; the check and the status join both read the stage.
    files.write_parquet(
        ocr.latest_recognition(responses).select("document_path", "final_status", "text"), f"{out_dir}/texts"
    )
    latest = spark.read.parquet(f"{out_dir}/texts")
    checked = check_invoices(latest.select("document_path", "text"), vendors, checked_at, key="document_path")
    result = checked.join(latest.select("document_path", "final_status"), "document_path").select(
        "document_path", "final_status", "vendor_name", "status_code", "validation_success",
        "comments", "checked_at",
    )
    files.write_parquet(result, f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    files.write_parquet(stored.where(F.col("final_status").isNull()), f"{out_dir}/no_final_status")
    return stored


def payment_release_job(spark: SparkSession, texts: DataFrame, vendors: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Decide for every invoice text whether it can be paid, and write the decisions keyed by ``doc_path``.

    ``holds`` names what speaks against it: ``details`` if a detail differs from the
    vendor's record or no name could be read, ``duplicate`` if a smaller path holds
    exactly the same text, ``amounts`` if the amounts don't add up or are missing.
    Unknown vendors pass, as in the check itself. An empty text is a duplicate of
    nothing.
    """
    digest = texts.where("text != ''").select("doc_path", F.sha2("text", 256).alias("_digest")).distinct()
    first = digest.groupBy("_digest").agg(F.min("doc_path").alias("first_path"), F.count("*").alias("_n"))
    # Most texts occur once; only copies need to know their first path.
    copies = digest.join(first.where("_n > 1"), "_digest").select("doc_path", "first_path")
    sums = amounts.invoice_amounts(texts).select("doc_path", "total", "currency", "adds_up")
    checked = validate.validate(extract.invoice_features(texts), vendors).join(copies, "doc_path", "left").join(sums, "doc_path", "left")
    first_path = F.coalesce("first_path", "doc_path")
    holds = F.array_compact(F.array(
        F.when(~codes.success_flag("status_code"), "details"),
        F.when(first_path != F.col("doc_path"), "duplicate"),
        F.when(~F.coalesce("adds_up", F.lit(False)), "amounts"),
    ))
    decided = checked.select(
        "doc_path", "vendor_name", "vendor_id", "status_code", first_path.alias("first_path"), "total", "currency", holds.alias("holds")
    )
    files.write_parquet(decided.withColumn("release", F.size("holds") == 0), path, mode)
    return spark.read.parquet(path)


def vendor_onboarding_job(spark: SparkSession, checks: DataFrame, vendors: DataFrame, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Add the vendors that checked invoices name but the master lacks.

    ``<out_dir>/new_vendors`` tells which invoice each one comes from;
    ``<out_dir>/vendor_snapshot`` is the grown master. A run against that one adds nothing.
    """
    last = vendors.agg(F.max("vendor_id")).first()[0] or 0
    new = onboarding.numbered(onboarding.first_checks_of_new_vendors(checks, vendors), last, "first_checked_at", "name_key")
    columns = schemas.VENDOR_RECORDS.fieldNames()
    files.write_parquet(new.select(*columns, "first_invoice_ref", "first_checked_at"), f"{out_dir}/new_vendors", mode)
    added = spark.read.parquet(f"{out_dir}/new_vendors")
    write_vendor_snapshot(vendors.select(*columns).unionByName(added.select(*columns)), f"{out_dir}/vendor_snapshot", mode)
    return added


def audit_history_job(spark: SparkSession, log: DataFrame, out_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the usable checks of the audit log to ``<out_dir>/history``, the others to ``<out_dir>/quarantine``.

    The problem is known before copies are counted, so each table only groups its own rows.
    """
    cleaned = audit_log.cleaned_history(log)
    files.write_parquet(cleaned.where("problem is null").drop("problem"), f"{out_dir}/history", mode)
    files.write_parquet(cleaned.where("problem is not null"), f"{out_dir}/quarantine", mode)
    history = spark.read.parquet(f"{out_dir}/history").withColumn("problem", F.lit(None).cast("string"))
    return history.unionByName(spark.read.parquet(f"{out_dir}/quarantine"))


# ---------------------------------------------------------------- over the stored tables

def _fresh(spark: SparkSession, name: str) -> str:
    return work_dir(spark, name)


def run_text_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every distinct invoice text and read the staged table back."""
    path = _fresh(spark, "text-staging")
    texts = read_table(spark, tables_dir, "invoice_texts").distinct()
    files.stage_texts(texts, path)
    return files.read_staged_texts(spark, path)


def run_vendor_snapshot(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """Write the vendor snapshot twice (a rerun) and read it back: one copy remains."""
    path = _fresh(spark, "vendor-snapshot")
    vendors = read_table(spark, tables_dir, "vendor_records")
    write_vendor_snapshot(vendors, path, mode)
    write_vendor_snapshot(vendors, path, mode)
    return read_vendor_snapshot(spark, path)


def run_feature_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _fresh(spark, "feature-csv")
    fields = read_table(spark, tables_dir, "invoice_fields").distinct()
    files.write_csv(fields, path, header=True)
    return files.read_csv(spark, path, schemas.INVOICE_FIELDS, header=True)


def run_outcome_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _fresh(spark, "outcome-csv")
    rows = read_table(spark, tables_dir, "validation_outcomes").distinct()
    files.write_outcomes(rows, path)
    return files.read_outcomes(spark, path)


def run_feature_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = read_table(spark, tables_dir, "invoice_texts")
    return feature_extraction_job(spark, texts, _fresh(spark, "feature-handover"))


def run_scan_recognition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, "invoice_files")
    cores = spark.sparkContext.defaultParallelism
    return scan_recognition_job(spark, listing, _fresh(spark, "recognised-texts"), partitions=cores)


def run_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _fresh(spark, "alert-outbox")
    checked = read_table(spark, tables_dir, "validation_outcomes")
    return alert_job(spark, checked, path, "invoice-checks@example.com", "accounts-payable@example.com")


def run_audit_log_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _fresh(spark, "audit-upsert")
    rows = outcomes.audit_records(outcomes.distinct_outcomes(read_table(spark, tables_dir, "validation_outcomes")))
    upsert_audit_rows(rows, path)
    upsert_audit_rows(rows, path)
    return read_audit_table(spark, path)


def run_history_seed_job(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    profiles = read_table(spark, tables_dir, "company_profiles")
    return history_seed_job(spark, profiles, _fresh(spark, "history"), n, seed)


def run_invoice_check_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = read_table(spark, tables_dir, "invoice_texts")
    vendors = read_table(spark, tables_dir, "vendor_records")
    return invoice_check_batch(spark, texts, vendors, _fresh(spark, "invoice-check-batch"), REPORT_CHECKED_AT)


def run_scan_to_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, "invoice_files")
    vendors = read_table(spark, tables_dir, "vendor_records")
    cores = spark.sparkContext.defaultParallelism
    path = _fresh(spark, "scan-to-outcome")
    return scan_to_outcome_run(spark, listing, vendors, path, REPORT_CHECKED_AT, partitions=cores)


def run_payment_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = read_table(spark, tables_dir, "invoice_texts")
    vendors = read_table(spark, tables_dir, "vendor_records")
    return payment_release_job(spark, texts, vendors, _fresh(spark, "payment-release"))


def run_vendor_onboarding(spark: SparkSession, tables_dir: str) -> DataFrame:
    checks = read_table(spark, tables_dir, "checked_fields")
    return vendor_onboarding_job(spark, checks, read_table(spark, tables_dir, "vendor_records"), _fresh(spark, "onboarding"))


def run_audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_history_job(spark, read_table(spark, tables_dir, "validation_log"), _fresh(spark, "audit-history"))


def run_text_check_from_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = read_table(spark, tables_dir, "ocr_results")
    vendors = read_table(spark, tables_dir, "vendor_records")
    return text_check_from_results(spark, responses, vendors, _fresh(spark, "text-check"), REPORT_CHECKED_AT)



STAGED_TEXTS_SQL = "SELECT DISTINCT doc_path, text FROM invoice_texts"
VENDOR_SNAPSHOT_SQL = "SELECT vendor_id, name, bank_account, email, phone_number FROM vendor_records"
FEATURE_CSV_SQL = "SELECT DISTINCT doc_path, name, phone_number, email, bank_account FROM invoice_fields"
OUTCOME_CSV_SQL = "SELECT DISTINCT invoice_ref, vendor_name, status_code, checked_at FROM validation_outcomes"
FEATURE_HANDOVER_SQL = EXTRACT_FEATURES_SQL
RECOGNISED_TEXTS_SQL = f"SELECT path, status, text FROM ({DOCUMENT_RECOGNITION_SQL})"
ALERT_JOB_SQL = ALERT_OUTBOX_SQL
AUDIT_UPSERT_SQL = AUDIT_RECORDS_SQL
HISTORY_SEED_SQL = VALIDATION_HISTORY_SQL


def _checked_sql(features_sql: str, key: str) -> str:
    invoices = f"SELECT doc_path, vendor_name, phone_number, email, bank_account FROM ({features_sql})"
    return f"""
    SELECT doc_path AS {key}, vendor_name, status_code, {q.success('status_code')} AS validation_success,
      {q.comment('status_code')} AS comments, TIMESTAMP '{REPORT_CHECKED_AT}' AS checked_at
    FROM ({q.validated(invoices)})"""


INVOICE_CHECK_BATCH_SQL = _checked_sql(q.features("invoice_texts"), "doc_path")

SCAN_TO_OUTCOME_SQL = f"""
WITH r AS ({DOCUMENT_RECOGNITION_SQL}),
c AS ({_checked_sql(q.features("(SELECT path AS doc_path, text FROM r)"), "path")})
SELECT c.path, r.status AS recognition_status, vendor_name, status_code, validation_success, comments, checked_at
FROM c JOIN r USING (path)"""

TEXT_CHECK_FROM_RESULTS_SQL = f"""
WITH l AS ({LATEST_RECOGNITION_PER_DOCUMENT_SQL}),
c AS ({_checked_sql(q.features("(SELECT document_path AS doc_path, text FROM l)"), "document_path")})
SELECT c.document_path, l.final_status, vendor_name, status_code, validation_success, comments, checked_at
FROM c JOIN l USING (document_path)"""

PAYMENT_RELEASE_SQL = f"""
SELECT v.doc_path, vendor_name, vendor_id, status_code, first_path, total, currency, holds, len(holds) = 0 AS release
FROM (
  SELECT v.*, t.first_path, a.total, a.currency, list_filter([
    CASE WHEN NOT {q.success('v.status_code')} THEN 'details' END,
    CASE WHEN t.first_path <> v.doc_path THEN 'duplicate' END,
    CASE WHEN NOT coalesce(a.adds_up, false) THEN 'amounts' END], lambda x: x IS NOT NULL) AS holds
  FROM ({q.validated(q.features('invoice_texts'))}) v
  JOIN (SELECT doc_path, CASE WHEN text = '' THEN doc_path ELSE min(doc_path) OVER (PARTITION BY text) END AS first_path
        FROM (SELECT DISTINCT doc_path, text FROM invoice_texts)) t ON t.doc_path = v.doc_path
  LEFT JOIN ({q.amounts('invoice_texts')}) a ON a.doc_path = v.doc_path) v"""

_STRIPPED = ", ".join(f"nullif({q.strip(c)}, '') AS {c}" for c in onboarding.DETAILS)

VENDOR_ONBOARDING_SQL = f"""
SELECT (SELECT coalesce(max(vendor_id), 0) FROM vendor_records) + row_number() OVER (ORDER BY checked_at, name_key) AS vendor_id,
  {_STRIPPED}, invoice_ref AS first_invoice_ref, checked_at AS first_checked_at
FROM (SELECT *, {q.key('name')} AS name_key FROM checked_fields
      QUALIFY row_number() OVER (PARTITION BY {q.key('name')} ORDER BY checked_at, invoice_ref) = 1)
WHERE name_key <> '' AND name_key NOT IN (SELECT {q.key('name')} FROM vendor_records WHERE name IS NOT NULL)"""

_CODE_OF_COMMENT = " ".join(f"WHEN '{text.lower()}' THEN {code}" for code, text in codes.COMMENTS.items())

AUDIT_HISTORY_SQL = f"""
SELECT company_key, status_code, validation_success, date_of_check, total_cost, count(*) AS copies,
  CASE WHEN company_key IS NULL THEN 'company' WHEN date_of_check IS NULL THEN 'date' WHEN validation_success IS NULL THEN 'result'
       WHEN status_code IS NOT NULL AND validation_success <> (status_code IN (-1, 1)) THEN 'contradiction' END AS problem
FROM (SELECT company_key, status_code, coalesce(validation_success, status_code IN (-1, 1)) AS validation_success, date_of_check, total_cost
      FROM (SELECT *, nullif({q.key('company')}, '') AS company_key,
              CAST(CASE {q.key('comments')} {_CODE_OF_COMMENT} END AS INTEGER) AS status_code FROM validation_log))
GROUP BY ALL"""
