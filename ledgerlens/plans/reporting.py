"""Reports over checking outcomes: flags, comments, audit rows, alerts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import outcomes as o
from ledgerlens.plans import sqlparts as q
from ledgerlens.sources.files import write_parquet
from ledgerlens.sources.tables import read_table, work_dir

DEFAULT_SENDER = "invoice-checks@example.com"
DEFAULT_RECIPIENT = "accounts-payable@example.com"


def checking_outcomes(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct outcomes: one row per (invoice_ref, checked_at).

    Copies agree in every column, so a report that needs fewer ``columns``
    drops the copies over those alone and reads only them.
    """
    outcomes = read_table(spark, tables_dir, "validation_outcomes")
    if columns:
        outcomes = outcomes.select("invoice_ref", "checked_at", *columns)
    return o.distinct_outcomes(outcomes)


def success_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.success_flags(checking_outcomes(spark, tables_dir, ("status_code",)))


def comment_lookup(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Each listed code's audit comment; outcomes with a missing or unlisted code are
    written to a quarantine table instead."""
    checked = checking_outcomes(spark, tables_dir)
    write_parquet(o.quarantine(checked), quarantine_path or work_dir(spark, "outcome-quarantine"))
    return o.comment_lookup(checked)


def outcome_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.quarantine(checking_outcomes(spark, tables_dir))


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.audit_records(checking_outcomes(spark, tables_dir))


def alert_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.alert_filter(checking_outcomes(spark, tables_dir))


def alert_outbox(
    spark: SparkSession,
    tables_dir: str,
    sender: str = DEFAULT_SENDER,
    recipient: str = DEFAULT_RECIPIENT,
) -> DataFrame:
    return o.alert_messages(checking_outcomes(spark, tables_dir), sender, recipient)


def alert_outbox_delivery(
    spark: SparkSession,
    tables_dir: str,
    sender: str = DEFAULT_SENDER,
    recipient: str = DEFAULT_RECIPIENT,
) -> DataFrame:
    """The alerts that the mailer still has to send."""
    attempts = read_table(spark, tables_dir, "alert_attempts")
    return o.undelivered_alerts(alert_outbox(spark, tables_dir, sender, recipient), attempts)


def latest_outcome_per_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.latest_per_invoice(read_table(spark, tables_dir, "validation_outcomes"))


def status_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return o.status_summary(checking_outcomes(spark, tables_dir, ("status_code",)))


def daily_alert_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many alerts each day's checks raised, by reason."""
    return o.daily_alert_volume(checking_outcomes(spark, tables_dir, ("status_code",)))


def changed_rechecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose re-check gave another status than the check before it."""
    return o.changed_rechecks(checking_outcomes(spark, tables_dir, ("status_code",)))


_O = q.DISTINCT_OUTCOMES

SUCCESS_FLAGS_SQL = f"""
SELECT invoice_ref, checked_at, status_code, {q.success('status_code')} AS validation_success FROM {_O}"""

COMMENT_LOOKUP_SQL = f"""
SELECT invoice_ref, checked_at, status_code, {q.comment('status_code')} AS comments
FROM {_O} WHERE {q.listed('status_code')}"""

OUTCOME_QUARANTINE_SQL = f"""
SELECT invoice_ref, checked_at, vendor_name, status_code,
  CASE WHEN status_code IS NULL THEN 'missing code' ELSE 'unknown code' END AS reason
FROM {_O} WHERE status_code IS NULL OR NOT {q.listed('status_code')}"""

AUDIT_RECORDS_SQL = f"""
SELECT invoice_ref, vendor_name AS company, {q.success('status_code')} AS validation_success,
  {q.comment('status_code')} AS comments, checked_at AS date_of_check
FROM {_O} WHERE {q.listed('status_code')}"""

ALERT_FILTER_SQL = f"""
SELECT invoice_ref, checked_at, vendor_name, status_code FROM {_O} WHERE status_code IN (2, 3, 4)"""

ALERT_OUTBOX_SQL = f"""
SELECT invoice_ref, checked_at, '{DEFAULT_SENDER}' AS sender, '{DEFAULT_RECIPIENT}' AS recipient,
  'Failed Invoice Validation' AS subject,
  'Validation for ' || coalesce(vendor_name, 'None') || ' failed on '
    || strftime(checked_at, '%Y-%m-%d %H:%M:%S.%f') || ' with reason: ' || {q.comment('status_code')} AS body
FROM {_O} WHERE status_code IN (2, 3, 4)"""

ALERT_OUTBOX_DELIVERY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM alert_attempts)
SELECT a.*, (SELECT count(*) FROM t WHERE t.invoice_ref = a.invoice_ref AND t.checked_at = a.checked_at) AS retry_count,
  l.attempted_at AS last_attempted_at, l.error AS last_error
FROM ({ALERT_OUTBOX_SQL}) a
LEFT JOIN (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY invoice_ref, checked_at ORDER BY attempted_at DESC) = 1) l
  ON l.invoice_ref = a.invoice_ref AND l.checked_at = a.checked_at
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.invoice_ref = a.invoice_ref AND t.checked_at = a.checked_at AND result = 'sent')"""

LATEST_OUTCOME_PER_INVOICE_SQL = f"""
SELECT invoice_ref, arg_max(vendor_name, checked_at) AS vendor_name,
  arg_max(status_code, checked_at) AS status_code, max(checked_at) AS checked_at,
  count(DISTINCT checked_at) AS checks
FROM {_O} GROUP BY invoice_ref"""

STATUS_CODE_SUMMARY_SQL = f"""
SELECT status_code, count(*) AS checks, count(DISTINCT invoice_ref) AS invoices,
  count(*) / sum(count(*)) OVER () AS share
FROM {_O} GROUP BY status_code"""

DAILY_ALERT_VOLUME_SQL = f"""
SELECT CAST(checked_at AS DATE) AS day, count(*) AS alerts,
  count(*) FILTER (WHERE status_code = 2) AS account_alerts,
  count(*) FILTER (WHERE status_code = 3) AS email_alerts,
  count(*) FILTER (WHERE status_code = 4) AS phone_alerts
FROM {_O} WHERE status_code IN (2, 3, 4) GROUP BY 1"""

CHANGED_RECHECKS_SQL = f"""
SELECT invoice_ref, previous_checked_at, checked_at, previous_code, status_code FROM (
  SELECT invoice_ref, lag(checked_at) OVER w AS previous_checked_at, checked_at,
         lag(status_code) OVER w AS previous_code, status_code
  FROM {_O} WINDOW w AS (PARTITION BY invoice_ref ORDER BY checked_at))
WHERE previous_checked_at IS NOT NULL AND previous_code IS DISTINCT FROM status_code"""
