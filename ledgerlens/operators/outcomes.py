"""Checking outcomes to audit rows, alerts, quarantine and summaries.

Outcome rows are keyed by (invoice_ref, checked_at): one check of one invoice
in one run. Re-delivered copies share that key and every other value, so they
are dropped with a hash-aggregated ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import codes
from ledgerlens.functions.timefn import with_micros

OUTCOME_KEY = ["invoice_ref", "checked_at"]


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.distinct()


def success_flags(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        *OUTCOME_KEY, "status_code", codes.success_flag("status_code").alias("validation_success")
    )


def comment_lookup(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(codes.is_listed("status_code")).select(
        *OUTCOME_KEY, "status_code", codes.comment_for("status_code").alias("comments")
    )


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Outcomes whose code is missing or unlisted; they get no audit row or comment."""
    code = F.col("status_code")
    return outcomes.where(~codes.is_listed(code)).select(
        *OUTCOME_KEY,
        "vendor_name",
        "status_code",
        F.when(code.isNull(), F.lit("missing code")).otherwise(F.lit("unknown code")).alias("reason"),
    )


def audit_records(outcomes: DataFrame) -> DataFrame:
    """One audit row per outcome with a listed code; the run's time is the check time."""
    return outcomes.where(codes.is_listed("status_code")).select(
        "invoice_ref",
        F.col("vendor_name").alias("company"),
        codes.success_flag("status_code").alias("validation_success"),
        codes.comment_for("status_code").alias("comments"),
        F.col("checked_at").alias("date_of_check"),
    )


def alert_filter(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(codes.needs_alert("status_code")).select(
        *OUTCOME_KEY, "vendor_name", "status_code"
    )


def alert_messages(outcomes: DataFrame, sender: str, recipient: str) -> DataFrame:
    """One plain-text message per failed check (codes 2, 3 and 4), ready for a mailer."""
    body = F.format_string(
        "Validation for %s failed on %s with reason: %s",
        F.coalesce(F.col("vendor_name"), F.lit("None")),
        with_micros("checked_at"),
        codes.comment_for("status_code"),
    )
    return alert_filter(outcomes).select(
        *OUTCOME_KEY,
        F.lit(sender).alias("sender"),
        F.lit(recipient).alias("recipient"),
        F.lit(codes.ALERT_SUBJECT).alias("subject"),
        body.alias("body"),
    )


def undelivered_alerts(alerts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts that were never sent, with how often the mailer tried and its last error.

    One successful try is enough, even if a later one failed. Repeated rows of
    ``attempts`` count once.
    """
    tries = attempts.groupBy(*OUTCOME_KEY).agg(
        F.count_if(F.col("result") == "sent").alias("_sent"),
        F.countDistinct("attempted_at").alias("retry_count"),
        F.max("attempted_at").alias("last_attempted_at"),
        F.max_by("error", "attempted_at").alias("last_error"),
    )
    open_alerts = alerts.join(tries, OUTCOME_KEY, "left").where("_sent is null or _sent = 0")
    return open_alerts.select(
        *alerts.columns, F.coalesce("retry_count", F.lit(0)).alias("retry_count"), "last_attempted_at", "last_error"
    )


def latest_per_invoice(outcomes: DataFrame) -> DataFrame:
    """Each invoice's most recent outcome, whatever its code, and how often it was checked."""
    latest = F.max_by(F.struct("vendor_name", "status_code"), "checked_at")
    agg = outcomes.groupBy("invoice_ref").agg(
        latest.alias("l"),
        F.max("checked_at").alias("checked_at"),
        F.countDistinct("checked_at").alias("checks"),
    )
    return agg.select(
        "invoice_ref", "l.vendor_name", "l.status_code", "checked_at", "checks"
    )


def status_summary(outcomes: DataFrame) -> DataFrame:
    """Checks and invoices per status code (null is its own group) and each code's share."""
    agg = outcomes.groupBy("status_code").agg(
        F.count(F.lit(1)).alias("checks"), F.countDistinct("invoice_ref").alias("invoices")
    )
    # The aggregate holds one row per code, so a global window over it is tiny.
    total = F.sum("checks").over(Window.partitionBy(F.lit(0)))
    return agg.withColumn("share", F.col("checks") / total)


def daily_alert_volume(outcomes: DataFrame) -> DataFrame:
    """Alerts per calendar day of the check time, split by reason."""
    code = F.col("status_code")
    alerts = outcomes.where(codes.needs_alert(code))
    return alerts.groupBy(F.to_date("checked_at").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(code == codes.ACCOUNT_DIFFERS).alias("account_alerts"),
        F.count_if(code == codes.EMAIL_DIFFERS).alias("email_alerts"),
        F.count_if(code == codes.PHONE_DIFFERS).alias("phone_alerts"),
    )


def changed_rechecks(outcomes: DataFrame) -> DataFrame:
    """Re-checks whose status differs from the invoice's previous check.

    The window is per invoice, and an invoice is checked a handful of times,
    so every window partition is small.
    """
    w = Window.partitionBy("invoice_ref").orderBy("checked_at")
    prev = outcomes.select(
        "invoice_ref",
        F.lag("checked_at").over(w).alias("previous_checked_at"),
        "checked_at",
        F.lag("status_code").over(w).alias("previous_code"),
        "status_code",
    )
    return prev.where(
        F.col("previous_checked_at").isNotNull() & ~F.col("previous_code").eqNullSafe(F.col("status_code"))
    )
