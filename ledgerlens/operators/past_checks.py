"""Checking an invoice against the same vendor's past invoices.

A value counts as known if an earlier check of another invoice of the vendor showed
it. Two checks answer that for every later one: the earliest check with the value,
and the earliest of any other invoice. So past and present are never joined to each
other, however many invoices a vendor has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import codes
from ledgerlens.functions.text import name_key, strip

CHECK = ("invoice_ref", "checked_at", "name")


def _entries(checks: DataFrame) -> DataFrame:
    """For each check of a named vendor the four values to be looked for in the past.

    ``vendor`` is the same for all its checks, and tells whether there is a past at
    all. A missing value is a value like others: two missing ones agree.
    """
    values = {"vendor": F.lit(""), "account": strip("bank_account"), "email": F.lower(strip("email")), "phone": strip("phone_number")}
    entries = [F.struct(F.lit(k).alias("field"), F.coalesce(F.concat(F.lit("="), v), F.lit("")).alias("value")) for k, v in values.items()]
    named = checks.where(F.col("name").isNotNull())
    return named.select(*CHECK, name_key("name").alias("name_key"), F.explode(F.array(*entries)).alias("_e")).select(*CHECK, "name_key", "_e.*")


def first_seen(entries: DataFrame) -> DataFrame:
    """``name_key, field, value, first_ref, first_at, other_at``: when a vendor first showed a value.

    ``other_at`` is the first time on an invoice other than ``first_ref``, or null.
    """
    key = ["name_key", "field", "value"]
    # Each invoice's first check, then the first two invoices: both steps shrink
    # the rows before they are shuffled, so a value on most invoices is no burden.
    by_invoice = entries.groupBy(*key, "invoice_ref").agg(F.min("checked_at").alias("at"))
    turn = F.row_number().over(Window.partitionBy(*key).orderBy("at", "invoice_ref"))
    two = by_invoice.withColumn("turn", turn).where("turn <= 2")
    return two.groupBy(*key).agg(
        F.max(F.when(F.col("turn") == 1, F.col("invoice_ref"))).alias("first_ref"),
        F.min("at").alias("first_at"),
        F.max(F.when(F.col("turn") == 2, F.col("at"))).alias("other_at"),
    )


def check_against_past(checks: DataFrame) -> DataFrame:
    """One status per check: do account, email and phone agree with the vendor's past invoices?

    The past of a check is what ran before it on other invoices of the vendor, so
    neither the same run nor an earlier check of the invoice vouches for it. The
    codes are those of the check against the vendor master: without a past an
    invoice is a first appearance. ``checks`` may hold copies of rows.
    """
    checks = checks.select(*CHECK, "bank_account", "email", "phone_number").distinct()
    entries = _entries(checks)
    known = entries.join(first_seen(entries), ["name_key", "field", "value"])
    earlier = F.when(F.col("first_ref") != F.col("invoice_ref"), F.col("first_at")).otherwise(F.col("other_at"))
    seen = F.coalesce(earlier < F.col("checked_at"), F.lit(False))
    found = known.groupBy(*CHECK).agg(
        *[F.bool_or((F.col("field") == k) & seen).alias(k) for k in ("vendor", "account", "email", "phone")]
    )
    status = (
        F.when(~F.col("vendor"), codes.UNKNOWN_VENDOR)
        .when(~F.col("account"), codes.ACCOUNT_DIFFERS)
        .when(~F.col("email"), codes.EMAIL_DIFFERS)
        .when(~F.col("phone"), codes.PHONE_DIFFERS)
        .otherwise(codes.PASSED)
    )
    nameless = checks.where(F.col("name").isNull()).select(*CHECK, F.lit(codes.NO_NAME).alias("status_code"))
    every = found.select(*CHECK, status.alias("status_code")).unionByName(nameless)
    return every.select(
        "invoice_ref",
        "checked_at",
        F.col("name").alias("vendor_name"),
        "status_code",
        codes.success_flag("status_code").alias("validation_success"),
        codes.comment_for("status_code").alias("comments"),
    )
