"""Checking extracted invoice fields against the vendor master.

The per-invoice lookup of the original workflow becomes one left equi-join of
all invoices with the vendor master reduced to one row per name, followed by
an ordered ``CASE`` chain. Because the reduced vendor side is unique per key,
the join can never multiply invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import codes
from ledgerlens.functions.text import differs, name_key, strip
from ledgerlens.operators.vendors import first_vendor_per_name, near_names, unknown_vendor_invoices

INVOICE_FIELDS = ("vendor_name", "phone_number", "email", "bank_account")


def match_first_vendor(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Attach the chosen vendor (lowest id for the invoice's name) as struct ``vendor``.

    The vendor side stays in a struct so its columns never clash with the
    invoice's own ``email`` or ``bank_account``.
    """
    first = first_vendor_per_name(vendors).select(
        F.col("name_key").alias("_vk"),
        F.struct("vendor_id", "bank_account", "email", "phone_number").alias("vendor"),
    )
    inv = invoices.withColumn("_ik", name_key("vendor_name"))
    return inv.join(first, inv["_ik"] == first["_vk"], "left").drop("_ik", "_vk")


def account_differs() -> Column:
    return differs(strip("bank_account"), strip("vendor.bank_account"))


def email_differs() -> Column:
    return differs(F.lower(strip("email")), F.lower(strip("vendor.email")))


def phone_differs() -> Column:
    return differs(strip("phone_number"), strip("vendor.phone_number"))


def status_code() -> Column:
    """First applicable code: 0 no name, -1 unknown vendor, 2 account, 3 email, 4 phone, else 1."""
    return (
        F.when(F.col("vendor_name").isNull(), F.lit(codes.NO_NAME))
        .when(F.col("vendor.vendor_id").isNull(), F.lit(codes.UNKNOWN_VENDOR))
        .when(account_differs(), F.lit(codes.ACCOUNT_DIFFERS))
        .when(email_differs(), F.lit(codes.EMAIL_DIFFERS))
        .when(phone_differs(), F.lit(codes.PHONE_DIFFERS))
        .otherwise(F.lit(codes.PASSED))
        .cast("int")
    )


def field_mismatches(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """Per invoice with a known vendor, which of account, email and phone differ."""
    m = match_first_vendor(invoices, vendors).where(F.col("vendor.vendor_id").isNotNull())
    return m.select(
        key,
        F.col("vendor.vendor_id").alias("vendor_id"),
        account_differs().alias("account_differs"),
        email_differs().alias("email_differs"),
        phone_differs().alias("phone_differs"),
    )


def validate(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """One status per invoice: ``key, vendor_name, vendor_id, status_code``.

    ``invoices`` holds one row per ``key`` with the four extracted fields.
    """
    # A null name has a null key and matches no vendor, so the chosen vendor is
    # null exactly for codes 0 and -1.
    return match_first_vendor(invoices, vendors).select(
        key, "vendor_name", F.col("vendor.vendor_id").alias("vendor_id"), status_code().alias("status_code")
    )


def recheck_misread(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """Check invoices of unknown vendors against the vendor with the nearest name, if one is near.

    ``distance`` is 1 for a misread letter, 0 if only the stored name's padding
    kept it from matching. Among equally near vendors the lowest id is taken.
    """
    unknown = unknown_vendor_invoices(invoices, vendors, key).withColumn("_name", name_key("vendor_name"))
    near = near_names(unknown.select(F.col("_name").alias("name_key")).distinct(), vendors)
    nearest = near.groupBy("name_key").agg(F.min(F.struct("distance", "vendor_id")).alias("_near"))
    nearest = nearest.select(F.col("name_key").alias("_name"), F.col("_near.distance"), F.col("_near.vendor_id").alias("_id"))
    details = vendors.select(
        F.col("vendor_id").alias("_id"),
        F.col("name").alias("_vendor_name"),
        F.struct("vendor_id", "bank_account", "email", "phone_number").alias("vendor"),
    )
    return unknown.join(nearest, "_name").join(details, "_id").select(
        key,
        F.col("vendor_name").alias("name"),
        F.col("_id").alias("vendor_id"),
        F.col("_vendor_name").alias("vendor_name"),
        "distance",
        status_code().alias("status_code"),
    )


def recheck_after_update(invoices: DataFrame, old: DataFrame, new: DataFrame, key: str = "doc_path") -> DataFrame:
    """Invoices whose status code changes when the vendor master ``new`` replaces ``old``.

    Most names keep their vendor's details. Only the others are looked up again, so
    the work grows with the update, apart from one pass over the invoices' names.
    """

    def side(vendors: DataFrame, name: str) -> DataFrame:
        details = F.struct("vendor_id", "bank_account", "email", "phone_number")
        return first_vendor_per_name(vendors).select("name_key", details.alias(name))

    def compared(vendor: str) -> Column:
        found = F.col(f"{vendor}.vendor_id").isNotNull()
        return F.struct(found, strip(f"{vendor}.bank_account"), F.lower(strip(f"{vendor}.email")), strip(f"{vendor}.phone_number"))

    changed = side(old, "_old").join(side(new, "_new"), "name_key", "full").where(~compared("_old").eqNullSafe(compared("_new")))
    met = invoices.withColumn("name_key", name_key("vendor_name")).join(changed, "name_key")
    for vendor, status in (("_old", "old_status"), ("_new", "new_status")):
        met = met.withColumn("vendor", F.col(vendor)).withColumn(status, status_code())
    return met.where("old_status != new_status").select(
        key,
        "vendor_name",
        F.col("_old.vendor_id").alias("old_vendor_id"),
        F.col("_new.vendor_id").alias("new_vendor_id"),
        "old_status",
        "new_status",
    )


def replay(outcomes: DataFrame, checks: DataFrame, vendors: DataFrame) -> DataFrame:
    """Past checks whose stored status differs from what their fields get today.

    A check that only one of the two tables holds has no status on the other side.
    Null differs from every code.
    """
    key = ["invoice_ref", "checked_at"]
    stored = outcomes.select(*key, F.col("status_code").alias("old_status")).distinct()
    again = match_first_vendor(checks.withColumnRenamed("name", "vendor_name").distinct(), vendors)
    again = again.select(
        *key, F.col("vendor_name").alias("name"), F.col("vendor.vendor_id").alias("vendor_id"), status_code().alias("new_status")
    )
    both = stored.join(again, key, "full").where("not old_status <=> new_status")
    return both.select(*key, "name", "vendor_id", "old_status", "new_status")


def with_outcome_columns(outcomes: DataFrame, checked_at: Column) -> DataFrame:
    """Add success flag, comment and the run's check time to status rows."""
    return outcomes.withColumns({
        "validation_success": codes.success_flag("status_code"),
        "comments": codes.comment_for("status_code"),
        "checked_at": checked_at.cast("timestamp_ntz"),
    })


def vendor_status_summary(outcomes: DataFrame) -> DataFrame:
    """Per chosen vendor: invoices checked, passes and failures by reason."""
    c = F.col("status_code")
    agg = outcomes.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(c == codes.PASSED).alias("passed"),
        F.count_if(c == codes.ACCOUNT_DIFFERS).alias("account_failures"),
        F.count_if(c == codes.EMAIL_DIFFERS).alias("email_failures"),
        F.count_if(c == codes.PHONE_DIFFERS).alias("phone_failures"),
    )
    return agg.withColumn(
        "failure_share", (F.col("invoices") - F.col("passed")) / F.col("invoices")
    )


def new_vendor_candidates(unknown: DataFrame, key: str = "doc_path") -> DataFrame:
    """Unknown-vendor invoices grouped by case-folded name, as master-data candidates."""
    keyed = unknown.select(
        key,
        name_key("vendor_name").alias("name_key"),
        "vendor_name",
        strip("bank_account").alias("_acct"),
    )
    return keyed.groupBy("name_key").agg(
        F.countDistinct(key).alias("invoices"),
        F.countDistinct("_acct").alias("bank_accounts"),
        F.min("vendor_name").alias("sample_name"),
    )


def account_conflicts(invoices: DataFrame, key: str = "doc_path") -> DataFrame:
    """Bank accounts written on invoices that name two or more different vendors."""
    keyed = invoices.where(
        F.col("vendor_name").isNotNull() & F.col("bank_account").isNotNull()
    ).select(key, strip("bank_account").alias("account"), name_key("vendor_name").alias("name_key"))
    agg = keyed.where(F.col("account") != "").groupBy("account").agg(
        F.countDistinct("name_key").alias("names"),
        F.array_sort(F.collect_set("name_key")).alias("name_keys"),
        F.countDistinct(key).alias("invoices"),
    )
    return agg.where(F.col("names") >= 2)
