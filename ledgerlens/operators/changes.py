"""What changed: between two snapshots of the vendor master, and in the accounts to be paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key, strip

DETAILS = ("name", "bank_account", "email", "phone_number")


def master_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vendors that were added, removed or changed, with both versions of their details.

    Values are compared as stored: padding, letter case and leading zeros count,
    and null differs from an empty value.
    """

    def side(vendors: DataFrame, prefix: str) -> DataFrame:
        named = [F.col(c).alias(f"{prefix}_{c}") for c in DETAILS]
        return vendors.select("vendor_id", *named, F.lit(True).alias(f"_{prefix}"))

    both = side(old, "old").join(side(new, "new"), "vendor_id", "full")
    kept = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    differs = [F.when(kept & ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in DETAILS]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    rows = both.select(
        "vendor_id",
        change.alias("change"),
        F.array_compact(F.array(*differs)).alias("changed_columns"),
        *[f"{side}_{c}" for c in DETAILS for side in ("old", "new")],
    )
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def account_changes(checks: DataFrame) -> DataFrame:
    """Checks whose invoice names another bank account than the vendor's check just before.

    A vendor can issue a large share of all invoices, so no window spans all of its
    checks: checks are compared within a day, and a day's first one with the last
    of the latest day before, of which there is one for each vendor and day.
    """
    rows = checks.select(
        name_key("name").alias("name_key"), "invoice_ref", "checked_at", strip("bank_account").alias("account")
    )
    rows = rows.where("name_key is not null and account != ''").distinct()
    rows = rows.withColumn("_day", F.to_date("checked_at"))
    this = F.struct("checked_at", "invoice_ref", "account")
    inside = Window.partitionBy("name_key", "_day").orderBy("checked_at", "invoice_ref")
    days = rows.groupBy("name_key", "_day").agg(F.max(this).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("name_key").orderBy("_day"))
    days = days.select("name_key", "_day", before.alias("_before"))
    rows = rows.withColumn("_previous", F.lag(this).over(inside)).join(days, ["name_key", "_day"])
    previous = F.coalesce("_previous", "_before")
    return rows.where(previous["account"] != F.col("account")).select(
        "name_key",
        "invoice_ref",
        "checked_at",
        "account",
        previous["account"].alias("previous_account"),
        previous["invoice_ref"].alias("previous_invoice_ref"),
        previous["checked_at"].alias("previous_checked_at"),
    )


def account_evidence(old: DataFrame, new: DataFrame, checks: DataFrame) -> DataFrame:
    """Whether invoices ever showed the accounts that were changed between two vendor masters.

    A new account that no invoice has shown may be fraud. Checks count for every
    vendor that has their name in either master. A check is reduced to its invoice
    first, so the few changed vendors meet one row per invoice and account.
    """
    account = F.nullif(strip("bank_account"), F.lit(""))

    def side(vendors: DataFrame, prefix: str) -> DataFrame:
        return vendors.select("vendor_id", account.alias(f"{prefix}_account"), name_key("name").alias(f"_{prefix}_name"))

    changed = side(old, "old").join(side(new, "new"), "vendor_id").where("not old_account <=> new_account")
    names = F.array_distinct(F.array("_old_name", "_new_name"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_account").alias("account")) for s in ("old", "new")])
    wanted = changed.select("vendor_id", F.explode(names).alias("name_key"), sides.alias("_sides"))
    wanted = wanted.select("vendor_id", "name_key", F.inline("_sides")).where("name_key is not null and account is not null")

    shown = checks.select(name_key("name").alias("name_key"), account.alias("account"), "invoice_ref", "checked_at")
    shown = shown.where("name_key is not null and account is not null").groupBy("name_key", "account", "invoice_ref").agg(
        F.min("checked_at").alias("_first"), F.max("checked_at").alias("_last")
    )
    # An invoice checked under both names of a vendor counts once.
    met = wanted.join(shown, ["name_key", "account"]).groupBy("vendor_id", "side", "invoice_ref").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    found = met.groupBy("vendor_id").agg(
        F.count_if(F.col("side") == "old").alias("old_invoices"),
        F.count_if(F.col("side") == "new").alias("new_invoices"),
        F.max(F.when(F.col("side") == "old", F.col("_last"))).alias("last_old_at"),
        F.min(F.when(F.col("side") == "new", F.col("_first"))).alias("first_new_at"),
    )
    return changed.drop("_old_name", "_new_name").join(found, "vendor_id", "left").fillna(0, ["old_invoices", "new_invoices"])
