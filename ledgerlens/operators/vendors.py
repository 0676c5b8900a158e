"""Operators over the vendor master: one vendor per name, lookups and record checks.

The vendor master is a dimension table. Joins against it are written as plain
equi-joins without a broadcast hint: adaptive execution broadcasts the vendor
side only when its measured size at runtime is below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and otherwise keeps a
sort-merge join, splitting skewed invoice partitions (one vendor can issue a
large share of all invoices) with ``spark.sql.adaptive.skewJoin.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key, strip

VENDOR_FIELDS = ("vendor_id", "name", "bank_account", "email", "phone_number")


def first_vendor_per_name(vendors: DataFrame) -> DataFrame:
    """One vendor per case-folded (not stripped) name: the lowest ``vendor_id`` wins.

    Duplicates registered under the same name in other letter case otherwise
    make the chosen vendor arbitrary. The lowest id per name is a hash
    aggregation over (name key, id) pairs; the chosen rows are then fetched by
    their unique id, so no sort-based aggregation over whole rows is needed.
    """
    keyed = vendors.where(F.col("name").isNotNull()).select("vendor_id", F.lower("name").alias("name_key"))
    chosen = keyed.groupBy("name_key").agg(
        F.min("vendor_id").alias("vendor_id"), F.count(F.lit(1)).alias("vendors_sharing")
    )
    return chosen.join(vendors.select(*VENDOR_FIELDS), "vendor_id").select(
        "name_key", *VENDOR_FIELDS, "vendors_sharing"
    )


def invoice_name_matches(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """Every (invoice, vendor) pair whose names agree, one null-vendor row for no match.

    ``invoices`` has ``key`` and ``vendor_name``. The invoice name is stripped and
    case-folded; the vendor name is only case-folded.
    """
    inv = invoices.select(key, name_key("vendor_name").alias("_k"))
    ven = vendors.where(F.col("name").isNotNull()).select(
        F.lower("name").alias("_vk"), F.col("vendor_id")
    )
    return inv.join(ven, inv["_k"] == ven["_vk"], "left").select(key, "vendor_id")


def unknown_vendor_invoices(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """Invoices with a name that no vendor carries (an anti-join; null names excluded)."""
    inv = invoices.where(F.col("vendor_name").isNotNull()).withColumn("_k", name_key("vendor_name"))
    ven = vendors.where(F.col("name").isNotNull()).select(F.lower("name").alias("_k")).distinct()
    return inv.join(ven, "_k", "left_anti").drop("_k")


def _one_letter_less(name: str) -> Column:
    """Hashes of a name and of all that remains of it without one of its letters."""
    less = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.xxhash64(F.overlay(name, F.lit(""), k, F.lit(1))))
    return F.array_distinct(F.array_append(less, F.xxhash64(name)))


def near_names(names: DataFrame, vendors: DataFrame) -> DataFrame:
    """``name_key, vendor_id, vendor_name, distance``: vendors whose name is at most one letter away.

    A letter may be wrong, missing or too many; case and outer space don't count.
    Two such names become equal when each loses one letter at most, so they are
    joined on what is left of them and no name is compared with all vendors.
    ``names`` holds each ``name_key`` once; vendors of equal names are shown as
    the one with the lowest id.
    """
    known = vendors.where(F.col("name").isNotNull()).groupBy(name_key("name").alias("_known"))
    known = known.agg(F.min(F.struct("vendor_id", F.col("name").alias("vendor_name"))).alias("_vendor"))
    # A long line taken for a name has many shortened forms; its length alone rules it out.
    size = F.length("_known")
    sizes = known.select(F.explode(F.array(size - 1, size, size + 1)).alias("_size")).distinct()
    near = names.select("name_key", F.length("name_key").alias("_size")).join(sizes, "_size", "left_semi")
    near = near.select("name_key", F.explode(_one_letter_less("name_key")).alias("_form"))
    # A small table of names has many forms. Merged, neither side is sent whole to every task.
    forms = known.withColumn("_form", F.explode(_one_letter_less("_known"))).hint("merge")
    pairs = near.join(forms, "_form")
    pairs = pairs.withColumn("distance", F.levenshtein("name_key", "_known", 1)).where("distance >= 0")
    return pairs.select("name_key", "_vendor.*", "distance").distinct()


def misread_names(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """Names that no vendor carries, how many invoices have them, and the vendors of near names."""
    unknown = unknown_vendor_invoices(invoices, vendors, key).select(key, name_key("vendor_name").alias("name_key"))
    unknown = unknown.groupBy("name_key").agg(F.countDistinct(key).alias("invoices"))
    near = near_names(unknown, vendors)
    return unknown.join(near, "name_key").select("name_key", "invoices", "vendor_id", "vendor_name")


def duplicate_names(vendors: DataFrame) -> DataFrame:
    """Names registered by two or more vendor rows, ignoring case and surrounding space."""
    keyed = vendors.where(F.col("name").isNotNull()).select(
        name_key("name").alias("name_key"),
        "vendor_id",
        F.nullif(strip("bank_account"), F.lit("")).alias("_acct"),
    )
    agg = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("vendors"),
        F.array_sort(F.collect_list("vendor_id")).alias("vendor_ids"),
        F.countDistinct("_acct").alias("distinct_accounts"),
    )
    return agg.where(F.col("vendors") >= 2)


def record_quality(vendors: DataFrame) -> DataFrame:
    """Vendor rows whose name or contact fields would make checks fail or match wrongly."""
    name, acct, email, phone = (F.col(c) for c in ("name", "bank_account", "email", "phone_number"))
    flags = {
        "name_missing": name.isNull(),
        "name_padded": name.isNotNull() & (name != strip(name)),
        "account_missing": acct.isNull() | (strip(acct) == "") | (acct == "None"),
        "account_padded": ~acct.eqNullSafe(strip(acct)),
        "email_missing": email.isNull() | (strip(email) == ""),
        "email_not_lower": ~email.eqNullSafe(F.lower(strip(email))),
        "phone_nonstandard": phone.isNull() | ~strip(phone).rlike(r"^[0-9]{3}-[0-9]{3}-[0-9]{4}$"),
    }
    flagged = vendors.select(
        "vendor_id", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()]
    )
    issues = sum((F.col(n).cast("int") for n in flags), F.lit(0))
    return flagged.withColumn("issues", issues.cast("int")).where(F.col("issues") > 0)


def contact_values(vendors: DataFrame) -> DataFrame:
    """(vendor_id, name_key, field, value) for each non-empty normalised contact field."""
    entries = F.array(
        F.struct(F.lit("bank_account").alias("field"), strip("bank_account").alias("value")),
        F.struct(F.lit("email").alias("field"), F.lower(strip("email")).alias("value")),
        F.struct(F.lit("phone_number").alias("field"), strip("phone_number").alias("value")),
    )
    return (
        vendors.select("vendor_id", name_key("name").alias("name_key"), F.explode(entries).alias("e"))
        .select("vendor_id", "name_key", "e.field", "e.value")
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
    )


def shared_details(vendors: DataFrame) -> DataFrame:
    """Contact values held by vendors of two or more different names, with all who hold them.

    A vendor without a name is no name of its own, but is listed with the others.
    """
    agg = contact_values(vendors).groupBy("field", "value").agg(
        F.countDistinct("name_key").alias("names"),
        F.array_sort(F.collect_list("vendor_id")).alias("vendor_ids"),
    )
    return agg.where(F.col("names") >= 2)


def link_values(vendors: DataFrame) -> DataFrame:
    """(vendor_id, field, value) edges of the vendor/value graph used for clustering.

    Vendors are linked through shared value nodes instead of vendor pairs, so a
    value shared by many vendors adds one edge per vendor, never one per pair.
    """
    names = vendors.where(F.col("name").isNotNull()).select(
        "vendor_id", F.lit("name").alias("field"), name_key("name").alias("value")
    ).where(F.col("value") != "")
    contacts = contact_values(vendors).select("vendor_id", "field", "value")
    return names.unionByName(contacts)


def dormant_vendors(vendors: DataFrame, invoices: DataFrame) -> DataFrame:
    """Named vendors that no invoice names (an anti-join on the matching rule)."""
    names = invoices.where(F.col("vendor_name").isNotNull()).select(name_key("vendor_name").alias("_k")).distinct()
    named = vendors.where(F.col("name").isNotNull()).withColumn("_k", F.lower("name"))
    return named.join(names, "_k", "left_anti").select("vendor_id", "name")
