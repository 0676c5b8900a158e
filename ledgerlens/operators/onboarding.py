"""New vendors for the vendor master, from the invoices that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key, strip

DETAILS = ("name", "bank_account", "email", "phone_number")


def first_checks_of_new_vendors(checks: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per name that no vendor has, the details of its earliest check (then smallest invoice)."""
    cleaned = [F.nullif(strip(c), F.lit("")).alias(c) for c in DETAILS]
    rows = checks.select(name_key("name").alias("name_key"), F.struct("checked_at", "invoice_ref", *cleaned).alias("_check"))
    first = rows.where("name_key != ''").groupBy("name_key").agg(F.min("_check").alias("_check"))
    known = vendors.select(name_key("name").alias("name_key")).where("name_key is not null").distinct()
    return first.join(known, "name_key", "left_anti").select(
        "name_key",
        *[f"_check.{c}" for c in DETAILS],
        F.col("_check.invoice_ref").alias("first_invoice_ref"),
        F.col("_check.checked_at").alias("first_checked_at"),
    )


def numbered(rows: DataFrame, start: int, *order: str) -> DataFrame:
    """Add ``vendor_id``: ``start + 1`` and on without gaps, in an order that has no ties.

    Rows are sorted into ranges, and only the ranges' sizes are added up in one task.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranged.withColumn("_place", place).join(sizes.select("_range", before.alias("_before")), "_range")
    return placed.withColumn("vendor_id", F.lit(start) + F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")
