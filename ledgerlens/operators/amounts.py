"""Reading the item lines and totals of invoice texts, and testing whether they add up.

Everything is a projection over the text in exact decimals; only the few numbers
that are read leave the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip

AMOUNT = r"([0-9]{1,8}\.[0-9]{2})"
# 'text | quantity | unit price | amount'
ITEM_LINE = rf"\A[^|]* \| ([0-9]{{1,6}}) \| {AMOUNT} \| {AMOUNT}\z"
SUBTOTAL_LINE = rf"(?i)\Asubtotal {AMOUNT}\z"
VAT_LINE = rf"(?i)\Avat [0-9]+% {AMOUNT}\z"
TOTAL_LINE = rf"(?i)\Atotal due {AMOUNT} ([a-z]{{3}})\z"

MONEY = "decimal(10,2)"
SUM = "decimal(20,2)"


def _last(lines: str, pattern: str, group: int = 1) -> Column:
    """A group of the last line that has the pattern, or null."""
    matching = F.filter(lines, lambda line: line.rlike(pattern))
    return F.regexp_extract(F.try_element_at(matching, F.lit(-1)), pattern, group)


def invoice_amounts(texts: DataFrame, key: str = "doc_path", text: str = "text") -> DataFrame:
    """One row per invoice that has an item line or a total.

    ``items`` counts the item lines, ``wrong_items`` those whose quantity times price
    is not their amount. ``adds_up`` is true if none is wrong, the items give the
    subtotal, and subtotal and VAT give the total. A missing amount is null and
    never adds up. Rows that share a key are copies of one invoice.
    """
    lines = F.transform(F.split(text, "\n"), strip)
    items = F.transform(
        F.filter("_lines", lambda line: line.rlike(ITEM_LINE)),
        lambda line: F.struct(
            F.regexp_extract(line, ITEM_LINE, 1).cast("decimal(6,0)").alias("quantity"),
            F.regexp_extract(line, ITEM_LINE, 2).cast(MONEY).alias("price"),
            F.regexp_extract(line, ITEM_LINE, 3).cast(MONEY).alias("amount"),
        ),
    )
    read = texts.select(key, lines.alias("_lines")).select(
        key,
        items.alias("_items"),
        _last("_lines", SUBTOTAL_LINE).cast(MONEY).alias("subtotal"),
        _last("_lines", VAT_LINE).cast(MONEY).alias("vat"),
        _last("_lines", TOTAL_LINE).cast(MONEY).alias("total"),
        F.upper(_last("_lines", TOTAL_LINE, 2)).alias("currency"),
    )
    wrong = F.filter("_items", lambda item: item["quantity"] * item["price"] != item["amount"])
    items_total = F.aggregate("_items", F.lit(0).cast(SUM), lambda total, item: (total + item["amount"]).cast(SUM))
    counted = read.where((F.size("_items") > 0) | F.col("total").isNotNull()).select(
        key,
        F.size("_items").cast("long").alias("items"),
        F.size(wrong).cast("long").alias("wrong_items"),
        items_total.alias("items_total"),
        "subtotal",
        "vat",
        "total",
        "currency",
    )
    sums = (F.col("items_total") == F.col("subtotal")) & (F.col("subtotal") + F.col("vat") == F.col("total"))
    return counted.distinct().withColumn("adds_up", F.coalesce((F.col("wrong_items") == 0) & sums, F.lit(False)))
