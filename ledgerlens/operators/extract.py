"""Field extraction: invoice text to vendor name, phone, email and bank account.

Each field is group 1 of the leftmost match of its pattern anywhere in the
text, or null. Matching is case-sensitive and values are never trimmed. The
whole extraction is one projection of built-in ``regexp_extract`` calls, so it
is a narrow, code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import FIELD_PATTERNS, first_match


def extract_fields(
    texts: DataFrame,
    key: str = "doc_path",
    text_col: str = "text",
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """One output column per field pattern, next to ``key``; one row per input row."""
    patterns = FIELD_PATTERNS if patterns is None else patterns
    return texts.select(
        key, *[first_match(F.col(text_col), p).alias(name) for name, p in patterns.items()]
    )


def invoice_features(
    texts: DataFrame,
    key: str = "doc_path",
    text_col: str = "text",
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Exactly one feature row per distinct ``key``.

    Rows sharing a key are copies of one document, so the fields are extracted
    first and only the small extracted values are shuffled to drop the copies;
    the texts themselves never cross the network. Because copies agree in every
    column, a plain ``distinct`` does it: a code-generated hash aggregation on
    the map side and the reduce side, where keeping "any row per key" would
    need a sort-based aggregation.
    """
    return extract_fields(texts, key, text_col, patterns).distinct()


def field_coverage(features: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """How often each field was found: one row per field with found, invoices, share."""
    counts = features.agg(
        F.count(F.lit(1)).alias("invoices"), *[F.count(F.col(f)).alias(f) for f in fields]
    )
    stacked = counts.select(
        "invoices",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("found")) for f in fields])
        ).alias("s"),
    )
    return stacked.select(
        F.col("s.field").alias("field"),
        F.col("s.found").alias("found"),
        F.col("invoices"),
        F.when(F.col("invoices") > 0, F.col("s.found") / F.col("invoices")).alias("share"),
    )
