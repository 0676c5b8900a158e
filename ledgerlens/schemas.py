"""Declared schemas of every table the checking jobs read or write.

Schemas are always declared, never inferred: inference turns account numbers
such as ``0012`` into integers and loses the leading zeros.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

VENDOR_RECORDS = T.StructType([
    T.StructField("vendor_id", T.LongType()),
    T.StructField("name", S),
    T.StructField("bank_account", S),
    T.StructField("email", S),
    T.StructField("phone_number", S),
])

INVOICE_TEXTS = T.StructType([
    T.StructField("doc_path", S),
    T.StructField("text", S),
])

INVOICE_FILES = T.StructType([
    T.StructField("path", S),
    T.StructField("modification_time", TS),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

LINE = T.StructType([T.StructField("text", S)])
PAGE = T.StructType([T.StructField("lines", T.ArrayType(LINE))])
PAGES = T.ArrayType(PAGE)

OCR_RESULTS = T.StructType([
    T.StructField("operation_id", S),
    T.StructField("document_path", S),
    T.StructField("polled_at", TS),
    T.StructField("status", S),
    T.StructField("pages", PAGES),
])

INVOICE_FIELDS = T.StructType([
    T.StructField("doc_path", S),
    T.StructField("name", S),
    T.StructField("phone_number", S),
    T.StructField("email", S),
    T.StructField("bank_account", S),
])

VALIDATION_OUTCOMES = T.StructType([
    T.StructField("invoice_ref", S),
    T.StructField("vendor_name", S),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("checked_at", TS),
])

VALIDATION_LOG = T.StructType([
    T.StructField("company", S),
    T.StructField("validation_success", T.BooleanType()),
    T.StructField("comments", S),
    T.StructField("date_of_check", TS),
    T.StructField("total_cost", T.DecimalType(10, 2)),
])

COMPANY_PROFILES = T.StructType([
    T.StructField("company", S),
    T.StructField("failure_rate", T.DoubleType()),
])

# Audit row appended per checked invoice (four columns plus the invoice reference).
AUDIT_RECORDS = T.StructType([
    T.StructField("invoice_ref", S),
    T.StructField("company", S),
    T.StructField("validation_success", T.BooleanType()),
    T.StructField("comments", S),
    T.StructField("date_of_check", TS),
])

# Generated sample history: the audit columns plus a cost, kept apart from the audit schema.
HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company", S),
    T.StructField("validation_success", T.BooleanType()),
    T.StructField("comments", S),
    T.StructField("date_of_check", TS),
    T.StructField("total_cost", T.DecimalType(10, 2)),
])

ALERTS = T.StructType([
    T.StructField("invoice_ref", S),
    T.StructField("checked_at", TS),
    T.StructField("sender", S),
    T.StructField("recipient", S),
    T.StructField("subject", S),
    T.StructField("body", S),
])

# The fields that a check read from its invoice.
CHECKED_FIELDS = T.StructType([
    T.StructField("invoice_ref", S),
    T.StructField("checked_at", TS),
    T.StructField("name", S),
    T.StructField("bank_account", S),
    T.StructField("email", S),
    T.StructField("phone_number", S),
])

# The mailer's log of tries to send an alert.
ALERT_ATTEMPTS = T.StructType([
    T.StructField("invoice_ref", S),
    T.StructField("checked_at", TS),
    T.StructField("attempted_at", TS),
    T.StructField("result", S),
    T.StructField("error", S),
])

TABLES: dict[str, T.StructType] = {
    "vendor_records": VENDOR_RECORDS,
    "invoice_texts": INVOICE_TEXTS,
    "invoice_files": INVOICE_FILES,
    "ocr_results": OCR_RESULTS,
    "invoice_fields": INVOICE_FIELDS,
    "validation_outcomes": VALIDATION_OUTCOMES,
    "validation_log": VALIDATION_LOG,
    "company_profiles": COMPANY_PROFILES,
    "vendor_records_later": VENDOR_RECORDS,
    "checked_fields": CHECKED_FIELDS,
    "alert_attempts": ALERT_ATTEMPTS,
}
