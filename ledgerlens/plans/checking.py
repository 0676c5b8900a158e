"""Reports that check invoice fields against the vendor master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import amounts, changes, duplicates, matching, past_checks, spreading, validate, vendors
from ledgerlens.plans import sqlparts as q
from ledgerlens.sources.tables import read_table, work_dir


def vendor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_records")


def invoice_fields(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The feature hand-over, one row per invoice, with the name as ``vendor_name``.

    Copies of an invoice agree in every column, so the copies can be dropped
    over just the ``columns`` a report needs; the scan then reads only those.
    """
    fields = read_table(spark, tables_dir, "invoice_fields").withColumnRenamed("name", "vendor_name")
    if columns:
        fields = fields.select("doc_path", *columns)
    return fields.distinct()


def vendor_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vendor per case-folded name, the lowest vendor_id among duplicates."""
    return vendors.first_vendor_per_name(vendor_master(spark, tables_dir))


def vendor_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vendors whose case-folded name equals an invoice's stripped, case-folded name."""
    invoices = invoice_fields(spark, tables_dir, ("vendor_name",))
    return vendors.invoice_name_matches(invoices, vendor_master(spark, tables_dir))


def unknown_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices naming a vendor that the master does not hold."""
    invoices = invoice_fields(spark, tables_dir, ("vendor_name",))
    unknown = vendors.unknown_vendor_invoices(invoices, vendor_master(spark, tables_dir))
    return unknown.select("doc_path", F.col("vendor_name").alias("name"))


def misread_vendor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown vendor names that are probably misread, with the vendor that is meant.

    An invoice of an unknown vendor passes without any comparison, so one misread
    letter is enough to skip the checks.
    """
    return vendors.misread_names(invoice_fields(spark, tables_dir, ("vendor_name",)), vendor_master(spark, tables_dir))


def misread_vendor_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with a misread vendor name, checked against the vendor that is probably meant."""
    return validate.recheck_misread(invoice_fields(spark, tables_dir), vendor_master(spark, tables_dir))


def field_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of account, email and phone differ from the chosen vendor's record."""
    return validate.field_mismatches(invoice_fields(spark, tables_dir), vendor_master(spark, tables_dir))


def validate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status code per invoice of the feature hand-over."""
    return validate.validate(invoice_fields(spark, tables_dir), vendor_master(spark, tables_dir))


def vendor_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known vendor: invoices checked and failures by reason."""
    return validate.vendor_status_summary(validate_invoices(spark, tables_dir))


def new_vendor_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown-vendor invoices grouped by case-folded name."""
    invoices = invoice_fields(spark, tables_dir, ("vendor_name", "bank_account"))
    unknown = vendors.unknown_vendor_invoices(invoices, vendor_master(spark, tables_dir))
    return validate.new_vendor_candidates(unknown)


def invoice_account_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank accounts that invoices of differently named vendors carry."""
    return validate.account_conflicts(invoice_fields(spark, tables_dir, ("vendor_name", "bank_account")))


def vendor_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.duplicate_names(vendor_master(spark, tables_dir))


def vendor_record_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.record_quality(vendor_master(spark, tables_dir))


def shared_vendor_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.shared_details(vendor_master(spark, tables_dir))


def duplicate_invoice_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical non-empty texts stored under different paths."""
    return duplicates.duplicate_texts(read_table(spark, tables_dir, "invoice_texts"))


def near_duplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of invoice texts that are near copies (Jaccard of 5-token shingles >= 0.8)."""
    return duplicates.near_duplicate_pairs(read_table(spark, tables_dir, "invoice_texts"))


def dormant_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor records that no invoice of the hand-over names: candidates for clean-up."""
    invoices = read_table(spark, tables_dir, "invoice_fields").select(F.col("name").alias("vendor_name"))
    return vendors.dormant_vendors(vendor_master(spark, tables_dir), invoices)


def vendor_master_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the vendor master since the older snapshot."""
    return changes.master_diff(vendor_master(spark, tables_dir), read_table(spark, tables_dir, "vendor_records_later"))


def payment_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a vendor's invoices move to another bank account: a sign of payment fraud."""
    return changes.account_changes(read_table(spark, tables_dir, "checked_fields"))


def past_invoice_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check judged by the vendor's past invoices instead of the vendor master.

    A master that was changed by fraud agrees with the fraudulent invoice; the past doesn't.
    """
    return past_checks.check_against_past(read_table(spark, tables_dir, "checked_fields"))


def invoice_arithmetic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the amounts of each invoice add up, to catch misread or altered ones."""
    return amounts.invoice_amounts(read_table(spark, tables_dir, "invoice_texts"))


def vendor_update_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that an update of the vendor master gives another status code."""
    later = read_table(spark, tables_dir, "vendor_records_later")
    return validate.recheck_after_update(invoice_fields(spark, tables_dir), vendor_master(spark, tables_dir), later)


def match_vendors(spark: SparkSession, invoices: DataFrame, vendors: DataFrame, weights_path: str) -> DataFrame:
    """Learn the weight of each field, store them at ``weights_path``, and find each invoice's likeliest vendor."""
    found = matching.agreements(invoices, vendors).checkpoint()
    weights = matching.learn_weights(invoices, vendors, found)
    matching.weights_table(spark, weights).write.mode("overwrite").parquet(weights_path)
    return matching.likeliest_vendors(found, weights)


def vendor_match_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely vendor of every invoice, also where its name is lost or misread."""
    path = f"{work_dir(spark, 'vendor-match')}/weights"
    return match_vendors(spark, invoice_fields(spark, tables_dir), vendor_master(spark, tables_dir), path)


def account_change_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank accounts changed in the vendor master, with when invoices showed the old and the new one."""
    later = read_table(spark, tables_dir, "vendor_records_later")
    return changes.account_evidence(vendor_master(spark, tables_dir), later, read_table(spark, tables_dir, "checked_fields"))


def outcome_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past checks that the current rules and vendor master judge otherwise."""
    stored = read_table(spark, tables_dir, "validation_outcomes")
    return validate.replay(stored, read_table(spark, tables_dir, "checked_fields"), vendor_master(spark, tables_dir))


def account_risk_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors with failed bank account checks, and those that share details with them."""
    failures = vendor_status_summary(spark, tables_dir).select("vendor_id", F.col("account_failures").alias("own"))
    return spreading.spread_risk(vendor_master(spark, tables_dir), failures)


VENDOR_FIRST_MATCH_SQL = f"""
SELECT name_key, vendor_id, name, bank_account, email, phone_number, vendors_sharing
FROM ({q.first_vendor()})"""

VENDOR_LOOKUP_SQL = f"""
SELECT i.doc_path, v.vendor_id
FROM (SELECT DISTINCT doc_path, name FROM invoice_fields) i
LEFT JOIN (SELECT vendor_id, lower(name) AS k FROM vendor_records WHERE name IS NOT NULL) v
  ON {q.key('i.name')} = v.k"""

UNKNOWN_VENDORS_SQL = f"""
SELECT DISTINCT doc_path, name FROM invoice_fields i
WHERE name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM vendor_records v WHERE v.name IS NOT NULL AND lower(v.name) = {q.key('i.name')})"""

FIELD_MISMATCHES_SQL = f"""
SELECT i.doc_path, v.vendor_id,
  {q.strip('i.bank_account')} IS DISTINCT FROM {q.strip('v.bank_account')} AS account_differs,
  lower({q.strip('i.email')}) IS DISTINCT FROM lower({q.strip('v.email')}) AS email_differs,
  {q.strip('i.phone_number')} IS DISTINCT FROM {q.strip('v.phone_number')} AS phone_differs
FROM (SELECT DISTINCT * FROM invoice_fields) i
JOIN ({q.first_vendor()}) v ON {q.key('i.name')} = v.name_key"""

VALIDATE_INVOICES_SQL = q.validated(q.FIELDS_AS_INVOICES)

VENDOR_STATUS_SUMMARY_SQL = f"""
SELECT vendor_id, count(*) AS invoices,
  count(*) FILTER (WHERE status_code = 1) AS passed,
  count(*) FILTER (WHERE status_code = 2) AS account_failures,
  count(*) FILTER (WHERE status_code = 3) AS email_failures,
  count(*) FILTER (WHERE status_code = 4) AS phone_failures,
  (count(*) - count(*) FILTER (WHERE status_code = 1)) / count(*) AS failure_share
FROM ({VALIDATE_INVOICES_SQL}) WHERE vendor_id IS NOT NULL GROUP BY vendor_id"""

NEW_VENDOR_CANDIDATES_SQL = f"""
SELECT {q.key('u.name')} AS name_key, count(DISTINCT u.doc_path) AS invoices,
  count(DISTINCT {q.strip('f.bank_account')}) AS bank_accounts, min(u.name) AS sample_name
FROM ({UNKNOWN_VENDORS_SQL}) u JOIN (SELECT DISTINCT * FROM invoice_fields) f ON u.doc_path = f.doc_path
GROUP BY 1"""

INVOICE_ACCOUNT_CONFLICTS_SQL = f"""
SELECT account, count(DISTINCT name_key) AS names, list_sort(list(DISTINCT name_key)) AS name_keys,
  count(DISTINCT doc_path) AS invoices
FROM (SELECT doc_path, {q.strip('bank_account')} AS account, {q.key('name')} AS name_key
      FROM (SELECT DISTINCT * FROM invoice_fields)
      WHERE name IS NOT NULL AND bank_account IS NOT NULL)
WHERE account <> '' GROUP BY account HAVING count(DISTINCT name_key) >= 2"""

VENDOR_DUPLICATE_NAMES_SQL = f"""
SELECT {q.key('name')} AS name_key, count(*) AS vendors, list_sort(list(vendor_id)) AS vendor_ids,
  count(DISTINCT nullif({q.strip('bank_account')}, '')) AS distinct_accounts
FROM vendor_records WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

VENDOR_RECORD_QUALITY_SQL = f"""
WITH f AS (
  SELECT vendor_id,
    name IS NULL AS name_missing,
    coalesce(name IS NOT NULL AND name <> {q.strip('name')}, false) AS name_padded,
    coalesce(bank_account IS NULL OR {q.strip('bank_account')} = '' OR bank_account = 'None', false) AS account_missing,
    bank_account IS DISTINCT FROM {q.strip('bank_account')} AS account_padded,
    coalesce(email IS NULL OR {q.strip('email')} = '', false) AS email_missing,
    email IS DISTINCT FROM lower({q.strip('email')}) AS email_not_lower,
    coalesce(phone_number IS NULL OR NOT regexp_full_match({q.strip('phone_number')}, '[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}'), false)
      AS phone_nonstandard
  FROM vendor_records)
SELECT *, CAST(name_missing::INT + name_padded::INT + account_missing::INT + account_padded::INT
  + email_missing::INT + email_not_lower::INT + phone_nonstandard::INT AS INTEGER) AS issues
FROM f WHERE name_missing OR name_padded OR account_missing OR account_padded OR email_missing
  OR email_not_lower OR phone_nonstandard"""

_CONTACTS = f"""
SELECT vendor_id, {q.key('name')} AS name_key, field, value FROM (
  SELECT vendor_id, name, 'bank_account' AS field, {q.strip('bank_account')} AS value FROM vendor_records
  UNION ALL SELECT vendor_id, name, 'email', lower({q.strip('email')}) FROM vendor_records
  UNION ALL SELECT vendor_id, name, 'phone_number', {q.strip('phone_number')} FROM vendor_records)
WHERE value IS NOT NULL AND value <> ''"""

SHARED_VENDOR_DETAILS_SQL = f"""
SELECT field, value, count(DISTINCT name_key) AS names, list_sort(list(vendor_id)) AS vendor_ids
FROM ({_CONTACTS})
GROUP BY field, value HAVING count(DISTINCT name_key) >= 2"""

DUPLICATE_INVOICE_TEXTS_SQL = """
SELECT min(doc_path) AS first_path, count(*) AS copies, list_sort(list(doc_path)) AS paths,
  CAST(length(text) AS INTEGER) AS text_length
FROM (SELECT DISTINCT doc_path, text FROM invoice_texts WHERE text <> '')
GROUP BY text HAVING count(*) >= 2"""

_CHANGED = ", ".join(
    f"CASE WHEN o.vendor_id = n.vendor_id AND o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in changes.DETAILS
)

VENDOR_MASTER_DIFF_SQL = f"""
SELECT * FROM (
  SELECT coalesce(o.vendor_id, n.vendor_id) AS vendor_id,
    CASE WHEN o.vendor_id IS NULL THEN 'added' WHEN n.vendor_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns,
    o.name AS old_name, n.name AS new_name, o.bank_account AS old_bank_account, n.bank_account AS new_bank_account,
    o.email AS old_email, n.email AS new_email, o.phone_number AS old_phone_number, n.phone_number AS new_phone_number
  FROM vendor_records o FULL JOIN vendor_records_later n ON o.vendor_id = n.vendor_id)
WHERE change <> 'changed' OR len(changed_columns) > 0"""

PAYMENT_ACCOUNT_CHANGES_SQL = f"""
SELECT name_key, invoice_ref, checked_at, account, previous_account, previous_invoice_ref, previous_checked_at FROM (
  SELECT *, lag(account) OVER w AS previous_account, lag(invoice_ref) OVER w AS previous_invoice_ref,
    lag(checked_at) OVER w AS previous_checked_at
  FROM (SELECT DISTINCT {q.key('name')} AS name_key, invoice_ref, checked_at, {q.strip('bank_account')} AS account
        FROM checked_fields WHERE name IS NOT NULL AND {q.strip('bank_account')} <> '')
  WINDOW w AS (PARTITION BY name_key ORDER BY checked_at, invoice_ref))
WHERE account <> previous_account"""

DORMANT_VENDORS_SQL = f"""
SELECT vendor_id, name FROM vendor_records v
WHERE name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM invoice_fields i WHERE i.name IS NOT NULL AND {q.key('i.name')} = lower(v.name))"""


_AGREE = {
    2: f"{q.strip('p.bank_account')} IS NOT DISTINCT FROM {q.strip('c.bank_account')}",
    3: f"lower({q.strip('p.email')}) IS NOT DISTINCT FROM lower({q.strip('c.email')})",
    4: f"{q.strip('p.phone_number')} IS NOT DISTINCT FROM {q.strip('c.phone_number')}",
}
_PAST_STATUS = " ".join(f"WHEN NOT coalesce(bool_or({agree}), false) THEN {code}" for code, agree in _AGREE.items())

PAST_INVOICE_CHECK_SQL = f"""
WITH checks AS (SELECT DISTINCT *, {q.key('name')} AS name_key FROM checked_fields)
SELECT invoice_ref, checked_at, vendor_name, CAST(status_code AS INTEGER) AS status_code,
  {q.success('status_code')} AS validation_success, {q.comment('status_code')} AS comments
FROM (
  SELECT c.invoice_ref, c.checked_at, any_value(c.name) AS vendor_name,
    CASE WHEN any_value(c.name) IS NULL THEN 0 WHEN count(p.invoice_ref) = 0 THEN -1 {_PAST_STATUS} ELSE 1 END AS status_code
  FROM checks c LEFT JOIN checks p
    ON p.name_key = c.name_key AND p.checked_at < c.checked_at AND p.invoice_ref <> c.invoice_ref
  GROUP BY c.invoice_ref, c.checked_at)"""

INVOICE_ARITHMETIC_CHECK_SQL = q.amounts("invoice_texts")

VENDOR_UPDATE_RECHECK_SQL = f"""
SELECT doc_path, o.vendor_name, o.vendor_id AS old_vendor_id, n.vendor_id AS new_vendor_id,
  o.status_code AS old_status, n.status_code AS new_status
FROM ({VALIDATE_INVOICES_SQL}) o JOIN ({q.validated(q.FIELDS_AS_INVOICES, 'vendor_records_later')}) n USING (doc_path)
WHERE o.status_code <> n.status_code"""

_ACCOUNT = f"nullif({q.strip('bank_account')}, '')"

ACCOUNT_CHANGE_EVIDENCE_SQL = f"""
WITH o AS (SELECT vendor_id, {_ACCOUNT} AS account, {q.key('name')} AS k FROM vendor_records),
n AS (SELECT vendor_id, {_ACCOUNT} AS account, {q.key('name')} AS k FROM vendor_records_later),
c AS (SELECT DISTINCT invoice_ref, checked_at, {_ACCOUNT} AS account, {q.key('name')} AS k FROM checked_fields)
SELECT o.vendor_id, o.account AS old_account, n.account AS new_account,
  count(DISTINCT c.invoice_ref) FILTER (WHERE c.account = o.account) AS old_invoices,
  count(DISTINCT c.invoice_ref) FILTER (WHERE c.account = n.account) AS new_invoices,
  max(c.checked_at) FILTER (WHERE c.account = o.account) AS last_old_at,
  min(c.checked_at) FILTER (WHERE c.account = n.account) AS first_new_at
FROM o JOIN n USING (vendor_id) LEFT JOIN c ON c.k IN (o.k, n.k)
WHERE o.account IS DISTINCT FROM n.account GROUP BY ALL"""

_CHECKS_AS_INVOICES = """
    SELECT DISTINCT struct_pack(r := invoice_ref, t := checked_at) AS doc_path, name AS vendor_name, phone_number, email, bank_account
    FROM checked_fields"""

OUTCOME_REPLAY_SQL = f"""
SELECT coalesce(o.invoice_ref, n.doc_path.r) AS invoice_ref, coalesce(o.checked_at, n.doc_path.t) AS checked_at,
  n.vendor_name AS name, n.vendor_id, o.status_code AS old_status, n.status_code AS new_status
FROM (SELECT DISTINCT invoice_ref, checked_at, status_code FROM validation_outcomes) o
FULL JOIN ({q.validated(_CHECKS_AS_INVOICES)}) n ON n.doc_path.r = o.invoice_ref AND n.doc_path.t = o.checked_at
WHERE o.status_code IS DISTINCT FROM n.status_code"""
