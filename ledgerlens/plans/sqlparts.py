"""Shared fragments of the reference SQL that states what several reports return.

The reference SQL is written for DuckDB over the stored tables registered as
views under their own names. It restates each report independently of the
Spark plan, so tests can compare the two.
"""

from __future__ import annotations

from ledgerlens.functions import codes
from ledgerlens.functions.text import WHITESPACE

# The 29 white-space characters as a SQL string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"

NON_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

# Field patterns in RE2 syntax. The email pattern has no look-behind (RE2 lacks it);
# the leftmost match of the token pattern starts at a token boundary anyway.
VENDOR_NAME_RE = r"(?:\A|\n)([^\n\r]+)"
PHONE_RE = r"(\p{Nd}{3}-\p{Nd}{3}-\p{Nd}{4})"
EMAIL_RE = rf"({NON_SPACE}+@{NON_SPACE}+)"
BANK_ACCOUNT_RE = r"IBAN (\p{Nd}+)"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def key(x: str) -> str:
    return f"lower(trim({x}, {WS}))"


def extract(x: str, pattern: str) -> str:
    return f"nullif(regexp_extract({x}, '{pattern}', 1), '')"


def comment(code: str) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in codes.COMMENTS.items())
    return f"(CASE {code} {cases} END)"


def listed(code: str) -> str:
    return f"({code} IN ({', '.join(str(c) for c in codes.LISTED_CODES)}))"


def success(code: str) -> str:
    return f"coalesce({code} IN (-1, 1), false)"


def features(source: str) -> str:
    """Feature rows (doc_path and the four fields) of distinct ``(doc_path, text)`` rows."""
    return f"""
    SELECT doc_path,
           {extract('text', VENDOR_NAME_RE)} AS vendor_name,
           {extract('text', PHONE_RE)} AS phone_number,
           {extract('text', EMAIL_RE)} AS email,
           {extract('text', BANK_ACCOUNT_RE)} AS bank_account
    FROM (SELECT DISTINCT doc_path, text FROM {source})"""


def first_vendor(vendors: str = "vendor_records") -> str:
    """The lowest-id vendor per case-folded name."""
    return f"""
    SELECT * FROM (
      SELECT lower(name) AS name_key, vendor_id, name, bank_account, email, phone_number,
             count(*) OVER (PARTITION BY lower(name)) AS vendors_sharing,
             row_number() OVER (PARTITION BY lower(name) ORDER BY vendor_id) AS rn
      FROM {vendors} WHERE name IS NOT NULL) WHERE rn = 1"""


def validated(invoices: str, vendors: str = "vendor_records") -> str:
    """Status per invoice; ``invoices`` has doc_path, vendor_name and the three contact fields."""
    return f"""
    SELECT i.doc_path, i.vendor_name,
      CASE WHEN i.vendor_name IS NULL OR v.vendor_id IS NULL THEN NULL ELSE v.vendor_id END AS vendor_id,
      CAST(CASE WHEN i.vendor_name IS NULL THEN 0
           WHEN v.vendor_id IS NULL THEN -1
           WHEN {strip('i.bank_account')} IS DISTINCT FROM {strip('v.bank_account')} THEN 2
           WHEN lower({strip('i.email')}) IS DISTINCT FROM lower({strip('v.email')}) THEN 3
           WHEN {strip('i.phone_number')} IS DISTINCT FROM {strip('v.phone_number')} THEN 4
           ELSE 1 END AS INTEGER) AS status_code
    FROM ({invoices}) i LEFT JOIN ({first_vendor(vendors)}) v ON {key('i.vendor_name')} = v.name_key"""


def amounts(texts: str) -> str:
    """What the item lines and totals of each text say, for texts that have any."""
    amount = "([0-9]{1,8}[.][0-9]{2})"
    item = rf"[^|]* \| ([0-9]{{1,6}}) \| {amount} \| {amount}"
    rows = {"subtotal": f"subtotal {amount}", "vat": f"vat [0-9]+% {amount}", "total": f"total due {amount} [a-z]{{3}}"}
    last = {name: f"list_filter(lines, lambda x: regexp_full_match(x, '(?i){row}'))[-1]" for name, row in rows.items()}
    read = ", ".join(f"CAST(regexp_extract({last[name]}, '(?i){row}', 1) AS DECIMAL(10,2)) AS {name}" for name, row in rows.items())
    return f"""
    SELECT *, coalesce(wrong_items = 0 AND items_total = subtotal AND subtotal + vat = total, false) AS adds_up FROM (
      SELECT doc_path, len(items) AS items,
        len(list_filter(items, lambda x: CAST(regexp_extract(x, '{item}', 1) AS DECIMAL(8,0))
          * CAST(regexp_extract(x, '{item}', 2) AS DECIMAL(10,2)) <> CAST(regexp_extract(x, '{item}', 3) AS DECIMAL(10,2)))) AS wrong_items,
        CAST(coalesce(list_sum(list_transform(items, lambda x: CAST(regexp_extract(x, '{item}', 3) AS DECIMAL(20,2)))), 0)
          AS DECIMAL(20,2)) AS items_total,
        {read}, upper(right({last['total']}, 3)) AS currency
      FROM (SELECT *, list_filter(lines, lambda x: regexp_full_match(x, '{item}')) AS items
            FROM (SELECT DISTINCT doc_path, list_transform(string_split(text, chr(10)), lambda x: {strip('x')}) AS lines FROM {texts})))
    WHERE items > 0 OR total IS NOT NULL"""


FIELDS_AS_INVOICES = """
    SELECT DISTINCT doc_path, name AS vendor_name, phone_number, email, bank_account
    FROM invoice_fields"""

DISTINCT_OUTCOMES = "(SELECT DISTINCT * FROM validation_outcomes)"
DISTINCT_LOG = "(SELECT DISTINCT * FROM validation_log)"
KEYED_LOG = f"(SELECT *, {key('company')} AS company_key FROM {DISTINCT_LOG} WHERE company IS NOT NULL)"
