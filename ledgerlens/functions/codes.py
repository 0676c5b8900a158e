"""Status codes of an invoice check, their audit comments and derived flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_NAME = 0
UNKNOWN_VENDOR = -1
PASSED = 1
ACCOUNT_DIFFERS = 2
EMAIL_DIFFERS = 3
PHONE_DIFFERS = 4

# Audit comment for each status code, exactly as written to the audit log.
COMMENTS: dict[int, str] = {
    -1: "First appearance in history. Nothing to validate towards.",
    0: "No vendor name could be read from the invoice.",
    1: "Validation passed successfully",
    2: "Validation failed as banking information not consistent with past invoices",
    3: "Validation failed as email information not consistent with past invoices",
    4: "Validation failed as phone information not consistent with past invoices",
}

LISTED_CODES = tuple(sorted(COMMENTS))
SUCCESS_CODES = (UNKNOWN_VENDOR, PASSED)
ALERT_CODES = (ACCOUNT_DIFFERS, EMAIL_DIFFERS, PHONE_DIFFERS)

# Failure reasons in the order used by generated history: banking, phone, email.
GENERATED_FAILURE_COMMENTS = (COMMENTS[2], COMMENTS[4], COMMENTS[3])

ALERT_SUBJECT = "Failed Invoice Validation"


def comment_for(code: Column | str) -> Column:
    """The audit comment of a listed code, null for any other value."""
    code = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*[x for k, v in COMMENTS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, code)


def is_listed(code: Column | str) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    return code.isNotNull() & code.isin(*LISTED_CODES)


def success_flag(code: Column | str) -> Column:
    """True for an unknown vendor or a pass, false for everything else, null included."""
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(code.isin(*SUCCESS_CODES), F.lit(False))


def needs_alert(code: Column | str) -> Column:
    code = F.col(code) if isinstance(code, str) else code
    return F.coalesce(code.isin(*ALERT_CODES), F.lit(False))
