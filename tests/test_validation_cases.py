"""Status codes for hand-made invoices against a hand-made vendor master."""

from __future__ import annotations

import pytest

from ledgerlens.functions import codes
from ledgerlens.operators import outcomes, validate, vendors

# Made-up vendors: id, name, account, email, phone.
VENDORS = [
    (1, "Acme", "0012", "ap@example.com", "416-555-0100"),
    (2, "ACME", "999", "ap@example.com", "416-555-0100"),
    (3, " Padded ", "1", None, None),
    (4, "Nulls Ltd", None, None, None),
    (5, "Comma, Inc.", " 55 ", " C@EXAMPLE.COM ", "416-555-0101"),
    (6, "Blank", "", None, None),
    (7, None, "0012", None, None),
]

# Made-up invoices: key, name, account, email, phone, expected code.
INVOICES = [
    ("c1", "Acme", "0012", "ap@example.com", "416-555-0100", 1),
    ("c2", "  aCME\t", "0012", "AP@EXAMPLE.COM", "416-555-0100", 1),
    ("c3", "Acme", "12", "ap@example.com", "416-555-0100", 2),
    ("c4", "Acme", "999", "ap@example.com", "416-555-0100", 2),
    ("c5", "Acme", "1", "x@example.org", "000-000-0000", 2),
    ("c6", "Acme", "0012", "x@example.org", "000-000-0000", 3),
    ("c7", "Acme", "0012", "ap@example.com", "000-000-0000", 4),
    ("c8", "Acme", None, "ap@example.com", "416-555-0100", 2),
    ("c9", "Nobody", "1", None, None, -1),
    ("c10", "Padded", "1", None, None, -1),
    ("c11", "Nulls Ltd", None, None, None, 1),
    ("c12", "Comma, Inc.", "55", "c@example.com", "416-555-0101", 1),
    ("c13", "Blank", None, None, None, 2),
    ("c14", "  ", None, None, None, -1),
    ("c15", None, None, None, None, 0),
    ("c16", "Nulls Ltd", "None", None, None, 2),
    ("c17", "Acme", "0012 ", "ap@example.com\u3000", "\t416-555-0100", 1),
]

VENDOR_SCHEMA = "vendor_id long, name string, bank_account string, email string, phone_number string"
INVOICE_SCHEMA = "doc_path string, vendor_name string, bank_account string, email string, phone_number string"


@pytest.fixture(scope="module")
def frames(spark):
    v = spark.createDataFrame(VENDORS, VENDOR_SCHEMA)
    i = spark.createDataFrame([r[:5] for r in INVOICES], INVOICE_SCHEMA)
    return i, v


@pytest.fixture(scope="module")
def validated(frames):
    i, v = frames
    return {r["doc_path"]: r for r in validate.validate(i, v).collect()}


@pytest.mark.parametrize("case", INVOICES, ids=[c[0] for c in INVOICES])
def test_status_code(validated, case):
    assert validated[case[0]]["status_code"] == case[5]


def test_vendor_id_only_for_known_vendors(validated):
    assert validated["c4"]["vendor_id"] == 1
    assert validated["c9"]["vendor_id"] is None
    assert validated["c15"]["vendor_id"] is None


def test_one_row_per_invoice_even_with_duplicate_vendor_names(frames):
    i, v = frames
    assert validate.validate(i, v).count() == len(INVOICES)


def test_first_vendor_is_lowest_id(spark, frames):
    _, v = frames
    first = {r["name_key"]: r for r in vendors.first_vendor_per_name(v).collect()}
    assert first["acme"]["vendor_id"] == 1 and first["acme"]["vendors_sharing"] == 2
    assert " padded " in first and None not in first


def test_lookup_lists_every_matching_vendor(frames):
    i, v = frames
    pairs = vendors.invoice_name_matches(i, v).collect()
    assert sorted(r["vendor_id"] for r in pairs if r["doc_path"] == "c2") == [1, 2]
    assert [r["vendor_id"] for r in pairs if r["doc_path"] == "c15"] == [None]


def test_comments_flags_and_alerts(spark):
    rows = [("r", "n", c, None) for c in (-1, 0, 1, 2, 3, 4, 7, None)]
    df = spark.createDataFrame(
        [(f"i{k}", n, c, None) for k, (_, n, c, _) in enumerate(rows)],
        "invoice_ref string, vendor_name string, status_code int, checked_at timestamp_ntz",
    )
    flags = {r["status_code"]: r["validation_success"] for r in outcomes.success_flags(df).collect()}
    assert flags == {-1: True, 0: False, 1: True, 2: False, 3: False, 4: False, 7: False, None: False}
    assert sorted(r["status_code"] for r in outcomes.alert_filter(df).collect()) == [2, 3, 4]
    comments = {r["status_code"]: r["comments"] for r in outcomes.comment_lookup(df).collect()}
    assert comments == codes.COMMENTS
    reasons = {r["status_code"]: r["reason"] for r in outcomes.quarantine(df).collect()}
    assert reasons == {7: "unknown code", None: "missing code"}
