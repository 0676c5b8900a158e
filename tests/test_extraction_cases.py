"""Field extraction on hand-made texts, odd line breaks and Unicode digits included."""

from __future__ import annotations

import pytest

from ledgerlens.operators.extract import invoice_features

# Made-up invoice fragments for the test.
CASES = [
    ("x1", "Acme\n416-555-0100\nap@example.com\nIBAN 0012\n", "Acme", "416-555-0100", "ap@example.com", "0012"),
    ("x2", "\n\r\n  Acme \r\nx", "  Acme ", None, None, None),
    ("x3", "\rA\nB", "B", None, None, None),
    ("x4", "  \nAcme", "  ", None, None, None),
    ("x5", "", None, None, None, None),
    ("x6", None, None, None, None, None),
    ("x7", "A\n1234-567-89012", "A", "234-567-8901", None, None),
    ("x8", "A\n(416) 555-0100", "A", None, None, None),
    ("x9", "A\nMail:ap@example.com, thanks", "A", None, "Mail:ap@example.com,", None),
    ("x10", "A\n@x y@ a@b@c", "A", None, "a@b@c", None),
    ("x11", "A\nap@example.com\u00a0x", "A", None, "ap@example.com", None),
    ("x12", "A\nIBAN DE89370400", "A", None, None, None),
    ("x13", "A\nIBAN 1234 5678", "A", None, None, "1234"),
    ("x14", "A\niban 1 IBAN: 2 IBAN  3", "A", None, None, None),
    ("x15", "A\nIBAN x IBAN 7 IBAN 8", "A", None, None, "7"),
    ("x16", "A\nIBAN \u0661\u0662", "A", None, None, "\u0661\u0662"),
    ("x17", "A\n\u0664\u0661\u0666-555-0100 tel", "A", "\u0664\u0661\u0666-555-0100", None, None),
    ("x18", "A\r\nB x@y\u3000z", "A", None, "x@y", None),
    ("x19", "\n\n\n", None, None, None, None),
]


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(c[0], c[1]) for c in CASES]
    df = spark.createDataFrame(rows, "doc_path string, text string")
    return {r["doc_path"]: r for r in invoice_features(df).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_fields(extracted, case):
    key, _text, name, phone, email, account = case
    row = extracted[key]
    assert (row["vendor_name"], row["phone_number"], row["email"], row["bank_account"]) == (
        name, phone, email, account,
    )


def test_one_row_per_document_even_with_copies(spark):
    df = spark.createDataFrame([("a", "X\n"), ("a", "X\n"), ("b", "")], "doc_path string, text string")
    out = invoice_features(df).collect()
    assert sorted(r["doc_path"] for r in out) == ["a", "b"]


def test_long_token_is_fast(spark):
    # A 40,000-character token must not make the email pattern backtrack quadratically.
    df = spark.createDataFrame([("a", "A\n" + "x" * 40000 + " b@c")], "doc_path string, text string")
    assert invoice_features(df).first()["email"] == "b@c"
