"""Checks against past invoices, amounts, vendor updates and payment release, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlens import schemas
from ledgerlens.operators import amounts, past_checks, validate
from ledgerlens.plans import jobs

T0 = dt.datetime(2024, 3, 1, 8)


def plain_past_status(checks, own):
    """The status of one check by a loop over all others."""
    ref, at, name, account, email, phone = own
    if name is None:
        return 0
    past = [c for c in checks if c[2] is not None and c[2].strip().lower() == name.strip().lower() and c[1] < at and c[0] != ref]
    clean = [lambda c: (c[3] or "").strip() if c[3] is not None else None, lambda c: c[4] and c[4].strip().lower(), lambda c: c[5]]
    if not past:
        return -1
    for code, value in enumerate(clean, 2):
        if all(value(c) != value(own) for c in past):
            return code
    return 1


def test_past_checks_match_a_plain_loop(spark):
    draw = random.Random(5)
    rows = set()
    for k in range(300):  # few values and times, so that ties are common
        at = T0 + dt.timedelta(hours=draw.randint(0, 12))
        rows.add((f"inv{draw.randint(0, 60)}", at))
    checks = [
        (ref, at, draw.choice(["Acme", " ACME", "Beta", None]), draw.choice(["1", "1 ", "2", None, str(draw.randint(3, 40))]),
         draw.choice(["a@x.example", "A@x.example", None, f"{draw.randint(0, 30)}@x.example"]), str(draw.randint(0, 40)))
        for ref, at in sorted(rows)
    ]
    got = past_checks.check_against_past(spark.createDataFrame(checks + checks[:50], schemas.CHECKED_FIELDS)).collect()
    assert {(r.invoice_ref, r.checked_at): r.status_code for r in got} == {c[:2]: plain_past_status(checks, c) for c in checks}
    assert len(got) == len(checks) and {r.status_code for r in got} == {-1, 0, 1, 2, 3, 4}
    assert past_checks.check_against_past(spark.createDataFrame([], schemas.CHECKED_FIELDS)).count() == 0


def test_past_checks_read_two_rows_of_a_common_value(spark, tables):
    plan = past_checks.first_seen(past_checks._entries(spark.read.parquet(f"{tables}/checked_fields.parquet")))
    assert "WindowGroupLimit" in plan._jdf.queryExecution().executedPlan().toString()


INVOICE = """Acme
Description | Qty | Unit price | Amount
Bolts | 3 | 1.10 | 3.30
 | 2 | 5.00 | 10.00
  Nuts, M8 | 2 | 5.00 | 10.00\r
Subtotal 13.30
VAT 20% 2.66
Total due 15.96 eur"""


def test_amounts_add_up(spark):
    texts = {
        "right": INVOICE,
        "wrong line": INVOICE.replace("| 3.30", "| 3.31"),
        "wrong sum": INVOICE.replace("Subtotal 13.30", "Subtotal 13.40").replace("15.96", "16.06"),
        "wrong vat": INVOICE.replace("VAT 20% 2.66", "vat 20% 2.67"),
        "no vat": INVOICE.replace("VAT 20% 2.66\n", ""),
        "last total": "Total due 1.00 USD\nTotal due 2.00 gbp\nTotal due 3.0 GBP",
        "items only": "a | 1 | 2.00 | 2.00",
        "nothing": "Subtotal 5.00\na | 1 | 2 | 2.00\nb | 1 | 2.00 | 2.00 | x",
        "empty": "",
    }
    rows = spark.createDataFrame([*texts.items(), ("right", INVOICE)], schemas.INVOICE_TEXTS)
    got = {r.doc_path: tuple(r)[1:] for r in amounts.invoice_amounts(rows).collect()}
    money = Decimal
    full = (money("13.30"), money("13.30"), money("2.66"), money("15.96"), "EUR")
    assert got["right"] == (2, 0, *full, True)
    assert got["wrong line"] == (2, 1, money("13.31"), *full[1:], False)
    assert [got[k][-1] for k in ("wrong sum", "wrong vat", "no vat")] == [False] * 3
    assert got["no vat"][4] is None
    assert got["last total"] == (0, 0, money("0.00"), None, None, money("2.00"), "GBP", False)
    assert got["items only"][:3] == (1, 0, money("2.00"))
    assert set(texts) - set(got) == {"nothing", "empty"}


def vendor(number, name, account="1", email="a@x.example", phone="5"):
    return (number, name, account, email, phone)


def test_update_recheck_equals_two_full_checks(spark):
    old = [vendor(1, "Same"), vendor(2, "Moved"), vendor(3, "Gone"), vendor(4, "Twice"), vendor(5, "twice", "9"), vendor(8, "Pad")]
    new = [vendor(1, "Same"), vendor(2, "Moved", "2"), vendor(5, "twice", "9"), vendor(6, "New"), vendor(7, "SAME", "7"), vendor(8, "Pad", " 1", "A@X.example")]
    names = [" same ", "moved", "Gone", "TWICE", "new", None, "nobody", "pad"]
    fields = [(f"{n}/{a}", n, "5", "a@x.example", a) for n in names for a in ("1", "2")]
    invoices = spark.createDataFrame(fields, "doc_path string, vendor_name string, phone_number string, email string, bank_account string")
    old, new = (spark.createDataFrame(x, schemas.VENDOR_RECORDS) for x in (old, new))
    before, after = ({r.doc_path: r for r in validate.validate(invoices, v).collect()} for v in (old, new))
    expected = {
        k: (b.vendor_id, after[k].vendor_id, b.status_code, after[k].status_code)
        for k, b in before.items() if b.status_code != after[k].status_code
    }
    got = validate.recheck_after_update(invoices, old, new).collect()
    assert {r.doc_path: tuple(r)[2:] for r in got} == expected and len(got) == len(expected) == 7
    assert validate.recheck_after_update(invoices, old, old).count() == 0


def test_payment_release(spark, scratch):
    contact = "\n5-5\nTel 212-555-0147\nMail a@x.example\nIBAN 1\n"
    good = INVOICE.replace("Acme\n", f"Acme{contact}")
    texts = [
        ("b", good), ("a", good), ("b", good), ("c", good + " "), ("d", good.replace("IBAN 1", "IBAN 2")),
        ("e", good.replace("15.96", "15.97").replace("IBAN 1", "IBAN 3")), ("f", good.replace("Acme", "Nobody")), ("g", ""), ("h", ""),
    ]
    vendors = spark.createDataFrame([vendor(1, "ACME", phone="212-555-0147")], schemas.VENDOR_RECORDS)
    got = jobs.payment_release_job(spark, spark.createDataFrame(texts, schemas.INVOICE_TEXTS), vendors, f"{scratch}/release")
    holds = {r.doc_path: r.holds for r in got.collect()}
    assert holds == {
        "a": [], "b": ["duplicate"], "c": [], "d": ["details"], "e": ["details", "amounts"], "f": [],
        "g": ["details", "amounts"], "h": ["details", "amounts"],
    }
    assert {r.doc_path for r in got.where("release").collect()} == {"a", "c", "f"}
    assert {r.first_path for r in got.where("doc_path in ('a', 'b')").collect()} == {"a"}
