"""Status codes agree with a direct reading of the checking rules on random vendors and invoices."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.functions.text import WHITESPACE
from ledgerlens.operators import validate

# Made-up names and contact values for the test, with case, padding and Unicode variants.
NAMES = ["Acme", "ACME", "acme ", "Öko GmbH", "ÖKO GMBH", "ΣΟΦΙΑΣ", "İnci", "Comma, Inc.", "", " "]
PADS = ["", " ", "\t", "　", " ", "\n"]
VALUES = [None, "", " ", "0012", "12", "None", "A@x.org", "a@X.org ", "416-555-0100", "\t416-555-0100"]


def _strip(v):
    return None if v is None else v.strip(WHITESPACE)


def _lower(v):
    return None if v is None else v.lower()


def _expected(invoice, vendors):
    _key, name, acct, email, phone = invoice
    if name is None:
        return 0
    matches = [v for v in vendors if v[1] is not None and v[1].lower() == name.strip(WHITESPACE).lower()]
    if not matches:
        return -1
    v = min(matches, key=lambda m: m[0])
    if _strip(acct) != _strip(v[2]):
        return 2
    if _lower(_strip(email)) != _lower(_strip(v[3])):
        return 3
    if _strip(phone) != _strip(v[4]):
        return 4
    return 1


vendor = st.tuples(st.one_of(st.none(), st.sampled_from(NAMES)), *[st.sampled_from(VALUES)] * 3)
invoice = st.tuples(
    st.one_of(st.none(), st.tuples(st.sampled_from(PADS), st.sampled_from(NAMES), st.sampled_from(PADS)).map("".join)),
    *[st.sampled_from(VALUES)] * 3,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(vendor, min_size=1, max_size=25), st.lists(invoice, min_size=1, max_size=60))
def test_status_codes(spark, vendors, invoices):
    vrows = [(i + 1, *v) for i, v in enumerate(vendors)]
    irows = [(f"doc/{i}", *v) for i, v in enumerate(invoices)]
    v = spark.createDataFrame(vrows, "vendor_id long, name string, bank_account string, email string, phone_number string")
    i = spark.createDataFrame(irows, "doc_path string, vendor_name string, bank_account string, email string, phone_number string")
    got = {r["doc_path"]: r["status_code"] for r in validate.validate(i, v).collect()}
    assert got == {r[0]: _expected(r, vrows) for r in irows}
