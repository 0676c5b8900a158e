"""Reports over a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens import schemas
from ledgerlens.operators import audit_log, duplicates, extract, ocr, outcomes, validate, vendors

BANKING = "Validation failed as banking information not consistent with past invoices"
EMAIL = "Validation failed as email information not consistent with past invoices"
JAN, NOON, FEB = dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 12), dt.datetime(2024, 2, 1, 9)
JANUARY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def rows_of(df):
    """All rows as plain tuples, fractions rounded, in an order that takes nulls."""
    plain = [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()]
    return sorted(plain, key=repr)


def same(df, expected):
    expected = [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in expected]
    assert rows_of(df) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def log(spark):
    repeated = ("Acme", True, "ok", JAN, Decimal("100.00"))
    rows = [
        repeated,
        repeated,
        (" ACME ", False, BANKING, NOON, Decimal("50.50")),
        ("acme", False, "something else", FEB, None),
        ("Acme", None, None, FEB, Decimal("10.00")),
        ("Beta", False, f" {EMAIL.upper()} ", FEB, Decimal("20.00")),
        (None, True, "ok", JAN, Decimal("5.00")),
        ("Beta", True, "ok", None, Decimal("7.00")),
    ]
    return spark.createDataFrame(rows, schemas.VALIDATION_LOG)


def test_failure_rates_count_repeated_rows_once(log):
    same(audit_log.company_failure_rates(log), [("acme", 3, 2, 2 / 3, JAN, FEB), ("beta", 2, 1, 0.5, FEB, FEB)])
    same(audit_log.top_failing_companies(log, 1), [(1, "acme", 2, 3)])
    months = [("acme", JANUARY, 2, 1, 0.5), ("acme", FEBRUARY, 1, 1, 1.0), ("beta", FEBRUARY, 1, 1, 1.0)]
    same(audit_log.monthly_failure_rates(log), months)


def test_daily_volume_counts_unnamed_companies_as_checks_only(log):
    days = [(JAN.date(), 3, 1, 1 / 3, 1), (FEB.date(), 2, 2, 1.0, 2)]
    same(audit_log.daily_check_volume(log), days)


def test_costs_by_month(log):
    by_result = [
        (JANUARY, True, 2, 2, Decimal("105.00"), 52.5),
        (JANUARY, False, 1, 1, Decimal("50.50"), 50.5),
        (FEBRUARY, False, 2, 1, Decimal("20.00"), 20.0),
    ]
    same(audit_log.monthly_cost_by_result(log), by_result)
    by_reason = [
        (JANUARY, "banking", 1, Decimal("50.50")),
        (FEBRUARY, "other", 1, None),
        (FEBRUARY, "email", 1, Decimal("20.00")),
    ]
    same(audit_log.failed_cost_by_reason(log), by_reason)


def test_failure_reasons_ignore_case_and_outer_space(log):
    same(audit_log.failure_reason_mix(log), [("acme", 2, 1, 0, 0, 1), ("beta", 1, 0, 1, 0, 0)])


def test_copies_and_last_checks(log):
    copies = audit_log.dedup_with_copies(log)
    assert sorted(r["copies"] for r in copies.collect()) == [1, 1, 1, 1, 1, 1, 2]
    same(audit_log.last_check(log), [("acme", FEB, False, 2), ("beta", FEB, False, 1)])


def test_drift_keeps_companies_without_checks(spark, log):
    profiles = spark.createDataFrame([("Acme", 0.5), ("Gone", 0.1)], schemas.COMPANY_PROFILES)
    drift = [("Acme", 0.5, 3, 2, 2 / 3, 1 / 6), ("Gone", 0.1, 0, 0, None, None)]
    same(audit_log.profile_drift(profiles, log), drift)


def test_costs_far_from_the_mean(spark):
    # Costs of 99 times 10 and once 110 have mean 11 and variance 99. Beta has too few rows to judge.
    def check(company, minute, cost):
        return company, True, "ok", JAN + dt.timedelta(minutes=minute), Decimal(cost)

    rows = [check("Acme", k, "10.00") for k in range(99)] + [check("Acme", 99, "110.00")]
    rows += [check("Beta", k, "10.00") for k in range(28)] + [check("Beta", 28, "110.00")]
    found = audit_log.cost_zscore_anomalies(spark.createDataFrame(rows, schemas.VALIDATION_LOG))
    same(found, [("acme", JAN + dt.timedelta(minutes=99), Decimal("110.00"), True, 99**0.5)])


@pytest.fixture(scope="module")
def master(spark):
    rows = [
        (1, "Acme", "0012", "a@x.example", "111-222-3333"),
        (2, " acme ", "0012 ", "A@x.example", "5551234"),
        (3, "Beta", None, None, None),
        (4, None, "77", "b@x.example", "111-222-3333"),
        (5, "Gamma", "None", "b@x.example", "111-222-3333"),
    ]
    return spark.createDataFrame(rows, schemas.VENDOR_RECORDS)


@pytest.fixture(scope="module")
def invoices(spark):
    rows = [
        ("i1", "Acme", "111-222-3333", "a@x.example", "0012"),
        ("i2", " ACME", "111-222-3333", "a@x.example", "99"),
        ("i3", "New Co", None, None, "99"),
        ("i4", "new co ", None, None, " 5 "),
        ("i5", None, None, None, "99"),
    ]
    names = "doc_path string, vendor_name string, phone_number string, email string, bank_account string"
    return spark.createDataFrame(rows, names)


def test_vendor_names_and_details_held_twice(master):
    same(vendors.duplicate_names(master), [("acme", 2, [1, 2], 1)])
    # Vendor 4 has no name: it is none of the two, but holds the number too.
    same(vendors.shared_details(master), [("phone_number", "111-222-3333", 2, [1, 4, 5])])


def test_faults_of_vendor_records(master):
    faults = {
        r["vendor_id"]: ({c for c in r.asDict() if r[c] is True}, r["issues"]) for r in vendors.record_quality(master).collect()
    }
    assert faults == {
        2: ({"name_padded", "account_padded", "email_not_lower", "phone_nonstandard"}, 4),
        3: ({"account_missing", "email_missing", "phone_nonstandard"}, 3),
        4: ({"name_missing"}, 1),
        5: ({"account_missing"}, 1),
    }


def test_vendors_that_no_invoice_names(master, invoices):
    # A vendor registered with outer spaces can't be matched, so it counts as dormant.
    same(vendors.dormant_vendors(master, invoices), [(2, " acme "), (3, "Beta"), (5, "Gamma")])


def test_invoices_by_vendor(master, invoices):
    checked = validate.validate(invoices, master)
    same(validate.vendor_status_summary(checked), [(1, 2, 1, 1, 0, 0, 0.5)])
    unknown = vendors.unknown_vendor_invoices(invoices, master)
    same(validate.new_vendor_candidates(unknown), [("new co", 2, 2, "New Co")])
    same(validate.account_conflicts(invoices), [("99", 2, ["acme", "new co"], 2)])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, above[j] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misread_names_match_all_pairs(spark):
    known = ["Acme Ltd", "ACME LTD", "Acne Ltd", "Bär & Söhne", "aab", "", None, "x"]
    read = ["Acme Ltd", " acme ltd", "Acm Ltd", "Acme  Ltd", "acmeltd", "Amce Ltd", "Bar & Söhne", "baab", "ab", "aaab", "", None, "long " * 500]
    master = spark.createDataFrame([(k, v, None, None, None) for k, v in enumerate(known)], schemas.VENDOR_RECORDS)
    given = spark.createDataFrame([(f"{k}-{n}", v) for k, v in enumerate(read) for n in range(2)], "doc_path string, vendor_name string")
    first = {}
    for number, name in enumerate(known):
        if name is not None:
            first.setdefault(name.lower(), (number, name))
    names = {v.strip().lower() for v in read if v is not None} - set(first)
    expected = [(n, 2, *first[k]) for n in names for k in first if edit_distance(n, k) <= 1]
    assert len(expected) > 6
    same(vendors.misread_names(given, master), expected)


def test_forms_of_names_are_not_broadcast(spark):
    master = spark.createDataFrame([(1, "Acme", None, None, None)], schemas.VENDOR_RECORDS)
    near = vendors.near_names(spark.createDataFrame([("acne",)], "name_key string"), master)
    assert len(near.collect()) == 1
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_form" in plan and "BroadcastHashJoin [_form" not in plan


def test_misread_names_are_checked_against_the_nearest_vendor(spark, master):
    rows = [
        ("known", "Acme", "111-222-3333", "a@x.example", "0012"),
        ("wrong letter", "Acne", "111-222-3333", "a@x.example", "0012"),
        ("other account", " ACMEE", "111-222-3333", "a@x.example", "12"),
        ("other phone", "gama", "1", "b@x.example", "None"),
        ("two letters off", "Anne", None, None, None),
        ("padded in the master", "Delta", None, None, "5"),
        ("no name", None, None, None, None),
    ]
    given = spark.createDataFrame(rows, "doc_path string, vendor_name string, phone_number string, email string, bank_account string")
    more = master.union(spark.createDataFrame([(9, "Delta ", "5", None, None), (8, "Deltas", "6", None, None)], schemas.VENDOR_RECORDS))
    expected = [
        ("wrong letter", "Acne", 1, "Acme", 1, 1),
        ("other account", " ACMEE", 1, "Acme", 1, 2),
        ("other phone", "gama", 5, "Gamma", 1, 4),
        ("padded in the master", "Delta", 9, "Delta ", 0, 1),
    ]
    same(validate.recheck_misread(given, more), expected)


def test_fields_found_on_invoices(invoices):
    coverage = [("vendor_name", 4, 5, 0.8), ("email", 2, 5, 0.4)]
    same(extract.field_coverage(invoices, ("vendor_name", "email")), coverage)


def test_equal_texts_under_several_paths(spark):
    rows = [("p1", "hello"), ("p2", "hello"), ("p2", "hello"), ("p3", ""), ("p4", ""), ("p5", "x")]
    found = duplicates.duplicate_texts(spark.createDataFrame(rows, schemas.INVOICE_TEXTS))
    same(found.select("first_path", "copies", "paths", "text_length"), [("p1", 2, ["p1", "p2"], 5)])


def test_recognition_requests(spark):
    later, last = JAN + dt.timedelta(seconds=5), JAN + dt.timedelta(seconds=60)
    pages = [([("A",), (None,)],), (None,)]
    done = ("o1", "d1", later, "succeeded", pages)
    rows = [
        ("o1", "d1", JAN, "running", None),
        done,
        done,
        ("o2", "d1", last, "failed", None),
        ("o3", "d2", last, "waiting", None),
        ("o3", "d2", JAN, "running", None),
    ]
    polls = spark.createDataFrame(rows, schemas.OCR_RESULTS)
    same(ocr.status_summary(polls), [("running", 2, 2, 2), ("succeeded", 1, 1, 1), ("failed", 1, 1, 1), ("waiting", 1, 1, 1)])
    finished = [("o1", "d1", JAN, later, "succeeded", 5.0, 2), ("o2", "d1", last, last, "failed", 0.0, 1)]
    same(ocr.turnaround(polls), finished)
    same(ocr.stuck_operations(polls), [("o3", "d2", "waiting", last, 2)])
    same(ocr.latest_recognition(polls), [("d1", "o1", "succeeded", "A\n", 2), ("d2", None, None, "", 1)])


def test_outcome_reports(spark):
    rows = [("r1", "Acme", 2, JAN), ("r1", "Acme", 1, FEB), ("r2", None, 3, JAN)]
    checked = spark.createDataFrame(rows, schemas.VALIDATION_OUTCOMES)
    same(outcomes.latest_per_invoice(checked), [("r1", "Acme", 1, FEB, 2), ("r2", None, 3, JAN, 1)])
    same(outcomes.status_summary(checked), [(k, 1, 1, 1 / 3) for k in (1, 2, 3)])
    same(outcomes.daily_alert_volume(checked), [(JAN.date(), 2, 1, 1, 0)])
    same(outcomes.changed_rechecks(checked), [("r1", JAN, FEB, 2, 1)])
    bodies = {r["invoice_ref"]: r["body"] for r in outcomes.alert_messages(checked, "a@x.example", "b@x.example").collect()}
    assert bodies == {
        "r1": f"Validation for Acme failed on 2024-01-05 10:00:00.000000 with reason: {BANKING}",
        "r2": f"Validation for None failed on 2024-01-05 10:00:00.000000 with reason: {EMAIL}",
    }
