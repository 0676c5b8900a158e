"""Growing, changing and replaying against the vendor master, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens import schemas
from ledgerlens.operators import changes, onboarding, validate
from ledgerlens.plans import jobs

T0 = dt.datetime(2024, 5, 1, 6)
T1 = T0 + dt.timedelta(hours=6)
T2 = T0 + dt.timedelta(hours=12)


def vendors(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.VENDOR_RECORDS)


def checks(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.CHECKED_FIELDS)


def test_new_vendors_join_the_master_once(spark, scratch):
    master = vendors(spark, (7, "Acme ", "1", None, None), (3, None, None, None, None))
    rows = checks(
        spark,
        ("i2", T1, " Zeta", "9 ", "", "5"), ("i1", T1, "ZETA ", "8", "z@z.example", None),  # equal times: i1 is first
        ("i3", T1, "beta", None, None, None), ("i3", T1, "beta", None, None, None),
        ("i0", T0, "Omega", " ", "o@o.example", None), ("i4", T0, "acme", "4", None, None),
        ("i5", T0, None, "4", None, None), ("i6", T0, " ", "4", None, None),
    )
    added = jobs.vendor_onboarding_job(spark, rows, master, scratch)
    assert [tuple(r) for r in added.orderBy("vendor_id").collect()] == [
        (8, "Omega", None, "o@o.example", None, "i0", T0),
        (9, "beta", None, None, None, "i3", T1),
        (10, "ZETA", "8", "z@z.example", None, "i1", T1),
    ]
    grown = jobs.read_vendor_snapshot(spark, f"{scratch}/vendor_snapshot")
    assert grown.count() == 5 and grown.where("vendor_id = 7 and name = 'Acme '").count() == 1
    assert jobs.vendor_onboarding_job(spark, rows, grown, f"{scratch}/again").count() == 0
    first = jobs.vendor_onboarding_job(spark, rows, vendors(spark), f"{scratch}/empty")
    assert sorted(r.vendor_id for r in first.collect()) == [1, 2, 3, 4]


def test_numbers_have_no_gaps_over_many_ranges(spark):
    rows = spark.range(5000).selectExpr("cast(id % 7 as int) as day", "cast(id as string) as name")
    numbered = onboarding.numbered(rows, 100, "day", "name").orderBy("vendor_id").collect()
    assert [r.vendor_id for r in numbered] == list(range(101, 5101))
    assert [(r.day, r.name) for r in numbered] == sorted((r.day, r.name) for r in numbered)


def test_changed_accounts_are_looked_up_on_invoices(spark):
    old = vendors(spark, (1, "Acme", "10", None, None), (2, "Beta", " 20 ", None, None), (3, "Gone", "30", None, None),
                  (4, None, "40", None, None), (5, "Same", "", None, None))
    new = vendors(spark, (1, "Acme Ltd", "11", None, None), (2, "Beta", "20", None, None), (4, None, "41", None, None),
                  (5, "Same", None, None, None))
    rows = checks(
        spark,
        ("i1", T0, "ACME ", "10", None, None), ("i1", T1, "acme ltd", "10", None, None), ("i2", T2, "Acme Ltd", "11 ", None, None),
        ("i3", T0, "Acme", "011", None, None), ("i4", T0, None, "41", None, None),
    )
    got = changes.account_evidence(old, new, rows.union(rows)).orderBy("vendor_id").collect()
    assert [tuple(r) for r in got] == [(1, "10", "11", 1, 1, T1, T2), (4, "40", "41", 0, 0, None, None)]


def test_replay_lists_only_checks_that_change(spark):
    master = vendors(spark, (1, "Acme", "10", "a@a.example", "5"))
    rows = checks(
        spark,
        ("i1", T0, "acme", "10", "A@a.example", "5"), ("i1", T1, "acme", "11", "A@a.example", "5"),
        ("i2", T0, None, None, None, None), ("i3", T0, "Who", None, None, None),
    )
    stored = [("i1", "acme", 1, T0), ("i1", "acme", 1, T1), ("i2", None, 0, T0), ("i4", "x", 99, T0), ("i5", "x", None, T0)]
    outcomes = spark.createDataFrame(stored * 2, "invoice_ref string, vendor_name string, status_code int, checked_at timestamp_ntz")
    got = sorted(tuple(r) for r in validate.replay(outcomes, rows, master).collect())
    assert got == [("i1", T1, "acme", 1, 1, 2), ("i3", T0, "Who", None, None, -1), ("i4", T0, None, None, 99, None)]


def test_history_sets_unusable_checks_aside(spark, scratch):
    passed, bank = "Validation passed successfully", "Validation failed as banking information not consistent with past invoices"
    cost = Decimal("9.50")
    rows = [
        ("Acme", True, passed, T0, cost), (" ACME", None, passed.upper() + " ", T0, cost), ("acme", False, bank, T0, None),
        (" ", True, passed, T0, cost), ("Acme", True, passed, None, cost), ("Acme", None, "?", T0, cost), ("Acme", True, bank, T0, cost),
    ]
    log = spark.createDataFrame(rows, schemas.VALIDATION_LOG)
    got = jobs.audit_history_job(spark, log, scratch).collect()
    assert {(r.status_code, r.validation_success, r.problem): r.copies for r in got if r.company_key and r.date_of_check} == {
        (1, True, None): 2, (2, False, None): 1, (None, None, "result"): 1, (2, True, "contradiction"): 1,
    }
    assert {r.problem for r in got} == {None, "company", "date", "result", "contradiction"}
    assert sum(r.copies for r in got) == len(rows)
    assert spark.read.parquet(f"{scratch}/history").count() == 2
