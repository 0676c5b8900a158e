"""Ordered per-company measures against a brute-force reading of their definitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlens import schemas
from ledgerlens.operators import sequences

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)


def _random_log(seed: int, n: int = 400):
    """Made-up audit rows for the test."""
    rnd = random.Random(seed)
    # Few distinct instants, so equal times, hour edges and exact 7-day gaps all occur.
    instants = [BASE + dt.timedelta(hours=rnd.choice([0, 1, 23, 24, 168, 169, 170, 336]), seconds=rnd.choice([0, 0, 59, 3599]))
                for _ in range(40)]
    rows = []
    for _ in range(n):
        company = rnd.choice(["Acme", " acme", "Beta", "Gamma "])
        rows.append((company, rnd.random() < 0.6, rnd.choice(["c", "d"]), rnd.choice(instants), None))
    rows += rows[:20]  # repeated appends
    rows.append((None, False, "c", BASE, None))
    rows.append(("Acme", None, "c", BASE, None))
    return rows


def _checks_by_company(rows):
    distinct = {r for r in rows if r[0] is not None and r[1] is not None and r[3] is not None}
    by = {}
    for company, ok, _c, t, _cost in distinct:
        by.setdefault(company.strip().lower(), []).append((t, not ok))
    return by


def _longest_runs(rows):
    out = {}
    for key, checks in _checks_by_company(rows).items():
        seq = sorted(checks, key=lambda x: (x[0], x[1]))  # passes (False) before failures at equal times
        best, run, start = None, 0, None
        for t, failed in seq:
            if failed:
                if run == 0:
                    start = t
                run += 1
                if best is None or run > best[0]:
                    best = (run, start, t)
            else:
                run = 0
        if best:
            out[key] = best
    return out


def _escalations(rows, count=3, days=7):
    out = {}
    for key, checks in _checks_by_company(rows).items():
        fails = sorted(t for t, failed in checks if failed)
        for t in fails:
            n = sum(1 for u in fails if t - dt.timedelta(days=days) < u <= t)
            if n >= count:
                out[key] = (t, n)
                break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_longest_failure_runs(spark, seed):
    rows = _random_log(seed)
    df = spark.createDataFrame(rows, schemas.VALIDATION_LOG).repartition(3)
    got = {r["company_key"]: (r["longest_run"], r["run_start"], r["run_end"])
           for r in sequences.longest_failure_runs(df).collect()}
    assert got == _longest_runs(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeat_failure_escalations(spark, seed):
    rows = _random_log(seed)
    df = spark.createDataFrame(rows, schemas.VALIDATION_LOG).repartition(3)
    got = {r["company_key"]: (r["escalated_at"], r["window_failures"])
           for r in sequences.repeat_failure_escalations(df).collect()}
    assert got == _escalations(rows)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_failure_rate_shifts(spark, seed):
    rows = _random_log(seed)
    # A made-up company that begins to fail half way.
    turn = BASE + dt.timedelta(hours=100)
    rows += [("Delta", BASE + dt.timedelta(hours=h) < turn or h % 4 > 0, "c", BASE + dt.timedelta(hours=h), None) for h in range(200)]
    expected = {}
    for key, checks in _checks_by_company(rows).items():
        n, f = len(checks), sum(failed for _, failed in checks)
        for t in sorted({t for t, _ in checks})[1:]:
            before = [failed for u, failed in checks if u < t]
            away = abs(n * sum(before) - len(before) * f)
            if 0 < f < n and away > expected.get(key, (0,))[0]:
                expected[key] = (away, t, len(before), away / (n * f * (n - f)) ** 0.5)
    got = {r["company_key"]: r for r in sequences.failure_rate_shifts(spark.createDataFrame(rows, schemas.VALIDATION_LOG), 0.0).collect()}
    assert {k: (r["shifted_at"], r["checks_before"], round(r["strength"], 9)) for k, r in got.items()} == {
        k: (t, i, round(s, 9)) for k, (_, t, i, s) in expected.items()
    }
    assert got["delta"]["shifted_at"] == turn and got["delta"]["strength"] > 1.36 and got["delta"]["failure_rate_before"] == 0
