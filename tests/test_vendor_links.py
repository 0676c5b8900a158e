"""Likeliest vendors and spreading risk, against plain versions on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators import matching, spreading, validate
from ledgerlens.plans import checking

VENDORS = [
    (1, "Acme", "11", "a@x.example", "5-1"), (2, "ACME ", "12", "a@x.example", "5-1"), (3, "Beta", "13", "b@x.example", "5-2"),
    (4, "Gamma", "None", None, ""), (5, "Delta", "None", "", None), (6, None, "14", "b@x.example", "5-3"), (7, "Alone", "15", None, None),
]


def test_likeliest_vendor_is_the_best_of_all(spark):
    draw = np.random.default_rng(3)
    pools = [[v[k] for v in VENDORS] + ["other", None] for k in range(1, 5)]
    rows = [(str(k), *[str(x) if (x := draw.choice(p)) is not None else None for p in pools]) for k in range(200)]
    invoices = spark.createDataFrame(rows, "doc_path string, vendor_name string, bank_account string, email string, phone_number string")
    vendors = spark.createDataFrame(VENDORS, schemas.VENDOR_RECORDS)
    found = matching.agreements(invoices, vendors)
    weights = matching.learn_weights(invoices, vendors, found)
    assert all(a > d for a, d in zip(weights.agrees, weights.differs, strict=True))

    def clean(k, value):
        value = (value or "").strip()
        return value.lower() if k in (0, 2) else value

    expected = {}
    for doc, *values in rows:
        options = []
        for number, *known in VENDORS:
            same = [clean(k, a) == clean(k, b) != "" for k, (a, b) in enumerate(zip(values, known, strict=True))]
            if any(same):
                options.append((-weights.of(sum(s << k for k, s in enumerate(same))), number, [f for f, s in zip(matching.FIELDS, same, strict=True) if s]))
        if options:
            expected[doc] = min(options)[1:]
    got = matching.likeliest_vendors(found, weights).collect()
    assert {r.doc_path: (r.vendor_id, r.agreements) for r in got} == expected and len(got) == len(expected)
    assert all(0 <= r.match_probability <= 1 for r in got)
    stored = matching.read_weights(matching.weights_table(spark, weights))
    assert stored == weights


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_vendors_are_found_without_names(spark, data_root, scratch, dataset):
    invoices, vendors = checking.invoice_fields(spark, f"{data_root}/{dataset}"), checking.vendor_master(spark, f"{data_root}/{dataset}")
    passed = validate.validate(invoices, vendors).where("status_code = 1").select("doc_path", F.col("vendor_id").alias("right"))
    nameless = invoices.withColumn("vendor_name", F.lit(None).cast("string"))
    found = checking.match_vendors(spark, nameless, vendors, f"{scratch}/weights")
    share = passed.join(found, "doc_path", "left").agg(F.avg(F.coalesce(F.col("right") == F.col("vendor_id"), F.lit(False)).cast("int"))).first()[0]
    assert share >= 0.95


def test_risk_solves_its_equation(spark):
    own = {1: 4, 3: 1, 7: 3}
    n = len(VENDORS)
    # Details as read from the rows above; None as a text is a detail like others.
    details = [[("a", v[2].strip()), ("e", (v[3] or "").strip()), ("p", (v[4] or "").strip())] for v in VENDORS]
    details = [{d for d in own_details if d[1]} for own_details in details]
    move = np.zeros((n, n))
    for m in range(n):
        for d in details[m]:
            holders = [v for v in range(n) if d in details[v]]
            for v in holders:
                move[m, v] += 1 / len(details[m]) / len(holders)
        if not details[m]:
            move[m, m] = 1
    start = np.array([own.get(v[0], 0) for v in VENDORS], float)
    expected = np.linalg.solve(np.eye(n) - move.T / 2, start / 2)
    got = spreading.spread_risk(
        spark.createDataFrame(VENDORS, schemas.VENDOR_RECORDS), spark.createDataFrame(list(own.items()), "vendor_id long, own long")
    ).orderBy("vendor_id").collect()
    assert [r.risk for r in got] == pytest.approx(expected.tolist(), abs=1e-8)
    assert sum(r.risk for r in got) == pytest.approx(8) and got[6].risk == 3
