"""Approximate and learned reports checked against exact or held-out answers."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerlens.functions.text import WHITESPACE
from ledgerlens.operators import clusters, duplicates, generate, risk, sketches
from ledgerlens.operators.audit_log import keyed_log
from ledgerlens.plans import insight


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cost_quantiles_within_stated_error(spark, data_root, dataset):
    log = spark.read.parquet(f"{data_root}/{dataset}/validation_log.parquet")
    est = {r["company_key"]: r for r in sketches.cost_quantiles(log).collect()}
    rows = keyed_log(log).where(F.col("total_cost").isNotNull()).select(
        "company_key", F.col("total_cost").cast("double").alias("c")
    ).toPandas()
    assert est
    for key, group in rows.groupby("company_key"):
        costs = sorted(group["c"])
        if len(costs) < 100:
            assert key not in est
            continue

        def exact(q):
            return costs[max(0, math.ceil(q * len(costs)) - 1)]

        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = est[key][col]
            assert exact(q - 0.01) <= v <= exact(q + 0.01)
            assert abs(v - exact(q)) <= 0.05 * abs(exact(q))


def test_distinct_companies_within_five_percent(spark, tables):
    log = spark.read.parquet(f"{tables}/validation_log.parquet")
    est = {r["month"]: r["companies_estimate"] for r in sketches.monthly_distinct_companies(log).collect()}
    exact = (
        keyed_log(log).where(F.col("date_of_check").isNotNull())
        .groupBy(F.trunc(F.to_date("date_of_check"), "month").alias("m"))
        .agg(F.countDistinct("company_key").alias("n")).collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r["m"]] - r["n"]) <= 0.05 * r["n"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_failure_model_ranks_held_out_checks(spark, data_root, dataset, scratch):
    scored = insight.failure_risk_model(spark, f"{data_root}/{dataset}", f"{scratch}/model")
    assert scored.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    assert scored.where(F.col("date_of_check") < F.lit("2024-10-01").cast("timestamp_ntz")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="y").evaluate(
        scored.withColumn("y", F.col("failure").cast("double"))
    )
    assert auc >= 0.62


def test_anomaly_scores_rank_an_outlier_first(spark):
    # Made-up audit rows: one company with steady costs and one extreme invoice.
    rows = [("Acme", True, "ok", f"2024-01-{d:02d} 10:00:00", 100.0 + d) for d in range(1, 29)]
    rows.append(("Acme", True, "ok", "2024-01-29 03:00:00", 90000.0))
    df = spark.createDataFrame(rows, "company string, validation_success boolean, comments string, d string, c double")
    log = df.select(
        "company", "validation_success", "comments",
        F.col("d").cast("timestamp_ntz").alias("date_of_check"), F.col("c").cast("decimal(10,2)").alias("total_cost"),
    )
    top = risk.anomaly_scores(log).orderBy(F.col("anomaly_score").desc()).first()
    assert float(top["total_cost"]) == 90000.0


def test_two_ordinary_invoices_are_no_outliers(spark):
    # Made-up audit rows: a large company, one true outlier, and a company with two plain checks.
    rows = [("Acme", f"2024-01-{d:02d} 10:00:00", 1000.0 + 90 * d) for d in range(1, 29)]
    rows += [("Acme", "2024-01-29 10:00:00", 90000.0), ("Beta", "2024-01-01 10:00:00", 2100.0), ("Beta", "2024-01-02 10:00:00", 2192.9)]
    log = spark.createDataFrame(rows, "company string, d string, c double").selectExpr(
        "company", "true as validation_success", "'ok' as comments",
        "cast(d as timestamp_ntz) as date_of_check", "cast(c as decimal(10,2)) as total_cost",
    )
    scores = {float(r["total_cost"]): r["cost_score"] for r in risk.anomaly_scores(log).collect()}
    assert max(scores, key=scores.get) == 90000.0
    assert scores[2100.0] < 3 and scores[2192.9] < 3


def _shingles(text):
    toks = [t for t in re.split("[" + re.escape(WHITESPACE) + "]+", text) if t]
    if len(toks) < 5:
        return {" ".join(toks)}
    return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}


def test_near_duplicates_against_all_pairs(spark, small_tables):
    texts = spark.read.parquet(f"{small_tables}/invoice_texts.parquet")
    docs = {r["doc_path"]: _shingles(r["text"]) for r in texts.where("text <> ''").dropDuplicates(["doc_path"]).collect()}
    keys = sorted(docs)
    truth = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            s = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
            if s >= 0.8:
                truth[(a, b)] = s
    got = {(r["doc_path_a"], r["doc_path_b"]): r["similarity"] for r in duplicates.near_duplicate_pairs(texts).collect()}
    for pair, s in got.items():
        assert pair in truth and abs(truth[pair] - s) < 1e-9
    strong = [p for p, s in truth.items() if s >= 0.9]
    assert sum(p in got for p in strong) >= 0.95 * len(strong)


def test_near_duplicates_at_the_threshold_are_found(spark):
    # Made-up texts: each pair shares 80 of its 100 distinct runs of words, a similarity of 0.8.
    n = duplicates.SHINGLE_TOKENS - 1
    rows = []
    for k in range(400):
        shared = [f"w{k}x{i}" for i in range(80 + n)]
        rows += [(f"{k}{side}", " ".join(shared + [f"{side}{k}x{i}" for i in range(10)])) for side in "ab"]
    texts = spark.createDataFrame(rows, "doc_path string, text string")
    assert duplicates.near_duplicate_pairs(texts).count() >= 0.95 * 400


def test_near_duplicates_compare_few_texts_in_vain(spark, tables):
    texts = spark.read.parquet(f"{tables}/invoice_texts.parquet")
    compared = duplicates.candidate_pairs(duplicates.deal_texts(texts, "doc_path")).count()
    found = duplicates.near_duplicate_pairs(texts).count()
    assert 0 < compared <= 2 * found


def test_connected_components_follow_chains(spark):
    edges = spark.createDataFrame(
        [(5, "b", "1"), (3, "b", "1"), (3, "e", "x"), (9, "e", "x"), (9, "p", "7"), (4, "p", "8"),
         (8, "n", "q"), (2, "n", "q"), (6, "n", "z")],
        "node long, field string, value string",
    )
    got = {r["node"]: (r["component"], r["component_size"]) for r in
           clusters.connected_components(edges, "node", ["field", "value"]).collect()}
    assert got == {5: (3, 3), 3: (3, 3), 9: (3, 3), 8: (2, 2), 2: (2, 2)}


def test_generated_history_ignores_partitioning(spark, tables):
    profiles = spark.read.parquet(f"{tables}/company_profiles.parquet")
    a = generate.validation_history(spark, profiles, n=2000, seed=7)
    b = generate.validation_history(spark, profiles.repartition(5), n=2000, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    pdf = a.toPandas()
    assert pdf["total_cost"].map(float).between(500, 5200).all()
    assert isinstance(pdf, pd.DataFrame)


def test_connected_components_on_a_long_chain(spark):
    # A chain 0-1-2-...-199 through pairwise shared values, plus a separate pair.
    edges = [(i, "v", str(i)) for i in range(200)] + [(i + 1, "v", str(i)) for i in range(199)]
    edges += [(500, "w", "x"), (501, "w", "x")]
    df = spark.createDataFrame(edges, "node long, field string, value string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in
           clusters.connected_components(df, "node", ["field", "value"]).collect()}
    assert got == {**{i: (0, 200) for i in range(200)}, 500: (500, 2), 501: (500, 2)}
