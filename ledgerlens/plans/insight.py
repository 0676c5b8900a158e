"""Estimates, clusters, models and generated history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clusters, generate, risk, sketches, vendors
from ledgerlens.plans import sqlparts as q
from ledgerlens.sources.tables import read_table, work_dir


def approx_distinct_companies_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.monthly_distinct_companies(read_table(spark, tables_dir, "validation_log"))


def approx_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.cost_quantiles(read_table(spark, tables_dir, "validation_log"))


def vendor_contact_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors linked directly or through others by a shared name, account, email or phone."""
    links = vendors.link_values(read_table(spark, tables_dir, "vendor_records"))
    comps = clusters.connected_components(links, "vendor_id", ["field", "value"])
    return comps.select(
        "vendor_id",
        F.col("component").alias("cluster_id"),
        F.col("component_size").cast("long").alias("cluster_size"),
    )


def failure_risk_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on checks before 2024-10-01, save the model, score the later checks."""
    model_dir = model_dir or work_dir(spark, "failure-risk-model")
    return risk.train_and_score(spark, read_table(spark, tables_dir, "validation_log"), model_dir)


def invoice_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.anomaly_scores(read_table(spark, tables_dir, "validation_log"))


def validation_history(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    profiles = read_table(spark, tables_dir, "company_profiles")
    return generate.validation_history(spark, profiles, n, seed)


_LINKS = f"""
SELECT vendor_id, 'name' AS field, {q.key('name')} AS value FROM vendor_records
UNION ALL SELECT vendor_id, 'bank_account', {q.strip('bank_account')} FROM vendor_records
UNION ALL SELECT vendor_id, 'email', lower({q.strip('email')}) FROM vendor_records
UNION ALL SELECT vendor_id, 'phone_number', {q.strip('phone_number')} FROM vendor_records"""

# Brute force: the transitive closure of "shares a value" over vendor pairs.
VENDOR_CONTACT_CLUSTERS_SQL = f"""
WITH RECURSIVE l AS (SELECT * FROM ({_LINKS}) WHERE value IS NOT NULL AND value <> ''),
e AS (SELECT DISTINCT a.vendor_id AS x, b.vendor_id AS y FROM l a JOIN l b USING (field, value)
      WHERE a.vendor_id <> b.vendor_id),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS vendor_id, least(x, min(y)) AS cluster_id, count(DISTINCT y) + (CASE WHEN bool_or(y = x) THEN 0 ELSE 1 END)
  AS cluster_size
FROM r GROUP BY x"""

VALIDATION_HISTORY_SQL = """
WITH p AS (SELECT company, failure_rate, row_number() OVER (ORDER BY company) - 1 AS idx,
                  count(*) OVER () AS n FROM company_profiles),
ids AS (SELECT range AS id FROM range(100)),
u AS (SELECT id,
  ('0x' || substr(md5('42:' || id || ':company'), 1, 8))::BIGINT / 4294967296.0 AS uc,
  ('0x' || substr(md5('42:' || id || ':outcome'), 1, 8))::BIGINT / 4294967296.0 AS uo,
  ('0x' || substr(md5('42:' || id || ':day'), 1, 8))::BIGINT / 4294967296.0 AS ud,
  ('0x' || substr(md5('42:' || id || ':cost'), 1, 8))::BIGINT / 4294967296.0 AS ux,
  ('0x' || substr(md5('42:' || id || ':reason'), 1, 8))::BIGINT / 4294967296.0 AS ur FROM ids)
SELECT id, p.company, uo >= p.failure_rate AS validation_success,
  CASE WHEN uo >= p.failure_rate THEN 'Validation passed successfully'
       ELSE ['Validation failed as banking information not consistent with past invoices',
             'Validation failed as phone information not consistent with past invoices',
             'Validation failed as email information not consistent with past invoices'][CAST(floor(ur * 3) AS INT) + 1]
  END AS comments,
  CAST(DATE '2023-10-01' + CAST(floor(ud * 30) AS INT) AS TIMESTAMP) AS date_of_check,
  CAST(CASE WHEN uo >= p.failure_rate THEN 50000 + floor(ux * 300001) ELSE 100000 + floor(ux * 420001) END
       / 100 AS DECIMAL(10, 2)) AS total_cost
FROM u JOIN p ON p.idx = CAST(floor(uc * p.n) AS BIGINT)"""
