"""Reports over the audit log of past checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit_log, sequences
from ledgerlens.plans import sqlparts as q
from ledgerlens.sources.files import write_parquet
from ledgerlens.sources.tables import read_table, work_dir


def validation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "validation_log")


def company_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.company_failure_rates(validation_log(spark, tables_dir))


def daily_check_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.daily_check_volume(validation_log(spark, tables_dir))


def monthly_cost_by_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.monthly_cost_by_result(validation_log(spark, tables_dir))


def top_failing_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return audit_log.top_failing_companies(validation_log(spark, tables_dir), k)


def failure_reason_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.failure_reason_mix(validation_log(spark, tables_dir))


def consecutive_failure_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.longest_failure_runs(validation_log(spark, tables_dir))


def repeat_failure_escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.repeat_failure_escalations(validation_log(spark, tables_dir))


def failure_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose failure rate changed at some time, and when."""
    return sequences.failure_rate_shifts(validation_log(spark, tables_dir))


def audit_log_dedup(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the de-duplicated log, with copy counts, as a new table and read it back."""
    out_path = out_path or work_dir(spark, "audit-log-dedup")
    write_parquet(audit_log.dedup_with_copies(validation_log(spark, tables_dir)), out_path)
    return spark.read.parquet(out_path)


def cost_zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.cost_zscore_anomalies(validation_log(spark, tables_dir))


def vendor_last_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_log.last_check(validation_log(spark, tables_dir))


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = read_table(spark, tables_dir, "company_profiles")
    return audit_log.profile_drift(profiles, validation_log(spark, tables_dir))


def monthly_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each company's failure rate moves from month to month."""
    return audit_log.monthly_failure_rates(validation_log(spark, tables_dir))


def failed_cost_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice value held by failed checks, per month and failure reason."""
    return audit_log.failed_cost_by_reason(validation_log(spark, tables_dir))


_K = q.KEYED_LOG

COMPANY_FAILURE_RATES_SQL = f"""
SELECT company_key, count(validation_success) AS checks,
  count(*) FILTER (WHERE NOT validation_success) AS failures,
  CASE WHEN count(validation_success) > 0
       THEN count(*) FILTER (WHERE NOT validation_success) / count(validation_success) END AS failure_rate,
  min(date_of_check) AS first_check, max(date_of_check) AS last_check
FROM {_K} GROUP BY company_key"""

DAILY_CHECK_VOLUME_SQL = f"""
SELECT CAST(date_of_check AS DATE) AS day, count(validation_success) AS checks,
  count(*) FILTER (WHERE NOT validation_success) AS failures,
  CASE WHEN count(validation_success) > 0
       THEN count(*) FILTER (WHERE NOT validation_success) / count(validation_success) END AS failure_rate,
  count(DISTINCT {q.key('company')}) AS companies
FROM {q.DISTINCT_LOG} WHERE date_of_check IS NOT NULL GROUP BY 1"""

MONTHLY_COST_BY_RESULT_SQL = f"""
SELECT CAST(date_trunc('month', date_of_check) AS DATE) AS month, validation_success,
  count(*) AS checks, count(total_cost) AS costed, CAST(sum(total_cost) AS DECIMAL(20, 2)) AS total_cost,
  CASE WHEN count(total_cost) > 0 THEN CAST(sum(total_cost) AS DOUBLE) / count(total_cost) END AS average_cost
FROM {q.DISTINCT_LOG} WHERE date_of_check IS NOT NULL AND validation_success IS NOT NULL GROUP BY 1, 2"""

TOP_FAILING_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY failures DESC, company_key) AS INTEGER) AS rank,
  company_key, failures, checks
FROM ({COMPANY_FAILURE_RATES_SQL}) ORDER BY failures DESC, company_key LIMIT 10"""

FAILURE_REASON_MIX_SQL = f"""
WITH f AS (SELECT company_key, lower({q.strip('comments')}) AS r FROM {_K} WHERE validation_success = false)
SELECT company_key, count(*) AS failures,
  count(*) FILTER (WHERE r = lower('Validation failed as banking information not consistent with past invoices')) AS banking,
  count(*) FILTER (WHERE r = lower('Validation failed as email information not consistent with past invoices')) AS email,
  count(*) FILTER (WHERE r = lower('Validation failed as phone information not consistent with past invoices')) AS phone,
  count(*) - count(*) FILTER (WHERE r IN (
      lower('Validation failed as banking information not consistent with past invoices'),
      lower('Validation failed as email information not consistent with past invoices'),
      lower('Validation failed as phone information not consistent with past invoices'))) AS other
FROM f GROUP BY company_key"""

_CHECKS = f"""
SELECT company_key, date_of_check AS t, NOT validation_success AS failed
FROM {_K} WHERE date_of_check IS NOT NULL AND validation_success IS NOT NULL"""

# Brute force: a failure's run is identified by the number of passes at or before its time.
CONSECUTIVE_FAILURE_RUNS_SQL = f"""
WITH c AS ({_CHECKS}),
f AS (SELECT company_key, t, (SELECT count(*) FROM c p WHERE p.company_key = x.company_key
                              AND NOT p.failed AND p.t <= x.t) AS run
      FROM c x WHERE failed),
r AS (SELECT company_key, run, count(*) AS len, min(t) AS s, max(t) AS e FROM f GROUP BY 1, 2)
SELECT company_key, arg_min(len, (-len, s)) AS longest_run, arg_min(s, (-len, s)) AS run_start,
  arg_min(e, (-len, s)) AS run_end
FROM r GROUP BY company_key"""

# Brute force: count failures in (t - 7 days, t] for every failure time t.
REPEAT_FAILURE_ESCALATIONS_SQL = f"""
WITH f AS (SELECT company_key, t FROM ({_CHECKS}) WHERE failed),
w AS (SELECT x.company_key, x.t,
        (SELECT count(*) FROM f y WHERE y.company_key = x.company_key
           AND y.t > x.t - INTERVAL 7 DAY AND y.t <= x.t) AS window_failures
      FROM (SELECT DISTINCT company_key, t FROM f) x)
SELECT company_key, min(t) AS escalated_at, arg_min(window_failures, t) AS window_failures
FROM w WHERE window_failures >= 3 GROUP BY company_key"""

AUDIT_LOG_DEDUP_SQL = """
SELECT company, validation_success, comments, date_of_check, total_cost, count(*) AS copies
FROM validation_log GROUP BY ALL"""

COST_ZSCORE_ANOMALIES_SQL = f"""
WITH r AS (SELECT *, CAST(total_cost AS DOUBLE) AS x FROM {_K} WHERE total_cost IS NOT NULL),
s AS (SELECT company_key, count(*) AS n, avg(x) AS m, stddev_pop(x) AS sd FROM r GROUP BY 1)
SELECT DISTINCT r.company_key, date_of_check, total_cost, validation_success, (x - m) / sd AS z
FROM r JOIN s USING (company_key) WHERE n >= 30 AND sd > 0 AND abs(x - m) > 3 * sd"""

VENDOR_LAST_CHECK_SQL = f"""
WITH r AS (SELECT * FROM {_K} WHERE date_of_check IS NOT NULL),
l AS (SELECT company_key, max(date_of_check) AS last_check FROM r GROUP BY 1)
SELECT l.company_key, l.last_check,
  CASE WHEN bool_or(r.validation_success = false) THEN false
       WHEN bool_or(r.validation_success = true) THEN true END AS last_success,
  count(*) AS checks_at_last
FROM l JOIN r ON r.company_key = l.company_key AND r.date_of_check = l.last_check
GROUP BY l.company_key, l.last_check"""

PROFILE_DRIFT_SQL = f"""
WITH r AS ({COMPANY_FAILURE_RATES_SQL})
SELECT p.company, p.failure_rate AS expected, coalesce(r.checks, 0) AS checks,
  coalesce(r.failures, 0) AS failures,
  CASE WHEN coalesce(r.checks, 0) > 0 THEN r.failures / r.checks END AS observed,
  CASE WHEN coalesce(r.checks, 0) > 0 THEN r.failures / r.checks END - p.failure_rate AS drift
FROM company_profiles p LEFT JOIN r ON {q.key('p.company')} = r.company_key"""

MONTHLY_FAILURE_RATES_SQL = f"""
SELECT company_key, CAST(date_trunc('month', date_of_check) AS DATE) AS month, count(validation_success) AS checks,
  count(*) FILTER (WHERE NOT validation_success) AS failures,
  CASE WHEN count(validation_success) > 0
       THEN count(*) FILTER (WHERE NOT validation_success) / count(validation_success) END AS failure_rate
FROM {_K} WHERE date_of_check IS NOT NULL GROUP BY 1, 2"""

FAILED_COST_BY_REASON_SQL = f"""
SELECT CAST(date_trunc('month', date_of_check) AS DATE) AS month,
  CASE lower({q.strip('comments')})
    WHEN lower('Validation failed as banking information not consistent with past invoices') THEN 'banking'
    WHEN lower('Validation failed as email information not consistent with past invoices') THEN 'email'
    WHEN lower('Validation failed as phone information not consistent with past invoices') THEN 'phone'
    ELSE 'other' END AS reason,
  count(*) AS failures, CAST(sum(total_cost) AS DECIMAL(20, 2)) AS total_cost
FROM {q.DISTINCT_LOG} WHERE validation_success = false AND date_of_check IS NOT NULL GROUP BY 1, 2"""

# Every split of every company's history, counted by running totals.
FAILURE_RATE_SHIFTS_SQL = f"""
WITH t AS (SELECT company_key, t, count(*) AS c, count(*) FILTER (WHERE failed) AS x FROM ({_CHECKS}) GROUP BY ALL),
r AS (SELECT company_key, t, sum(c) OVER w - c AS i, sum(x) OVER w - x AS k,
        sum(c) OVER (PARTITION BY company_key) AS n, sum(x) OVER (PARTITION BY company_key) AS f
      FROM t WINDOW w AS (PARTITION BY company_key ORDER BY t)),
b AS (SELECT *, row_number() OVER (PARTITION BY company_key ORDER BY abs(n * k - i * f) DESC, t) AS place
      FROM r WHERE i > 0 AND f > 0 AND f < n)
SELECT company_key, t AS shifted_at, CAST(i AS BIGINT) AS checks_before, k / i AS failure_rate_before,
  CAST(n - i AS BIGINT) AS checks_after, (f - k) / (n - i) AS failure_rate_after,
  abs(n * k - i * f) / sqrt(CAST(n AS DOUBLE) * f * (n - f)) AS strength
FROM b WHERE place = 1 AND abs(n * k - i * f) / sqrt(CAST(n AS DOUBLE) * f * (n - f)) >= 1.36"""
