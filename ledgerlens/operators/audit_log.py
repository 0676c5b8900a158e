"""Analytics over the append-only audit log of past checks.

The log has no key and retried appends repeat whole rows, so every measure
starts from the distinct rows. ``distinct()`` hashes on all five columns, which
spreads even the largest company evenly over the shuffle; the per-company
aggregations after it are partial/final hash aggregations, so a company that
holds a large share of the log never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import codes
from ledgerlens.functions.text import name_key, strip


def distinct_log(log: DataFrame) -> DataFrame:
    return log.distinct()


def keyed_log(log: DataFrame) -> DataFrame:
    """Distinct rows with a ``company_key`` (stripped, case-folded company); null companies dropped."""
    return (
        distinct_log(log)
        .where(F.col("company").isNotNull())
        .withColumn("company_key", name_key("company"))
    )


def _rate(failures: str, checks: str) -> F.Column:
    return F.when(F.col(checks) > 0, F.col(failures) / F.col(checks))


def dedup_with_copies(log: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of times it was appended."""
    cols = log.columns
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def cleaned_history(log: DataFrame) -> DataFrame:
    """The log in one notation: each distinct check with its copies, and what makes it unusable.

    The comment tells the status code, and a missing result follows from the code.
    ``problem`` names the first of: no company, no date, no result, or a result that
    contradicts the comment.
    """
    codes_by_text = F.create_map(*[x for code, text in codes.COMMENTS.items() for x in (F.lit(text.lower()), F.lit(code))])
    rows = log.select(
        F.nullif(name_key("company"), F.lit("")).alias("company_key"),
        F.try_element_at(codes_by_text, name_key("comments")).alias("status_code"),
        "validation_success", "date_of_check", "total_cost",
    )
    told = F.when(F.col("status_code").isNotNull(), codes.success_flag("status_code"))
    rows = rows.withColumn("_told", told).withColumn("validation_success", F.coalesce("validation_success", "_told"))
    problem = (
        F.when(F.col("company_key").isNull(), "company")
        .when(F.col("date_of_check").isNull(), "date")
        .when(F.col("validation_success").isNull(), "result")
        .when(F.col("validation_success") != F.col("_told"), "contradiction")
    )
    kept = ["company_key", "status_code", "validation_success", "date_of_check", "total_cost"]
    counted = rows.withColumn("problem", problem).groupBy(*kept, "problem").agg(F.count("*").alias("copies"))
    return counted.select(*kept, "copies", "problem")


def company_failure_rates(log: DataFrame) -> DataFrame:
    vs = F.col("validation_success")
    agg = keyed_log(log).groupBy("company_key").agg(
        F.count(vs).alias("checks"),
        F.count_if(~vs).alias("failures"),
        F.min("date_of_check").alias("first_check"),
        F.max("date_of_check").alias("last_check"),
    )
    return agg.select(
        "company_key", "checks", "failures", _rate("failures", "checks").alias("failure_rate"),
        "first_check", "last_check",
    )


def daily_check_volume(log: DataFrame) -> DataFrame:
    vs = F.col("validation_success")
    rows = distinct_log(log).where(F.col("date_of_check").isNotNull())
    agg = rows.groupBy(F.to_date("date_of_check").alias("day")).agg(
        F.count(vs).alias("checks"),
        F.count_if(~vs).alias("failures"),
        F.countDistinct(name_key("company")).alias("companies"),
    )
    return agg.select("day", "checks", "failures", _rate("failures", "checks").alias("failure_rate"), "companies")


def monthly_cost_by_result(log: DataFrame) -> DataFrame:
    rows = distinct_log(log).where(
        F.col("date_of_check").isNotNull() & F.col("validation_success").isNotNull()
    )
    agg = rows.groupBy(
        F.trunc(F.to_date("date_of_check"), "month").alias("month"), "validation_success"
    ).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count("total_cost").alias("costed"),
        F.sum("total_cost").cast("decimal(20,2)").alias("total_cost"),
    )
    return agg.withColumn(
        "average_cost",
        F.when(F.col("costed") > 0, F.col("total_cost").cast("double") / F.col("costed")),
    )


def top_failing_companies(log: DataFrame, k: int = 10) -> DataFrame:
    """The k companies with the most failures (ties by key); a top-k report by design."""
    top = (
        company_failure_rates(log)
        .orderBy(F.col("failures").desc(), F.col("company_key").asc())
        .limit(k)
    )
    # At most k rows remain, so ranking them in one partition is cheap.
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("failures").desc(), F.col("company_key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "company_key", "failures", "checks"
    )


def failure_reason_mix(log: DataFrame) -> DataFrame:
    failed = keyed_log(log).where(F.col("validation_success") == F.lit(False))
    reason = F.lower(strip("comments"))
    texts = {
        "banking": codes.COMMENTS[codes.ACCOUNT_DIFFERS],
        "email": codes.COMMENTS[codes.EMAIL_DIFFERS],
        "phone": codes.COMMENTS[codes.PHONE_DIFFERS],
    }
    agg = failed.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("failures"),
        *[F.count_if(reason == F.lit(t.lower())).alias(n) for n, t in texts.items()],
    )
    return agg.withColumn("other", F.col("failures") - F.col("banking") - F.col("email") - F.col("phone"))


def cost_zscore_anomalies(log: DataFrame, min_rows: int = 30, threshold: float = 3.0) -> DataFrame:
    """Rows whose cost lies more than ``threshold`` population deviations from the company mean.

    Company statistics are algebraic aggregates (partial/final), then joined
    back on the company key: one small row per company, so the join is a
    broadcast when adaptive execution measures it small.
    """
    # Both branches below read ``rows``; stating every null filter here keeps
    # their plans identical, so the de-duplication shuffle is run once and reused.
    rows = keyed_log(log).withColumn("_x", F.col("total_cost").cast("double")).where(
        F.col("total_cost").isNotNull() & F.col("_x").isNotNull() & F.col("company_key").isNotNull()
    )
    stats = rows.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mean"), F.stddev_pop("_x").alias("_std")
    ).where((F.col("_n") >= min_rows) & (F.col("_std") > 0))
    z = (F.col("_x") - F.col("_mean")) / F.col("_std")
    return (
        rows.join(stats, "company_key")
        .where(F.abs(F.col("_x") - F.col("_mean")) > F.lit(threshold) * F.col("_std"))
        .select("company_key", "date_of_check", "total_cost", "validation_success", z.alias("z"))
        .distinct()
    )


def last_check(log: DataFrame) -> DataFrame:
    """Per company, its latest check time and whether the checks at that time passed."""
    vs = F.col("validation_success")
    rows = keyed_log(log).where(F.col("date_of_check").isNotNull())
    per_time = rows.groupBy("company_key", "date_of_check").agg(
        F.max(F.when(vs == F.lit(False), F.lit(1)).otherwise(F.lit(0))).alias("_any_false"),
        F.max(F.when(vs == F.lit(True), F.lit(1)).otherwise(F.lit(0))).alias("_any_true"),
        F.count(F.lit(1)).alias("_n"),
    )
    agg = per_time.groupBy("company_key").agg(
        F.max("date_of_check").alias("last_check"),
        F.max_by("_any_false", "date_of_check").alias("_f"),
        F.max_by("_any_true", "date_of_check").alias("_t"),
        F.max_by("_n", "date_of_check").alias("checks_at_last"),
    )
    last_success = F.when(F.col("_f") == 1, F.lit(False)).when(F.col("_t") == 1, F.lit(True))
    return agg.select("company_key", "last_check", last_success.alias("last_success"), "checks_at_last")


def profile_drift(profiles: DataFrame, log: DataFrame) -> DataFrame:
    rates = company_failure_rates(log).select("company_key", "checks", "failures")
    p = profiles.withColumn("_k", name_key("company"))
    j = p.join(rates, p["_k"] == rates["company_key"], "left")
    checks = F.coalesce(F.col("checks"), F.lit(0)).cast("long")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    observed = F.when(checks > 0, failures / checks)
    return j.select(
        "company",
        F.col("failure_rate").alias("expected"),
        checks.alias("checks"),
        failures.alias("failures"),
        observed.alias("observed"),
        (observed - F.col("failure_rate")).alias("drift"),
    )


def monthly_failure_rates(log: DataFrame) -> DataFrame:
    """Per company and calendar month: checks, failures and the failure rate."""
    vs = F.col("validation_success")
    rows = keyed_log(log).where(F.col("date_of_check").isNotNull())
    agg = rows.groupBy("company_key", F.trunc(F.to_date("date_of_check"), "month").alias("month")).agg(
        F.count(vs).alias("checks"), F.count_if(~vs).alias("failures")
    )
    return agg.withColumn("failure_rate", _rate("failures", "checks"))


def failed_cost_by_reason(log: DataFrame) -> DataFrame:
    """Per month and failure reason: failed checks and the invoice value they held."""
    reason_of = F.lower(strip("comments"))
    reasons = (
        F.when(reason_of == F.lit(codes.COMMENTS[codes.ACCOUNT_DIFFERS].lower()), F.lit("banking"))
        .when(reason_of == F.lit(codes.COMMENTS[codes.EMAIL_DIFFERS].lower()), F.lit("email"))
        .when(reason_of == F.lit(codes.COMMENTS[codes.PHONE_DIFFERS].lower()), F.lit("phone"))
        .otherwise(F.lit("other"))
    )
    failed = distinct_log(log).where(
        (F.col("validation_success") == F.lit(False)) & F.col("date_of_check").isNotNull()
    )
    return failed.groupBy(
        F.trunc(F.to_date("date_of_check"), "month").alias("month"), reasons.alias("reason")
    ).agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("total_cost").cast("decimal(20,2)").alias("total_cost"),
    )
