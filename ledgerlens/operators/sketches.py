"""Approximate measures with a stated error, from mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna summary) both aggregate partially on the map side, so the
shuffle carries one small sketch per group and partition, however large a
company's share of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key
from ledgerlens.operators.audit_log import keyed_log

# Relative standard deviation of the distinct-count sketch: 1%, so an estimate
# outside 5% of the exact count is a five-sigma event.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most 1 / 10000 of the rows.
QUANTILE_ACCURACY = 10_000


def monthly_distinct_companies(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct companies checked per month.

    Repeated rows cannot change a distinct count, so no de-duplication pass is made.
    """
    rows = log.where(F.col("company").isNotNull() & F.col("date_of_check").isNotNull())
    return rows.groupBy(F.trunc(F.to_date("date_of_check"), "month").alias("month")).agg(
        F.approx_count_distinct(name_key("company"), rsd).cast("double").alias("companies_estimate")
    )


def cost_quantiles(log: DataFrame, min_rows: int = 100, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 95th percentile cost per company with at least ``min_rows`` costs."""
    rows = keyed_log(log).where(F.col("total_cost").isNotNull())
    agg = rows.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.col("total_cost").cast("double"), [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.where(F.col("_n") >= min_rows).select(
        "company_key", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )
