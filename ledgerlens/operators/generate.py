"""Reproducible sample validation history drawn from company profiles.

Every random draw is a hash of (seed, row id, tag), so a row's values depend
only on its id: the output is identical under any partitioning or retry,
which ``rand(seed)`` does not guarantee. Costs are drawn as integer cents and
converted exactly to DECIMAL(10,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import codes

FIRST_DAY = "2023-10-01"
DAYS = 30


def uniform(seed: int, tag: str, row_id: Column | str = "id") -> Column:
    """A draw in [0, 1): the first 8 hex digits of md5('SEED:ID:TAG') over 2^32."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string"), F.lit(f":{tag}")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def validation_history(spark: SparkSession, profiles: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Rows id 0..n-1 with company, outcome, comment, check date and cost."""
    count = profiles.count()
    if count == 0:
        raise ValueError("company profiles are empty")
    # Profiles sorted by company (code point order) and numbered 0..P-1.
    ranked = profiles.select(
        (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("company")) - 1).alias("_idx"),
        "company",
        "failure_rate",
    )
    rows = spark.range(n).select(
        "id",
        F.floor(uniform(seed, "company") * F.lit(count)).cast("long").alias("_idx"),
        uniform(seed, "outcome").alias("_u_outcome"),
        F.floor(uniform(seed, "day") * F.lit(DAYS)).cast("int").alias("_day"),
        uniform(seed, "cost").alias("_u_cost"),
        F.floor(uniform(seed, "reason") * F.lit(3)).cast("int").alias("_reason"),
    )
    success = F.col("_u_outcome") >= F.col("failure_rate")
    cents = F.when(success, F.lit(50000) + F.floor(F.col("_u_cost") * F.lit(300001))).otherwise(
        F.lit(100000) + F.floor(F.col("_u_cost") * F.lit(420001))
    )
    failure_texts = F.array(*[F.lit(t) for t in codes.GENERATED_FAILURE_COMMENTS])
    comment = F.when(success, F.lit(codes.COMMENTS[codes.PASSED])).otherwise(
        F.element_at(failure_texts, F.col("_reason") + 1)
    )
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.col("_day"))
    return rows.join(ranked, "_idx").select(
        "id",
        "company",
        success.alias("validation_success"),
        comment.alias("comments"),
        day.cast("timestamp_ntz").alias("date_of_check"),
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("total_cost"),
    )
