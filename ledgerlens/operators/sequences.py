"""Ordered per-company measures over the audit log, without one task per company.

A window partitioned by company alone would sort all of a company's checks in
one task, and one company can hold a large share of the log. Both measures
here are instead computed in two levels: windows over (company, hour bucket)
that are bounded by one company's checks in one hour, and windows over the
per-bucket summaries, which hold at most one row per company and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.timefn import epoch_micros, hour_index
from ledgerlens.functions.text import name_key

CK = "company_key"


def bucketed_checks(log: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Distinct checks with company, time and outcome present, keyed for the bucket windows.

    Rows are hash-partitioned by (company, hour bucket) once, before the
    copies are dropped; the de-duplication, the per-time counts and the bucket
    windows all reuse that partitioning, so the log is shuffled a single time.
    """
    present = log.where(
        F.col("company").isNotNull() & F.col("date_of_check").isNotNull() & F.col("validation_success").isNotNull()
    )
    keyed = present.withColumns({CK: name_key("company"), "bucket": hour_index("date_of_check", bucket_hours)})
    # The later joins on (company, bucket) would add these null filters to some
    # branches only; stating them here keeps every branch on the same shuffle.
    keyed = keyed.where(F.col(CK).isNotNull() & F.col("bucket").isNotNull())
    return keyed.repartition(CK, "bucket").distinct().select(
        CK, "bucket", F.col("date_of_check").alias("t"), (~F.col("validation_success")).alias("failed")
    )


def longest_failure_runs(log: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Per company, its longest run of consecutive failed checks in time order.

    At equal times passes sort before failures. A failure at time t belongs to
    the run numbered by the count of passes at or before t, so runs are found
    from a running count of passes: within each hour bucket by a window, across
    buckets by a running sum of bucket totals.
    """
    per_time = bucketed_checks(log, bucket_hours).groupBy(CK, "bucket", "t").agg(
        F.count_if(~F.col("failed")).alias("passes"), F.count_if("failed").alias("fails")
    )

    in_bucket = Window.partitionBy(CK, "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_time = per_time.withColumn("_passes_through", F.sum("passes").over(in_bucket))

    buckets = per_time.groupBy(CK, "bucket").agg(F.sum("passes").alias("_bucket_passes"))
    earlier = Window.partitionBy(CK).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        CK, "bucket", F.coalesce(F.sum("_bucket_passes").over(earlier), F.lit(0)).alias("_passes_before")
    )

    runs = (
        per_time.where(F.col("fails") > 0)
        .join(buckets, [CK, "bucket"])
        .groupBy(CK, (F.col("_passes_before") + F.col("_passes_through")).alias("_run"))
        .agg(
            F.sum("fails").alias("length"),
            F.min("t").alias("run_start"),
            F.max("t").alias("run_end"),
        )
    )
    best = runs.groupBy(CK).agg(
        F.min_by(
            F.struct("length", "run_start", "run_end"),
            F.struct((-F.col("length")).alias("l"), F.col("run_start").alias("s")),
        ).alias("b")
    )
    return best.select(
        CK,
        F.col("b.length").cast("long").alias("longest_run"),
        F.col("b.run_start").alias("run_start"),
        F.col("b.run_end").alias("run_end"),
    )


def repeat_failure_escalations(log: DataFrame, count: int = 3, window_days: int = 7) -> DataFrame:
    """Per company, the first failure time t with at least ``count`` failures in (t - window, t].

    The failures in (t - window, t] are C(t) - C(t - window), where C(x) counts
    the company's failures at or before x. C is a running count: a sum of
    earlier hour-bucket totals plus a running count inside the bucket. Each
    failure time t contributes an event row at t and a probe row at
    t - window (in the bucket that holds that instant); one window over
    (company, bucket) gives both their running counts, and a grouping by
    (company, t) subtracts the probe's count from the event's.
    """
    width = 24 * window_days
    window_micros = width * 3_600_000_000
    fails = bucketed_checks(log, 1).where("failed").groupBy(CK, "bucket", "t").agg(F.count(F.lit(1)).alias("f"))
    fails = fails.withColumn("_tm", epoch_micros("t"))

    events = fails.select(CK, "bucket", "_tm", F.lit(0).alias("_probe"), "f", F.col("t").alias("_for"))
    probes = fails.select(
        CK,
        (F.col("bucket") - width).alias("bucket"),
        (F.col("_tm") - window_micros).alias("_tm"),
        F.lit(1).alias("_probe"),
        F.lit(0).cast("long").alias("f"),
        F.col("t").alias("_for"),
    )
    rows = events.unionByName(probes)
    # Events at the probe's instant sort first, so C(t - window) includes them.
    running = Window.partitionBy(CK, "bucket").orderBy("_tm", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    scanned = rows.withColumn("_within", F.sum("f").over(running))

    totals = rows.groupBy(CK, "bucket").agg(F.sum("f").alias("_total"))
    earlier = Window.partitionBy(CK).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(CK, "bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))

    cumulative = scanned.join(prefix, [CK, "bucket"]).withColumn("_c", F.col("_before") + F.col("_within"))
    counted = cumulative.groupBy(CK, F.col("_for").alias("t")).agg(
        (F.sum(F.when(F.col("_probe") == 0, F.col("_c"))) - F.sum(F.when(F.col("_probe") == 1, F.col("_c"))))
        .alias("window_failures")
    ).where(F.col("window_failures") >= count)
    return counted.groupBy(CK).agg(
        F.min("t").alias("escalated_at"),
        F.min_by("window_failures", "t").cast("long").alias("window_failures"),
    )


def failure_rate_shifts(log: DataFrame, threshold: float = 1.36, bucket_hours: int = 1) -> DataFrame:
    """Companies whose failure rate changed, and the time that parts before and after best.

    A split is as strong as the failures before it are away from their fair share,
    in units that make companies comparable: chance alone reaches 1.36 in one long
    history of twenty. Counts before each time come from hour totals and a running
    count inside the hour, so a company's history spans as many tasks as it has hours.
    """
    counts = [F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("f")]
    per_time = bucketed_checks(log, bucket_hours).groupBy(CK, "bucket", "t").agg(*counts)
    before = Window.partitionBy(CK, "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_time.groupBy(CK, "bucket").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    company = Window.partitionBy(CK)
    earlier = company.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)

    def upto(column: str, window: Window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    buckets = buckets.select(
        CK, "bucket", upto("n", earlier).alias("_i"), upto("f", earlier).alias("_k"),
        F.sum("n").over(company).alias("_n"), F.sum("f").over(company).alias("_f"),
    ).where("_f > 0 and _f < _n")
    splits = per_time.select(CK, "bucket", "t", upto("n", before).alias("i"), upto("f", before).alias("k")).join(buckets, [CK, "bucket"])
    splits = splits.withColumns({"i": F.col("i") + F.col("_i"), "k": F.col("k") + F.col("_k")}).where("i > 0")
    # Whole numbers, so that equally strong splits are found equal; the earliest of them wins.
    away = F.abs(F.col("_n") * F.col("k") - F.col("i") * F.col("_f"))
    best = splits.groupBy(CK).agg(F.min(F.struct((-away).alias("away"), "t", "i", "k", "_n", "_f")).alias("b")).select(CK, "b.*")
    n, f, i, k = (F.col(c).cast("double") for c in ("_n", "_f", "i", "k"))
    return best.select(
        CK,
        F.col("t").alias("shifted_at"),
        F.col("i").alias("checks_before"),
        (k / i).alias("failure_rate_before"),
        (F.col("_n") - F.col("i")).alias("checks_after"),
        ((f - k) / (n - i)).alias("failure_rate_after"),
        (-F.col("away") / F.sqrt(n * f * (n - f))).alias("strength"),
    ).where(F.col("strength") >= threshold)
