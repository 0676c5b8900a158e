"""Running totals over ordered rows, without ever sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def running_total(
    rows: DataFrame, group: list[str], place: str, buckets: int, order: list[Column], amount: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the group that come before.

    ``place``, from 0 to below 1, must grow with ``order``. Rows are cut into
    ``buckets`` equal ranges of it; a window runs inside each bucket and starts
    from the sum of the buckets before. ``group`` columns must not be null.
    """
    keys = [*group, "_bucket"]
    rows = rows.withColumn("_bucket", F.floor(F.col(place) * buckets))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
    starts = starts.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return rows.join(starts, keys).withColumn(name, total).drop("_bucket", "_start")


def random_place(seed: int, *columns: str) -> Column:
    """A number from 0 to below 1, drawn from the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def group_key(column: str) -> Column:
    """A text that tells null from every string."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
