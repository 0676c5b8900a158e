"""Deal rows into shards that all have the sources' mixture.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
divided by the size of its source tells how far through the source it comes.
Sorted by that fraction, the sources interleave in proportion, so any stretch of
the order holds the mixture of the whole, and equal stretches make the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import ROWS_PER_BUCKET, group_key, random_place, running_total


def interleave_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 1
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the place in the shard, from 0).

    Shards differ by at most one row. Rows without a source are a source of their
    own. Rows with equal keys, null included, are dealt like any others; which of
    them comes first is open. With fewer rows than shards, some shards stay
    empty; an empty table stays empty. Columns named ``shard`` or ``slot`` are
    replaced, all others are kept.
    """
    n = rows.count()
    buckets = n // ROWS_PER_BUCKET + 1
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    dealt = rows.select(
        F.struct(*kept).alias("_row"),
        group_key(source).alias("_source"),
        random_place(seed, key).alias("_place"),
        F.xxhash64(F.lit(seed + 1), key).alias("_tie"),
        F.lit(1).alias("_one"),
    )
    sizes = dealt.groupBy("_source").agg(F.count("*").alias("_size"))
    order = [F.col("_place"), F.col("_tie")]
    ranked = running_total(dealt, ["_source"], "_place", buckets, order, "_one", "_rank").join(sizes, "_source")
    ranked = ranked.withColumn("_part", (F.col("_rank") + F.lit(0.5)) / F.col("_size"))
    order = [F.col("_part"), F.col("_source")]
    placed = running_total(ranked, [], "_part", buckets, order, "_one", "_at")
    placed = placed.withColumn("_shard", F.expr(f"_at * {shards} div {max(n, 1)}"))
    first = F.expr(f"(_shard * {n} + {shards - 1}) div {shards}")
    return placed.select("_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("_at") - first).alias("slot"))
