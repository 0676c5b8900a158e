"""Payment risk that spreads between vendors linked by shared details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.vendors import contact_values

CHECKPOINT_ROUNDS = 6


def spread_risk(vendors: DataFrame, own: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``vendor_id, own, risk`` for every vendor, from ``vendor_id, own`` for some.

    Half of a vendor's risk stays where it arises, in each round. The other half moves
    on: to one of the vendor's details, then to one of the vendors that hold it, each
    with equal chance. Rounds run until what is left to move is below ``tolerance`` in
    all; each halves it, so their number doesn't depend on the graph.

    Risk moves through the details, never from vendor to vendor, so a detail held by
    many costs one row for each. Vendors that share nothing keep their own risk and
    take no part in the rounds.
    """
    start = vendors.select("vendor_id").join(own, "vendor_id", "left").select("vendor_id", F.coalesce("own", F.lit(0)).cast("long").alias("own"))
    details = contact_values(vendors).select("vendor_id", "field", "value").distinct()
    held = details.groupBy("field", "value").agg(F.count("*").alias("holders"))
    held = held.withColumn("detail", F.monotonically_increasing_id()).checkpoint()
    edges = details.join(held, ["field", "value"]).select("vendor_id", "detail", "holders")
    linked = edges.groupBy("vendor_id").agg(F.count("*").alias("details"), F.max("holders").alias("most")).where("most > 1")
    edges = edges.join(linked.select("vendor_id", "details"), "vendor_id").checkpoint()
    moving = start.join(linked, "vendor_id", "left_semi").select("vendor_id", F.col("own").cast("double").alias("moves"))
    risk = moving.select("vendor_id", F.lit(0.0).alias("risk"))
    left = moving.agg(F.sum("moves")).first()[0] or 0.0
    rounds = 0
    while left > tolerance:
        stays = moving.select("vendor_id", (F.col("moves") / 2).alias("risk"))
        risk = risk.unionByName(stays)
        at_detail = edges.join(stays, "vendor_id").groupBy("detail").agg((F.sum(F.col("risk") / F.col("details")) / F.first("holders")).alias("each"))
        moving = edges.select("vendor_id", "detail").join(at_detail, "detail").groupBy("vendor_id").agg(F.sum("each").alias("moves"))
        left, rounds = left / 2, rounds + 1
        if rounds % CHECKPOINT_ROUNDS == 0:
            moving = moving.checkpoint()
            risk = risk.groupBy("vendor_id").agg(F.sum("risk").alias("risk")).checkpoint()
    # What is left goes to where it is, so that nothing is lost in the sum.
    risk = risk.unionByName(moving.select("vendor_id", F.col("moves").alias("risk"))).groupBy("vendor_id").agg(F.sum("risk").alias("risk"))
    return start.join(risk, "vendor_id", "left").select("vendor_id", "own", F.coalesce("risk", F.col("own").cast("double")).alias("risk"))
