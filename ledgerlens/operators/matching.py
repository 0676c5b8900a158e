"""The most likely vendor of an invoice, by the weight of all fields that agree.

A lost or misread name hides a vendor from a lookup by name, though account, email
and phone may still point to it. Weights follow the theory of record linkage: a
field that agrees counts by how much likelier that is for the right vendor than for
any other. Both chances are learnt from the tables themselves, without labels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import name_key, strip

FIELDS = ("name", "bank_account", "email", "phone_number")
PATTERNS = range(1, 2 ** len(FIELDS))  # bit k of a pattern: the k-th field agrees
ROUNDS = 200


class Weights(NamedTuple):
    """What each field adds to a weight if it agrees and if it doesn't, and the chance of a match before any look."""

    agrees: list[float]
    differs: list[float]
    prior: float

    def of(self, pattern: int) -> float:
        return sum(self.agrees[k] if pattern >> k & 1 else self.differs[k] for k in range(len(FIELDS)))


def _values(name: str = "name") -> list[Column]:
    values = (name_key(name), strip("bank_account"), F.lower(strip("email")), strip("phone_number"))
    return [F.nullif(v, F.lit("")) for v in values]


def _keyed(rows: DataFrame, key: str, name: str = "name") -> DataFrame:
    """``key, pattern, value``: the row's values for every set of fields that it has."""
    rows = rows.select(key, *[v.alias(f"_{k}") for k, v in enumerate(_values(name))])
    entries = []
    for pattern in PATTERNS:
        own = [F.col(f"_{k}") for k in range(len(FIELDS)) if pattern >> k & 1]
        value = F.concat(*[F.concat(F.length(v).cast("string"), F.lit(":"), v) for v in own])  # null if one is
        entries.append(F.when(value.isNotNull(), F.struct(F.lit(pattern).alias("pattern"), value.alias("value"))))
    return rows.select(key, F.explode(F.array_compact(F.array(*entries))).alias("_e")).select(key, "_e.*")


def agreements(invoices: DataFrame, vendors: DataFrame, key: str = "doc_path") -> DataFrame:
    """``key, pattern, vendor_id``: for each set of fields in which some vendor agrees, the lowest such id.

    Vendors are reduced to one for each set of values first. So an invoice meets at
    most one vendor a pattern, even if thousands share an account, and none that
    could be its best one is lost: a vendor that agrees in more fields is found by these.
    """
    first = _keyed(vendors, "vendor_id").groupBy("pattern", "value").agg(F.min("vendor_id").alias("vendor_id"))
    return _keyed(invoices, key, "vendor_name").join(first, ["pattern", "value"]).select(key, "pattern", "vendor_id")


def chance_agreement(invoices: DataFrame, vendors: DataFrame) -> list[float]:
    """For each field the share of all pairs of an invoice and a vendor that agree."""

    def counts(rows: DataFrame, name: str, n: str) -> DataFrame:
        single = F.array(*[F.struct(F.lit(k).alias("field"), v.alias("value")) for k, v in enumerate(_values(name))])
        return rows.select(F.explode(single).alias("e")).select("e.*").where("value is not null").groupBy("field", "value").agg(F.count("*").alias(n))

    pairs = counts(invoices, "vendor_name", "i").join(counts(vendors, "name", "v"), ["field", "value"])
    found = dict(pairs.groupBy("field").agg(F.sum(F.col("i").cast("double") * F.col("v"))).collect())
    total = max(1, invoices.count() * vendors.count())
    return [found.get(k, 0.0) / total for k in range(len(FIELDS))]


def fit_weights(counts: dict[int, int], chance: list[float], vendors: int) -> Weights:
    """Learn from how many invoices have each pattern of agreement, 0 for none.

    Expectation-maximisation tells two kinds of invoices apart: those whose vendor is
    in the master, which mostly agree in several fields, and the others.
    """
    patterns = np.array([[p >> k & 1 for k in range(len(FIELDS))] for p in counts])
    n = np.array(list(counts.values()), float)
    known, agree, stray = 0.5, np.full(len(FIELDS), 0.8), np.full(len(FIELDS), 0.1)
    for _ in range(ROUNDS):
        right = known * np.where(patterns, agree, 1 - agree).prod(1)
        wrong = (1 - known) * np.where(patterns, stray, 1 - stray).prod(1)
        share = n * right / np.maximum(right + wrong, 1e-300)
        known = np.clip(share.sum() / max(n.sum(), 1), 1e-6, 1 - 1e-6)
        agree = np.clip(share @ patterns / max(share.sum(), 1e-9), 1e-6, 1 - 1e-6)
        stray = np.clip((n - share) @ patterns / max((n - share).sum(), 1e-9), 1e-6, 1 - 1e-6)
    # Agreement must speak for a vendor, also in a field that the tables hardly fill.
    by_chance = np.clip(chance, 1e-12, 0.4)
    agree = np.clip(agree, 2 * by_chance, 0.999)
    agrees, differs = np.log2(agree / by_chance), np.log2((1 - agree) / (1 - by_chance))
    return Weights(agrees.tolist(), differs.tolist(), float(known / max(vendors, 1)))


def learn_weights(invoices: DataFrame, vendors: DataFrame, found: DataFrame, key: str = "doc_path") -> Weights:
    """Weights for ``agreements`` found between the tables. Collects one number for each pattern and field."""
    most = F.max(F.struct(F.bit_count("pattern").alias("fields"), "pattern"))["pattern"].alias("pattern")
    counts = dict(found.groupBy(key).agg(most).groupBy("pattern").count().collect())
    counts[0] = invoices.count() - sum(counts.values())
    return fit_weights(counts, chance_agreement(invoices, vendors), vendors.count())


def likeliest_vendors(found: DataFrame, weights: Weights, key: str = "doc_path") -> DataFrame:
    """``key, vendor_id, agreements, weight, match_probability``: the vendor of greatest weight, lowest id at a tie."""
    table = F.array(*[F.lit(weights.of(p)) for p in range(len(PATTERNS) + 1)])
    best = F.max(F.struct(table[F.col("pattern")].alias("weight"), (-F.col("vendor_id")).alias("id"), "pattern")).alias("b")
    odds = F.lit(weights.prior / (1 - weights.prior)) * F.pow(F.lit(2.0), F.col("b.weight"))
    fields = [F.when(F.col("b.pattern").bitwiseAND(1 << k) > 0, F.lit(name)) for k, name in enumerate(FIELDS)]
    return found.groupBy(key).agg(best).select(
        key,
        (-F.col("b.id")).alias("vendor_id"),
        F.array_compact(F.array(*fields)).alias("agreements"),
        F.col("b.weight").alias("weight"),
        (odds / (1 + odds)).alias("match_probability"),
    )


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    rows = [(name, a, d, weights.prior) for name, a, d in zip(FIELDS, weights.agrees, weights.differs, strict=True)]
    return spark.createDataFrame(rows, "field string, agrees double, differs double, prior double")


def read_weights(stored: DataFrame) -> Weights:
    rows = {row["field"]: row for row in stored.collect()}
    return Weights([rows[f]["agrees"] for f in FIELDS], [rows[f]["differs"] for f in FIELDS], rows[FIELDS[0]]["prior"])
