"""Invoices submitted more than once: exact copies and near copies.

Exact copies are grouped by a SHA-256 digest of the text, so only digests and
paths are shuffled, never the texts. Near copies are found with MinHash
locality-sensitive hashing over 5-token shingles: documents meet only in the
band buckets they share, candidate pairs are then scored with their exact
Jaccard index, and no all-pairs comparison is ever made.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import tokens

SHINGLE_TOKENS = 5


def text_digest(text: str = "text") -> F.Column:
    return F.sha2(F.col(text), 256)


def duplicate_texts(texts: DataFrame, key: str = "doc_path") -> DataFrame:
    """Non-empty texts stored under two or more paths, with the paths in order."""
    rows = (
        texts.where(F.col("text") != "")
        .select(key, text_digest().alias("_h"), F.length("text").alias("_len"))
        .distinct()
    )
    agg = rows.groupBy("_h").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(key).alias("first_path"),
        F.array_sort(F.collect_list(key)).alias("paths"),
        F.first("_len").alias("text_length"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "first_path", "copies", "paths", F.col("text_length").cast("int")
    )


def shingle_hashes(df: DataFrame, text: str, out: str, size: int = SHINGLE_TOKENS) -> DataFrame:
    """Add ``out``: distinct 64-bit hashes of the runs of ``size`` consecutive tokens.

    A text with fewer than ``size`` tokens has one shingle: all of its tokens.
    Tokens never contain white space, so joining them with a space is unambiguous.
    The tokens are materialised as a column first, so the shingle lambda reads
    them instead of re-tokenising the text for every position.
    """
    with_tokens = df.withColumn("_toks", tokens(F.col(text)))
    toks = F.col("_toks")
    starts = F.sequence(F.lit(1), F.greatest(F.size(toks) - (size - 1), F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(toks, i, size), " ")))
    return with_tokens.withColumn(out, F.array_distinct(shingles)).drop("_toks")


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def candidate_pairs(
    texts: DataFrame, threshold: float = 0.8, bands: int = 14, rows_per_band: int = 6, seed: int = 17
) -> DataFrame:
    """Pairs ``_ha < _hb`` of text digests that share a band of MinHash values.

    ``texts`` has ``_h``, the digest, and ``text``. A pair of similarity s is
    found with probability 1 - (1 - s^rows_per_band)^bands.
    """
    docs = shingle_hashes(texts, "text", "_sh")
    # explode_outer: a plain explode makes the optimizer infer a size filter and
    # push the whole shingle expression below the projection that computes it once.
    exploded = docs.select("_h", F.size("_sh").alias("_n"), F.explode_outer("_sh").alias("_s"))
    exploded = exploded.where(F.col("_s").isNotNull())
    # MinHash signature as plain hash aggregations over exploded shingles: the
    # partial aggregation leaves one row per text and partition before the shuffle.
    # Shingles are hashes already, so flipping random bits puts them in a new random order.
    draw = random.Random(seed)
    flips = [draw.getrandbits(64) - 2**63 for _ in range(bands * rows_per_band)]
    signed = exploded.groupBy("_h").agg(
        F.max("_n").alias("_n"),
        *[F.min(F.col("_s").bitwiseXOR(F.lit(flip))).alias(f"_m{j}") for j, flip in enumerate(flips)]
    )
    band_keys = F.array(*[
        F.struct(
            F.lit(b).alias("band"),
            F.xxhash64(*[F.col(f"_m{b * rows_per_band + i}") for i in range(rows_per_band)]).alias("bucket"),
        )
        for b in range(bands)
    ])
    banded = signed.select("_h", "_n", F.explode(band_keys).alias("k")).select("_h", "_n", "k.band", "k.bucket")
    left = banded.select(F.col("_h").alias("_ha"), F.col("_n").alias("_na"), "band", "bucket")
    right = banded.select(F.col("_h").alias("_hb"), F.col("_n").alias("_nb"), "band", "bucket")
    # Sets whose sizes differ by more than the threshold allows cannot be similar enough.
    near_sizes = F.least("_na", "_nb") >= F.greatest("_na", "_nb") * F.lit(threshold - 1e-9)
    pairs = left.join(right, ["band", "bucket"]).where((F.col("_ha") < F.col("_hb")) & near_sizes)
    return pairs.select("_ha", "_hb").distinct()


def deal_texts(texts: DataFrame, key: str) -> DataFrame:
    """Non-empty texts with their digest ``_h``, dealt out by it.

    Shingling costs far more than reading, so it should not depend on how few
    files hold the texts; groupings by digest need no further shuffle.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.where(F.col("text") != "").select(key, text_digest().alias("_h"), "text").repartition(parts, "_h")


def near_duplicate_pairs(
    texts: DataFrame,
    key: str = "doc_path",
    threshold: float = 0.8,
    bands: int = 14,
    rows_per_band: int = 6,
) -> DataFrame:
    """Pairs ``key_a < key_b`` whose shingle sets have Jaccard index >= ``threshold``.

    With the defaults a pair of similarity 0.9 is found with probability above 0.999,
    and one of 0.8 with 0.986. Every reported similarity is computed
    exactly from the two sets of 64-bit shingle hashes, so no pair below the
    threshold is returned. Identical texts are collapsed before hashing; all
    their pairs are returned with similarity 1, so k copies of a text give
    k(k-1)/2 rows.
    """
    dealt = deal_texts(texts, key)
    members = dealt.select(key, "_h").distinct()
    candidates = candidate_pairs(dealt.select("_h", "text"), threshold, bands, rows_per_band)
    # Only the few texts of candidate pairs are shingled again, to be compared whole.
    wanted = candidates.select(F.explode(F.array("_ha", "_hb")).alias("_h"))
    shingles = shingle_hashes(dealt.select("_h", "text").join(wanted, "_h", "left_semi"), "text", "_sh")
    shingles = shingles.select("_h", "_sh").distinct()
    sa = shingles.select(F.col("_h").alias("_ha"), F.col("_sh").alias("_sa"))
    sb = shingles.select(F.col("_h").alias("_hb"), F.col("_sh").alias("_sb"))
    similar = (
        candidates.join(sa, "_ha").join(sb, "_hb")
        .select("_ha", "_hb", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma = members.select(F.col(key).alias("_pa"), F.col("_h").alias("_ha"))
    mb = members.select(F.col(key).alias("_pb"), F.col("_h").alias("_hb"))
    across = similar.join(ma, "_ha").join(mb, "_hb").select("_pa", "_pb", "similarity")
    # Identical texts: every pair of members of one digest group.
    same = (
        ma.join(mb, F.col("_ha") == F.col("_hb"))
        .where(F.col("_pa") < F.col("_pb"))
        .select("_pa", "_pb", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(same)
    a = F.least("_pa", "_pb")
    b = F.greatest("_pa", "_pb")
    return pairs.select(
        a.alias(f"{key}_a"), b.alias(f"{key}_b"), F.col("similarity").cast("double")
    ).where(F.col(f"{key}_a") != F.col(f"{key}_b"))
