"""The corpus operators over the stored tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    centroids,
    fingerprints,
    languages,
    likelihood,
    mixing,
    ngram_join,
    packing,
    quality,
    sharding,
    substrings,
    toxicity,
    vectors,
    whitening,
)

SPACES = r"[\x20\x09-\x0D]+"
SHARDS = 40
QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def held_out(key: str) -> Column:
    """Whether a document's label is kept from training, to measure the classifier."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, tables: str) -> quality.Model:
    labels = read(spark, tables, "labels").where(~held_out("doc_id"))
    return quality.learn(docs, labels, "quality")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of each document, and whether it is good enough to train on."""
    docs = read(spark, tables, "documents")
    scored = quality.score_quality(docs, quality_model(spark, docs, tables))
    good = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", good.alias("predicted"))


def text_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document, of an edited copy, and how like its neighbours they are."""
    compared = fingerprints.compare_neighbours(read(spark, tables, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are gone."""
    kept = substrings.remove_repeated_passages(read(spark, tables, "documents"))
    words = F.trim(F.regexp_replace("text", SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.near_duplicates(read(spark, tables, "documents"))


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of each document, with every source spread over all shards."""
    docs = read(spark, tables, "documents")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", "source", (F.length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    dealt = sharding.interleave_shards(rows, SHARDS)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the weighted mix takes from each document, and which output shards they go to."""
    docs, mix = mixing.mix_sources(read(spark, tables, "documents"), SOURCE_WEIGHTS, block_words=64)
    taken = mix.groupBy("_source", "start").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_set("shard")).alias("shards")
    )
    # Documents without words start where the next one does, and have no part in the mix.
    none = F.when(F.col("size") > 0, F.col("start"))
    return docs.withColumn("start", none).join(taken, ["_source", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read(spark, tables, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pseudo_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How predictable each document is to a network trained on all of them."""
    docs = read(spark, tables, "documents")
    return likelihood.score(docs, likelihood.train(docs))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings that say the same, and which of each to keep."""
    return vectors.near_vectors(read(spark, tables, "embeddings"))


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each web page, by its text, markup, host and address suffix."""
    names, shares = languages.learn_languages(read(spark, tables, "documents"))
    return languages.identify_languages(read(spark, tables, "pages"), names, shares)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each embedding, its distance, and how tight the clusters are."""
    return centroids.with_inertia(centroids.cluster_vectors(read(spark, tables, "embeddings")))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, by a grammar whose insults are learnt from labels."""
    docs = read(spark, tables, "documents")
    model = toxicity.learn(docs, read(spark, tables, "labels").where(~held_out("doc_id")))
    toxic = (F.col("score") >= TOXIC_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", toxic.alias("predicted"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The sixteen leading whitened components of each embedding."""
    return whitening.whiten(read(spark, tables, "embeddings"))
