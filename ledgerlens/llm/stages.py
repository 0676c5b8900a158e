"""Steps from raw documents to training sequences.

Each takes ``(spark, docs, tables)``. All but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, ngram_join, packing, quality, queries, substrings

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts, judged row by row.

    Null and empty texts get the score of a text that resembles nothing, so they
    all stay or all go. Rows that share an id or are equal are judged alike if
    their texts are. Without labelled documents every row stays.
    """
    model = queries.quality_model(spark, docs, tables)
    return docs.where(quality.quality_score(model) >= queries.QUALITY_THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are told apart by all their columns, so a copy goes without taking another
    text of the same id with it. Null ids come last. Of equal rows one stays; texts
    without words are copies of nothing.
    """
    docs = docs.select(*COLUMNS, F.xxhash64(*COLUMNS).alias("row_key"))
    groups = ngram_join.near_duplicates(docs, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    rows = groups.groupBy("row_key", "component_id").agg(F.count("*").alias("n"))
    rows = rows.join(docs.select("row_key", "doc_id").distinct(), "row_key").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    first = rows.groupBy("component_id").agg(F.min(order)["row_key"].alias("first_key"))
    rows = rows.join(first, "component_id").withColumn("stays", F.col("row_key") == F.col("first_key"))
    # Most rows stay and occur once, so only the others are looked for.
    single = docs.join(rows.where("not stays or n > 1").select("row_key"), "row_key", "left_anti")
    repeated = docs.join(rows.where("stays and n > 1").select("row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, each without the passages that earlier ones hold.

    A null text becomes an empty one. Rows that share an id, equal ones included,
    keep what they share. Rows without an id come after all others.
    """
    kept = substrings.remove_repeated_passages(docs, keep=("lang", "source"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """What the weighted mix takes, a row for each time that it uses a document.

    A use of the whole document keeps its text unchanged. One of some blocks has
    their words with the white space that follows each. Null texts and those
    without words are never used. Equal rows, and rows that share an id, are used
    one by one. Rows without a source are a source of their own.
    """
    laid, mix = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)
    spans = F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("spans")
    uses = mix.groupBy("_source", "start", "round").agg(spans, F.sum("words").alias("taken"))
    uses = laid.where("size > 0").join(uses, ["_source", "start"])
    uses = uses.selectExpr("doc_id as used_id", "text_hash as used_hash", "size", "taken", "spans")
    # Equal rows have uses of their own, so the text is needed once.
    first = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("lang", "source"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "lang", "source")
    texts = texts.withColumn("turn", first).where("turn = 1")
    words = F.regexp_extract_all("text", F.lit(mixing.WORD + queries.SPACES.replace("+", "*")), F.lit(0))
    part = F.transform("spans", lambda x: F.slice(words, x["first_word"].cast("int") + 1, x["words"].cast("int")))
    text = F.when(F.col("taken") == F.col("size"), F.col("text")).otherwise(F.array_join(F.flatten(part), ""))
    used = uses.join(texts, F.expr("used_id <=> doc_id and used_hash = text_hash"))
    used = used.select("doc_id", text.alias("text"), "lang", "source")
    return used.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences.

    A null or empty text gives the closing id alone. Every row is packed, equal rows
    and rows that share an id included.
    """
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])
