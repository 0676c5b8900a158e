"""Mix sources to target weights by drawing fixed-length blocks of words.

The documents of a source are laid end to end in a random order and cut into
blocks of equal length. A source gets one ticket for each block that its target
asks for. Tickets fall on output shards at random, so the counts of a source
over the shards are a multinomial draw whose total is exact. A ticket's number
goes through a pseudorandom permutation of the source's block numbers, and
blocks are joined by number. A source is used up before any of it repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.ranks import ROWS_PER_BUCKET, group_key, random_place, running_total

WORD = r"[^\x20\x09-\x0D]+"
TICKETS_PER_TASK = 100_000
PERMUTATION_ROUNDS = 32


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(index: str, size: str, *key: Column | str) -> Column:
    """Where a keyed pseudorandom permutation of the numbers below ``size`` takes ``index``.

    Each round pairs every number with another one, and a hash of the pair decides
    whether the two change places.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, other)) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), F.col(index), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``_source, source_size, target`` from ``_source, source, source_size``.

    The sources, in the order of their names, null last, take the weights in turn
    and share the sum of all sizes. A target stops at ``most`` times its source's
    size; what is over is shared again by weight. This is the level at which
    weight times level, capped, adds up to the whole.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("_weight", F.get(values, (turn % len(weights)).cast("int")))
    rows = rows.withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    full = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    capped = F.coalesce(F.sum("_cap").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - capped) / open_weight
    rows = rows.withColumn("_level", level)
    # The first source that its cap doesn't stop sets the level for all that follow.
    first = F.struct((F.col("_cap") / F.col("_weight")).alias("ratio"), "_source", "_level")
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), first)
    rows = rows.withColumn("_level", F.min(fits).over(every)["_level"])
    target = F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), "_cap"))
    return rows.select("_source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    most: float = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = 128,
    shard_blocks: int = 4096,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the mix as spans of documents.

    The first table has ``doc_id, text_hash, source, start, size, source_size,
    target``, a row for each document. The second has ``shard, ticket, round,
    source, start, first_word, words``: round 0 uses a source for the first time,
    and ``source, start`` name the document.

    Null and empty texts have no words, and nothing of them is taken. Rows without
    a source are a source of their own. Rows with equal ids are documents of their
    own. Empty tables give empty tables. Further columns are ignored. The same rows
    and seed give the same mix.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.col(source).cast("string").alias("source"),
        word_count(text).alias("size"),
    ).select("*", group_key("source").alias("_source"), random_place(seed, "doc_id", "text_hash").alias("_place"))
    rows = rows.checkpoint()  # the texts are read once for sizes, targets and places
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most)
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    order = [F.col("_place"), F.col("doc_id"), F.col("text_hash")]
    laid = running_total(rows, ["_source"], "_place", buckets, order, "size", "start").join(targets, "_source")

    last = F.greatest(F.expr(f"(start + size - 1) div {block_words}"), F.expr(f"start div {block_words}"))
    pieces = laid.where("size > 0").select(
        "_source", "start", "size", F.explode(F.sequence(F.expr(f"start div {block_words}"), last)).alias("block")
    )
    begin = F.greatest(F.col("block") * block_words, "start")
    end = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    pieces = pieces.select("_source", "block", "start", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))

    draws = targets.select(
        "_source",
        F.expr(f"(source_size + {block_words - 1}) div {block_words}").alias("blocks"),
        F.floor(F.col("target") / F.col("source_size")).alias("_whole"),
        "source_size",
        "target",
    ).where("source_size > 0")
    # Whole rounds take a source exactly, its short last block included; the rest is counted in blocks.
    rest = F.round((F.col("target") - F.col("_whole") * F.col("source_size")) / block_words)
    draws = draws.select("_source", "blocks", (F.col("_whole") * F.col("blocks") + rest).cast("long").alias("tickets"))
    total = F.sum("tickets").over(Window.partitionBy())
    draws = draws.withColumn("shards", F.ceil(total / shard_blocks)).where("tickets > 0")
    part = F.explode(F.sequence(F.lit(0), F.expr(f"(tickets - 1) div {TICKETS_PER_TASK}")))
    # Few bytes become many tickets here, so with no number Spark would put all parts into one task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = draws.select("*", part.alias("part")).repartition(tasks, "_source", "part")
    upto = F.least(F.col("tickets"), (F.col("part") + 1) * TICKETS_PER_TASK) - 1
    draws = draws.select("*", F.explode(F.sequence(F.col("part") * TICKETS_PER_TASK, upto)).alias("ticket"))
    draws = draws.withColumn("turn", F.expr("ticket % blocks")).select(
        "_source",
        "ticket",
        F.pmod(F.xxhash64(F.lit(seed), "_source", "ticket"), "shards").alias("shard"),
        F.expr("ticket div blocks").alias("round"),
        permuted("turn", "blocks", F.lit(seed), "_source").alias("block"),
    )
    # Sizes are estimated before rows are exploded, so without a hint Spark would broadcast all tickets.
    mix = draws.hint("merge").join(pieces, ["_source", "block"])
    return laid.drop("_place"), mix.drop("block")
