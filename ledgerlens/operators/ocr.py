"""Recogniser responses: assembling text and tracking recognition requests.

Each request (operation) is polled until it reaches a final status,
``succeeded`` or ``failed``. Poll rows may arrive twice or late; all measures
depend only on the distinct (operation_id, polled_at) rows and on polled_at,
never on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.functions.timefn import MICROS_PER_SECOND, epoch_micros

SUCCEEDED = "succeeded"
FAILED = "failed"
POLL_KEY = ["operation_id", "polled_at"]


def assembled_text(status: Column | str = "status", pages: Column | str = "pages") -> Column:
    """Lines in page order, then line order, each followed by LF; '' unless succeeded.

    Null pages, null line lists and null line texts contribute nothing.
    """
    status = F.col(status) if isinstance(status, str) else status
    pages = F.col(pages) if isinstance(pages, str) else pages
    no_pages = F.array().cast(schemas.PAGES)
    no_lines = F.array().cast(T.ArrayType(schemas.LINE))
    lines = F.flatten(F.transform(F.coalesce(pages, no_pages), lambda p: F.coalesce(p["lines"], no_lines)))
    texts = F.filter(F.transform(lines, lambda ln: ln["text"]), lambda s: s.isNotNull())
    joined = F.array_join(F.transform(texts, lambda s: F.concat(s, F.lit("\n"))), "")
    return F.when(status == F.lit(SUCCEEDED), joined).otherwise(F.lit(""))


def assemble_texts(responses: DataFrame) -> DataFrame:
    """One row per distinct poll with its assembled text.

    The text is built before the copies are dropped, so the shuffle carries flat
    strings rather than the nested page structure.
    """
    return responses.select(
        *POLL_KEY, "document_path", "status", assembled_text().alias("text")
    ).distinct()


def _is_final(status: Column) -> Column:
    return status.isin(SUCCEEDED, FAILED)


def status_summary(responses: DataFrame) -> DataFrame:
    polls = responses.select(*POLL_KEY, "document_path", "status").distinct()
    return polls.groupBy("status").agg(
        F.count(F.lit(1)).alias("polls"),
        F.countDistinct("operation_id").alias("operations"),
        F.countDistinct("document_path").alias("documents"),
    )


def turnaround(responses: DataFrame) -> DataFrame:
    """Per request that reached a final status: time from first poll to first final poll.

    The first final row is found with a plain ``min`` over one long that packs
    the poll time with the status (succeeded sorts first at equal times), which
    keeps the aggregation a hash aggregation.
    """
    status = F.col("status")
    packed = F.when(
        _is_final(status),
        epoch_micros("polled_at") * 2 + F.when(status == SUCCEEDED, F.lit(0)).otherwise(F.lit(1)),
    )
    agg = responses.groupBy("operation_id").agg(
        F.min("polled_at").alias("first_polled_at"),
        F.min(F.when(_is_final(status), F.col("polled_at"))).alias("final_polled_at"),
        F.min(packed).alias("_packed"),
        F.countDistinct("polled_at").alias("polls"),
        F.min("document_path").alias("document_path"),
    )
    seconds = (epoch_micros("final_polled_at") - epoch_micros("first_polled_at")) / F.lit(MICROS_PER_SECOND)
    return agg.where(F.col("_packed").isNotNull()).select(
        "operation_id",
        "document_path",
        "first_polled_at",
        "final_polled_at",
        F.when(F.pmod("_packed", F.lit(2)) == 0, F.lit(SUCCEEDED)).otherwise(F.lit(FAILED)).alias("final_status"),
        seconds.cast("double").alias("seconds"),
        "polls",
    )


def stuck_operations(responses: DataFrame) -> DataFrame:
    """Requests with no final status: their last poll and its status."""
    agg = responses.groupBy("operation_id").agg(
        F.max(_is_final(F.col("status")).cast("int")).alias("_final"),
        F.max_by("status", "polled_at").alias("last_status"),
        F.max("polled_at").alias("last_polled_at"),
        F.countDistinct("polled_at").alias("polls"),
        F.min("document_path").alias("document_path"),
    )
    return agg.where(F.col("_final") == 0).select(
        "operation_id", "document_path", "last_status", "last_polled_at", "polls"
    )


def latest_recognition(responses: DataFrame) -> DataFrame:
    """Each document's final text: its latest succeeded poll, else its latest failed one.

    Only final rows carry a text, so the per-document aggregation moves one
    assembled text per request; copies of a row cannot change a ``max``, and
    ``countDistinct`` ignores them, so no separate de-duplication pass is needed.
    """
    status = F.col("status")
    rank = F.when(status == SUCCEEDED, F.lit(2)).when(status == FAILED, F.lit(1)).otherwise(F.lit(0))
    rows = responses.select(
        "document_path", "operation_id", "polled_at", "status",
        rank.alias("_rank"),
        F.when(_is_final(status), assembled_text()).alias("_text"),
    )
    order = F.struct("_rank", "polled_at", "operation_id")
    agg = rows.groupBy("document_path").agg(
        F.max_by(F.struct("_rank", "operation_id", "status", "_text"), order).alias("b"),
        F.countDistinct("operation_id").alias("requests"),
    )
    final = F.col("b._rank") > 0
    return agg.select(
        "document_path",
        F.when(final, F.col("b.operation_id")).alias("operation_id"),
        F.when(final, F.col("b.status")).alias("final_status"),
        F.when(final, F.col("b._text")).otherwise(F.lit("")).alias("text"),
        "requests",
    )


def backlog(responses: DataFrame) -> DataFrame:
    """How many requests are open after each moment at which one opens or closes.

    A request is open from its first poll to its first final one. The running total
    is cut by day: a window inside each day starts from the total of the days before.
    """
    final = F.when(_is_final(F.col("status")), F.col("polled_at"))
    requests = responses.groupBy("operation_id").agg(F.min("polled_at").alias("opened_at"), F.min(final).alias("closed_at"))

    def event(at: str, opened: int) -> Column:
        return F.struct(F.col(at).alias("changed_at"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"))

    events = requests.select(F.explode(F.array(event("opened_at", 1), event("closed_at", 0))).alias("e")).select("e.*")
    moments = events.where("changed_at is not null").groupBy("changed_at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    moments = moments.withColumns({"day": F.to_date("changed_at"), "change": F.col("opened") - F.col("closed")})
    # One row a day is all that a single task has to put in order.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("day").agg(F.sum("change").alias("_sum"))
    days = days.select("day", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("changed_at"))
    return moments.withColumn("_running", running).join(days, "day").select(
        "changed_at", "opened", "closed", (F.col("_before") + F.col("_running")).alias("open_requests")
    )
