"""Running streaming jobs to completion and writing micro-batches idempotently.

Every streaming job here writes through ``foreachBatch`` into keyed tables
with an upsert, so a micro-batch that is re-run after a failure or a restart
leaves the tables as a single run would. Progress and state live in the
checkpoint location, which must be a shared, reliable folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``batch_fn`` as its micro-batch sink.

    ``available_now`` processes what is there now, in as many micro-batches as
    the source limits allow, and stops; otherwise the query runs continuously
    with the given processing-time trigger.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_fn)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def write_batch_partition(df: DataFrame, path: str, stream: str, epoch: int) -> None:
    """Write one micro-batch of a stream as a partition of its own; a replay replaces it."""
    (
        df.withColumns({"stream": F.lit(stream), "batch": F.lit(epoch).cast("long")})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stream", "batch")
        .parquet(path)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
