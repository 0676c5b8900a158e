"""Zone-free time arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, without any zone shift."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def hour_index(ts: Column | str, hours: int = 1) -> Column:
    """Index of the ``hours``-long bucket holding ``ts``, counted from the epoch."""
    return F.floor(epoch_micros(ts) / F.lit(hours * MICROS_PER_HOUR)).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock timestamp that lies ``micros`` microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def with_micros(ts: str) -> Column:
    """A wall-clock timestamp as text with all six digits of its fraction."""
    text = F.col(ts).cast("string")
    return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")


def start_of_hour(ts: str) -> Column:
    """The full hour of a wall-clock timestamp, in any session time zone."""
    return F.concat(F.substring(F.col(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
