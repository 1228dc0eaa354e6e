"""Time helpers: event time from epoch milliseconds and window columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Years 1 to 9999, which every reader of a timestamp can show.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, exact to the millisecond; NULL outside the years 1 to 9999.

    A damaged frame can carry any 64-bit value, and must not end a job.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(ms))


def block_of(ms: Column | str, width_ms: int) -> Column:
    """Number of the block of ``width_ms`` that a time lies in, counted from the epoch; whole for any 64-bit time."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    whole = lambda t: F.call_function("div", t, F.lit(width_ms))
    return F.when(ms >= 0, whole(ms)).otherwise(whole(ms + 1) - 1)  # div rounds towards zero


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward the past."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def span_seconds(first: Column, last: Column) -> Column:
    """Seconds between two timestamps at microsecond precision."""
    return (F.unix_micros(last) - F.unix_micros(first)).cast("double") / F.lit(1e6)


def tumbling(ts: Column | str, width: str) -> Column:
    """Half-open tumbling window aligned to the epoch (UTC)."""
    return F.window(F.col(ts) if isinstance(ts, str) else ts, width)


_HOUR_US = 3_600_000_000
_DAY_S = 86_400


def utc_start(ts: Column | str, seconds: int) -> Column:
    """Start of the span of ``seconds`` that a timestamp falls in, counted in UTC whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_hour_start(ts: Column | str) -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    return utc_start(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / F.lit(_DAY_S)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(F.pmod(micros, F.lit(24 * _HOUR_US)) / F.lit(_HOUR_US)).cast("int")
