"""Reports over the raw and decoded frame tables: traffic, delivery, errors.

Every report is a grouped aggregate whose keys (minute, vehicle, sensor,
sequence number) are combined map-side before the shuffle, so a vehicle that
sends a third of all frames adds work to many tasks, not to one.  Whole-table
totals come from a scalar subquery, never from a cross join or the Spark driver.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.numeric import ratio_pct
from canopy.functions.time import epoch_millis, millis_to_timestamp, span_seconds, tumbling
from canopy.operators.decode import decode_signals_long
from canopy.operators.validate import (BAD_CHECKSUM, BAD_DLC, BAD_LENGTH, NULL_PAYLOAD,
                                       UNKNOWN_ID, validate_frames)


def _minute(col: str = "processed_at", width: str = "1 minute"):
    return tumbling(col, width).alias("w")


def _window_cols():
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


# ------------------------------------------------------------ delivery

def dedupe_frames(raw: DataFrame) -> DataFrame:
    """One row per ``seq``: its first arrival (then smallest payload, NULL first, then vin)."""
    first = F.min(F.struct("processed_at", "payload", "vin")).alias("_first")
    return (raw.groupBy("seq").agg(first)
            .select("seq", "_first.vin", "_first.payload", "_first.processed_at"))


def redelivery_report(raw: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per arrival minute: frames, and how many were repeats of an earlier copy.

    Every ``seq`` has exactly one first copy, in the minute of its earliest
    arrival, so repeats in a minute are its rows less the first copies that
    fall in it -- two aggregates and a join of two per-minute tables.
    """
    per_minute = raw.groupBy(_minute(width=width)).agg(F.count(F.lit(1)).alias("frames"))
    firsts = (raw.groupBy("seq").agg(F.min("processed_at").alias("first_at"))
              .groupBy(_minute("first_at", width)).agg(F.count(F.lit(1)).alias("first_copies")))
    joined = per_minute.join(firsts, "w", "left")
    repeats = F.col("frames") - F.coalesce(F.col("first_copies"), F.lit(0))
    return joined.select(*_window_cols(), "frames", repeats.alias("repeat_frames"),
                         ratio_pct(repeats, F.col("frames"), 2).alias("repeat_pct"))


# ------------------------------------------------------------ per vehicle

def frame_error_rates_by_vehicle(raw: DataFrame) -> DataFrame:
    """Per vin: frames, invalid frames, a count per broken rule, and the invalid share."""
    checked = validate_frames(raw)

    def has(rule: str):
        return F.count(F.when(F.array_contains("violations", rule), F.lit(1)))

    grouped = checked.groupBy("vin").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(~F.col("is_valid"), F.lit(1))).alias("invalid_frames"),
        has(NULL_PAYLOAD).alias("null_payload"), has(BAD_LENGTH).alias("bad_length"),
        has(BAD_DLC).alias("bad_dlc"), has(BAD_CHECKSUM).alias("bad_checksum"),
        has(UNKNOWN_ID).alias("unknown_id"))
    return grouped.withColumn("invalid_pct", ratio_pct(F.col("invalid_frames"), F.col("frames"), 2))


def top_vehicles_by_frames(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` vins with the most frames (ties by vin), with their share of all frames."""
    counts = raw.groupBy("vin").agg(F.count(F.lit(1)).alias("frames"))
    # the total re-reads the per-vin counts (the same shuffle), not the frames
    total = counts.select(F.sum("frames")).scalar()
    top = counts.orderBy(F.desc("frames"), F.asc("vin")).limit(n)
    # at most n rows reach this window
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("frames"), F.asc("vin"))).cast("int"))
    return ranked.select("rank", "vin", "frames",
                         (F.col("frames") * F.lit(100.0) / total).alias("share_pct")).orderBy("rank")


def vehicle_last_position(decoded: DataFrame) -> DataFrame:
    """Per vin: the GPS frame with the greatest (ts_ms, seq, processed_at)."""
    gps = decoded.where(F.col("sensor_type") == "GPS")
    last = F.max(F.struct("ts_ms", "seq", "processed_at", "latitude", "longitude")).alias("_last")
    return (gps.groupBy("vin").agg(last)
            .select("vin", "_last.ts_ms", millis_to_timestamp("_last.ts_ms").alias("event_time"),
                    "_last.latitude", "_last.longitude"))


# ------------------------------------------------------------ timing

LAG_BUCKETS = (  # label, upper bound in milliseconds (exclusive)
    ("negative", 0), ("0-1s", 1_000), ("1-10s", 10_000), ("10-60s", 60_000),
    ("1-10min", 600_000), ("10-60min", 3_600_000))
LAST_LAG_BUCKET = "1h+"


def arrival_lag_profile(decoded: DataFrame) -> DataFrame:
    """How late frames arrive after their event time, in buckets."""
    # only an event time near the lowest possible one overflows: it is as late as can be
    lag = F.coalesce(F.try_subtract(epoch_millis("processed_at"), F.col("ts_ms")), F.lit(2**63 - 1))
    bucket = F.lit(LAST_LAG_BUCKET)
    for label, bound in reversed(LAG_BUCKETS):
        bucket = F.when(F.col("lag_ms") < F.lit(bound), F.lit(label)).otherwise(bucket)
    lags = decoded.where(F.col("ts_ms").isNotNull()).select(lag.alias("lag_ms"))
    grouped = lags.groupBy(bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("frames"), F.max("lag_ms").alias("max_lag_ms"))
    # at most seven buckets reach this window
    total = F.sum("frames").over(Window.partitionBy())
    return grouped.select("lag_bucket", "frames", (F.col("frames") * F.lit(100.0) / total).alias("share_pct"),
                          "max_lag_ms")


def throughput_by_minute(raw: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per arrival minute: frames, payload bytes, distinct vehicles and frames per second."""
    grouped = raw.groupBy(_minute(width=width)).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.coalesce(F.length("payload"), F.lit(0))).cast("long").alias("bytes"),
        F.count_distinct("vin").alias("vehicles"))
    return grouped.select(*_window_cols(), "frames", "bytes", "vehicles",
                          (F.col("frames") / span_seconds(F.col("w.start"), F.col("w.end"))).alias("frames_per_s"))


def approx_active_vehicles_per_minute(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival minute: exact frames and a HyperLogLog++ estimate of distinct vins."""
    grouped = raw.groupBy(_minute()).agg(
        F.count(F.lit(1)).alias("frames"),
        F.approx_count_distinct("vin", rsd).alias("active_vehicles"))
    return grouped.select(*_window_cols(), "frames", "active_vehicles")


def approx_speed_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival minute: SPEED frames and approximate 50th, 90th and 99th percentiles."""
    speeds = decoded.where((F.col("sensor_type") == "SPEED") & F.col("speed_kmh").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy)
    grouped = speeds.groupBy(_minute()).agg(F.count(F.lit(1)).alias("speed_frames"), q.alias("_q"))
    return grouped.select(*_window_cols(), "speed_frames",
                          F.col("_q")[0].alias("p50_speed_kmh"), F.col("_q")[1].alias("p90_speed_kmh"),
                          F.col("_q")[2].alias("p99_speed_kmh"))


def sensor_counts(decoded: DataFrame) -> DataFrame:
    """Per sensor_type: frames, first and last arrival, and frames per second between them."""
    grouped = decoded.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("frames"), F.min("processed_at").alias("first_arrival"),
        F.max("processed_at").alias("last_arrival"))
    return with_arrival_rate(grouped)


def with_arrival_rate(counts: DataFrame) -> DataFrame:
    span = span_seconds(F.col("first_arrival"), F.col("last_arrival"))
    return counts.select("sensor_type", "frames", "first_arrival", "last_arrival",
                         F.when(span > 0, F.col("frames") / span).alias("frames_per_second"))


def latest_frames(decoded: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest frames by event time (NULL last), then seq and arrival."""
    top = decoded.orderBy(F.col("ts_ms").desc_nulls_last(), F.col("seq").desc_nulls_last(),
                          F.col("processed_at").desc_nulls_last()).limit(n)
    return top.select("ts_ms", "sensor_type", "speed_kmh", "rpm", "fuel_pct", "latitude", "longitude")


def out_of_range_signals(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decoded signal values outside the dictionary's plausible range."""
    values = decode_signals_long(raw, dictionary, with_bounds=True)
    outside = (F.col("value") < F.col("min_value")) | (F.col("value") > F.col("max_value"))
    return values.where(outside).select("seq", "vin", "ts_ms", "processed_at", "signal", "value",
                                        "min_value", "max_value")


# Event times before this instant come from unset clocks (the epoch, 1970).
PLAUSIBLE_SINCE_MS = 946_684_800_000  # 2000-01-01 00:00:00 UTC
CLOCK_AHEAD_TOLERANCE_MS = 300_000    # five minutes


def clock_fault_report(decoded: DataFrame, since_ms: int = PLAUSIBLE_SINCE_MS,
                       ahead_ms: int = CLOCK_AHEAD_TOLERANCE_MS) -> DataFrame:
    """Per vin with faulty clocks: frames stamped before ``since_ms`` or ahead of arrival.

    A frame is ahead when its event time is more than ``ahead_ms`` after its
    own arrival, which no working clock can produce.  Such frames distort
    event-time windows and would move a watermark, so this report tells
    which loggers to fix.  One grouped aggregate by vin.
    """
    timed = decoded.where(F.col("ts_ms").isNotNull())
    arrival = epoch_millis("processed_at")
    unset = F.col("ts_ms") < F.lit(since_ms)
    ahead = F.col("ts_ms") > arrival + F.lit(ahead_ms)
    fault = unset | ahead
    grouped = timed.groupBy("vin").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(unset, F.lit(1))).alias("unset_clock_frames"),
        F.count(F.when(ahead, F.lit(1))).alias("ahead_clock_frames"),
        F.min(F.when(fault, F.col("processed_at"))).alias("first_fault_arrival"),
        F.max(F.when(fault, F.col("processed_at"))).alias("last_fault_arrival"))
    faults = F.col("unset_clock_frames") + F.col("ahead_clock_frames")
    return (grouped.where(faults > 0)
            .select("vin", "frames", "unset_clock_frames", "ahead_clock_frames",
                    ratio_pct(faults, F.col("frames"), 2).alias("fault_pct"),
                    "first_fault_arrival", "last_fault_arrival"))
