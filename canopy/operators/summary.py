"""Windowed summaries of speed, engine speed and fuel.

One grouped aggregate per call.  The groups are (window, sensor) -- a few per
minute -- so map-side partial aggregation shrinks the shuffle to almost
nothing however many frames arrive, and a hot vehicle cannot skew it.  Only
``sum``, ``count``, ``max`` and ``min`` are used, so the same expressions run
as a streaming aggregation with state in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.functions.numeric import exact_mean
from canopy.functions.time import millis_to_timestamp, tumbling

SPEED_PLACES = S.SIGNAL_BY_NAME["speed_kmh"].decimals
RPM_PLACES = S.SIGNAL_BY_NAME["rpm"].decimals


def summary_measures() -> list[Column]:
    """frame_count and the four measures, over the already rounded signals."""
    return [
        F.count(F.lit(1)).alias("frame_count"),
        exact_mean("speed_kmh", SPEED_PLACES).alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        exact_mean("rpm", RPM_PLACES).alias("avg_rpm"),
        F.min("fuel_pct").alias("min_fuel_pct"),
    ]


def only_sensors(df: DataFrame, sensors: Sequence[str] = S.SUMMARY_SENSORS) -> DataFrame:
    return df.where(F.col("sensor_type").isin(list(sensors)))


def window_summary(decoded: DataFrame, width: str = "1 minute", time_col: str = "processed_at",
                   sensors: Sequence[str] = S.SUMMARY_SENSORS,
                   watermark: str | None = None) -> DataFrame:
    """Per tumbling window of ``time_col`` and sensor: count and the four measures.

    Half-open windows aligned to the epoch.  Without ``watermark`` no frame is
    ever late (the default, as windows follow arrival time); with one, a
    streaming query may drop frames later than the bound and can emit in
    append mode.
    """
    df = only_sensors(decoded, sensors)
    if watermark:
        df = df.withWatermark(time_col, watermark)
    grouped = df.groupBy(tumbling(time_col, width).alias("w"), "sensor_type").agg(*summary_measures())
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "sensor_type", "frame_count", "avg_speed_kmh", "max_speed_kmh",
                          "avg_rpm", "min_fuel_pct")


def event_time_window_summary(decoded: DataFrame, width: str = "5 minutes",
                              watermark: str | None = None) -> DataFrame:
    """``window_summary`` on event time (``ts_ms``) instead of arrival time.

    Every frame counts in the window it belongs to however late it arrived;
    frames with wrong clocks form their own windows.
    """
    timed = decoded.withColumn("event_time", millis_to_timestamp("ts_ms"))
    return window_summary(timed, width=width, time_col="event_time", watermark=watermark)


def vehicle_minute_summary(decoded: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per vehicle and event-time window: frames and the four measures.

    Keys are (vin, minute); a vehicle that sends a third of all frames still
    spreads over its many minutes, and partial aggregation runs before the
    shuffle.
    """
    timed = only_sensors(decoded).withColumn("event_time", millis_to_timestamp("ts_ms"))
    grouped = timed.groupBy("vin", tumbling("event_time", width).alias("w")).agg(*summary_measures())
    return grouped.select("vin", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"),
                          F.col("frame_count").alias("frames"), "avg_speed_kmh", "max_speed_kmh",
                          "avg_rpm", "min_fuel_pct")
