"""Charging faults: a low battery voltage while the alternator should be charging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy import signals as S
from canopy.functions.binary import with_frame_words
from canopy.functions.time import block_of, millis_to_timestamp
from canopy.operators.decode import frame_fields
from canopy.operators.validate import frame_violations
from canopy.operators.vehicles import clean_vin
from canopy.streaming.jobs import DECODE_COMMIT_EVERY, start_append
from canopy.streaming.sources import read_frame_stream, trigger_for

FAULT = "vin string, low_ms bigint, battery_v double, driving_ms bigint, speed_kmh double"


@dataclass(frozen=True)
class ChargingBounds:
    """When a voltage is low, how long before it the vehicle must have been driving, and how far a frame's
    clock may be from its arrival."""
    low_v: float = 13.0
    driving_within_ms: int = 5_000
    late_ms: int = 7_200_000
    ahead_ms: int = 300_000


def charging_faults(frames: DataFrame, bounds: ChargingBounds = ChargingBounds()) -> DataFrame:
    """``vin, low_ms, battery_v, driving_ms, speed_kmh``, each combination once; for a batch or a stream.

    On a stream whose micro-batches follow each other in order of ``processed_at``,
    a frame is forgotten once nothing can arrive that it could meet: as frames come up
    to ``late_ms`` after their event, that is so long after the newest event time, plus what
    a clock may be ahead.
    """
    parsed, fields, ts_ms = with_frame_words(frames), frame_fields(S.CORE_SIGNALS + S.EXTENDED_SIGNALS), F.col("_w0")
    lag = F.when(ts_ms.between(0, 1 << 50), F.unix_micros("processed_at") - ts_ms * 1000)
    counts = (F.size(frame_violations(F.col("payload"))) == 0) & lag.between(-bounds.ahead_ms * 1000, bounds.late_ms * 1000)
    timed = parsed.select(clean_vin().alias("vin"), ts_ms.alias("ts_ms"), fields["speed_kmh"].alias("speed_kmh"),
                          fields["battery_v"].alias("battery_v"), F.when(counts, millis_to_timestamp(ts_ms)).alias("at"))
    timed = timed.withWatermark("at", f"{bounds.late_ms + bounds.ahead_ms + 1} milliseconds")

    def of(wanted: str, ms: str, value: str, at: str) -> DataFrame:
        # a filter that needs ``at`` stays behind the watermark: all frames move that, also while no voltage is
        # low, and each is parsed once instead of once for every use in a filter
        found = timed.where(F.when(F.expr(wanted), F.col("at")).isNotNull())
        return (found.select("vin", F.col("ts_ms").alias(ms), value, F.col("at").alias(at))
                .dropDuplicates(["vin", ms, value, at]))  # redelivered frames

    # frames meet by vehicle and slot of time, so that a busy vehicle's frames are not all compared with each other:
    # a driving frame is in one slot, a low voltage in all slots that its driving frames can be in
    within, width = bounds.driving_within_ms, max(bounds.driving_within_ms, 1)
    low = (of(f"battery_v < {bounds.low_v}", "low_ms", "battery_v", "low_at").withColumnRenamed("vin", "low_vin")
           .withColumn("low_slot", F.explode(F.sequence(block_of(F.col("low_ms") - within, width), block_of("low_ms", width)))))
    driving = of("speed_kmh > 0", "driving_ms", "speed_kmh", "driving_at").withColumn("slot", block_of("driving_ms", width))
    near = F.expr(f"low_vin = vin AND low_slot = slot AND driving_at <= low_at AND driving_at >= low_at - INTERVAL {within} MILLISECONDS")
    return low.join(driving, near).select("vin", "low_ms", "battery_v", "driving_ms", "speed_kmh")


def start_charging_faults(spark: SparkSession, source: str, target: str, checkpoint: str, bounds: ChargingBounds = ChargingBounds(),
                          trigger: dict | None = None, name: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append charging faults to ``target`` as soon as both frames have arrived, in either order."""
    frames = read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_append(charging_faults(frames, bounds), target, checkpoint, trigger_for(DECODE_COMMIT_EVERY, trigger), name)


def read_charging_faults(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(FAULT).parquet(target)
