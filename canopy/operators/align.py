"""Aligning the six sensors' frames into wide rows.

Two ways to pair frames:

* :func:`pivot_by_ordinal` pairs the n-th frame of every sensor, as the
  original batch job did.  Vehicles are not matched and one lost frame shifts
  every later pairing; it is kept for parity.
* :func:`pivot_by_key` builds one row per (vehicle, event time), which is what
  the wide table is meant to hold.

Numbering frames per sensor is the scaling problem: a window partitioned by
sensor would sort a sixth of the fleet's frames in one task.  :func:`number_within`
instead range-partitions by (sensor, order keys), so every task sorts an even
slice, then adds to each slice's local position the number of the sensor's
frames in earlier slices -- a table with at most one row per slice and sensor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.config import ensure_checkpoint_dir
from canopy.functions.binary import labels_where, with_frame_words
from canopy.functions.time import millis_to_timestamp
from canopy.operators.decode import frame_fields
from canopy.sources.tables import estimated_bytes

WIDE_COLUMNS = ("ts_ms", "event_time", "speed_kmh", "rpm", "fuel_pct", "latitude",
                "longitude", "accel_hex", "battery_hex")
TEXT_SIGNALS = ("speed_kmh", "rpm", "fuel_pct", "latitude", "longitude")
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


TARGET_SLICE_BYTES = 128 * 1024 * 1024


def slices_for(df: DataFrame) -> int:
    """Range slices for ``df``: about 128 MB each by the optimizer's size estimate,
    and never fewer than the session's shuffle partitions."""
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    if size is None or size >= 2**62:  # Spark's stand-in for a size it doesn't know
        return floor
    return max(floor, -(-size // TARGET_SLICE_BYTES))


def number_within(df: DataFrame, group: str, order: Sequence[Column | str],
                  out: str = "rn", slices: int | None = None) -> DataFrame:
    """Number rows from 1 within each ``group`` value in ``order`` (ascending, NULL first).

    Equivalent to ``row_number() over (partition by group order by order)`` but
    without putting a whole group into one task:

    1. range-partition by (group, order) into ``slices`` even slices and sort each;
    2. record each row's slice and position; checkpoint, so the positions are
       fixed whatever is recomputed later;
    3. count rows per (slice, group) -- at most ``slices + groups`` rows, since
       slices are contiguous ranges -- and sum the counts of earlier slices;
    4. broadcast that small table back and add.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(group)] + [_as_column(c) for c in order]
    n = slices or slices_for(df)
    positioned = (df.repartitionByRange(n, *keys)
                  .sortWithinPartitions(*keys)
                  .withColumn("_slice", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (positioned.groupBy("_slice", group)
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select("_slice", group, "_before", "_first"))
    joined = positioned.join(F.broadcast(offsets), ["_slice", group])
    return (joined.withColumn(out, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
            .drop("_slice", "_pos", "_before", "_first"))


def _pivot_numbered(numbered: DataFrame) -> DataFrame:
    """Wide rows from frames numbered per sensor: rows where all six have an n-th frame."""
    def of(sensor: str, col: str) -> Column:
        return F.max(F.when(F.col("sensor_type") == sensor, F.col(col)))

    grouped = numbered.groupBy("rn").agg(
        F.count(F.lit(1)).alias("_sensors"),
        of("SPEED", "ts_ms").alias("ts_ms"),
        of("SPEED", "speed_kmh").alias("speed_kmh"),
        of("RPM", "rpm").alias("rpm"),
        of("FUEL", "fuel_pct").alias("fuel_pct"),
        of("GPS", "latitude").alias("latitude"),
        of("GPS", "longitude").alias("longitude"),
        of("ACCEL", "data_hex").alias("accel_hex"),
        of("BATTERY", "data_hex").alias("battery_hex"),
    )
    # Each sensor has at most one frame per ordinal, so six rows mean all six sensors.
    return (grouped.where(F.col("_sensors") == len(S.SENSORS))
            .select("ts_ms", millis_to_timestamp("ts_ms").alias("event_time"), "speed_kmh", "rpm",
                    "fuel_pct", "latitude", "longitude", "accel_hex", "battery_hex"))


def number_frames(decoded: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Number the frames of each sensor (UNKNOWN dropped) by ``order``; adds ``rn``."""
    known = decoded.where(F.col("sensor_type").isin(list(S.SENSORS)))
    return number_within(known, "sensor_type", order)


def pivot_by_ordinal(decoded: DataFrame,
                     order: Sequence[Column | str] = ("ts_ms", "seq", "processed_at", "payload")
                     ) -> DataFrame:
    """Pair the n-th frame of each sensor into one wide row (batch only).

    ``decoded`` must carry the ``order`` columns.  Time and speed come from
    the SPEED frame; the row count is that of the scarcest sensor.
    """
    keys = [c for c in order if isinstance(c, str)]
    if "payload" in decoded.columns:
        # Number only (sensor, order keys, payload) -- about half the row width
        # through the range shuffle and the checkpoint -- then decode the
        # values again from the payload.
        slim = decoded.select(*dict.fromkeys(["sensor_type", "ts_ms", *keys, "payload"]))
        numbered = with_frame_words(number_frames(slim, order))
        fields = frame_fields(S.CORE_SIGNALS)
        values = numbered.select("rn", "sensor_type", "ts_ms",
                                 *[fields[c].alias(c) for c in (*TEXT_SIGNALS, "data_hex")])
        return _pivot_numbered(values)
    needed = ["sensor_type", "ts_ms", *TEXT_SIGNALS, "data_hex", *keys]
    slim = decoded.select(*dict.fromkeys(needed))
    return _pivot_numbered(number_frames(slim, order))


def cast_signals(df: DataFrame, columns: Sequence[str] = TEXT_SIGNALS) -> DataFrame:
    """Text signals to doubles: white space ignored, anything not a decimal number NULL."""
    def typed(c: str) -> Column:
        text = F.btrim(F.col(c).cast("string"), F.lit(" \t\n\x0b\x0c\r"))
        return F.when(text.rlike(_DECIMAL_TEXT), text.cast("double"))
    return df.withColumns({c: typed(c) for c in columns if c in df.columns})


def wide_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Wide rows from a decoded-view snapshot (text signals), paired by ordinal.

    Frames are numbered per sensor by ts_ms, then data_hex, then the signals.
    """
    typed = cast_signals(snapshot)
    order = ["ts_ms", "data_hex", *TEXT_SIGNALS]
    return _pivot_numbered(number_frames(typed, order))


def pivot_by_key(decoded: DataFrame, keys: Sequence[str] = ("vin", "ts_ms"),
                 latest: Sequence[str] = ("seq", "processed_at")) -> DataFrame:
    """One wide row per key with at least one known-sensor frame.

    For each sensor the values come from the key's frame with the greatest
    ``latest`` tuple; a sensor without a frame gives NULL.  A key holds a
    handful of frames, and the aggregate combines map-side, so a hot vehicle
    does not skew it.
    """
    known = decoded.where(F.col("sensor_type").isin(list(S.SENSORS)))
    rank = F.struct(*[F.col(c) for c in latest])

    def pick(sensor: str, cols: Sequence[str]) -> Column:
        value = F.struct(*[F.col(c) for c in cols])
        return F.max_by(F.when(F.col("sensor_type") == sensor, value),
                        F.when(F.col("sensor_type") == sensor, rank))

    grouped = known.groupBy(*keys).agg(
        pick("SPEED", ["speed_kmh"]).alias("_speed"),
        pick("RPM", ["rpm"]).alias("_rpm"),
        pick("FUEL", ["fuel_pct"]).alias("_fuel"),
        pick("GPS", ["latitude", "longitude"]).alias("_gps"),
        pick("ACCEL", ["data_hex"]).alias("_accel"),
        pick("BATTERY", ["data_hex"]).alias("_battery"),
    )
    return grouped.select(
        *keys, millis_to_timestamp("ts_ms").alias("event_time"),
        F.col("_speed.speed_kmh").alias("speed_kmh"), F.col("_rpm.rpm").alias("rpm"),
        F.col("_fuel.fuel_pct").alias("fuel_pct"), F.col("_gps.latitude").alias("latitude"),
        F.col("_gps.longitude").alias("longitude"), F.col("_accel.data_hex").alias("accel_hex"),
        F.col("_battery.data_hex").alias("battery_hex"))


def missing_frame_report(decoded: DataFrame, keys: Sequence[str] = ("vin", "ts_ms")) -> DataFrame:
    """Keys that lack frames of some sensors: how many are present and which are missing."""
    known = decoded.where(F.col("sensor_type").isin(list(S.SENSORS)))
    flags = [F.max(F.when(F.col("sensor_type") == s, F.lit(1)).otherwise(F.lit(0))).alias(f"_has_{s}")
             for s in S.SENSORS]
    grouped = known.groupBy(*keys).agg(*flags)
    present = sum((F.col(f"_has_{s}") for s in S.SENSORS), F.lit(0))
    missing = labels_where([(F.col(f"_has_{s}") == 0, s) for s in S.SENSORS])
    return (grouped.select(*keys, present.cast("int").alias("present"), missing.alias("missing"))
            .where(F.col("present") < len(S.SENSORS)))


def sensor_dropout_report(decoded: DataFrame, min_gap_ms: int = 60_000) -> DataFrame:
    """Per vehicle and sensor: event-time gaps between consecutive frames longer than ``min_gap_ms``.

    Only the six known sensors count; frames with equal event times (copies)
    leave no gap.  A gap cannot lie inside a span of ``min_gap_ms``, so frames are
    first reduced to the first and last time of each span, before the shuffle;
    the window over a vehicle's sensor then sees one row per span, however many
    frames the vehicle sends.  A gap too long for a long (damaged times) counts
    as the greatest long.  Output: vin, sensor_type, gap_start_ms, gap_end_ms,
    gap_ms, and the gap's start and end as timestamps.
    """
    known = decoded.where(F.col("sensor_type").isin(list(S.SENSORS)) & F.col("ts_ms").isNotNull())
    # whole-number division rounds towards zero, so times before the epoch have spans of their own
    span = F.struct(F.col("ts_ms") < 0, F.call_function("div", F.col("ts_ms"), F.lit(min_gap_ms)))
    spans = (known.groupBy("vin", "sensor_type", span.alias("_span"))
             .agg(F.min("ts_ms").alias("gap_end_ms"), F.max("ts_ms").alias("_last")))
    before = Window.partitionBy("vin", "sensor_type").orderBy("gap_end_ms")
    gap = F.coalesce(F.try_subtract("gap_end_ms", "gap_start_ms"), F.lit(2**63 - 1))
    return (spans.withColumn("gap_start_ms", F.lag("_last").over(before))
            .where(F.col("gap_start_ms").isNotNull() & (gap > min_gap_ms))
            .select("vin", "sensor_type", "gap_start_ms", "gap_end_ms", gap.alias("gap_ms"),
                    millis_to_timestamp("gap_start_ms").alias("gap_start_time"),
                    millis_to_timestamp("gap_end_ms").alias("gap_end_time")))
