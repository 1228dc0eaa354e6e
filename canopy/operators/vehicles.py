"""Reports on vehicles over their readings in event-time order."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.functions.time import millis_to_timestamp
from canopy.operators.align import pivot_by_key
from canopy.operators.decode import decode_frames, decode_frames_all_signals, signal_value
from canopy.operators.validate import validate_frames_keep_payload

HOUR_MS = 3_600_000


def clean_vin(vin: str = "vin") -> Column:
    """The vehicle's name upper-cased and without surrounding spaces."""
    return F.trim(F.translate(vin, ascii_lowercase, ascii_uppercase))


def vehicle_readings(raw: DataFrame, valid_only: bool = True, max_clock_error: str | None = None,
                     sensors: Sequence[str] = S.SENSORS) -> DataFrame:
    """One wide row per vehicle and event time with a frame of one of ``sensors``, VINs upper-cased and trimmed.

    Leaves out frames that break a layout rule if ``valid_only``, and those whose
    clock is further from their arrival than ``max_clock_error`` (an interval).
    """
    frames = validate_frames_keep_payload(raw).where("is_valid") if valid_only else raw
    decoded = decode_frames(frames)
    if max_clock_error:
        error = F.expr(f"INTERVAL {max_clock_error}")
        decoded = decoded.where(millis_to_timestamp("ts_ms").between(F.col("processed_at") - error,
                                                                     F.col("processed_at") + error))
    return pivot_by_key(decoded.where(F.col("sensor_type").isin(*sensors)).withColumn("vin", clean_vin()))


def from_data(data_hex: str, name: str) -> Column:
    """A signal's value from the hex text of its frame's DATA bytes."""
    sig = next(s for s in S.SIGNALS if s.name == name)
    return signal_value(F.concat(F.lit("00" * S.DATA_OFFSET), F.col(data_hex)), sig)


def battery_health_forecast(readings: DataFrame, low_pct: float = 20.0) -> DataFrame:
    """Per vehicle: last charge, resting voltage, charge trend per hour and hours until ``low_pct``.

    The trend is the least-squares line of charge over time; ``hours_left`` is
    NULL unless it falls, and 0 once it has reached ``low_pct``.  One aggregate
    that combines before the shuffle, so a vehicle with many frames is no burden.
    """
    rows = readings.where("battery_hex IS NOT NULL").select(
        "vin", "ts_ms", "speed_kmh", (F.col("ts_ms") / HOUR_MS).alias("_h"),
        from_data("battery_hex", "battery_v").alias("_v"), from_data("battery_hex", "battery_soc").alias("_soc"))
    found = rows.groupBy("vin").agg(
        F.count(F.lit(1)).alias("readings"), F.max_by("_soc", "ts_ms").alias("last_soc_pct"),
        F.avg(F.when(F.col("speed_kmh") == 0, F.col("_v"))).alias("resting_v"),
        F.when(F.min("_soc") == F.max("_soc"), F.when(F.count(F.lit(1)) > 1, 0.0))
        .otherwise(F.regr_slope("_soc", "_h")).alias("soc_per_h"),
        F.avg("_soc").alias("_level"), (F.max("_h") - F.avg("_h")).alias("_since"))
    above = F.col("_level") + F.col("soc_per_h") * F.col("_since") - low_pct
    return found.select("vin", "readings", "last_soc_pct", "resting_v", "soc_per_h",
                        F.when(F.col("soc_per_h") < 0, F.greatest(-above / F.col("soc_per_h"), F.lit(0.0))).alias("hours_left"))


def implausible_jump_report(readings: DataFrame, speed_per_s: str = "36", degrees_per_s: str = "0.005",
                            fuel_rise: str = "1", fuel_within_ms: int = 600_000) -> DataFrame:
    """Pairs of consecutive values of a vehicle that change faster than the given bounds.

    Speed and position may not change by more per second (a shorter time counts
    as a second); fuel may not rise by more than ``fuel_rise`` within
    ``fuel_within_ms`` unless the vehicle stood still in between.  Bounds are
    decimals and compared exactly.

    A vehicle's rows are looked through hour by hour, each hour starting from
    the last values of the hours before, so no task holds a whole vehicle.
    """
    signals = ("speed_kmh", "fuel_pct", "latitude", "longitude")
    rows = readings.select("vin", "ts_ms", *signals, F.call_function("div", F.col("ts_ms"), F.lit(HOUR_MS)).alias("_hour"))
    # what a later row needs to know: each signal's last value with its time, and the last standstill
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("ts_ms").alias("ms"), F.col(c).alias("value"))) for c in signals}
    known["_stop"] = F.when(F.col("speed_kmh") == 0, F.struct(F.col("ts_ms").alias("ms")))
    hours = rows.groupBy("vin", "_hour").agg(*[F.max(v).alias(f"_{c}") for c, v in known.items()])
    earlier = Window.partitionBy("vin").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("vin", "_hour", *[F.last(f"_{c}", True).over(earlier).alias(f"_{c}") for c in known])
    before = Window.partitionBy("vin", "_hour").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    paired = rows.join(carried, ["vin", "_hour"]).select(
        "vin", "ts_ms", *signals,
        *[F.coalesce(F.last(v, True).over(before), F.col(f"_{c}")).alias(f"_{c}") for c, v in known.items()])

    ms = F.col("ts_ms")

    def jump(c: str) -> Column:
        last = F.col(f"_{c}")
        exact = F.col(c).cast("decimal(15,5)") - last["value"].cast("decimal(15,5)")
        change = F.abs(exact)
        if c == "longitude":  # the short way round
            change = F.least(change, F.abs(F.lit(360) - change))
        time = F.greatest(F.try_subtract(ms, last["ms"]), F.lit(1000))
        if c == "fuel_pct":
            stood = (F.col("speed_kmh") == 0) | (F.col("__stop")["ms"] >= last["ms"])
            wrong = (exact > F.lit(Decimal(fuel_rise))) & (time <= fuel_within_ms) & ~F.coalesce(stood, F.lit(False))
        else:
            bound = Decimal(speed_per_s if c == "speed_kmh" else degrees_per_s)
            wrong = change * 1000 > F.lit(bound) * time.cast("decimal(20,0)")
        wrong = wrong & F.try_subtract(ms, last["ms"]).isNotNull()  # beyond 64 bits apart: no jump
        return F.when(wrong, F.struct(F.lit(c).alias("signal"), last["ms"].alias("from_ms"), ms.alias("to_ms"),
                                      last["value"].alias("from_value"), F.col(c).alias("to_value"),
                                      (change.cast("double") * 1000 / time).alias("change_per_s")))

    return (paired.select("vin", F.explode(F.array(*[jump(c) for c in signals])).alias("_jump"))
            .where("_jump IS NOT NULL").select("vin", "_jump.*"))


def vehicle_trips(readings: DataFrame, max_pause_ms: int = 300_000) -> DataFrame:
    """One row per trip: its start and end, distance, top speed, fuel used, first and last position.

    A trip is a longest run of a vehicle's moving rows that are at most
    ``max_pause_ms`` apart; all rows between its first and last one count.

    No trip can end inside a span of ``max_pause_ms``.  So readings are first
    summed up by span, in three parts: until the vehicle first moves, while it
    moves, and after.  Only these few rows are then joined to trips, however
    many readings a vehicle sends.
    """
    ms = F.col("ts_ms")
    whole = lambda t: F.call_function("div", t, F.lit(max_pause_ms))
    rows = readings.where("ts_ms IS NOT NULL").select(
        "vin", "ts_ms", "speed_kmh", "fuel_pct", "latitude", "longitude",
        F.when(ms >= 0, whole(ms)).otherwise(whole(ms + 1) - 1).alias("_span"))

    def at(*columns: str) -> Column:
        """A row's time and values, NULL if one of them is."""
        known = F.lit(True)
        for c in columns:
            known = known & F.col(c).isNotNull()
        return F.when(known, F.struct(ms.alias("ms"), *columns))

    def km(a: Column, b: Column) -> Column:
        return F.coalesce((a["speed_kmh"] + b["speed_kmh"]) / 2 * (b["ms"] - a["ms"]) / HOUR_MS, F.lit(0.0))

    span = Window.partitionBy("vin", "_span")
    moving = F.when(F.col("speed_kmh") > 0, ms)
    rows = (rows.withColumns({"_from": F.min(moving).over(span), "_to": F.max(moving).over(span)}).where("_from IS NOT NULL")
            .withColumn("_part", F.when(ms < F.col("_from"), 0).when(ms > F.col("_to"), 2).otherwise(1)))
    before = Window.partitionBy("vin", "_span", "_part").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.withColumn("_km", km(F.last(at("speed_kmh"), True).over(before), at("speed_kmh"))).groupBy("vin", "_span", "_part").agg(
        F.min(ms).alias("_start"), F.max(ms).alias("_end"), F.sum("_km").alias("_km"), F.max("speed_kmh").alias("_top"),
        *[f(at(*c)).alias(f"_{name}_{c[0]}") for c in (("speed_kmh",), ("fuel_pct",), ("latitude", "longitude"))
          for name, f in (("first", F.min), ("last", F.max))])

    by_time = Window.partitionBy("vin").orderBy("_start")
    earlier, later = by_time.rowsBetween(Window.unboundedPreceding, -1), by_time.rowsBetween(0, Window.unboundedFollowing)
    drives = F.col("_part") == 1
    pause = F.try_subtract(F.first(F.when(drives, F.col("_start")), True).over(later), F.last(F.when(drives, F.col("_end")), True).over(earlier))
    goes_on = F.coalesce(pause <= max_pause_ms, F.lit(False))
    parts = (parts.withColumn("_goes_on", goes_on).where(drives | F.col("_goes_on"))
             .withColumn("_trip", F.sum(F.when(F.col("_goes_on"), 0).otherwise(1)).over(by_time)))
    in_trip = Window.partitionBy("vin", "_trip").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    between = km(F.last("_last_speed_kmh", True).over(in_trip), F.col("_first_speed_kmh"))
    trips = parts.withColumn("_km", F.col("_km") + between).groupBy("vin", "_trip").agg(
        F.min("_start").alias("start_ms"), F.max("_end").alias("end_ms"), F.sum("_km").alias("distance_km"), F.max("_top").alias("max_speed_kmh"),
        *[f(c).alias(c) for name, f in (("first", F.min), ("last", F.max)) for c in (f"_{name}_fuel_pct", f"_{name}_latitude")])
    return trips.select(
        "vin", "start_ms", "end_ms", "distance_km", "max_speed_kmh",
        (F.col("_first_fuel_pct.fuel_pct") - F.col("_last_fuel_pct.fuel_pct")).alias("fuel_used_pct"),
        *[F.col(f"_{part}_latitude.{c}").alias(f"{name}_{c}") for name, part in (("start", "first"), ("end", "last")) for c in ("latitude", "longitude")])


def braking_candidates(raw: DataFrame, harsh: float = -4.0) -> DataFrame:
    """Per vehicle and event time at which any frame shows ``accel_x`` of ``harsh`` or less: the newest
    acceleration, speed and position.

    A later frame can correct the acceleration, so rows above ``harsh`` can be among
    them.  One aggregate over valid frames, also for streams in update mode.
    """
    decoded = decode_frames_all_signals(validate_frames_keep_payload(raw).where("is_valid")).withColumn("vin", clean_vin())
    sensors = {"ACCEL": ("accel_x",), "SPEED": ("speed_kmh",), "GPS": ("latitude", "longitude")}
    newest = [F.max(F.when(F.col("sensor_type") == sensor, F.struct("seq", "processed_at", *columns))).alias(f"_{sensor}")
              for sensor, columns in sensors.items()]
    return (decoded.where(F.col("sensor_type").isin(*sensors)).groupBy("vin", "ts_ms").agg(F.min("accel_x").alias("_hardest"), *newest)
            .where(F.col("_hardest") <= harsh)
            .select("vin", "ts_ms", *[F.col(f"_{sensor}.{c}").alias(c) for sensor, columns in sensors.items() for c in columns]))
