"""Aligning sensors that report at different times.

:func:`complete_speeds` gives every speed reading the vehicle's latest known
value of each other sensor.  A window over a vehicle's whole history would put
a busy vehicle into one task.  As a value counts only for a limited time, the
history is cut into blocks instead, and each block also gets the last readings
of the block before it that can still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.time import block_of
from canopy.operators.vehicles import from_data

#: Columns that one frame of each other sensor fills; they are taken over together.
FILLED_TOGETHER = (("rpm",), ("fuel_pct",), ("latitude", "longitude"), ("accel_hex",), ("battery_hex",))


def complete_speeds(readings: DataFrame, max_age_ms: int = 10_000) -> DataFrame:
    """One row per speed reading, with each other sensor's latest value by event time.

    ``readings`` has one row per vehicle and event time, as :func:`vehicle_readings`
    returns it.  A value may be up to ``max_age_ms`` older than the speed; without one
    the columns are NULL.  The output's ``max_age_ms`` is the age of the oldest value used.
    """
    if max_age_ms < 0:
        raise ValueError("max_age_ms must not be negative")
    # a tenth of the rows goes to two blocks; a block holds at most one row a millisecond
    width = max(10 * max_age_ms, 60_000)
    ms, own = F.col("ts_ms"), block_of("ts_ms", width)
    still_counts = F.pmod(ms, F.lit(width)) >= width - max_age_ms
    frames = {c[0]: F.when(F.col(c[0]).isNotNull(), F.struct(ms.alias("ms"), *c)) for c in FILLED_TOGETHER}
    rows = readings.select(
        "vin", "ts_ms", "speed_kmh", *[v.alias(f"_{c}") for c, v in frames.items()],
        F.explode(F.when(still_counts, F.array(own, own + 1)).otherwise(F.array(own))).alias("_block"))

    so_far = Window.partitionBy("vin", "_block").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.select("vin", "ts_ms", "speed_kmh", "_block", *[F.last(f"_{c}", True).over(so_far).alias(f"_{c}") for c in frames])
    fresh = latest.where((F.col("_block") == own) & F.col("speed_kmh").isNotNull()).withColumns(
        {f"_{c}": F.when(ms - F.col(f"_{c}.ms") <= max_age_ms, F.col(f"_{c}")) for c in frames})
    return fresh.select(
        "vin", "ts_ms", "speed_kmh", "_rpm.rpm", "_fuel_pct.fuel_pct", "_latitude.latitude", "_latitude.longitude",
        *[from_data("_accel_hex.accel_hex", c).alias(c) for c in ("accel_x", "accel_y", "accel_z")],
        *[from_data("_battery_hex.battery_hex", c).alias(c) for c in ("battery_v", "battery_soc")],
        (ms - F.least(ms, *[F.col(f"_{c}.ms") for c in frames])).alias("max_age_ms"))
