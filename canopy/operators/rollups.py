"""Fleet activity per minute, hour and day from stored minute summaries.

Distinct vehicles and quantiles cannot be added up from one minute to the next.
So each minute keeps sketches: small binary columns that can be merged.  Hours
and days come from those alone, and a later run reads only the frames that
arrived since the newest stored minute.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.time import utc_start
from canopy.operators.decode import decode_frames
from canopy.sources.upsert import UpsertTable

GRAINS = {"minute": 60, "hour": 3600, "day": 86_400}
QUANTILES = {"p50_speed_kmh": 0.5, "p90_speed_kmh": 0.9, "p99_speed_kmh": 0.99}
#: A sketch of 2^14 registers errs by 0.8 % (one standard deviation) in counting vehicles.
VEHICLE_BITS = 14
#: With 1,000 kept speeds a level, a quantile's rank errs by 0.3 % in 99 of 100 cases; up to 1,000 speeds are exact.
SPEEDS_KEPT = 1000


def minute_table(path: str) -> UpsertTable:
    """The stored minute summaries under ``path``; a minute written again replaces its older row."""
    return UpsertTable(path, keys=("minute_start",))


def summarise_minutes(raw: DataFrame) -> DataFrame:
    """Per arrival minute: frames, speeds, and sketches of the vehicles and of the speeds."""
    # empty names would not count as text
    return (decode_frames(raw).withColumn("_speed", F.when(F.col("sensor_type") == "SPEED", F.col("speed_kmh")))
            .groupBy(utc_start("processed_at", GRAINS["minute"]).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("frames"), F.count("_speed").alias("speed_frames"),
                 F.hll_sketch_agg(F.xxhash64("vin"), VEHICLE_BITS).alias("vehicles"),
                 F.kll_sketch_agg_double("_speed", SPEEDS_KEPT).alias("speeds")))


def add_minutes(raw: DataFrame, store: UpsertTable, since: datetime | None = None) -> None:
    """Store the minutes from ``since`` on; by default from the newest stored one, which may have been incomplete.

    Frames are stamped on arrival, so older minutes gain none.  A run that fails
    leaves the store as it was, and may be repeated.
    """
    spark = raw.sparkSession
    last = store.last_batch(spark)
    if last is not None and since is None:
        since = store.read(spark).agg(F.max("minute_start")).first()[0]
    if since is not None:
        raw = raw.where(F.col("processed_at") >= F.lit(since))
    store.write_batch(summarise_minutes(raw), 0 if last is None else last + 1)


def activity_rollups(spark: SparkSession, store: UpsertTable) -> DataFrame:
    """Frames, active vehicles and speed quantiles per minute, hour and day, from the stored minutes alone."""
    windows = F.array(*[F.struct(F.lit(grain).alias("grain"), utc_start("minute_start", seconds).alias("window_start"))
                        for grain, seconds in GRAINS.items()])
    merged = (store.read(spark).select(F.explode(windows).alias("_w"), "frames", "speed_frames", "vehicles", "speeds")
              .groupBy("_w.grain", "_w.window_start")
              .agg(F.sum("frames").alias("frames"), F.sum("speed_frames").alias("speed_frames"),
                   F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("active_vehicles"),
                   F.kll_merge_agg_double("speeds", SPEEDS_KEPT).alias("_speeds")))
    return merged.select(
        "grain", "window_start", "frames", "speed_frames", "active_vehicles",
        *[F.when(F.col("speed_frames") > 0, F.kll_sketch_get_quantile_double("_speeds", F.lit(q))).alias(name)
          for name, q in QUANTILES.items()])
