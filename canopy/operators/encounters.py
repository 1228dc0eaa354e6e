"""Vehicles that came near each other.

Positions are placed in space, as points on a sphere, and space is cut into
cubes.  Two positions within reach are then in the same or neighbouring cubes
wherever they are: the date line and the poles need no rules of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.config import run_dir
from canopy.functions.time import FIRST_MS, LAST_MS, block_of, millis_to_timestamp

EARTH_RADIUS_M = 6_371_008.8
MINUTE_MS = 60_000


def _in_space() -> dict[str, Column]:
    """A position's coordinates in metres from the middle of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
            "z": F.sin(lat) * EARTH_RADIUS_M}


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: made once, and of known size when joins are planned."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def vehicle_encounters(decoded: DataFrame, within_m: float = 1000.0, crowd: int = 10_000) -> DataFrame:
    """Per minute of event time, each pair of vehicles with positions within ``within_m``, and their least distance.

    Positions off the map, and times outside the years 1 to 9999, are left out.
    A position is compared with those in its own cube and sent to the cubes within
    reach, at most eight.  A cube with more than ``crowd`` positions in a minute (a depot)
    is compared in parts of about that size, each by its own task.
    """
    # straight through the earth, as distances between points in space are
    reach = 2 * EARTH_RADIUS_M * math.sin(min(within_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    margin = reach + 0.001
    side = 2 * margin
    places = _written(
        decoded.where((F.col("sensor_type") == "GPS") & F.col("latitude").between(-90, 90)
                      & F.col("longitude").between(-180, 180) & F.col("ts_ms").between(FIRST_MS, LAST_MS))
        .select(block_of("ts_ms", MINUTE_MS).alias("minute"), "vin", "latitude", "longitude").distinct()
        .select("minute", "vin", *[v.alias(c) for c, v in _in_space().items()]), "positions")

    axes = ("x", "y", "z")
    cube = ["minute", *[f"cube_{c}" for c in axes]]
    at_home = places.withColumns({f"cube_{c}": F.floor(F.col(c) / side) for c in axes})
    crowded = _written(at_home.groupBy(*cube).count().where(F.col("count") > crowd)
                       .select(*cube, F.ceil(F.col("count") / crowd).cast("int").alias("parts")), "crowded")
    parts = F.coalesce("parts", F.lit(1))
    at_home = at_home.join(crowded, cube, "left").select(
        *cube, F.pmod(F.xxhash64("vin", *axes), parts).cast("int").alias("part"), F.col("vin").alias("vin_b"),
        *[F.col(c).alias(f"{c}_b") for c in axes])
    sent = places
    for c in axes:
        sent = sent.withColumn(f"cube_{c}", F.explode(F.sequence(F.floor((F.col(c) - margin) / side), F.floor((F.col(c) + margin) / side))))
    sent = sent.join(crowded, cube, "left").select(
        *cube, F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("vin").alias("vin_a"), *axes)

    apart = sum(((F.col(c) - F.col(f"{c}_b")) * (F.col(c) - F.col(f"{c}_b")) for c in axes), F.lit(0.0))
    near = (sent.join(at_home, [*cube, "part"]).where((F.col("vin_a") < F.col("vin_b")) & (apart <= reach * reach))
            .groupBy("minute", "vin_a", "vin_b").agg(F.min(apart).alias("_apart")))
    distance = 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt("_apart") / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    return near.select(millis_to_timestamp(F.col("minute") * MINUTE_MS).alias("minute_start"), "vin_a", "vin_b",
                       distance.alias("min_distance_m"))
