"""Grouping vehicles by how they are driven."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.config import ensure_checkpoint_dir
from canopy.operators.vehicles import from_data

FEATURES = ("avg_speed_kmh", "speed_spread", "stop_share", "accel_spread")


def driving_features(readings: DataFrame) -> DataFrame:
    """Per vehicle with speeds and accelerations: mean and spread of speed, share of standstill, spread of ``accel_x``."""
    speed = F.col("speed_kmh")
    found = readings.select("vin", "speed_kmh", from_data("accel_hex", "accel_x").alias("_accel")).groupBy("vin").agg(
        F.avg(speed).alias("avg_speed_kmh"), F.stddev_pop(speed).alias("speed_spread"),
        F.avg((speed == 0).cast("int")).alias("stop_share"), F.stddev_pop("_accel").alias("accel_spread"))
    return found.where("avg_speed_kmh IS NOT NULL AND accel_spread IS NOT NULL")


def scaled(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """``df`` with the array ``out``: the columns with mean 0 and standard deviation 1, all 0 if constant."""
    sums = df.agg(*[f(c).alias(f"_{name}_{c}") for c in columns
                    for name, f in (("avg", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))])
    part = lambda c: F.when(F.col(f"_low_{c}") < F.col(f"_high_{c}"), (F.col(c) - F.col(f"_avg_{c}")) / F.col(f"_std_{c}")).otherwise(0.0)
    # nine places: equal vehicles stay equal, whatever order their readings were summed in
    return df.join(F.broadcast(sums)).select(*df.columns, F.array(*[F.round(part(c), 9) for c in columns]).alias(out))  # one row


def _points(values: Sequence[Sequence[float]]) -> Column:
    """A constant array of points.  Used through lambdas only, so that the generated code is the same in every round."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in v]) for v in values])


def _distance(point: Column, centre: Column) -> Column:
    """Squared distance of two arrays."""
    return F.aggregate(F.zip_with(point, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)


def _nearest(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    return F.array_min(F.transform(_points(centres), lambda c, g: F.struct(_distance(point, c).alias("d"), g.alias("group"))))


def group_alike(df: DataFrame, point: str, key: str, groups: int = 4, tolerance: float = 0.0005, out: str = "group") -> DataFrame:
    """``df`` with the number ``out`` (from 0) of each row's group by k-means over the array ``point``.

    Goes on until no row is nearer to another group's mean than to its own by more
    than the share ``tolerance``, and no group is empty; there are fewer groups only
    if there are fewer different points.  Each round is one aggregate over all rows
    that returns a row per group.  ``key`` names the rows, so that reruns start alike.
    """
    p = F.col(point)
    # starts: each a row drawn with a chance in proportion to its squared distance from those before
    centres: list[list[float]] = []
    for start in range(groups):
        draw = F.log((F.pmod(F.xxhash64(key, F.lit(start)), F.lit(1 << 30)) + 1) / float((1 << 30) + 1))
        away = _nearest(p, centres)["d"] if centres else F.lit(1.0)
        found = df.where(away > 0).agg(F.max_by(p, F.struct(draw / away, F.col(key))).alias("start")).first()["start"]
        if found is None:
            break
        centres.append(found)
    if not centres:
        return df.withColumn(out, F.lit(0))

    means = centres  # what the groups around ``centres`` have as means; not known before the first round
    settled = False
    while True:
        own, new = _nearest(p, centres)["group"], _nearest(p, means)
        to_own = _distance(p, F.element_at(_points(means), own + 1))
        rows = df.select(p.alias("p"), new["group"].alias("group"), new["d"].alias("d"),
                         (new["d"] < to_own * (1 - tolerance) ** 2).alias("misplaced"))
        found = {r["group"]: r for r in rows.groupBy("group").agg(
            F.array(*[F.avg(F.col("p")[i]) for i in range(len(centres[0]))]).alias("mean"),
            F.max_by("p", "d").alias("furthest"), F.max("d").alias("d"), F.max("misplaced").alias("misplaced")).collect()}
        empty = [g for g in range(len(means)) if g not in found]
        if settled and not empty and not any(r["misplaced"] for r in found.values()):
            return df.withColumn(out, own)
        centres, settled = means, not empty
        means = [found[g]["mean"] if g in found else centres[g] for g in range(len(centres))]
        if empty:  # it takes the row that is furthest from its mean
            means[empty[0]] = max(found.values(), key=lambda r: r["d"])["furthest"]


def driving_patterns(readings: DataFrame, groups: int = 4) -> DataFrame:
    """Each vehicle's driving features and its ``pattern``, numbered from 1 by rising mean speed of its vehicles."""
    ensure_checkpoint_dir(readings.sparkSession)
    features = scaled(driving_features(readings).checkpoint(), FEATURES, "_point").checkpoint()
    grouped = group_alike(features, "_point", "vin", groups, out="_group")
    speeds = {r["_group"]: r["speed"] for r in grouped.groupBy("_group").agg(F.avg("avg_speed_kmh").alias("speed")).collect()}
    number = {g: i + 1 for i, g in enumerate(sorted(speeds, key=lambda g: (speeds[g], g)))}
    pattern = F.coalesce(*[F.when(F.col("_group") == g, i) for g, i in number.items()], F.lit(None).cast("int"))
    return grouped.select("vin", *FEATURES, pattern.alias("pattern"))
