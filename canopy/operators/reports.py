"""Reports over the wide table (one row per aligned reading).

Each report is one aggregate pass; none shuffles more than its (few) groups.
Means are exact: each double counts as its shortest decimal form and the
mean is rounded half up once (see :mod:`canopy.functions.numeric`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.functions.numeric import exact_rounded_mean, ratio_pct
from canopy.functions.time import span_seconds, utc_hour_start

# Signal profile rows: label, column, decimal places.
PROFILE_METRICS = (("Speed (km/h)", "speed_kmh", 2), ("RPM", "rpm", 0), ("Fuel (%)", "fuel_pct", 1))

FRAME_BYTES = 20
FRAMES_PER_ROW = 6
MIB = 1024 * 1024


def fleet_overview(wide: DataFrame) -> DataFrame:
    """One row: record count, time range and rounded fleet means."""
    return wide.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("event_time").alias("oldest_event"),
        F.max("event_time").alias("latest_event"),
        exact_rounded_mean("speed_kmh", 2).alias("avg_speed_kmh"),
        exact_rounded_mean("rpm", 0).alias("avg_rpm"),
        exact_rounded_mean("fuel_pct", 1).alias("avg_fuel_pct"),
        exact_rounded_mean("latitude", 5).alias("avg_lat"),
        exact_rounded_mean("longitude", 5).alias("avg_lon"))


def speed_histogram(wide: DataFrame, column: str = "speed_kmh", width: int = 10) -> DataFrame:
    """Rows per ``width``-wide bucket of ``column``, ascending; NULLs and empty buckets omitted."""
    bucket = (F.floor(F.col(column) / F.lit(width)) * F.lit(width)).cast("long")
    return (wide.where(F.col(column).isNotNull())
            .groupBy(bucket.alias("speed_bucket")).agg(F.count(F.lit(1)).alias("count"))
            .orderBy("speed_bucket"))


def quality_report(wide: DataFrame) -> DataFrame:
    """One row: count, time range, duration in minutes and fill rates of the main signals."""
    stats = wide.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count("speed_kmh").alias("_speed"), F.count("rpm").alias("_rpm"),
        F.count("fuel_pct").alias("_fuel"), F.count("latitude").alias("_gps"))
    seconds = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    # half up to one place of seconds / 60, on integers: floor((20 s + 60) / 120) / 10
    tenths = F.floor((seconds * F.lit(20) + F.lit(60)) / F.lit(120))
    total = F.col("total_records")
    return stats.select(
        "total_records", "first_event", "last_event",
        (tenths.cast("double") / F.lit(10.0)).alias("duration_min"),
        ratio_pct(F.col("_speed"), total, 1).alias("speed_fill_pct"),
        ratio_pct(F.col("_rpm"), total, 1).alias("rpm_fill_pct"),
        ratio_pct(F.col("_fuel"), total, 1).alias("fuel_fill_pct"),
        ratio_pct(F.col("_gps"), total, 1).alias("gps_fill_pct"))


def signal_profile(wide: DataFrame) -> DataFrame:
    """Three rows (speed, engine speed, fuel): samples, min, mean, max and sample stddev, rounded.

    One scan computes all three profiles; ``inline`` then turns the one-row
    result into three rows, so an empty table still gives three rows.
    """
    aggs: list[Column] = []
    for label, col, places in PROFILE_METRICS:
        aggs += [F.count(col).alias(f"{col}_n"),
                 F.round(F.min(col), places).alias(f"{col}_min"),
                 exact_rounded_mean(col, places).alias(f"{col}_avg"),
                 F.round(F.max(col), places).alias(f"{col}_max"),
                 F.round(F.stddev_samp(col), places).alias(f"{col}_sd")]
    one = wide.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(f"{col}_n").alias("samples"),
                 F.col(f"{col}_min").cast("double").alias("min_val"),
                 F.col(f"{col}_avg").cast("double").alias("avg_val"),
                 F.col(f"{col}_max").cast("double").alias("max_val"),
                 F.when(F.col(f"{col}_n") > 1, F.col(f"{col}_sd")).cast("double").alias("stddev_val"))
        for label, col, _ in PROFILE_METRICS])
    return one.select(F.inline(rows))


def throughput_estimate(wide: DataFrame, frame_bytes: int = FRAME_BYTES,
                        frames_per_row: int = FRAMES_PER_ROW) -> DataFrame:
    """One row: rows per second over the time range, and implied MiB/min and TiB/day."""
    stats = wide.agg(F.count(F.lit(1)).alias("total_records"),
                     F.min("event_time").alias("first_event"),
                     F.max("event_time").alias("last_event"))
    duration = span_seconds(F.col("first_event"), F.col("last_event"))
    rps = F.when(F.col("duration_s") > 0, F.col("total_records") / F.col("duration_s"))
    mb_per_min = F.col("rows_per_s") * F.lit(frame_bytes * frames_per_row * 60) / F.lit(MIB)
    return (stats.withColumn("duration_s", duration)
            .withColumn("rows_per_s", rps)
            .withColumn("mb_per_min", mb_per_min)
            .withColumn("tb_per_day", F.col("mb_per_min") * F.lit(1440) / F.lit(MIB)))


def latest_positions(wide: DataFrame, n: int = 10_000) -> DataFrame:
    """The ``n`` newest positions (both coordinates present), for a map."""
    located = wide.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (located.orderBy(F.desc("event_time"), F.asc("latitude"), F.asc("longitude")).limit(n)
            .select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "event_time"))


def speed_rpm_pairs(wide: DataFrame, n: int = 5_000) -> DataFrame:
    """The ``n`` oldest (speed, engine speed) pairs, for a scatter plot."""
    pairs = wide.where(F.col("speed_kmh").isNotNull() & F.col("rpm").isNotNull())
    return (pairs.orderBy(F.asc("event_time"), F.asc("speed_kmh"), F.asc("rpm")).limit(n)
            .select("event_time", "speed_kmh", "rpm"))


def speed_rpm_correlation(wide: DataFrame) -> DataFrame:
    """Pearson correlation of speed and engine speed, and the least-squares line."""
    pairs = wide.where(F.col("speed_kmh").isNotNull() & F.col("rpm").isNotNull())
    stats = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                      F.covar_samp("speed_kmh", "rpm").alias("_cov"),
                      F.var_samp("speed_kmh").alias("_vx"), F.var_samp("rpm").alias("_vy"),
                      F.avg("speed_kmh").alias("_mx"), F.avg("rpm").alias("_my"))
    enough = F.col("pairs") >= 2
    slope = F.when(enough & (F.col("_vx") > 0), F.col("_cov") / F.col("_vx"))
    corr = F.when(enough & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.select("pairs", corr.alias("correlation"), slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


FILL_COLUMNS = (("speed_fill_pct", "speed_kmh"), ("rpm_fill_pct", "rpm"), ("fuel_fill_pct", "fuel_pct"),
                ("gps_fill_pct", "latitude"), ("accel_fill_pct", "accel_hex"),
                ("battery_fill_pct", "battery_hex"))


def fill_rates_by_hour(wide: DataFrame) -> DataFrame:
    """Per UTC hour of event time: rows and the fill rate of every signal."""
    counts = wide.groupBy(utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count(c).alias(f"_{name}") for name, c in FILL_COLUMNS])
    return counts.select("hour_start", "total_records",
                         *[ratio_pct(F.col(f"_{name}"), F.col("total_records"), 1).alias(name)
                           for name, _ in FILL_COLUMNS])


def output_status(raw: DataFrame, decoded: DataFrame, summary: DataFrame) -> DataFrame:
    """One row for each table a decode-and-summary stream maintains: how much it holds and lacks.

    The decoded table lacks the source frames not yet decoded; the summary lacks
    the decoded frames of its sensors that no window counts yet.  Both are zero
    once the stream has caught up.
    """
    one, none = F.lit(1), F.lit(0).cast("long")
    never = F.lit(None).cast("timestamp")

    def row(name: str, rows, frames, first, last, due):
        return F.struct(F.lit(name).alias("table_name"), rows.alias("rows"), frames.alias("frames"),
                        first.alias("first_arrival"), last.alias("last_arrival"), due.alias("_due"))

    n = F.count(one)
    summed = F.count(F.when(F.col("sensor_type").isin(list(S.SUMMARY_SENSORS)), one))
    parts = [
        raw.agg(F.array(row("decoded", none, none, never, never, n)).alias("_rows")),
        decoded.agg(F.array(row("decoded", n, n, F.min("processed_at"), F.max("processed_at"), none),
                            row("summary", none, none, never, never, summed)).alias("_rows")),
        summary.agg(F.array(row("summary", n, F.coalesce(F.sum("frame_count"), none), F.min("window_start"),
                                F.max("window_start"), none)).alias("_rows")),
    ]
    return (reduce(DataFrame.union, parts).select(F.inline("_rows")).groupBy("table_name")
            .agg(F.sum("rows").alias("rows"), F.sum("frames").alias("frames"), F.min("first_arrival").alias("first_arrival"),
                 F.max("last_arrival").alias("last_arrival"), (F.sum("_due") - F.sum("frames")).alias("missing_frames")))
