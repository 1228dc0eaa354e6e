"""The one-minute summary as kept by its upsert sink.

The sink receives change rows; the current summary holds, per
(window_start, sensor_type), the row of the highest commit, then the highest
change id.  Retried copies of a change row are identical, so they count once
without any extra step.  All of these are aggregates keyed by window and
sensor, a few rows per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.time import span_seconds, utc_hour_start
from canopy.operators.summary import window_summary

KEY = ("window_start", "sensor_type")
MEASURES = ("avg_speed_kmh", "max_speed_kmh", "avg_rpm", "min_fuel_pct")


def current_summary(changes: DataFrame, as_double: bool = True) -> DataFrame:
    """The latest row per key; measures converted to the nearest double unless ``as_double`` is off."""
    latest = F.max_by(F.struct("window_end", "frame_count", *MEASURES),
                      F.struct("commit_id", "change_id")).alias("_row")
    rows = changes.groupBy(*KEY).agg(latest)
    measures = [F.col(f"_row.{m}").cast("double").alias(m) if as_double else F.col(f"_row.{m}")
                for m in MEASURES]
    return rows.select("window_start", "_row.window_end", "sensor_type", "_row.frame_count", *measures)


def summary_preview(summary: DataFrame) -> DataFrame:
    """window_start, sensor_type, frame_count and the two means, newest windows first."""
    return (summary.select("window_start", "sensor_type", "frame_count", "avg_speed_kmh", "avg_rpm")
            .orderBy(F.desc("window_start"), F.asc("sensor_type")))


def summary_report(changes: DataFrame) -> DataFrame:
    """The current summary without window_end, measures rounded half up from the stored decimals."""
    return rounded_report(current_summary(changes, as_double=False))


def rounded_report(current: DataFrame) -> DataFrame:
    """:func:`summary_report` over a summary that is current already."""
    rounded = {"avg_speed_kmh": 2, "max_speed_kmh": 2, "avg_rpm": 0, "min_fuel_pct": 1}
    return (current.select("window_start", "sensor_type", "frame_count",
                           *[F.round(F.col(c).cast("decimal(28,10)"), k).cast("double").alias(c) for c, k in rounded.items()])
            .orderBy(F.desc("window_start"), F.asc("sensor_type")))


def summary_listing(summary: DataFrame, n: int | None = None) -> DataFrame:
    """All eight columns, newest windows first, sensors in name order; the first ``n`` if given."""
    ordered = summary.orderBy(F.desc("window_start"), F.asc("sensor_type"))
    return ordered.limit(n) if n is not None else ordered


def hourly_rollup(summary: DataFrame) -> DataFrame:
    """Minute rows rolled up to hours per sensor, means weighted by frame_count."""
    hour = utc_hour_start("window_start")

    def weighted(c: str):
        present = F.col(c).isNotNull()
        num = F.sum(F.when(present, F.col(c) * F.col("frame_count")))
        den = F.sum(F.when(present, F.col("frame_count")))
        return F.try_divide(num, den.cast("double"))

    grouped = summary.groupBy(hour.alias("hour_start"), "sensor_type").agg(
        F.sum("frame_count").alias("frame_count"),
        weighted("avg_speed_kmh").alias("avg_speed_kmh"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        weighted("avg_rpm").alias("avg_rpm"),
        F.min("min_fuel_pct").alias("min_fuel_pct"))
    return grouped.select("hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
                          "sensor_type", "frame_count", "avg_speed_kmh", "max_speed_kmh", "avg_rpm",
                          "min_fuel_pct")


def change_history(changes: DataFrame) -> DataFrame:
    """Per key: revisions, first and last commit time, final count and settling time."""
    grouped = changes.groupBy(*KEY).agg(
        F.count_distinct("change_id").alias("revisions"),
        F.min("committed_at").alias("first_commit_at"),
        F.max("committed_at").alias("last_commit_at"),
        F.max_by(F.struct("frame_count", "window_end"), F.struct("commit_id", "change_id")).alias("_final"))
    return grouped.select(*KEY, "revisions", "first_commit_at", "last_commit_at",
                          F.col("_final.frame_count").alias("final_frame_count"),
                          span_seconds(F.col("_final.window_end"), F.col("last_commit_at")).alias("settle_s"))


def reconcile_counts(summary: DataFrame, decoded: DataFrame) -> DataFrame:
    """Keys whose stored frame_count differs from a recount, or that one side lacks."""
    stored = summary.select(*KEY, F.col("frame_count").alias("summary_frames"))
    recount = window_summary(decoded).select(*KEY, F.col("frame_count").alias("recounted_frames"))
    both = stored.join(recount, list(KEY), "full_outer")
    differs = (F.col("summary_frames").isNull() | F.col("recounted_frames").isNull()
               | (F.col("summary_frames") != F.col("recounted_frames")))
    return both.where(differs).select(
        *KEY, "summary_frames", "recounted_frames",
        (F.col("summary_frames") - F.col("recounted_frames")).alias("difference"))


DRIFT_TOLERANCE = 1e-6


def measure_drift(summary: DataFrame, decoded: DataFrame, tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Per window and sensor on both sides: measures whose stored value differs from a recount.

    One row per (window_start, sensor_type, measure) where the stored and the
    recomputed value differ by more than ``tolerance`` relative to the
    recomputed one, or where exactly one of them is NULL.  Extends
    :func:`reconcile_counts` from counts to the four measures.
    """
    stored = summary.select(*KEY, *[F.col(m).cast("double").alias(f"s_{m}") for m in ("frame_count",) + MEASURES])
    recount = window_summary(decoded).select(
        *KEY, *[F.col(m).cast("double").alias(f"r_{m}") for m in ("frame_count",) + MEASURES])
    both = stored.join(recount, list(KEY))
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"s_{m}").alias("stored"),
                              F.col(f"r_{m}").alias("recomputed"))
                     for m in ("frame_count",) + MEASURES])
    long = both.select(*KEY, F.inline(rows))
    apart = F.abs(F.col("stored") - F.col("recomputed")) > F.lit(tolerance) * F.greatest(
        F.lit(1.0), F.abs(F.col("recomputed")))
    one_null = F.col("stored").isNull() != F.col("recomputed").isNull()
    return (long.where(apart | one_null)
            .select(*KEY, "measure", "stored", "recomputed",
                    (F.col("stored") - F.col("recomputed")).alias("difference")))
