"""Jobs over the raw frame table: decode, validate, align, summarise, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import run_dir
from canopy.operators import align, decode, summary, traffic, validate
from canopy.sources.tables import read_table, spread


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "can_frames"))


def _decoded(spark: SparkSession, folder: str, keep=("seq", "vin")) -> DataFrame:
    return decode.decode_frames(_frames(spark, folder), keep=keep)


def decode_frames_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw frame decoded into timestamp, id, label, hex views and five signals."""
    return decode.decode_frames(_frames(spark, folder))


def decode_frames_all_signals_job(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`decode_frames_job`, plus acceleration and battery signals."""
    return decode.decode_frames_all_signals(_frames(spark, folder))


def decode_signals_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per decoded signal value, driven by the ``can_signals`` dictionary."""
    return decode.decode_signals_long(_frames(spark, folder), read_table(spark, folder, "can_signals"))


def validate_frames_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every raw frame with the layout rules it breaks, routed to clean and quarantine outputs.

    One pass writes the checked frames partitioned by validity:
    ``is_valid=true`` is the clean output, ``is_valid=false`` the quarantine
    with the reasons.  Returns the validation rows as written.
    """
    target = target or f"{run_dir(spark, 'validate')}/checked"
    checked = validate.validate_frames_keep_payload(_frames(spark, folder))
    validate.route_frames(checked, target)
    # the schema is given, as an empty table leaves no file to read it from
    written = spark.read.schema(checked.schema).parquet(target).withColumn("is_valid", F.col("is_valid").cast("boolean"))
    return written.select(*validate.VALIDATION_COLUMNS)


def window_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute arrival-window summary of speed, engine speed and fuel, in batch."""
    return summary.window_summary(_decoded(spark, folder))


def event_time_window_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute event-time summary; late frames count in their own window."""
    return summary.event_time_window_summary(_decoded(spark, folder))


def vehicle_minute_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-vehicle one-minute event-time summary."""
    return summary.vehicle_minute_summary(_decoded(spark, folder))


def pivot_by_ordinal_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows pairing the n-th frame of each sensor (the original batch pivot)."""
    decoded = _decoded(spark, folder, keep=("seq", "vin", "payload"))
    return align.pivot_by_ordinal(decoded)


def pivot_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows per (vin, ts_ms), missing sensors NULL."""
    return align.pivot_by_key(_decoded(spark, folder))


def missing_frame_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Readings (vin, ts_ms) that lack some sensors' frames."""
    return align.missing_frame_report(_decoded(spark, folder))


def dedupe_frames_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table without redelivered and repeated frames (first arrival kept)."""
    return traffic.dedupe_frames(_frames(spark, folder))


def redelivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: frames and repeats."""
    return traffic.redelivery_report(_frames(spark, folder))


def frame_error_rates_by_vehicle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle: malformed-frame counts by rule and the invalid share."""
    return traffic.frame_error_rates_by_vehicle(_frames(spark, folder))


def top_vehicles_by_frames_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vehicles sending the most frames, with their share."""
    return traffic.top_vehicles_by_frames(_frames(spark, folder))


def arrival_lag_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of arrival lag behind event time."""
    return traffic.arrival_lag_profile(_decoded(spark, folder))


def vehicle_last_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Last known position of every vehicle."""
    return traffic.vehicle_last_position(_decoded(spark, folder))


def throughput_by_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, bytes and vehicles per arrival minute."""
    return traffic.throughput_by_minute(_frames(spark, folder))


def out_of_range_signals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded values outside the dictionary's plausible ranges."""
    return traffic.out_of_range_signals(_frames(spark, folder), read_table(spark, folder, "can_signals"))


def approx_active_vehicles_per_minute_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct vehicles per arrival minute."""
    return traffic.approx_active_vehicles_per_minute(_frames(spark, folder))


def approx_speed_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate speed percentiles per arrival minute."""
    return traffic.approx_speed_quantiles(_decoded(spark, folder))


def sensor_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Frames and arrival rate per sensor."""
    return traffic.sensor_counts(_decoded(spark, folder))


def latest_frames_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest decoded frames."""
    return traffic.latest_frames(_decoded(spark, folder))


def clock_fault_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles whose event clocks are unset or ahead of arrival."""
    return traffic.clock_fault_report(_decoded(spark, folder))


def sensor_dropout_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that went silent: event-time gaps over a minute per vehicle and sensor."""
    return align.sensor_dropout_report(_decoded(spark, folder))
