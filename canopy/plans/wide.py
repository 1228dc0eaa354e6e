"""Report jobs over the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import reports
from canopy.sources.tables import read_table


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wide_rows")


def fleet_overview_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row fleet statistics."""
    return reports.fleet_overview(_wide(spark, folder))


def speed_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Speed distribution in 10 km/h buckets."""
    return reports.speed_histogram(_wide(spark, folder))


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row data-quality report."""
    return reports.quality_report(_wide(spark, folder))


def signal_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of speed, engine speed and fuel, one row each."""
    return reports.signal_profile(_wide(spark, folder))


def throughput_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per second over the time range and the implied data rates."""
    return reports.throughput_estimate(_wide(spark, folder))


def latest_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 newest positions."""
    return reports.latest_positions(_wide(spark, folder))


def speed_rpm_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5,000 oldest speed and engine-speed pairs."""
    return reports.speed_rpm_pairs(_wide(spark, folder))


def speed_rpm_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation and regression line of engine speed on speed."""
    return reports.speed_rpm_correlation(_wide(spark, folder))


def fill_rates_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate of every signal per hour."""
    return reports.fill_rates_by_hour(_wide(spark, folder))
