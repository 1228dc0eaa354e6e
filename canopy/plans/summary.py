"""Jobs over the summary sink's change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import changes as C
from canopy.operators.decode import decode_frames
from canopy.sources.tables import read_table


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "summary_changes")


def current_summary_of(spark: SparkSession, folder: str) -> DataFrame:
    return C.current_summary(_changes(spark, folder))


def summary_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current summary preview, newest windows first."""
    return C.summary_preview(current_summary_of(spark, folder))


def summary_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current summary, rounded, newest windows first."""
    return C.summary_report(_changes(spark, folder))


def summary_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current summary, all columns, newest windows first."""
    return C.summary_listing(current_summary_of(spark, folder))


def latest_summary_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest rows of the current summary."""
    return C.summary_listing(current_summary_of(spark, folder), n=10)


def hourly_summary_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current summary rolled up to hours."""
    return C.hourly_rollup(current_summary_of(spark, folder))


def summary_change_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each summary row evolved in the sink."""
    return C.change_history(_changes(spark, folder))


def reconcile_summary_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary windows whose counts differ from a recount of the frames."""
    decoded = decode_frames(read_table(spark, folder, "can_frames"))
    return C.reconcile_counts(current_summary_of(spark, folder), decoded)


def summary_measure_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summary measures that differ from a recomputation over the frames."""
    decoded = decode_frames(read_table(spark, folder, "can_frames"))
    return C.measure_drift(current_summary_of(spark, folder), decoded)
