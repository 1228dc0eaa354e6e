"""Streaming jobs run once over everything available (``availableNow``).

Each function starts its streaming queries on the frame table of a data-set
folder, waits until all input has been processed, and returns a batch read
of the table the job maintains.  In production the same ``start_*`` calls
run continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from canopy import signals as S
from canopy.config import run_dir
from canopy.operators.changes import summary_preview
from canopy.operators.reports import output_status
from canopy.operators.traffic import latest_frames
from canopy.plans.readings import replay_readings_to_stream_job
from canopy.sources.compaction import TARGET_FILE_BYTES, CompactedTable
from canopy.sources.tables import read_table, table_path
from canopy.streaming import jobs as J
from canopy.streaming import charging, silence
from canopy.streaming.schemas import DECODED, SUMMARY

ONCE = {"availableNow": True}


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _source(folder: str) -> str:
    return table_path(folder, "can_frames")


def stream_decode_append_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Decoded table appended by the streaming decoder."""
    root = root or run_dir(spark, "stream-decode")
    _wait(J.start_decode_append(spark, _source(folder), f"{root}/decoded", f"{root}/_checkpoint",
                                trigger=ONCE))
    return spark.read.schema(DECODED).parquet(f"{root}/decoded")


def compact_decoded_table(spark: SparkSession, decoded: str, root: str, append: Callable[[], None] | None = None,
                          target_bytes: int = TARGET_FILE_BYTES, grace: float = 0.0) -> DataFrame:
    """Merge the files of the decoded table hour by hour; returns each hour's rows and files before and after.

    ``append`` runs the decode stream first, if this process is to run it: the
    files it leaves are then deleted ``grace`` seconds after their rows have moved.
    Readers find the table through :class:`canopy.sources.compaction.CompactedTable`.
    """
    table = CompactedTable(spark, decoded, root, DECODED, grace=grace)
    if append:
        table.own_appends(append)
    return table.compact(target_bytes)


def stream_summary_upsert_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Minute summary kept by the streaming aggregate."""
    root = root or run_dir(spark, "stream-summary")
    _wait(J.start_summary_upsert(spark, _source(folder), f"{root}/summary", f"{root}/_checkpoint",
                                 trigger=ONCE))
    return J.read_summary(spark, f"{root}/summary")


def stream_decode_and_summary_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Both parts of the streaming job; returns the final summary table."""
    paths = J.PipelinePaths(_source(folder), root or run_dir(spark, "stream-pipeline"))
    _wait(J.start_decode_and_summary(spark, paths, trigger=ONCE))
    return J.read_summary(spark, paths.summary)


def stream_published_records_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The live path end to end: publish readings as records, decode that stream, keep the summary.

    Returns the decoded table, one row per published record; the summary and
    the rejected readings lie beside it.
    """
    root = root or run_dir(spark, "stream-records")
    replay_readings_to_stream_job(spark, folder, f"{root}/records", f"{root}/rejects")
    paths = J.PipelinePaths(f"{root}/records", root)
    _wait(J.start_decode_and_summary(spark, paths, trigger=ONCE, records=True))
    return spark.read.schema(DECODED).parquet(paths.decoded).drop("seq")


def stream_output_status_job(spark: SparkSession, folder: str, root: str | None = None,
                             show: bool = True) -> DataFrame:
    """Size, time range and missing frames of the tables that the running stream maintains.

    With ``show``, also prints the newest decoded frames and summary rows.
    """
    paths = J.PipelinePaths(_source(folder), root or run_dir(spark, "stream-status"))
    _wait(J.start_decode_and_summary(spark, paths, trigger=ONCE))
    decoded = spark.read.schema(DECODED).parquet(paths.decoded)
    summary = J.read_summary(spark, paths.summary)
    if show:
        latest_frames(decoded).show(truncate=False)
        summary_preview(summary).show(truncate=False)
    return output_status(read_table(spark, folder, "can_frames"), decoded, summary)


def layered_stream_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw, decoded and summary layers; returns the raw layer."""
    paths = J.PipelinePaths(_source(folder), root or run_dir(spark, "stream-layered"))
    _wait(J.start_layered(spark, paths, trigger=ONCE))
    return spark.read.schema(S.RAW_FRAMES).parquet(paths.raw)


def stream_validate_quarantine_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine table of invalid frames (the clean table holds the decoded rest)."""
    root = root or run_dir(spark, "stream-validate")
    _wait(J.start_validate_quarantine(spark, _source(folder), f"{root}/clean", f"{root}/quarantine",
                                      f"{root}/_checkpoint", trigger=ONCE))
    return J.read_quarantine(spark, f"{root}/quarantine")


def stream_dedupe_frames_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Raw frames with redeliveries dropped, first-seen copy kept."""
    root = root or run_dir(spark, "stream-dedupe")
    _wait(J.start_dedupe(spark, _source(folder), f"{root}/deduped", f"{root}/_checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{root}/deduped")


def stream_event_time_summary_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Five-minute event-time summary revised as late frames arrive."""
    root = root or run_dir(spark, "stream-event-time")
    _wait(J.start_event_time_summary(spark, _source(folder), f"{root}/summary", f"{root}/_checkpoint",
                                     trigger=ONCE))
    return J.read_summary(spark, f"{root}/summary")


def stream_event_time_summary_watermark_job(spark: SparkSession, folder: str,
                                            root: str | None = None) -> DataFrame:
    """Five-minute event-time summary closed after a lateness bound, each window emitted once.

    Holds the windows closed so far: those within the bound of the newest event
    time are still open when the input ends.  ``rejects`` holds frames with
    clocks that cannot be right.
    """
    root = root or run_dir(spark, "stream-watermark")
    _wait(J.start_event_time_summary_watermark(spark, _source(folder), f"{root}/summary", f"{root}/rejects",
                                               f"{root}/_checkpoint", trigger=ONCE))
    return spark.read.schema(SUMMARY).parquet(f"{root}/summary")


def stream_vehicle_latest_state_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each vehicle's latest speed, engine speed, fuel and position."""
    root = root or run_dir(spark, "stream-state")
    _wait(J.start_vehicle_latest_state(spark, _source(folder), f"{root}/state", f"{root}/_checkpoint",
                                       trigger=ONCE))
    return J.read_vehicle_state(spark, f"{root}/state")


def stream_sensor_counts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running frame counts and arrival rates per sensor."""
    root = root or run_dir(spark, "stream-sensors")
    _wait(J.start_sensor_counts(spark, _source(folder), f"{root}/counts", f"{root}/_checkpoint",
                                trigger=ONCE))
    return J.read_sensor_counts(spark, f"{root}/counts")


def stream_harsh_braking_alerts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Harsh brakings with the vehicle's speed and position at that instant."""
    root = root or run_dir(spark, "stream-braking")
    _wait(J.start_harsh_braking_alerts(spark, _source(folder), f"{root}/alerts", f"{root}/_checkpoint", trigger=ONCE))
    return J.read_harsh_braking_alerts(spark, f"{root}/alerts")


def stream_silent_vehicle_alerts_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silences of vehicles, those that still go on included."""
    root = root or run_dir(spark, "stream-silence")
    _wait(silence.start_silent_vehicle_alerts(spark, _source(folder), f"{root}/alerts", f"{root}/_checkpoint", trigger=ONCE))
    return silence.read_silent_vehicle_alerts(spark, f"{root}/alerts")


def stream_charging_faults_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Low battery voltages within seconds of driving."""
    root = root or run_dir(spark, "stream-charging")
    _wait(charging.start_charging_faults(spark, _source(folder), f"{root}/faults", f"{root}/_checkpoint", trigger=ONCE))
    return charging.read_charging_faults(spark, f"{root}/faults")
