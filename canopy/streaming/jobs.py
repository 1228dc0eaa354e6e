"""The streaming jobs.

Each ``start_*`` function starts (or reuses, when a query of the same name
is running) one or more streaming queries and returns them.  Paths are
arguments: the source folder, the target table folder(s) and a checkpoint
folder per query; all must be on storage every executor can reach.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.functions.time import millis_to_timestamp
from canopy.operators.decode import decode_frames
from canopy.operators.summary import event_time_window_summary, window_summary
from canopy.operators.traffic import with_arrival_rate
from canopy.operators.validate import VALIDATION_COLUMNS, validate_frames_keep_payload
from canopy.operators.vehicles import braking_candidates
from canopy.sources.tables import ensure_dir
from canopy.sources.upsert import BatchFolders, UpsertTable
from canopy.streaming.schemas import BRAKING, DECODED, QUARANTINE, SENSOR_COUNTS, SUMMARY, VEHICLE_STATE
from canopy.streaming.sources import read_frame_stream, read_record_stream, trigger_for

SUMMARY_KEYS = ("window_start", "sensor_type")
DECODE_COMMIT_EVERY = 10
SUMMARY_COMMIT_EVERY = 20


def _active(spark: SparkSession, name: str | None) -> StreamingQuery | None:
    if not name:
        return None
    for q in spark.streams.active:
        if q.name == name:
            return q
    return None


def start_append(df: DataFrame, target: str, checkpoint: str, trigger: dict,
            name: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    running = _active(df.sparkSession, name)
    if running is not None:
        return running
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start(target)


def start_upsert(df: DataFrame, table: UpsertTable, checkpoint: str, trigger: dict,
            name: str | None = None) -> StreamingQuery:
    """Update-mode aggregate into a replay-safe keyed table (one folder per micro-batch)."""
    running = _active(df.sparkSession, name)
    if running is not None:
        return running

    def write(changed: DataFrame, batch_id: int) -> None:
        table.write_batch(changed, batch_id)

    writer = (df.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def summary_table(path: str) -> UpsertTable:
    return UpsertTable(path, SUMMARY_KEYS)


# ------------------------------------------------------------------ decode

def start_decode_append(spark: SparkSession, source: str, target: str, checkpoint: str,
                        commit_every: int = DECODE_COMMIT_EVERY, trigger: dict | None = None,
                        name: str | None = None, max_files_per_trigger: int | None = None,
                        records: bool = False) -> StreamingQuery:
    """Decode the frame stream and append decoded rows to ``target``.

    The arrival stamp is the stored ``processed_at``, so a replay of the same
    input gives the same rows; the file sink's log makes the output exactly once.
    With ``records``, the source holds published (key, value) records, which are
    stamped as they arrive.
    """
    read = read_record_stream if records else read_frame_stream
    frames = read(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_append(decode_frames(frames), target, checkpoint, trigger_for(commit_every, trigger), name)


def read_decoded_stream(spark: SparkSession, decoded_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a decoded table written by :func:`start_decode_append`."""
    return read_frame_stream(spark, decoded_dir, DECODED, max_files_per_trigger)


# ------------------------------------------------------------------ summary

def start_summary_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                         commit_every: int = SUMMARY_COMMIT_EVERY, trigger: dict | None = None,
                         name: str | None = None, from_decoded: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the one-minute arrival-window summary up to date in ``target``.

    No watermark: state is kept for every window (a few rows per minute), and
    each micro-batch upserts the windows it changed.  ``source`` holds raw
    frames, or decoded rows when ``from_decoded``.
    """
    if from_decoded:
        decoded = read_decoded_stream(spark, source, max_files_per_trigger)
    else:
        decoded = decode_frames(read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return start_upsert(window_summary(decoded), summary_table(target), checkpoint,
                   trigger_for(commit_every, trigger), name)


def read_summary(spark: SparkSession, target: str) -> DataFrame:
    return summary_table(target).read(spark, SUMMARY)


@dataclass
class PipelinePaths:
    """Folders of the streaming pipeline."""

    source: str
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def decoded(self) -> str:
        return f"{self.root}/decoded"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    def checkpoint(self, part: str) -> str:
        return f"{self.root}/_checkpoints/{part}"


def start_decode_and_summary(spark: SparkSession, paths: PipelinePaths, trigger: dict | None = None,
                             prefix: str = "canopy", max_files_per_trigger: int | None = None,
                             records: bool = False) -> list[StreamingQuery]:
    """Start the whole job: decode into an append table, and the summary fed from it.

    The summary reads the decoded table as a stream, so both see the same
    ``processed_at``.  Calling again while the queries run returns them;
    after a stop, each part resumes from its own checkpoint.  Queries are named
    after their root folder, so pipelines with other folders run beside each other.
    """
    decode = start_decode_append(spark, paths.source, paths.decoded, paths.checkpoint("decoded"),
                                 trigger=trigger, name=f"{prefix}_decode {paths.root}",
                                 max_files_per_trigger=max_files_per_trigger, records=records)
    if trigger and trigger.get("availableNow"):
        decode.awaitTermination()
    ensure_dir(spark, paths.decoded)  # the summary's source must exist before its first listing
    summary = start_summary_upsert(spark, paths.decoded, paths.summary, paths.checkpoint("summary"),
                                   trigger=trigger, name=f"{prefix}_summary {paths.root}", from_decoded=True,
                                   max_files_per_trigger=max_files_per_trigger)
    return [decode, summary]


def start_layered(spark: SparkSession, paths: PipelinePaths, trigger: dict | None = None,
                  prefix: str = "canopy_layered", max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Raw layer (original bytes kept for reprocessing), then decoded and summary layers.

    The decoded and summary layers read only the raw layer, so either can be
    rebuilt from it with the same result.
    """
    frames = read_frame_stream(spark, paths.source, max_files_per_trigger=max_files_per_trigger)
    raw = start_append(frames.select("seq", "vin", "payload", "processed_at"), paths.raw,
                  paths.checkpoint("raw"), trigger_for(DECODE_COMMIT_EVERY, trigger), f"{prefix}_raw {paths.root}")
    if trigger and trigger.get("availableNow"):
        raw.awaitTermination()
    ensure_dir(spark, paths.raw)
    rest = start_decode_and_summary(spark, PipelinePaths(paths.raw, paths.root), trigger, prefix,
                                    max_files_per_trigger)
    return [raw, *rest]


# ------------------------------------------------------------------ quality

def start_validate_quarantine(spark: SparkSession, source: str, clean: str, quarantine: str,
                              checkpoint: str, trigger: dict | None = None, name: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route invalid frames with reasons to ``quarantine`` and decoded valid frames to ``clean``.

    One pass over the stream: each micro-batch is validated once, kept in memory
    or on disk while both outputs are written (``max_files_per_trigger`` bounds it), and written to replay-safe batch
    folders, so every input row lands in exactly one of the two tables even
    when a micro-batch is retried.
    """
    name = name or f"canopy_validate {checkpoint}"
    running = _active(spark, name)
    if running is not None:
        return running
    clean_table, quarantine_table = BatchFolders(clean), BatchFolders(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_frames_keep_payload(batch).persist()
        try:
            quarantine_table.write_batch(
                checked.where(~F.col("is_valid")).select(*VALIDATION_COLUMNS), batch_id)
            clean_table.write_batch(decode_frames(checked.where(F.col("is_valid"))), batch_id)
        finally:
            checked.unpersist()

    return (read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
            .writeStream.foreachBatch(write).queryName(name).option("checkpointLocation", checkpoint)
            .trigger(**trigger_for(DECODE_COMMIT_EVERY, trigger)).start())


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return BatchFolders(quarantine).read(spark, QUARANTINE)


def read_clean(spark: SparkSession, clean: str) -> DataFrame:
    return BatchFolders(clean).read(spark, DECODED)


def start_dedupe(spark: SparkSession, source: str, target: str, checkpoint: str,
                 trigger: dict | None = None, name: str | None = None,
                 within: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the first-seen row of every ``seq``; seen values are kept in state across restarts.

    Exact by default, so state holds every seq seen.  With ``within`` (a
    duration), copies are only recognised while they arrive within that time
    of each other and state is evicted after it -- bounded state for streams
    whose redeliveries are known to come soon.
    """
    frames = read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger).select(
        "seq", "vin", "payload", "processed_at")
    if within:
        deduped = frames.withWatermark("processed_at", within).dropDuplicatesWithinWatermark(["seq"])
    else:
        deduped = frames.dropDuplicates(["seq"])
    return start_append(deduped, target, checkpoint, trigger_for(DECODE_COMMIT_EVERY, trigger), name)


# ------------------------------------------------------------------ event time

def start_event_time_summary(spark: SparkSession, source: str, target: str, checkpoint: str,
                             width: str = "5 minutes", trigger: dict | None = None,
                             name: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Five-minute event-time summary, revised in place however late a frame arrives."""
    decoded = decode_frames(read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return start_upsert(event_time_window_summary(decoded, width), summary_table(target), checkpoint,
                   trigger_for(SUMMARY_COMMIT_EVERY, trigger), name)


def start_event_time_summary_watermark(spark: SparkSession, source: str, target: str, rejects: str,
                                       checkpoint: str, width: str = "5 minutes",
                                       lateness: str = "10 minutes", max_clock_ahead: str = "5 minutes",
                                       trigger: dict | None = None,
                                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Event-time summary that closes each window ``lateness`` after it ends and emits it once.

    Frames later than the bound are dropped, and windows still open when the
    stream stops are emitted after it goes on.  A clock set in the future would
    move the watermark and close every open window early, so frames stamped more
    than ``max_clock_ahead`` after their own arrival, and frames without a
    readable time, go to the ``rejects`` table with the ``reason``.
    """
    decoded = decode_frames(read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    timed = decoded.withColumn("event_time", millis_to_timestamp("ts_ms"))
    ahead = F.col("event_time") > F.col("processed_at") + F.expr(f"INTERVAL {max_clock_ahead}")
    reason = F.when(F.col("event_time").isNull(), "no event time").when(ahead, "clock ahead of arrival")
    summary = window_summary(timed.where(reason.isNull()), width=width, time_col="event_time", watermark=lateness)
    every = trigger_for(SUMMARY_COMMIT_EVERY, trigger)
    return [start_append(summary, target, f"{checkpoint}/summary", every),
            start_append(timed.withColumn("reason", reason).where("reason IS NOT NULL").drop("event_time"),
                    rejects, f"{checkpoint}/rejects", every)]


# ------------------------------------------------------------------ state

LATEST_STATE_SENSORS = (("SPEED", ("speed_kmh",)), ("RPM", ("rpm",)), ("FUEL", ("fuel_pct",)),
                        ("GPS", ("latitude", "longitude")))


def vehicle_latest_state(decoded: DataFrame) -> DataFrame:
    """Per vin: the newest event time and each signal from its sensor's newest frame.

    Newest means greatest (ts_ms, seq, processed_at); one ``max`` over a
    struct per sensor, so it runs as a streaming aggregate in update mode.
    """
    known = decoded.where(F.col("sensor_type").isin([s for s, _ in LATEST_STATE_SENSORS]))
    picks = [F.max(F.when(F.col("sensor_type") == sensor,
                          F.struct("ts_ms", "seq", "processed_at", *cols))).alias(f"_{sensor}")
             for sensor, cols in LATEST_STATE_SENSORS]
    grouped = known.groupBy("vin").agg(F.max("ts_ms").alias("last_ts_ms"), *picks)
    return grouped.select("vin", "last_ts_ms",
                          *[F.col(f"_{sensor}.{c}").alias(c)
                            for sensor, cols in LATEST_STATE_SENSORS for c in cols])


def start_vehicle_latest_state(spark: SparkSession, source: str, target: str, checkpoint: str,
                               trigger: dict | None = None, name: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each vehicle's latest speed, engine speed, fuel and position up to date."""
    decoded = decode_frames(read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return start_upsert(vehicle_latest_state(decoded), UpsertTable(target, ["vin"]), checkpoint,
                   trigger_for(SUMMARY_COMMIT_EVERY, trigger), name)


def sensor_running_counts(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("sensor_type").agg(
        F.count(F.lit(1)).alias("frames"), F.min("processed_at").alias("first_arrival"),
        F.max("processed_at").alias("last_arrival"))


def start_sensor_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        trigger: dict | None = None, name: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep running frame counts and first/last arrival per sensor."""
    decoded = decode_frames(read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    return start_upsert(sensor_running_counts(decoded), UpsertTable(target, ["sensor_type"]), checkpoint,
                   trigger_for(SUMMARY_COMMIT_EVERY, trigger), name)


def read_sensor_counts(spark: SparkSession, target: str) -> DataFrame:
    return with_arrival_rate(UpsertTable(target, ["sensor_type"]).read(spark, SENSOR_COUNTS))


def read_vehicle_state(spark: SparkSession, target: str) -> DataFrame:
    return UpsertTable(target, ["vin"]).read(spark, VEHICLE_STATE)


# ------------------------------------------------------------------ alerts

HARSH_BRAKING = -4.0


def start_harsh_braking_alerts(spark: SparkSession, source: str, target: str, checkpoint: str,
                               harsh: float = HARSH_BRAKING, trigger: dict | None = None,
                               name: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of harsh brakings by vehicle and event time.

    An alert appears with the acceleration frame; speed and position are filled
    in whenever their frames arrive.  As they may come however late, state
    holds every vehicle's event times: keep it in RocksDB (see ``build_session``).
    """
    frames = read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_upsert(braking_candidates(frames, harsh), UpsertTable(target, ["vin", "ts_ms"]), checkpoint,
                   trigger_for(DECODE_COMMIT_EVERY, trigger), name)


def read_harsh_braking_alerts(spark: SparkSession, target: str, harsh: float = HARSH_BRAKING) -> DataFrame:
    """The alerts that hold by the newest acceleration frame."""
    return UpsertTable(target, ["vin", "ts_ms"]).read(spark, BRAKING).where(F.col("accel_x") <= harsh)
