"""Batch ingestion: refresh the wide and summary tables, merge changes, backfill.

Nothing passes through the Spark driver: snapshots are read by the executors,
transformed, and written; counts are aggregates over the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.config import run_dir
from canopy.functions.time import utc_date, utc_hour
from canopy.operators.align import wide_from_snapshot
from canopy.operators.changes import KEY, MEASURES, current_summary
from canopy.operators.decode import decode_frames
from canopy.plans.tables import row_counts
from canopy.sources.sinks import replace_table, write_partitions
from canopy.sources.tables import read_table, spread
from canopy.sources.upsert import UpsertTable

ROWS_PER_SLICE = 500_000


def refresh_wide(snapshot: DataFrame, target: str) -> DataFrame:
    """Pair the snapshot's frames into wide rows and replace the table at ``target``.

    The written row count is observed while the table is written
    (``DataFrame.observe`` in the final stage, so each task counts once); the
    snapshot is counted by its own scan, since the numbering reads it twice
    (range sampling, then the shuffle) and an observation there would count
    rows twice.
    """
    print(f"snapshot rows: {snapshot.count()}")
    kept = Observation("wide")
    written = replace_table(wide_from_snapshot(snapshot).observe(kept, F.count(F.lit(1)).alias("rows")), target)
    print(f"wide rows written: {kept.get['rows']}")
    return written


def refresh_summary(changes: DataFrame, target: str) -> DataFrame:
    """Replace the summary table at ``target`` with the current summary (doubles)."""
    kept = Observation("summary")
    written = replace_table(current_summary(changes).observe(kept, F.count(F.lit(1)).alias("rows")), target)
    print(f"summary rows written: {kept.get['rows']}")
    return written


def refresh_wide_table_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Snapshot of the decoded view -> typed -> paired by ordinal -> wide table replaced."""
    snapshot = spread(read_table(spark, folder, "decoded_pull", schema=S.DECODED_PULL))
    return refresh_wide(snapshot, target or f"{run_dir(spark, 'wide')}/wide")


def refresh_summary_table_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current one-minute summary -> doubles -> summary table replaced."""
    changes = read_table(spark, folder, "summary_changes", schema=S.SUMMARY_CHANGES)
    return refresh_summary(changes, target or f"{run_dir(spark, 'summary')}/summary")


def catalog_ingest_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh both tables from independent snapshots, then count the written tables."""
    root = root or run_dir(spark, "ingest")
    wide = refresh_wide_table_job(spark, folder, f"{root}/wide")
    summary = refresh_summary_table_job(spark, folder, f"{root}/summary")
    return row_counts({"wide": wide, "summary": summary})


# ---------------------------------------------------------------- merge

def merge_changes(changes: DataFrame, table: UpsertTable) -> None:
    """Apply change rows to the keyed summary table; safe to replay, in any order and in parts.

    Per key the row of the highest commit, then change id, wins.  A change is
    passed over only if the table already holds an equal or later one of its
    own key, so commits that arrive late or in two parts still count.
    """
    spark = changes.sparkSession
    rank = F.struct("commit_id", "change_id")
    winners = (changes.groupBy(*KEY)
               .agg(F.max_by(F.struct("commit_id", "change_id", "window_end", "frame_count", *MEASURES), rank).alias("_row"))
               .select(*KEY, "_row.*"))
    last = table.last_batch(spark)
    if last is not None:
        held = table.read(spark).select(*KEY, rank.alias("_held"))
        winners = (winners.join(held, list(KEY), "left")
                   .where(F.col("_held").isNull() | (rank > F.col("_held"))).drop("_held"))
    table.write_batch(winners, 0 if last is None else last + 1)


def summary_merge_table(path: str) -> UpsertTable:
    return UpsertTable(path, KEY, order=("commit_id", "change_id"), batch_order=False)


def read_merged_summary(spark: SparkSession, path: str) -> DataFrame:
    rows = summary_merge_table(path).read(spark)
    return rows.select("window_start", "window_end", "sensor_type", "frame_count", *MEASURES)


def merge_summary_changes_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert the sink's change rows into a summary table; returns its content."""
    target = target or f"{run_dir(spark, 'merge')}/summary"
    changes = read_table(spark, folder, "summary_changes", schema=S.SUMMARY_CHANGES)
    table = summary_merge_table(target)
    merge_changes(changes, table)
    return read_merged_summary(spark, target)


# ---------------------------------------------------------------- backfill

def slices_by_arrival(raw: DataFrame, rows: int = ROWS_PER_SLICE) -> DataFrame:
    """Frames dealt out by arrival, about ``rows`` to a task at most, and over all cores.

    Frames that arrived at the same instant, as those stamped by one micro-batch, are dealt out too.
    """
    slices = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // rows))
    return raw.repartitionByRange(slices, "processed_at", F.xxhash64("seq", "vin", "payload"))


def backfill_decoded(raw: DataFrame, target: str, rows: int = ROWS_PER_SLICE) -> DataFrame:
    """Decode frames into a table partitioned by arrival date and hour (UTC).

    Reruns replace only the partitions they write.  Writing sorts each task's decoded
    rows by partition, so a task gets a slice of ``rows`` frames, however large the input's splits are.
    """
    decoded = decode_frames(slices_by_arrival(raw, rows)).withColumns({
        "arrival_date": utc_date("processed_at"),
        "arrival_hour": utc_hour("processed_at")})
    written = write_partitions(decoded, target, ["arrival_date", "arrival_hour"])
    return written.select(*[c for c in decoded.columns])


def backfill_decoded_partitioned_job(spark: SparkSession, folder: str,
                                     target: str | None = None) -> DataFrame:
    """Backfill the decoded table from the raw frames, partitioned by arrival hour."""
    target = target or f"{run_dir(spark, 'backfill')}/decoded"
    return backfill_decoded(read_table(spark, folder, "can_frames"), target)
