"""The analysis, monitoring and status notebooks, each run as one job.

The analysis and monitoring jobs write every report to a table of its own and
return an index of what was written; ``show=True`` also prints the reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import run_dir
from canopy.operators import changes as C
from canopy.operators import reports
from canopy.operators.decode import decode_frames
from canopy.operators.traffic import latest_frames
from canopy.plans.tables import row_counts, table_stats
from canopy.sources.tables import read_table


def store_reports(parts: dict[str, DataFrame], root: str, show: bool = False) -> DataFrame:
    """Write each report to ``root/<name>``; returns report, rows and path of each table written."""
    written = {}
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")
        if show:
            print(f"== {name}")
            written[name].show(20, truncate=False)
    return row_counts(written).select(F.col("table_name").alias("report"), "rows",
                                      F.concat(F.lit(f"{root}/"), "table_name").alias("path"))


def catalog_analysis(wide: DataFrame, changes: DataFrame, stats: DataFrame, root: str,
                     show: bool = False) -> DataFrame:
    return store_reports({
        "fleet_overview": reports.fleet_overview(wide),
        "speed_histogram": reports.speed_histogram(wide),
        "summary_report": C.summary_report(changes),
        "latest_positions": reports.latest_positions(wide),
        "speed_rpm_pairs": reports.speed_rpm_pairs(wide),
        "table_stats": stats,
    }, root, show)


def catalog_analysis_notebook_job(spark: SparkSession, folder: str, root: str | None = None,
                                  show: bool = False) -> DataFrame:
    """Fleet statistics, speed histogram, rounded summary, positions, pairs and table stats."""
    wide = read_table(spark, folder, "wide_rows")
    changes = read_table(spark, folder, "summary_changes")
    stats = table_stats(spark, folder, ["wide_rows", "summary_changes"])
    return catalog_analysis(wide, changes, stats, root or run_dir(spark, "analysis"), show)


def monitoring(wide: DataFrame, changes: DataFrame, counts: DataFrame, root: str,
               show: bool = False) -> DataFrame:
    return store_reports({
        "quality_report": reports.quality_report(wide),
        "signal_profile": reports.signal_profile(wide),
        "throughput_estimate": reports.throughput_estimate(wide),
        "summary_listing": C.summary_listing(C.current_summary(changes)),
        "table_row_counts": counts,
    }, root, show)


def monitoring_notebook_job(spark: SparkSession, folder: str, root: str | None = None,
                            show: bool = False) -> DataFrame:
    """Data quality, signal profile, throughput estimate, summary listing and row counts."""
    wide = read_table(spark, folder, "wide_rows")
    changes = read_table(spark, folder, "summary_changes")
    counts = row_counts({"wide_rows": wide, "summary_changes": changes})
    return monitoring(wide, changes, counts, root or run_dir(spark, "monitoring"), show)


def stream_status(raw: DataFrame, changes: DataFrame, show: bool = False) -> DataFrame:
    """Objects of the streaming job with their row counts and newest times.

    Objects: the frame source, the decoded view, the summary view, the
    summary's upsert sink (its change rows), and any streaming query running
    in the session.  With ``show``, also prints the newest decoded frames and
    summary rows.
    """
    decoded = decode_frames(raw)
    summary = C.current_summary(changes)
    if show:
        latest_frames(decoded).show(truncate=False)
        C.summary_preview(summary).show(10, truncate=False)
    parts = [
        raw.agg(F.count(F.lit(1)).alias("rows"), F.max("processed_at").alias("newest"))
           .select(F.lit("can_frames").alias("object_name"), F.lit("source").alias("object_type"),
                   "rows", "newest"),
        decoded.agg(F.count(F.lit(1)).alias("rows"), F.max("processed_at").alias("newest"))
               .select(F.lit("can_frames_decoded").alias("object_name"),
                       F.lit("decoded view").alias("object_type"), "rows", "newest"),
        summary.agg(F.count(F.lit(1)).alias("rows"), F.max("window_end").alias("newest"))
               .select(F.lit("vehicle_summary_1min").alias("object_name"),
                       F.lit("summary view").alias("object_type"), "rows", "newest"),
        changes.agg(F.count(F.lit(1)).alias("rows"), F.max("committed_at").alias("newest"))
               .select(F.lit("summary_sink").alias("object_name"),
                       F.lit("upsert sink").alias("object_type"), "rows", "newest"),
    ]
    running = [(q.name or q.id, "streaming query") for q in raw.sparkSession.streams.active]
    if running:  # the session's running queries, one row each (metadata, not data)
        parts.append(raw.sparkSession.createDataFrame(running, "object_name string, object_type string")
                     .select("object_name", "object_type", F.lit(None).cast("long").alias("rows"),
                             F.lit(None).cast("timestamp").alias("newest")))
    return reduce(DataFrame.unionByName, parts)


def stream_status_check_job(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Status of the streaming job's objects, from the frame table and the summary sink."""
    return stream_status(read_table(spark, folder, "can_frames"),
                         read_table(spark, folder, "summary_changes"), show)
