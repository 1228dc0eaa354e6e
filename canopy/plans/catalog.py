"""Reports over named catalog tables, each stored as a table of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.config import run_dir
from canopy.operators import changes as C
from canopy.operators import reports
from canopy.plans.ingest import refresh_summary, refresh_wide
from canopy.plans.tables import stats_of
from canopy.sources.sinks import replace_table
from canopy.sources.tables import load_table, read_table

# Reports of numbers, with the column that tells their rows apart.
MEASURED = {"fleet_overview": None, "quality_report": None, "signal_profile": "metric",
            "throughput_estimate": None, "speed_histogram": "speed_bucket"}


def measures(report: str, table: DataFrame, item: str | None) -> DataFrame:
    """One row per number in a report: report, item, measure, value; times are left out."""
    numbers = [f.name for f in table.schema.fields
               if f.name != item and f.dataType.typeName() not in ("string", "timestamp", "date")]
    label = F.col(item).cast("string") if item else F.lit("all")
    if item and table.schema[item].dataType.typeName() != "string":
        label = F.col(item).cast("long").cast("string")
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return table.select(F.lit(report).alias("report"), label.alias("item"), F.inline(rows))


def catalog_reports(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, namespace: str) -> DataFrame:
    """Replace ``wide`` and ``summary`` in ``namespace``, then every report over them by name.

    Returns the numbers held by the stored one-row reports, the profile and the histogram.
    """
    refresh_wide(snapshot, f"{namespace}.wide")
    refresh_summary(changes, f"{namespace}.summary")
    wide, summary = (load_table(spark, name, namespace) for name in ("wide", "summary"))
    parts = {
        "fleet_overview": reports.fleet_overview(wide),
        "speed_histogram": reports.speed_histogram(wide),
        "latest_positions": reports.latest_positions(wide),
        "speed_rpm_pairs": reports.speed_rpm_pairs(wide),
        "quality_report": reports.quality_report(wide),
        "signal_profile": reports.signal_profile(wide),
        "throughput_estimate": reports.throughput_estimate(wide),
        "summary_report": C.rounded_report(summary),
        "summary_listing": C.summary_listing(summary),
        "table_stats": stats_of(spark, {name: lambda name=name: load_table(spark, name, namespace)
                                        for name in ("wide", "summary")}),
    }
    stored = {name: replace_table(df, f"{namespace}.{name}") for name, df in parts.items()}
    return reduce(DataFrame.unionByName, [measures(name, stored[name], item) for name, item in MEASURED.items()])


def catalog_reports_job(spark: SparkSession, folder: str, namespace: str = "canopy_reports") -> DataFrame:
    """Pulled snapshots as catalog tables and every report over them; a missing namespace is made."""
    if not spark.catalog.databaseExists(namespace):
        spark.sql(f"CREATE DATABASE {namespace} LOCATION '{run_dir(spark, 'catalog')}'")
    return catalog_reports(spark, read_table(spark, folder, "decoded_pull"),
                           read_table(spark, folder, "summary_changes"), namespace)
