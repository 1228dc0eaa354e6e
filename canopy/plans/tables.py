"""Table-level checks: row counts, column counts, previews."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.tables import DATASET_TABLES, read_table, table_path

log = logging.getLogger("canopy")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its row count; each is scanned whole."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def stats_of(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Rows and columns per table; a table that cannot be read is reported with its error."""
    parts = []
    for name, load in tables.items():
        try:
            df = load()
            parts.append((name, df.count(), len(df.columns), None))  # counted now: a damaged file may only show here
        except (PySparkException, Py4JJavaError) as exc:
            parts.append((name, None, None, str(exc).splitlines()[0] or type(exc).__name__))
    return spark.createDataFrame(parts, "table_name string, rows bigint, columns int, error string")


def table_stats(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """:func:`stats_of` the named tables of a data-set folder."""
    return stats_of(spark, {name: lambda name=name: spark.read.parquet(table_path(folder, name)) for name in names})


def table_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the data set's tables, and of one that does not exist."""
    return table_stats(spark, folder, [*DATASET_TABLES, "missing_table"])


def table_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every table of the data set."""
    return row_counts({name: read_table(spark, folder, name) for name in DATASET_TABLES})


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, after logging the schema."""
    log.info("schema:\n%s", df.schema.treeString())
    print(df.schema.treeString())
    return df.limit(n)


def table_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the raw frame table, and its schema."""
    return preview(read_table(spark, folder, "can_frames"))
