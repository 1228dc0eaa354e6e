"""Snapshots pulled from a SQL database over JDBC (the live decoded view and summary).

The read is split across executors by a numeric column, so no rows pass
through the Spark driver.  The schema is declared, not inferred: JDBC types map to
the same all-nullable columns as the Parquet snapshot tables.  Needs the
database's JDBC driver on the classpath; not exercised by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy import signals as S

DECODED_PULL_COLUMNS = "ts_ms, sensor_type, speed_kmh, rpm, fuel_pct, latitude, longitude, data_hex"
DECODED_PULL_TYPES = ("ts_ms BIGINT, sensor_type STRING, speed_kmh STRING, rpm STRING, fuel_pct STRING, "
                      "latitude STRING, longitude STRING, data_hex STRING")
SUMMARY_TYPES = ("window_start TIMESTAMP, window_end TIMESTAMP, sensor_type STRING, frame_count BIGINT, "
                 "avg_speed_kmh DECIMAL(28,10), max_speed_kmh DECIMAL(28,10), avg_rpm DECIMAL(28,10), "
                 "min_fuel_pct DECIMAL(28,10)")


def pull_decoded(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 partition_column: str = "ts_ms", lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Full snapshot of the decoded view's eight pulled columns, read in parallel ranges."""
    props = dict(properties or {})
    props["customSchema"] = DECODED_PULL_TYPES
    query = f"(SELECT {DECODED_PULL_COLUMNS} FROM {table}) AS snapshot"
    if num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        df = spark.read.jdbc(url, query, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, query, properties=props)
    return df.select(*[f.name for f in S.DECODED_PULL.fields])


def pull_summary(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Full snapshot of the one-minute summary view (decimal measures kept)."""
    props = dict(properties or {})
    props["customSchema"] = SUMMARY_TYPES
    return spark.read.jdbc(url, table, properties=props).select(*S.SUMMARY_COLUMNS)
