"""Writing results: full-refresh tables, partition overwrites, published frames.

Formats are parameters (Parquet by default, the only one exercised in the
tests; a table format such as Delta or Iceberg needs its connector on the
classpath).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Drop the table, then write it anew; returns a read of the written table.

    ``target`` is a path (contains '/') or a catalog table name.
    """
    spark = df.sparkSession
    if "/" in target:
        df.write.mode("overwrite").format(fmt).save(target)
        return spark.read.format(fmt).load(target)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    df.write.format(fmt).saveAsTable(target)
    return spark.table(target)


def write_partitions(df: DataFrame, target: str, partition_by: Sequence[str],
                     fmt: str = "parquet", max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Dynamic partition overwrite: a rerun over the same input replaces what it
    touches and leaves the other partitions alone.  There is no shuffle by
    partition value -- one busy hour would otherwise be written by a single
    task -- so each task writes one file per partition it holds rows of,
    capped at ``max_records_per_file`` rows.
    """
    spark = df.sparkSession
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*partition_by).format(fmt).save(target))
    return spark.read.format(fmt).load(target)


def publish_frames(records: DataFrame, target: str, partitions: int | None = None,
                   fmt: str = "parquet", bucket: Column | None = None) -> None:
    """Append keyed records to the folder a frame stream reads, grouped by key.

    Records are hash-partitioned by key and a time bucket (the minute of
    ``ts_ms`` when present), so a vehicle's frames of one minute land
    together, as on a keyed stream shard, while a vehicle that sends a large
    share of all frames is spread over many tasks.
    """
    n = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if bucket is None and "ts_ms" in records.columns:
        bucket = F.floor(F.col("ts_ms") / F.lit(60_000))
    keys = [F.col("key")] + ([bucket] if bucket is not None else [])
    (records.repartition(n, *keys).select("key", "value")
     .write.mode("append").format(fmt).save(target))


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)
