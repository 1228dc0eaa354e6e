"""Table access.

A data set is a folder holding one Parquet table per name
(``<folder>/<name>.parquet``, a file or a directory).  Tables can also be read
by catalog name.  Known tables are read under their declared schemas, so
nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canopy import signals as S

KNOWN_SCHEMAS: dict[str, T.StructType] = {
    "can_frames": S.RAW_FRAMES,
    "sensor_readings": S.READINGS,
    "checked_readings": S.READINGS,
    "decoded_pull": S.DECODED_PULL,
    "wide_rows": S.WIDE,
    "summary_changes": S.SUMMARY_CHANGES,
    "can_signals": S.SIGNAL_DICTIONARY,
}

DATASET_TABLES = ("can_frames", "sensor_readings", "decoded_pull", "wide_rows",
                  "summary_changes", "can_signals")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from a data-set folder.

    Known tables are read under their declared (all-nullable) schema; the
    file's own schema is used for anything else.
    """
    schema = schema or KNOWN_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a DataFrame, or None when it has none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:  # no estimate: treat as unknown
        return None


def spread(df: DataFrame) -> DataFrame:
    """Deal an input with fewer splits than cores out over all cores.

    Parquet cannot split inside a row group, so a file can arrive as one or
    two partitions and leave most cores idle for CPU-heavy decoding.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def load_table(spark: SparkSession, name: str, namespace: str | None = None) -> DataFrame:
    """Scan a catalog table by qualified name, or under a default namespace."""
    if namespace and "." not in name:
        name = f"{namespace}.{name}"
    return spark.table(name)


def use_namespace(spark: SparkSession, catalog: str | None = None, schema: str | None = None) -> None:
    """Make short table names resolve under ``catalog.schema``."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if schema:
        spark.catalog.setCurrentDatabase(schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller wrote in this run; a missing one is no error."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
