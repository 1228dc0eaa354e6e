"""Frame stream sources and trigger settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy import signals as S
from canopy.sources.tables import is_file

# Seconds between commits are expressed as a number of one-second triggers.
BASE_TRIGGER_SECONDS = 1


def read_frame_stream(spark: SparkSession, source: str, schema: T.StructType = S.RAW_FRAMES,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The raw frames under ``source`` as a stream, from the earliest file, under a fixed schema.

    ``source`` is a folder (new files are picked up as they land) or a single
    file, which is read as a folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(source)


def stamp_arrival(df: DataFrame, at: str | None = None, out: str = "processed_at") -> DataFrame:
    """Add the arrival stamp: a supplied column (replay) or the micro-batch time."""
    return df.withColumn(out, F.col(at) if at else F.current_timestamp())


def trigger_for(commit_every: int, trigger: dict | None = None) -> dict:
    """Trigger settings: the given ones, else one commit every ``commit_every`` seconds."""
    if trigger is not None:
        return dict(trigger)
    return {"processingTime": f"{commit_every * BASE_TRIGGER_SECONDS} seconds"}


def read_record_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Published (key, value) records as a stream of raw frames: vin, payload and an arrival stamp.

    ``source`` is a folder written by :func:`canopy.sources.sinks.publish_frames`.
    Records carry no sequence number, so ``seq`` is NULL.  The stamp is the
    micro-batch's time, which the checkpoint keeps: a batch that is run again
    gives the same stamps.
    """
    records = read_frame_stream(spark, source, S.RECORDS, max_files_per_trigger)
    return stamp_arrival(records).select(F.lit(None).cast("long").alias("seq"), F.col("key").alias("vin"),
                                         F.col("value").alias("payload"), "processed_at")


def read_kafka_frames(spark: SparkSession, servers: str, topic: str,
                      options: dict | None = None) -> DataFrame:
    """Frames from a Kafka topic as a stream, from the earliest offset.

    The record key is the VIN, the value the 20-byte frame and the broker's
    timestamp the arrival stamp; partition and offset make a sequence number.
    Needs the Kafka connector for Spark on the classpath (not exercised by
    the tests).
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    records = reader.load()
    return records.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
        F.col("key").cast("string").alias("vin"), F.col("value").alias("payload"),
        F.col("timestamp").alias("processed_at"))
