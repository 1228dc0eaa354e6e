"""Jobs over recorded sensor readings: validation, encoding, replay, codec error."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.config import run_dir
from canopy.functions.binary import with_frame_words
from canopy.operators.decode import frame_fields
from canopy.operators.encode import encode_frames, encode_valid_frames, reading_rejects, sensor_frame
from canopy.operators.validate import reading_violations, validate_readings
from canopy.sources.sinks import publish_frames, read_published
from canopy.sources.tables import read_table, spread

log = logging.getLogger("canopy")


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def validate_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the signals that cannot be encoded."""
    return validate_readings(_readings(spark, folder))


def encode_frames_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six frames per checked reading; the job fails if any of them cannot be encoded."""
    return encode_frames(read_table(spark, folder, "checked_readings"))


def replay_readings_to_stream_job(spark: SparkSession, folder: str, target: str | None = None,
                                  rejects: str | None = None) -> DataFrame:
    """Encode readings and publish the frames, keyed by VIN, to a frame-source folder.

    Unencodable readings go to ``rejects`` with their reasons.  Returns the
    published records (``key``, ``value``).
    """
    base = run_dir(spark, "replay")
    target = target or f"{base}/frames"
    rejects = rejects or f"{base}/rejects"
    readings = _readings(spark, folder)
    reading_rejects(readings).write.mode("overwrite").parquet(rejects)
    publish_frames(encode_valid_frames(readings).select("key", "ts_ms", "value"), target)
    log.info("published frames to %s, rejects to %s", target, rejects)
    return read_published(spark, target).select("key", "value")


def round_trip_error_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quantisation error of the codec per signal: encode, decode back, compare."""
    return round_trip_error_profile(spread(_readings(spark, folder)))


def round_trip_error_profile(readings: DataFrame) -> DataFrame:
    """Per signal: readings used, largest and mean absolute error after encode and decode.

    Each encodable reading is packed into its six frames, which are exploded
    next to the reading's original values and decoded as any frame is; each
    signal's error is then taken on the frame that carries it.  One scan and
    one aggregate, no join; ``inline`` turns the one-row result into one row
    per signal.
    """
    ok = readings.where(F.size(reading_violations()) == 0)
    originals = [F.col(sig.name).alias(f"_orig_{sig.name}") for sig in S.SIGNALS]
    frames = ok.select(*originals, F.explode(F.array(*[sensor_frame(sensor) for sensor in S.SENSORS]))
                       .alias("payload"))
    fields = frame_fields(S.SIGNALS)
    diffs = with_frame_words(frames).select(
        *[F.abs(fields[sig.name] - F.col(f"_orig_{sig.name}")).alias(f"{sig.name}_err") for sig in S.SIGNALS])
    aggs = []
    for sig in S.SIGNALS:
        e = F.col(f"{sig.name}_err")
        aggs += [F.count(e).alias(f"{sig.name}_n"), F.max(e).alias(f"{sig.name}_max"),
                 F.avg(e).alias(f"{sig.name}_avg")]
    one = diffs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(sig.name).alias("signal"), F.col(f"{sig.name}_n").alias("readings"),
                              F.col(f"{sig.name}_max").alias("max_abs_error"),
                              F.col(f"{sig.name}_avg").alias("mean_abs_error"))
                     for sig in S.SIGNALS])
    return one.select(F.inline(rows))
