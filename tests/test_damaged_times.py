"""Frames whose event time was damaged in transit pass through every event-time report."""

from pyspark.sql import functions as F

from canopy.functions.time import millis_to_timestamp
from canopy.operators.align import cast_signals
from canopy.operators.traffic import arrival_lag_profile, throughput_by_minute
from canopy.plans.tables import table_stats


def test_times_beyond_the_calendar_are_null(spark):
    df = spark.createDataFrame([(0,), (2**62,), (-2**63,), (None,)], "ms long")
    got = [r[0] for r in df.select(F.unix_millis(millis_to_timestamp("ms"))).collect()]
    assert got == [0, None, None, None]


def test_lag_of_any_time(spark):
    df = (spark.createDataFrame([(-2**63,), (2**62,), (1000,)], "ts_ms long")
          .withColumn("processed_at", F.timestamp_millis(F.lit(1500))))
    got = {r["lag_bucket"]: r["frames"] for r in arrival_lag_profile(df).collect()}
    assert got == {"1h+": 1, "negative": 1, "0-1s": 1}


def test_frames_per_second_for_any_width(spark):
    frames = spark.range(300).select(F.timestamp_seconds(F.col("id")).alias("processed_at"), F.lit("v").alias("vin"), F.lit(b"x").alias("payload"))
    assert [r["frames_per_s"] for r in throughput_by_minute(frames, "5 minutes").collect()] == [1.0]


def test_white_space_around_signal_text(spark):
    text = {c: "\t67.4 \n" for c in ("speed_kmh", "rpm", "fuel_pct", "latitude", "longitude")}
    row = cast_signals(spark.createDataFrame([text])).first()
    assert row["speed_kmh"] == 67.4


def test_a_damaged_file_is_reported_beside_the_others(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "good.parquet"))
    (tmp_path / "bad.parquet").write_bytes(b"not a table")  # deliberately corrupted for the test
    got = {r["table_name"]: r for r in table_stats(spark, str(tmp_path), ["good", "bad", "none"]).collect()}
    assert (got["good"]["rows"], got["good"]["error"]) == (3, None)
    assert got["bad"]["rows"] is None and got["bad"]["error"] and got["none"]["error"]
