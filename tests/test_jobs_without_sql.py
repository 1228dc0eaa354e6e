"""Jobs whose result SQL cannot state: checked against exact or brute-force versions."""

import math

from pyspark.sql import functions as F

from canopy import signals as S
from canopy.operators.decode import decode_frames
from canopy.operators.traffic import approx_active_vehicles_per_minute, approx_speed_quantiles
from canopy.plans import notebooks, readings, streams, tables
from canopy.sources.tables import read_table
from tests.compare import data_dir


def test_approx_active_vehicles_within_five_percent(spark):
    raw = read_table(spark, data_dir("sf0.01"), "can_frames")
    exact = raw.groupBy(F.window("processed_at", "1 minute").alias("w")).agg(
        F.count_distinct("vin").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = approx_active_vehicles_per_minute(raw)
    joined = got.join(exact.select(F.col("w.start").alias("window_start"), "exact", "n"), "window_start")
    assert joined.count() == got.count() == exact.count()
    for r in joined.collect():
        assert r["frames"] == r["n"]
        assert abs(r["active_vehicles"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_speed_quantiles_rank_bound(spark):
    raw = read_table(spark, data_dir("sf0.01"), "can_frames")
    decoded = decode_frames(raw)
    got = {r["window_start"]: r for r in approx_speed_quantiles(decoded).collect()}
    speeds = (decoded.where("sensor_type = 'SPEED' AND speed_kmh IS NOT NULL")
              .groupBy(F.window("processed_at", "1 minute").start.alias("window_start"))
              .agg(F.sort_array(F.collect_list("speed_kmh")).alias("v")).collect())
    assert len(speeds) == len(got)
    for r in speeds:
        values, row = r["v"], got[r["window_start"]]
        n = len(values)
        assert row["speed_frames"] == n
        for q, col in ((0.5, "p50_speed_kmh"), (0.9, "p90_speed_kmh"), (0.99, "p99_speed_kmh")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_table_stats_reports_missing_table(spark):
    out = {r["table_name"]: r for r in tables.table_stats_job(spark, data_dir("odd")).collect()}
    assert out["missing_table"]["rows"] is None and out["missing_table"]["error"]
    frames = read_table(spark, data_dir("odd"), "can_frames")
    assert out["can_frames"]["rows"] == frames.count() and out["can_frames"]["columns"] == 4
    assert out["can_frames"]["error"] is None


def test_table_preview_rows_come_from_the_table(spark):
    frames = read_table(spark, data_dir("odd"), "can_frames")
    preview = tables.table_preview_job(spark, data_dir("odd"))
    assert preview.count() == 10 and preview.exceptAll(frames).count() == 0


def test_replay_round_trip_and_rejects(spark, tmp_path):
    folder = data_dir("odd")
    target, rejects = str(tmp_path / "frames"), str(tmp_path / "rejects")
    published = readings.replay_readings_to_stream_job(spark, folder, target, rejects)
    src = read_table(spark, folder, "sensor_readings")
    bad = spark.read.parquet(rejects)
    good = src.count() - bad.count()
    assert published.count() == 6 * good and bad.where(F.size("bad_signals") == 0).count() == 0
    raw = published.select(F.lit(0).cast("long").alias("seq"), F.col("key").alias("vin"),
                           F.col("value").alias("payload"), F.current_timestamp().alias("processed_at"))
    decoded = decode_frames(raw)
    assert decoded.where("sensor_type = 'UNKNOWN'").count() == 0
    assert decoded.groupBy("sensor_type").count().where(F.col("count") != good).count() == 0


def test_stream_dedupe_job_keeps_one_row_per_seq(spark):
    folder = data_dir("odd")
    out = streams.stream_dedupe_frames_job(spark, folder)
    frames = read_table(spark, folder, "can_frames")
    assert out.count() == frames.select("seq").distinct().count()
    assert out.select("seq", "vin", "payload").exceptAll(frames.select("seq", "vin", "payload")).count() == 0


def test_watermark_job_emits_each_window_once(spark):
    out = streams.stream_event_time_summary_watermark_job(spark, data_dir("odd"))
    assert out.count() == out.select("window_start", "sensor_type").distinct().count()
    assert set(r[0] for r in out.select("sensor_type").distinct().collect()) <= set(S.SUMMARY_SENSORS)


def test_notebooks_run_every_report(spark):
    folder = data_dir("odd")
    analysis = {r["report"]: r["rows"] for r in notebooks.catalog_analysis_notebook_job(spark, folder).collect()}
    assert analysis["fleet_overview"] == 1 and analysis["table_stats"] == 2
    monitoring = {r["report"]: r["rows"] for r in notebooks.monitoring_notebook_job(spark, folder).collect()}
    assert monitoring["signal_profile"] == 3 and monitoring["quality_report"] == 1
    status = {r["object_name"]: r["rows"] for r in notebooks.stream_status_check_job(spark, folder).collect()}
    assert status["can_frames"] == status["can_frames_decoded"] == read_table(spark, folder, "can_frames").count()
