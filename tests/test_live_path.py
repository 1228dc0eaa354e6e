"""Published records through the streams, the state of their tables, and reports by name."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from canopy import signals as S
from canopy.operators.encode import encode_valid_frames
from canopy.operators.summary import window_summary
from canopy.plans import catalog, notebooks, streams, wide
from canopy.sources.tables import read_table
from canopy.streaming import jobs as J
from tests.compare import data_dir


def test_published_readings_come_out_of_the_stream(spark, tmp_path):
    folder = data_dir("odd")
    out = streams.stream_published_records_job(spark, folder, str(tmp_path))
    published = encode_valid_frames(read_table(spark, folder, "sensor_readings"))
    assert out.count() == published.count() > 0
    assert out.where("sensor_type = 'UNKNOWN' OR ts_ms IS NULL OR processed_at IS NULL").count() == 0
    speeds = published.where(F.hex(F.substring("value", 9, 2)) == "00B0").select("key", "ts_ms").distinct()
    assert out.where("speed_kmh IS NOT NULL").select("vin", "ts_ms").distinct().exceptAll(speeds).count() == 0
    summary = J.read_summary(spark, f"{tmp_path}/summary").select(*S.SUMMARY_COLUMNS)
    assert summary.exceptAll(window_summary(out).select(*S.SUMMARY_COLUMNS)).count() == 0


def test_status_of_a_stream_that_caught_up_and_one_behind(spark, tmp_path):
    folder = data_dir("odd")
    frames = read_table(spark, folder, "can_frames").count()
    rows = {r.table_name: r for r in streams.stream_output_status_job(spark, folder, str(tmp_path), show=False).collect()}
    assert rows["decoded"].rows == rows["decoded"].frames == frames
    assert rows["decoded"].missing_frames == rows["summary"].missing_frames == 0
    decoded = spark.read.parquet(f"{tmp_path}/decoded")
    behind = {r.table_name: r for r in streams.output_status(
        read_table(spark, folder, "can_frames"), decoded.limit(0), J.read_summary(spark, f"{tmp_path}/summary").limit(0)).collect()}
    assert tuple(behind["decoded"]) == ("decoded", 0, 0, None, None, frames)
    assert tuple(behind["summary"]) == ("summary", 0, 0, None, None, 0)


def _speed_frame(ms: int) -> bytes:
    return ms.to_bytes(8, "big", signed=True) + bytes([0, 0xB0, 8]) + bytes(9)


def test_watermark_job_accounts_for_every_frame(spark, tmp_path):
    start = datetime(2026, 3, 2, 6)
    ms = 1_772_431_200_000  # the same instant
    stamps = [ms, ms + 1000, ms + 30 * 60_000, ms + 3_600_000 * 24, 2**62]
    arrivals = [start, start + timedelta(seconds=2), start + timedelta(minutes=31), start, start]
    source = str(tmp_path / "in")
    spark.createDataFrame([(i, "v", _speed_frame(t), a) for i, (t, a) in enumerate(zip(stamps, arrivals))],
                          S.RAW_FRAMES).coalesce(1).write.parquet(source)
    for q in J.start_event_time_summary_watermark(spark, source, f"{tmp_path}/out", f"{tmp_path}/rejects",
                                                  f"{tmp_path}/state", trigger={"availableNow": True}):
        q.awaitTermination()
    closed = spark.read.parquet(f"{tmp_path}/out").collect()
    assert [(r.sensor_type, r.frame_count) for r in closed] == [("SPEED", 2)]  # the third frame's window is still open
    rejects = {r.seq: r.reason for r in spark.read.parquet(f"{tmp_path}/rejects").collect()}
    assert rejects == {3: "clock ahead of arrival", 4: "no event time"}


def test_reports_by_name_can_be_run_again(spark):
    folder = data_dir("odd")
    first = {tuple(r) for r in catalog.catalog_reports_job(spark, folder).collect()}
    again = {tuple(r) for r in catalog.catalog_reports_job(spark, folder).collect()}
    assert first == again and {r[0] for r in first} == set(catalog.MEASURED)
    assert spark.table("canopy_reports.summary_report").count() == spark.table("canopy_reports.summary").count() > 0


def test_notebook_reports_are_tables(spark):
    folder = data_dir("odd")
    index = {r.report: r for r in notebooks.catalog_analysis_notebook_job(spark, folder).collect()}
    stored = spark.read.parquet(index["fleet_overview"].path).collect()
    assert stored == wide.fleet_overview_job(spark, folder).collect()
