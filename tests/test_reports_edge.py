"""Edge cases of the wide-table reports: empty table, one row, bucket boundaries."""

from datetime import datetime, timezone

from canopy import signals as S
from canopy.operators import reports


def _wide(spark, rows):
    return spark.createDataFrame(rows, S.WIDE)


def _row(ts_ms, speed, rpm=2000.0, fuel=50.0, lat=35.0, lon=139.0):
    return (ts_ms, datetime.fromtimestamp(ts_ms / 1000, tz=timezone.utc).replace(tzinfo=None), speed, rpm, fuel, lat, lon, "00" * 8, "00" * 8)


def test_empty_wide_table(spark):
    empty = _wide(spark, [])
    profile = {r["metric"]: r for r in reports.signal_profile(empty).collect()}
    assert set(profile) == {"Speed (km/h)", "RPM", "Fuel (%)"}
    assert all(r["samples"] == 0 and r["avg_val"] is None and r["stddev_val"] is None for r in profile.values())
    q = reports.quality_report(empty).collect()[0]
    assert q["total_records"] == 0 and q["speed_fill_pct"] is None and q["duration_min"] is None
    f = reports.fleet_overview(empty).collect()[0]
    assert f["total_records"] == 0 and f["avg_speed_kmh"] is None and f["oldest_event"] is None
    t = reports.throughput_estimate(empty).collect()[0]
    assert t["total_records"] == 0 and t["rows_per_s"] is None
    assert reports.speed_histogram(empty).count() == 0


def test_one_row(spark):
    one = _wide(spark, [_row(1704067200000, 67.44)])
    speed = [r for r in reports.signal_profile(one).collect() if r["metric"] == "Speed (km/h)"][0]
    assert speed["samples"] == 1 and speed["avg_val"] == 67.44 and speed["stddev_val"] is None
    t = reports.throughput_estimate(one).collect()[0]
    assert t["duration_s"] == 0.0 and t["rows_per_s"] is None and t["tb_per_day"] is None
    c = reports.speed_rpm_correlation(one).collect()[0]
    assert c["pairs"] == 1 and c["correlation"] is None and c["slope"] is None


def test_histogram_bucket_edges_and_negative_speed(spark):
    rows = [_row(1704067200000 + i, s) for i, s in enumerate([9.99, 10.0, 0.0, -0.5, 19.99, None])]
    got = [(r["speed_bucket"], r["count"]) for r in reports.speed_histogram(_wide(spark, rows)).collect()]
    assert got == [(-10, 1), (0, 2), (10, 2)]


def test_exact_mean_rounding(spark):
    # mean 1.005 exactly: half up gives 1.01 (binary floating point would give 1.0)
    rows = [_row(1704067200000, 1.0), _row(1704067200001, 1.01)]
    f = reports.fleet_overview(_wide(spark, rows)).collect()[0]
    assert f["avg_speed_kmh"] == 1.01


def test_fill_rates_round_half_up(spark):
    rows = [_row(1704067200000 + i, None if i == 0 else 50.0) for i in range(8)]  # 7/8 = 87.5 %
    q = reports.quality_report(_wide(spark, rows)).collect()[0]
    assert q["speed_fill_pct"] == 87.5 and q["rpm_fill_pct"] == 100.0
    rows = [_row(1704067200000 + i, None if i < 1 else 50.0) for i in range(16)]  # 93.75 -> 93.8
    assert reports.quality_report(_wide(spark, rows)).collect()[0]["speed_fill_pct"] == 93.8
