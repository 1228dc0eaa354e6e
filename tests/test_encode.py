"""Encoding readings into frames: layout, quantisation and the round trip."""

from functools import reduce
from operator import xor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from canopy import signals as S
from canopy.operators.decode import decode_frames_all_signals
from canopy.operators.encode import build_frames, encode_frames, encode_valid_frames, reading_rejects
from canopy.operators.validate import validate_frames, validate_readings
from canopy.plans.readings import encode_frames_job

SIGNAL_NAMES = [s.name for s in S.SIGNALS]
# a made-up reading of a made-up vehicle
TYPICAL = ("VIN-TEST", 1704067200000, 67.44, 2001.0, 100.0, 35.681, 139.767, 0.0, -0.5, 9.8, 12.4, 80.0)


def _readings(spark, rows):
    return spark.createDataFrame(rows, S.READINGS)


def _decode_back(frames):
    raw = frames.selectExpr("frame_index AS seq", "key AS vin", "value AS payload",
                            "CAST(NULL AS TIMESTAMP) AS processed_at")
    return decode_frames_all_signals(raw)


def test_six_frames_in_sensor_order(spark):
    frames = encode_frames(_readings(spark, [TYPICAL])).orderBy("frame_index").collect()
    assert [r["frame_index"] for r in frames] == list(range(6))
    assert [int.from_bytes(r["value"][8:10], "big") for r in frames] == list(S.SENSOR_IDS.values())
    assert all(len(r["value"]) == 20 and r["value"][10] == 8 and r["key"] == "VIN-TEST" for r in frames)
    for r in frames:
        x = 0
        for b in r["value"][8:20]:
            x ^= b
        assert x == 0


def _frame(ts_ms, can_id, *numbers):
    """A frame built by hand from (value, bytes) pairs."""
    body = can_id.to_bytes(2, "big") + b"\x08" + b"".join(
        int(v).to_bytes(width, "big", signed=v < 0) for v, width in numbers).ljust(8, b"\0")
    return ts_ms.to_bytes(8, "big") + body + bytes([reduce(xor, body)])


def test_job_encodes_checked_readings(spark, tmp_path):
    limits = ("LIMITS", 5, 655.35, 16383.75, 100.0, -90.0, -180.0, -40.768, 24.767, 0.0, 0.0, 100.0)
    _readings(spark, [TYPICAL, TYPICAL, limits]).write.parquet(f"{tmp_path}/checked_readings.parquet")
    got = sorted((r.key, r.frame_index, r.value) for r in encode_frames_job(spark, str(tmp_path)).collect())
    assert [value for _, _, value in got[:6]] == [
        _frame(5, 176, (65535, 2)), _frame(5, 192, (65535, 2)), _frame(5, 416, (254, 1)), _frame(5, 768, (0, 8)),
        _frame(5, 1024, ((-40.768 + 8) * 1000, 2), ((24.767 + 8) * 1000, 2), (8000, 2)), _frame(5, 1280, (0, 2), (100, 1))]
    assert len(got) == 18 and got[6::2] == got[7::2]  # a repeated reading gives repeated frames
    no_speed = (*TYPICAL[:2], None, *TYPICAL[3:])
    _readings(spark, [TYPICAL, no_speed]).write.mode("overwrite").parquet(f"{tmp_path}/checked_readings.parquet")
    with pytest.raises((PySparkException, CapturedException)):
        encode_frames_job(spark, str(tmp_path)).collect()


def test_fuel_truncates_and_accel_negative(spark):
    decoded = {r["sensor_type"]: r for r in _decode_back(encode_frames(_readings(spark, [TYPICAL]))).collect()}
    assert decoded["FUEL"]["fuel_pct"] == 99.6
    assert decoded["ACCEL"]["accel_y"] == -0.5
    assert decoded["SPEED"]["speed_kmh"] == 67.43 or decoded["SPEED"]["speed_kmh"] == 67.44
    assert decoded["BATTERY"]["battery_soc"] == 80.0


def test_negative_acceleration_below_bias(spark):
    row = list(TYPICAL)
    row[SIGNAL_NAMES.index("accel_x") + 2] = -20.0
    decoded = {r["sensor_type"]: r for r in _decode_back(encode_frames(_readings(spark, [tuple(row)]))).collect()}
    assert decoded["ACCEL"]["accel_x"] == -20.0


def test_unencodable_reading_fails_the_job(spark):
    row = list(TYPICAL)
    row[2] = 700.0  # speed above 655.35 does not fit u16
    with pytest.raises((PySparkException, CapturedException)):
        encode_frames(_readings(spark, [TYPICAL, tuple(row)])).collect()


def test_rejects_and_valid_frames(spark):
    bad_speed = list(TYPICAL)
    bad_speed[2] = None
    bad_time = list(TYPICAL)
    bad_time[1] = -5
    bad_time[3] = float("nan")
    df = _readings(spark, [TYPICAL, tuple(bad_speed), tuple(bad_time)])
    rejects = sorted(tuple(r["bad_signals"]) for r in reading_rejects(df).collect())
    assert rejects == [("speed_kmh",), ("ts_ms", "rpm")]
    assert encode_valid_frames(df).count() == 6
    flags = [r["is_encodable"] for r in validate_readings(df).collect()]
    assert sorted(flags) == [False, False, True]


def test_build_frames_rejects_long_data(spark):
    df = spark.createDataFrame([(1, 176, bytes(9))], "ts_ms long, can_id int, data binary")
    with pytest.raises((PySparkException, CapturedException)):
        build_frames(df).collect()
    ok = spark.createDataFrame([(1704067200000, 176, bytes.fromhex("1a58"))], "ts_ms long, can_id int, data binary")
    payload = build_frames(ok).collect()[0]["payload"]
    assert payload.hex() == "0000018cc251f40000b0081a58000000000000fa"


finite = dict(allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(
    st.floats(0, 655.35, **finite), st.floats(0, 16383.75, **finite), st.floats(0, 100, **finite),
    st.floats(-90, 90, **finite), st.floats(-180, 180, **finite), st.floats(-40, 24, **finite),
    st.floats(9, 16, **finite), st.floats(0, 100, **finite)), min_size=1, max_size=8))
def test_round_trip_within_quantisation(spark, values):
    rows = [("VIN-TEST", 1704067200000 + i, sp, rpm, fuel, lat, lon, ax, ax, ax, volt, soc)
            for i, (sp, rpm, fuel, lat, lon, ax, volt, soc) in enumerate(values)]
    df = _readings(spark, rows)
    frames = encode_frames(df)
    assert validate_frames(frames.selectExpr("0L AS seq", "key AS vin", "value AS payload",
                                             "CAST(NULL AS TIMESTAMP) AS processed_at")
                           ).where("NOT is_valid").count() == 0
    decoded = _decode_back(frames).collect()
    by_time = {}
    for r in decoded:
        by_time.setdefault(r["ts_ms"], {}).update({k: r[k] for k in SIGNAL_NAMES if r[k] is not None})
    tolerance = {"speed_kmh": 0.01, "rpm": 0.5, "fuel_pct": 0.45, "latitude": 1e-5, "longitude": 1e-5,
                 "accel_x": 1e-3, "accel_y": 1e-3, "accel_z": 1e-3, "battery_v": 0.01, "battery_soc": 1.0}
    for row in rows:
        got = by_time[row[1]]
        for name, original in zip(SIGNAL_NAMES, row[2:]):
            assert abs(got[name] - original) <= tolerance[name] + 1e-9, (name, original, got[name])
