"""Hand-built frames for each signal, boundary and unknown id (layout of the frame format)."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from canopy import signals as S
from canopy.operators.decode import decode_frames, decode_frames_all_signals
from canopy.operators.validate import validate_frames

TS_HEX = "0000018cc251f400"  # 1704067200000 = 2024-01-01 00:00:00 UTC
AT = datetime(2024, 1, 1, 0, 0, 1)

# id, DLC, DATA, checksum -> can_id_hex, sensor_type, crc_hex, expected decoded signals
GOLDEN = [
    ("00b0081a58000000000000fa", "b0", "SPEED", "fa", {"speed_kmh": 67.44}),
    ("00b008ffff000000000000b8", "b0", "SPEED", "b8", {"speed_kmh": 655.35}),
    ("00c0081f4200000000000095", "c0", "RPM", "95", {"rpm": 2001.0}),
    ("01a008800000000000000029", "1a0", "FUEL", "29", {"fuel_pct": 50.2}),
    ("01a008fe0000000000000057", "1a0", "FUEL", "57", {"fuel_pct": 99.6}),
    ("01a008ff0000000000000056", "1a0", "FUEL", "56", {"fuel_pct": 100.0}),
    ("03000800bfc62401e7ecfca0", "300", "GPS", "a0", {"latitude": 35.681, "longitude": 139.767}),
    ("030008" + "00" * 8 + "0b", "300", "GPS", "b", {"latitude": -90.0, "longitude": -180.0}),
    ("0400081f401d4c45880000cf", "400", "ACCEL", "cf", {"accel_x": 0.0, "accel_y": -0.5, "accel_z": 9.8}),
    ("05000804d850000000000081", "500", "BATTERY", "81", {"battery_v": 12.4, "battery_soc": 80.0}),
    ("01230801000000000000002b", "123", "UNKNOWN", "2b", {}),
]
CORE = ("speed_kmh", "rpm", "fuel_pct", "latitude", "longitude")
EXTRA = ("accel_x", "accel_y", "accel_z", "battery_v", "battery_soc")


def _payload(tail: str) -> bytes:
    assert len(tail) == 24
    return bytes.fromhex(TS_HEX + tail)


def _frames(spark, payloads):
    # a made-up vehicle id and arrival time for hand-built frames
    rows = [(i, "VIN-TEST", p, AT) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, S.RAW_FRAMES)


def test_golden_frames_decode(spark):
    df = _frames(spark, [_payload(g[0]) for g in GOLDEN])
    out = {r["seq"]: r for r in decode_frames_all_signals(df).collect()}
    for i, (_, id_hex, sensor, crc, expected) in enumerate(GOLDEN):
        row = out[i]
        assert row["ts_ms"] == 1704067200000
        assert (row["can_id_hex"], row["sensor_type"], row["crc_hex"]) == (id_hex, sensor, crc)
        for name in CORE + EXTRA:
            assert row[name] == expected.get(name), (sensor, name, row[name])


def test_base_decoder_leaves_accel_and_battery_as_hex(spark):
    df = _frames(spark, [_payload(GOLDEN[8][0]), _payload(GOLDEN[9][0])])
    rows = decode_frames(df).collect()
    assert [r["data_hex"] for r in rows] == ["1f401d4c45880000", "04d8500000000000"]
    assert all(r[c] is None for r in rows for c in CORE)
    assert "accel_x" not in decode_frames(df).columns


def test_golden_checksums_are_valid(spark):
    df = _frames(spark, [_payload(g[0]) for g in GOLDEN])
    got = {r["seq"]: r["violations"] for r in validate_frames(df).collect()}
    for i, g in enumerate(GOLDEN):
        assert got[i] == ([] if g[2] != "UNKNOWN" else ["UNKNOWN_ID"])


# malformed payloads made up for the test
@pytest.mark.parametrize("payload, rules", [
    (None, ["NULL_PAYLOAD"]),
    (b"", ["BAD_LENGTH"]),
    (bytes(16), ["BAD_LENGTH"]),
    (bytes(76), ["BAD_LENGTH"]),
])
def test_malformed_payloads(spark, payload, rules):
    df = _frames(spark, [payload])
    decoded = decode_frames(df).collect()[0]
    assert decoded["sensor_type"] == "UNKNOWN"
    assert all(decoded[c] is None for c in ("ts_ms", "can_id", "can_id_hex", "data_hex", "crc_hex", *CORE))
    checked = validate_frames(df).collect()[0]
    assert checked["violations"] == rules and checked["is_valid"] is False
    assert checked["payload_len"] == (None if payload is None else len(payload))


def test_wrong_checksum_and_dlc_still_decode(spark):
    # deliberately corrupted frames, made up for the test
    good = bytearray(_payload(GOLDEN[0][0]))
    bad_crc = bytes(good[:19]) + bytes([good[19] ^ 0xFF])
    bad_dlc = bytes(good[:10]) + bytes([7]) + bytes(good[11:19]) + bytes([good[19] ^ 0x0F])
    df = _frames(spark, [bad_crc, bad_dlc])
    assert [r["speed_kmh"] for r in decode_frames(df).orderBy("seq").collect()] == [67.44, 67.44]
    got = [r["violations"] for r in validate_frames(df).orderBy("seq").collect()]
    assert got == [["BAD_CHECKSUM"], ["BAD_DLC"]]


def test_signed_timestamp(spark):
    payload = bytes.fromhex("ffffffffffffffff" + GOLDEN[0][0])
    row = decode_frames(_frames(spark, [payload])).collect()[0]
    assert row["ts_ms"] == -1


def test_schema_is_fixed(spark):
    df = _frames(spark, [_payload(GOLDEN[0][0])])
    fields = {f.name: f.dataType for f in decode_frames(df).schema.fields}
    assert fields["ts_ms"] == T.LongType() and fields["can_id"] == T.IntegerType()
    assert fields["speed_kmh"] == T.DoubleType() and fields["processed_at"] == T.TimestampType()
