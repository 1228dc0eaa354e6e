"""Encoding readings back into 20-byte frames, for replay and backfill.

One reading fans out into six frames (SPEED, RPM, FUEL, GPS, ACCEL, BATTERY)
with ``posexplode``; packing is hex text arithmetic inside the JVM.  Values
are quantised by truncation toward zero in double arithmetic, so 100 % fuel
encodes 254 and decodes to 99.6.  A value that does not fit its field is an
error, never a silent cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.functions.binary import FrameWords, fold_bytes, frame_xor, hex_field
from canopy.operators.validate import encoded_double, reading_violations


def raw_field(value: Column, sig: S.Signal) -> Column:
    """The integer a signal value encodes to (truncated toward zero)."""
    return encoded_double(value, sig).cast("long")


def sensor_fields(sensor: str) -> list[tuple[Column, int]]:
    """(raw integer, width) of each signal of a sensor's frame, in byte order."""
    fields = []
    position = S.DATA_OFFSET
    for sig in sorted(S.signals_of(sensor), key=lambda s: s.offset):
        if sig.offset != position:
            raise ValueError(f"gap before {sig.name}")
        fields.append((raw_field(F.col(sig.name), sig), sig.width))
        position += sig.width
    if position - S.DATA_OFFSET > S.DATA_WIDTH:
        raise ValueError(f"{sensor} DATA is longer than 8 bytes")
    return fields


def pack_frame(ts_ms: Column, can_id: int, fields: list[tuple[Column, int]]) -> Column:
    """A 20-byte frame from its timestamp, CAN id and DATA fields (integer, width).

    u64 timestamp, u16 id, DLC 8, the fields big-endian and zero-padded to 8
    bytes, then the XOR of bytes 8-18 -- folded from the integers, so no
    bytes are parsed back.
    """
    data = F.rpad(F.concat(*[hex_field(v, w) for v, w in fields]), 2 * S.DATA_WIDTH, "0")
    crc = reduce(lambda acc, vw: acc.bitwiseXOR(fold_bytes(vw[0], vw[1])), fields,
                 F.lit((can_id >> 8) ^ (can_id & 0xFF) ^ S.DLC).cast("long"))
    return F.unhex(F.concat(F.lpad(F.hex(ts_ms), 16, "0"), F.lit(f"{can_id:04X}{S.DLC:02X}"), data,
                            hex_field(crc, 1)))


def build_frames(df: DataFrame, ts_col: str = "ts_ms", id_col: str = "can_id",
                 data_col: str = "data", out: str = "payload") -> DataFrame:
    """Assemble frames from (timestamp, CAN id, DATA bytes); DATA over 8 bytes fails."""
    data = F.when(F.length(data_col) <= S.DATA_WIDTH,
                  F.rpad(F.hex(data_col), 2 * S.DATA_WIDTH, "0")) \
        .otherwise(F.raise_error(F.lit("DATA is longer than 8 bytes")))
    prefix = F.concat(F.lpad(F.hex(F.col(ts_col)), 16, "0"), F.lpad(F.hex(F.col(id_col)), 4, "0"),
                      F.lit(f"{S.DLC:02X}"), data)
    crc = frame_xor(FrameWords.of(F.concat(prefix, F.lit("00"))))
    return df.withColumn(out, F.unhex(F.concat(prefix, hex_field(crc, 1))))


def encode_frames(readings: DataFrame) -> DataFrame:
    """Six frames per reading: ``key`` (the VIN), ``ts_ms``, ``frame_index``, ``value``.

    Fails the job when any reading cannot be encoded (see
    :func:`canopy.operators.validate.validate_readings`); route such rows out
    first, as :func:`encode_valid_frames` does.
    """
    bad = reading_violations()
    failure = F.raise_error(F.concat(F.lit("reading cannot be encoded: "), F.array_join(bad, ",")))
    guarded = readings.withColumn("ts_ms", F.when(F.size(bad) > 0, failure).otherwise(F.col("ts_ms")))
    return _fan_out(guarded)


def sensor_frame(sensor: str, ts_ms: Column | None = None) -> Column:
    """The frame of one sensor for a reading row (its signal columns and ts_ms)."""
    return pack_frame(F.col("ts_ms") if ts_ms is None else ts_ms, S.SENSOR_IDS[sensor], sensor_fields(sensor))


def _fan_out(readings: DataFrame) -> DataFrame:
    frames = F.array(*[sensor_frame(sensor) for sensor in S.SENSORS])
    exploded = readings.select(F.col("vin").alias("key"), "ts_ms",
                               F.posexplode(frames).alias("frame_index", "value"))
    return exploded.select("key", "ts_ms", F.col("frame_index").cast("int"), "value")


def encode_valid_frames(readings: DataFrame) -> DataFrame:
    """Frames of the readings that can be encoded; others are skipped (see rejects)."""
    ok = readings.where(F.size(reading_violations()) == 0)
    return _fan_out(ok)


def reading_rejects(readings: DataFrame) -> DataFrame:
    """Readings that cannot be encoded, with the reasons."""
    bad = readings.select("vin", "ts_ms", reading_violations().alias("bad_signals"))
    return bad.where(F.size("bad_signals") > 0)


