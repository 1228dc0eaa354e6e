"""The frame layout and the signal list.

A frame is 20 bytes, big-endian, offsets from 0:

====== ========= ==========================================================
bytes  field     meaning
====== ========= ==========================================================
0-7    timestamp event time in epoch milliseconds (read as signed)
8-9    CAN id    which sensor sent the frame
10     DLC       data length code, always 8
11-18  DATA      the sensor's signals, zero-padded to 8 bytes
19     checksum  XOR of bytes 8-18 (the timestamp is not covered)
====== ========= ==========================================================

Every decode, encode and validation expression in the package is generated
from :data:`SIGNALS`; a dictionary table with the same columns can replace it
(see :func:`canopy.operators.decode.decode_signals_long`).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

FRAME_LEN = 20
DLC = 8
TS_OFFSET, TS_WIDTH = 0, 8
ID_OFFSET, ID_WIDTH = 8, 2
DLC_OFFSET = 10
DATA_OFFSET, DATA_WIDTH = 11, 8
CRC_OFFSET = 19

# Sensor labels and their CAN ids, in the order a reading fans out into frames.
SENSOR_IDS = {
    "SPEED": 0x0B0,    # 176
    "RPM": 0x0C0,      # 192
    "FUEL": 0x1A0,     # 416
    "GPS": 0x300,      # 768
    "ACCEL": 0x400,    # 1024
    "BATTERY": 0x500,  # 1280
}
SENSORS = tuple(SENSOR_IDS)
UNKNOWN = "UNKNOWN"
SUMMARY_SENSORS = ("SPEED", "RPM", "FUEL")


@dataclass(frozen=True)
class Signal:
    """One signal: where it sits in its frame and how raw integers scale.

    ``value = raw / divisor + bias``, rounded half up to ``decimals`` places.
    Encoding is the inverse, truncated toward zero in double arithmetic:
    ``raw = trunc((value - bias) * divisor)``.
    """

    name: str
    sensor: str
    offset: int
    width: int
    signed: bool
    divisor: str
    bias: str
    decimals: int
    unit: str
    min_value: float
    max_value: float

    @property
    def can_id(self) -> int:
        return SENSOR_IDS[self.sensor]

    @property
    def raw_min(self) -> int:
        return -(1 << (8 * self.width - 1)) if self.signed else 0

    @property
    def raw_max(self) -> int:
        return (1 << (8 * self.width - 1)) - 1 if self.signed else (1 << (8 * self.width)) - 1

    @property
    def divisor_float(self) -> float:
        return float(Decimal(self.divisor))

    @property
    def bias_float(self) -> float:
        return float(Decimal(self.bias))


# The signal dictionary: name, sensor, byte offset, width, signed, divisor, bias,
# decimals, unit, plausible minimum and maximum.
SIGNALS = (
    Signal("speed_kmh", "SPEED", 11, 2, False, "100", "0", 2, "km/h", 0.0, 180.0),
    Signal("rpm", "RPM", 11, 2, False, "4", "0", 0, "1/min", 700.0, 7000.0),
    Signal("fuel_pct", "FUEL", 11, 1, False, "2.55", "0", 1, "%", 0.0, 100.0),
    Signal("latitude", "GPS", 11, 4, False, "100000", "-90", 5, "deg", -90.0, 90.0),
    Signal("longitude", "GPS", 15, 4, False, "100000", "-180", 5, "deg", -180.0, 180.0),
    Signal("accel_x", "ACCEL", 11, 2, True, "1000", "-8", 3, "m/s2", -40.0, 24.0),
    Signal("accel_y", "ACCEL", 13, 2, True, "1000", "-8", 3, "m/s2", -40.0, 24.0),
    Signal("accel_z", "ACCEL", 15, 2, True, "1000", "-8", 3, "m/s2", -40.0, 24.0),
    Signal("battery_v", "BATTERY", 11, 2, False, "100", "0", 2, "V", 9.0, 16.0),
    Signal("battery_soc", "BATTERY", 13, 1, False, "1", "0", 0, "%", 0.0, 100.0),
)
SIGNAL_BY_NAME = {s.name: s for s in SIGNALS}

# The five signals the base decoder produces; acceleration and battery stay hex.
CORE_SIGNALS = tuple(SIGNAL_BY_NAME[n] for n in ("speed_kmh", "rpm", "fuel_pct", "latitude", "longitude"))
EXTENDED_SIGNALS = tuple(s for s in SIGNALS if s not in CORE_SIGNALS)


def signals_of(sensor: str) -> tuple[Signal, ...]:
    return tuple(s for s in SIGNALS if s.sensor == sensor)


# ---------------------------------------------------------------- schemas

RAW_FRAMES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("vin", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("processed_at", T.TimestampType()),
])

READINGS = T.StructType(
    [T.StructField("vin", T.StringType()), T.StructField("ts_ms", T.LongType())]
    + [T.StructField(s.name, T.DoubleType()) for s in SIGNALS])

DECODED_PULL = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("speed_kmh", T.StringType()),
    T.StructField("rpm", T.StringType()),
    T.StructField("fuel_pct", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("data_hex", T.StringType()),
])

SUMMARY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("commit_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("frame_count", T.LongType()),
    T.StructField("avg_speed_kmh", T.DecimalType(28, 10)),
    T.StructField("max_speed_kmh", T.DecimalType(28, 10)),
    T.StructField("avg_rpm", T.DecimalType(28, 10)),
    T.StructField("min_fuel_pct", T.DecimalType(28, 10)),
])

WIDE = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("rpm", T.DoubleType()),
    T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("accel_hex", T.StringType()),
    T.StructField("battery_hex", T.StringType()),
])

# Published frames: the vehicle and the frame's bytes.
RECORDS = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

SIGNAL_DICTIONARY = T.StructType([
    T.StructField("signal", T.StringType()),
    T.StructField("can_id", T.IntegerType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("byte_offset", T.IntegerType()),
    T.StructField("byte_width", T.IntegerType()),
    T.StructField("is_signed", T.BooleanType()),
    T.StructField("divisor", T.DoubleType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("unit", T.StringType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
])

SUMMARY_COLUMNS = ("window_start", "window_end", "sensor_type", "frame_count",
                   "avg_speed_kmh", "max_speed_kmh", "avg_rpm", "min_fuel_pct")
