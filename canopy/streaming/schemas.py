"""Schemas of the tables the streaming jobs write (used to read empty tables)."""

from pyspark.sql import types as T

DECODED = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("vin", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("can_id", T.IntegerType()),
    T.StructField("can_id_hex", T.StringType()), T.StructField("sensor_type", T.StringType()),
    T.StructField("data_hex", T.StringType()), T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("rpm", T.DoubleType()), T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("crc_hex", T.StringType()), T.StructField("processed_at", T.TimestampType()),
])

SUMMARY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_type", T.StringType()), T.StructField("frame_count", T.LongType()),
    T.StructField("avg_speed_kmh", T.DoubleType()), T.StructField("max_speed_kmh", T.DoubleType()),
    T.StructField("avg_rpm", T.DoubleType()), T.StructField("min_fuel_pct", T.DoubleType()),
])

SENSOR_COUNTS = T.StructType([
    T.StructField("sensor_type", T.StringType()), T.StructField("frames", T.LongType()),
    T.StructField("first_arrival", T.TimestampType()), T.StructField("last_arrival", T.TimestampType()),
])

VEHICLE_STATE = T.StructType([
    T.StructField("vin", T.StringType()), T.StructField("last_ts_ms", T.LongType()),
    T.StructField("speed_kmh", T.DoubleType()), T.StructField("rpm", T.DoubleType()),
    T.StructField("fuel_pct", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

BRAKING = T.StructType([
    T.StructField("vin", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("accel_x", T.DoubleType()), T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
])

QUARANTINE = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("vin", T.StringType()),
    T.StructField("processed_at", T.TimestampType()), T.StructField("payload_len", T.IntegerType()),
    T.StructField("violations", T.ArrayType(T.StringType())), T.StructField("is_valid", T.BooleanType()),
])
