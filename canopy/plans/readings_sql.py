"""DuckDB SQL stating what the readings and ingestion jobs return (used by the tests)."""

from canopy.plans.frames_sql import DECODED_FRAMES_SQL
from canopy.plans.summary_sql import CURRENT_SUMMARY_SQL


def _bad(col: str, encoded: str, lo: int, hi: int) -> str:
    return (f"CASE WHEN {col} IS NULL OR NOT isfinite({col}) OR trunc({encoded}) < {lo} "
            f"OR trunc({encoded}) > {hi} THEN '{col}' END")


# Field checks of a reading: column, encoded double, smallest and largest raw value.
_FIELDS = (
    ("speed_kmh", "speed_kmh * 100", 0, 65535),
    ("rpm", "rpm * 4", 0, 65535),
    ("fuel_pct", "fuel_pct * 2.55", 0, 255),
    ("latitude", "(latitude + 90) * 100000", 0, 4294967295),
    ("longitude", "(longitude + 180) * 100000", 0, 4294967295),
    ("accel_x", "(accel_x + 8) * 1000", -32768, 32767),
    ("accel_y", "(accel_y + 8) * 1000", -32768, 32767),
    ("accel_z", "(accel_z + 8) * 1000", -32768, 32767),
    ("battery_v", "battery_v * 100", 0, 65535),
    ("battery_soc", "battery_soc", 0, 255),
)

_CHECKS = ", ".join(["CASE WHEN ts_ms IS NULL OR ts_ms < 0 THEN 'ts_ms' END"]
                    + [_bad(c, e, lo, hi) for c, e, lo, hi in _FIELDS])

# validate_readings
VALIDATED_READINGS_SQL = f"""
SELECT vin, ts_ms, bad_signals, len(bad_signals) = 0 AS is_encodable
FROM (SELECT vin, ts_ms, list_filter([{_CHECKS}], lambda x: x IS NOT NULL) AS bad_signals
      FROM sensor_readings) AS v
"""

# Decoded value after encoding, per signal (integer formulas of the frame layout).
_ROUND_TRIP = (
    ("speed_kmh", "CAST(trunc(speed_kmh * 100) AS BIGINT) / 100.0"),
    ("rpm", "CAST((CAST(trunc(rpm * 4) AS BIGINT) + 2) // 4 AS DOUBLE)"),
    ("fuel_pct", "((CAST(trunc(fuel_pct * 2.55) AS BIGINT) * 2000 + 255) // 510) / 10.0"),
    ("latitude", "CAST(CAST(trunc((latitude + 90) * 100000) AS BIGINT) - 9000000 AS DOUBLE) / 100000"),
    ("longitude", "CAST(CAST(trunc((longitude + 180) * 100000) AS BIGINT) - 18000000 AS DOUBLE) / 100000"),
    ("accel_x", "CAST(CAST(trunc((accel_x + 8) * 1000) AS BIGINT) - 8000 AS DOUBLE) / 1000"),
    ("accel_y", "CAST(CAST(trunc((accel_y + 8) * 1000) AS BIGINT) - 8000 AS DOUBLE) / 1000"),
    ("accel_z", "CAST(CAST(trunc((accel_z + 8) * 1000) AS BIGINT) - 8000 AS DOUBLE) / 1000"),
    ("battery_v", "CAST(trunc(battery_v * 100) AS BIGINT) / 100.0"),
    ("battery_soc", "CAST(CAST(trunc(battery_soc) AS BIGINT) AS DOUBLE)"),
)

# round_trip_error_profile
ROUND_TRIP_ERROR_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS signal, count(*) AS readings, max(abs(({expr}) - {name})) AS max_abs_error,
       avg(abs(({expr}) - {name})) AS mean_abs_error
FROM sensor_readings WHERE len(list_filter([{_CHECKS}], lambda x: x IS NOT NULL)) = 0"""
    for name, expr in _ROUND_TRIP)

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _typed(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), {_DECIMAL}) THEN CAST(trim({col}) AS DOUBLE) END AS {col}"


# refresh_wide_table: typed snapshot paired by per-sensor ordinal.
WIDE_FROM_SNAPSHOT_SQL = f"""
WITH t AS (
  SELECT ts_ms, sensor_type, data_hex, {_typed('speed_kmh')}, {_typed('rpm')}, {_typed('fuel_pct')},
         {_typed('latitude')}, {_typed('longitude')}
  FROM decoded_pull WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL', 'GPS', 'ACCEL', 'BATTERY')),
n AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_type ORDER BY ts_ms NULLS FIRST, data_hex NULLS FIRST,
                               speed_kmh NULLS FIRST, rpm NULLS FIRST, fuel_pct NULLS FIRST,
                               latitude NULLS FIRST, longitude NULLS FIRST) AS rn FROM t)
SELECT max(CASE WHEN sensor_type = 'SPEED' THEN ts_ms END) AS ts_ms,
  make_timestamp(max(CASE WHEN sensor_type = 'SPEED' THEN ts_ms END) * 1000) AS event_time,
  max(CASE WHEN sensor_type = 'SPEED' THEN speed_kmh END) AS speed_kmh,
  max(CASE WHEN sensor_type = 'RPM' THEN rpm END) AS rpm,
  max(CASE WHEN sensor_type = 'FUEL' THEN fuel_pct END) AS fuel_pct,
  max(CASE WHEN sensor_type = 'GPS' THEN latitude END) AS latitude,
  max(CASE WHEN sensor_type = 'GPS' THEN longitude END) AS longitude,
  max(CASE WHEN sensor_type = 'ACCEL' THEN data_hex END) AS accel_hex,
  max(CASE WHEN sensor_type = 'BATTERY' THEN data_hex END) AS battery_hex
FROM n GROUP BY rn HAVING count(*) = 6
"""

# catalog_ingest_job: rows written to each table.
INGEST_COUNTS_SQL = f"""
SELECT 'wide' AS table_name, count(*) AS rows FROM ({WIDE_FROM_SNAPSHOT_SQL}) AS w
UNION ALL SELECT 'summary', count(*) FROM ({CURRENT_SUMMARY_SQL}) AS s
"""

# backfill_decoded_partitioned: decoded rows plus arrival date and hour (UTC).
BACKFILL_DECODED_SQL = f"""
SELECT *, CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date,
  CAST(hour(processed_at AT TIME ZONE 'UTC') AS INTEGER) AS arrival_hour
FROM ({DECODED_FRAMES_SQL}) AS d
"""

# table_row_counts
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("can_frames", "sensor_readings", "decoded_pull", "wide_rows", "summary_changes", "can_signals"))
