"""DuckDB SQL stating what the vehicle jobs return (used by the tests)."""

from canopy.plans.frames_sql import DECODED_FRAMES_ALL_SIGNALS_SQL

# Frames that keep every layout rule, decoded, with vehicle names in one spelling.
_VALID_DECODED = f"""
valid_frames AS (
  SELECT * FROM can_frames
  WHERE octet_length(payload) = 20 AND substr(hex(payload), 21, 2) = '08'
    AND list_reduce([TRY_CAST('0x' || substr(hex(payload), 2 * i + 1, 2) AS INTEGER) FOR i IN range(8, 20)],
                    lambda a, b: xor(a, b)) = 0),
decoded AS (
  SELECT * REPLACE (upper(trim(vin)) AS vin)
  FROM ({DECODED_FRAMES_ALL_SIGNALS_SQL.replace("FROM can_frames", "FROM valid_frames")}) AS v
  WHERE sensor_type <> 'UNKNOWN')
"""


def _latest(sensor: str, alias: str) -> str:
    return (f"ASOF LEFT JOIN (SELECT *, ts_ms AS ms FROM one_each WHERE sensor_type = '{sensor}') AS {alias} "
            f"ON s.vin = {alias}.vin AND s.ts_ms >= {alias}.ts_ms")


def _fresh(alias: str, *columns: str) -> str:
    return ", ".join(f"CASE WHEN s.ts_ms - {alias}.ms <= 10000 THEN {alias}.{c} END AS {c}" for c in columns)


# Every speed reading with the latest value of each other sensor, at most 10 s old.
COMPLETED_SPEEDS_SQL = f"""
WITH {_VALID_DECODED},
one_each AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY vin, ts_ms, sensor_type ORDER BY seq DESC, processed_at DESC) = 1)
SELECT s.vin, s.ts_ms, s.speed_kmh, {_fresh('r', 'rpm')}, {_fresh('f', 'fuel_pct')}, {_fresh('g', 'latitude', 'longitude')},
  {_fresh('a', 'accel_x', 'accel_y', 'accel_z')}, {_fresh('b', 'battery_v', 'battery_soc')},
  greatest(0, {', '.join(f'CASE WHEN s.ts_ms - {t}.ms <= 10000 THEN s.ts_ms - {t}.ms END' for t in 'rfgab')}) AS max_age_ms
FROM (SELECT * FROM one_each WHERE sensor_type = 'SPEED') AS s
{_latest('RPM', 'r')} {_latest('FUEL', 'f')} {_latest('GPS', 'g')} {_latest('ACCEL', 'a')} {_latest('BATTERY', 'b')}
"""

# Pairs of vehicles within 1,000 m in the same minute, from all pairs of their positions.
ENCOUNTERS_SQL = f"""
WITH {_VALID_DECODED},
places AS (
  SELECT DISTINCT (ts_ms - ((ts_ms % 60000) + 60000) % 60000) AS minute, vin, radians(latitude) AS lat, radians(longitude) AS lon
  FROM decoded
  WHERE sensor_type = 'GPS' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND ts_ms BETWEEN -62135596800000 AND 253402300799999),
pairs AS (
  SELECT a.minute, a.vin AS vin_a, b.vin AS vin_b,
    2 * 6371008.8 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS metres
  FROM places AS a JOIN places AS b ON a.minute = b.minute AND a.vin < b.vin)
SELECT make_timestamp(minute * 1000) AS minute_start, vin_a, vin_b, min(metres) AS min_distance_m
FROM pairs WHERE metres <= 1000 GROUP BY ALL
"""
