"""DuckDB SQL stating what the wide-table reports return (used by the tests)."""


def _exact_mean(col: str, places: int) -> str:
    """Mean of a double column (each value as its shortest decimal), rounded half up exactly."""
    s = f"sum(CAST(CAST(CAST({col} AS VARCHAR) AS DECIMAL(28, 10)) * 10000000000 AS HUGEINT))"
    n = f"count({col})"
    den = f"(CAST({n} AS HUGEINT) * 10000000000)"
    q = f"((2 * abs({s}) * {10 ** places} + {den}) // (2 * {den}))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DOUBLE) "
            f"/ {10 ** places} END")


def _fill(col: str) -> str:
    return (f"CASE WHEN count(*) > 0 THEN CAST((count({col}) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) "
            f"/ 10 END")


# fleet_overview
FLEET_OVERVIEW_SQL = f"""
SELECT count(*) AS total_records, min(event_time) AS oldest_event, max(event_time) AS latest_event,
  {_exact_mean('speed_kmh', 2)} AS avg_speed_kmh, {_exact_mean('rpm', 0)} AS avg_rpm,
  {_exact_mean('fuel_pct', 1)} AS avg_fuel_pct, {_exact_mean('latitude', 5)} AS avg_lat,
  {_exact_mean('longitude', 5)} AS avg_lon
FROM wide_rows
"""

# speed_histogram (ordered)
SPEED_HISTOGRAM_SQL = """
SELECT CAST(floor(speed_kmh / 10) * 10 AS BIGINT) AS speed_bucket, count(*) AS count
FROM wide_rows WHERE speed_kmh IS NOT NULL GROUP BY 1 ORDER BY 1
"""

_SECONDS = "((epoch_us({t}) - ((epoch_us({t}) % 1000000) + 1000000) % 1000000) // 1000000)"

# quality_report
QUALITY_REPORT_SQL = f"""
SELECT count(*) AS total_records, min(event_time) AS first_event, max(event_time) AS last_event,
  CASE WHEN count(*) > 0 THEN CAST((({_SECONDS.format(t='max(event_time)')} - {_SECONDS.format(t='min(event_time)')})
       * 20 + 60) // 120 AS DOUBLE) / 10 END AS duration_min,
  {_fill('speed_kmh')} AS speed_fill_pct, {_fill('rpm')} AS rpm_fill_pct,
  {_fill('fuel_pct')} AS fuel_fill_pct, {_fill('latitude')} AS gps_fill_pct
FROM wide_rows
"""


def _profile(label: str, col: str, places: int) -> str:
    return f"""
SELECT '{label}' AS metric, count({col}) AS samples, round(min({col}), {places}) AS min_val,
  {_exact_mean(col, places)} AS avg_val, round(max({col}), {places}) AS max_val,
  CASE WHEN count({col}) > 1 THEN round(stddev_samp({col}), {places}) END AS stddev_val
FROM wide_rows"""


# signal_profile
SIGNAL_PROFILE_SQL = " UNION ALL ".join([
    _profile("Speed (km/h)", "speed_kmh", 2), _profile("RPM", "rpm", 0), _profile("Fuel (%)", "fuel_pct", 1)])

# throughput_estimate
THROUGHPUT_ESTIMATE_SQL = """
SELECT total_records, first_event, last_event, duration_s, rows_per_s,
  rows_per_s * 20 * 6 * 60 / 1048576 AS mb_per_min,
  rows_per_s * 20 * 6 * 60 / 1048576 * 1440 / 1048576 AS tb_per_day
FROM (SELECT *, CASE WHEN duration_s > 0 THEN total_records / duration_s END AS rows_per_s
      FROM (SELECT count(*) AS total_records, min(event_time) AS first_event, max(event_time) AS last_event,
                   (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_s
            FROM wide_rows) AS a) AS b
"""

# latest_positions (ordered)
LATEST_POSITIONS_SQL = """
SELECT latitude AS lat, longitude AS lon, event_time FROM wide_rows
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY event_time DESC, latitude, longitude LIMIT 10000
"""

# speed_rpm_pairs (ordered)
SPEED_RPM_PAIRS_SQL = """
SELECT event_time, speed_kmh, rpm FROM wide_rows
WHERE speed_kmh IS NOT NULL AND rpm IS NOT NULL
ORDER BY event_time, speed_kmh, rpm LIMIT 5000
"""

# speed_rpm_correlation
SPEED_RPM_CORRELATION_SQL = """
SELECT count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_samp(speed_kmh) > 0 AND var_samp(rpm) > 0 THEN corr(speed_kmh, rpm) END
    AS correlation,
  CASE WHEN count(*) >= 2 AND var_samp(speed_kmh) > 0 THEN regr_slope(rpm, speed_kmh) END AS slope,
  CASE WHEN count(*) >= 2 AND var_samp(speed_kmh) > 0 THEN regr_intercept(rpm, speed_kmh) END AS intercept
FROM wide_rows WHERE speed_kmh IS NOT NULL AND rpm IS NOT NULL
"""

# fill_rates_by_hour
FILL_RATES_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour_start, count(*) AS total_records,
  {_fill('speed_kmh')} AS speed_fill_pct, {_fill('rpm')} AS rpm_fill_pct, {_fill('fuel_pct')} AS fuel_fill_pct,
  {_fill('latitude')} AS gps_fill_pct, {_fill('accel_hex')} AS accel_fill_pct,
  {_fill('battery_hex')} AS battery_fill_pct
FROM wide_rows GROUP BY 1
"""
