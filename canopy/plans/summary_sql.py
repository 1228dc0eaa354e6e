"""DuckDB SQL stating what the summary-sink jobs return (used by the tests)."""

from canopy.plans.frames_sql import MINUTE_SUMMARY_SQL

# The current summary, decimals kept: latest change row per key.
CURRENT_SUMMARY_DECIMAL_SQL = """
SELECT window_start, window_end, sensor_type, frame_count, avg_speed_kmh, max_speed_kmh, avg_rpm, min_fuel_pct
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, sensor_type
                                   ORDER BY commit_id DESC, change_id DESC) AS r
      FROM summary_changes) AS x
WHERE r = 1
"""

# The current summary with measures as doubles (refresh_summary_table, summary_listing).
CURRENT_SUMMARY_SQL = f"""
SELECT window_start, window_end, sensor_type, frame_count, CAST(avg_speed_kmh AS DOUBLE) AS avg_speed_kmh,
  CAST(max_speed_kmh AS DOUBLE) AS max_speed_kmh, CAST(avg_rpm AS DOUBLE) AS avg_rpm,
  CAST(min_fuel_pct AS DOUBLE) AS min_fuel_pct
FROM ({CURRENT_SUMMARY_DECIMAL_SQL}) AS c
"""

SUMMARY_LISTING_SQL = f"SELECT * FROM ({CURRENT_SUMMARY_SQL}) AS c ORDER BY window_start DESC, sensor_type"

SUMMARY_PREVIEW_SQL = f"""
SELECT window_start, sensor_type, frame_count, avg_speed_kmh, avg_rpm FROM ({CURRENT_SUMMARY_SQL}) AS c
ORDER BY window_start DESC, sensor_type
"""

LATEST_SUMMARY_ROWS_SQL = f"{SUMMARY_LISTING_SQL} LIMIT 10"

SUMMARY_REPORT_SQL = f"""
SELECT window_start, sensor_type, frame_count, CAST(round(avg_speed_kmh, 2) AS DOUBLE) AS avg_speed_kmh,
  CAST(round(max_speed_kmh, 2) AS DOUBLE) AS max_speed_kmh, CAST(round(avg_rpm, 0) AS DOUBLE) AS avg_rpm,
  CAST(round(min_fuel_pct, 1) AS DOUBLE) AS min_fuel_pct
FROM ({CURRENT_SUMMARY_DECIMAL_SQL}) AS c ORDER BY window_start DESC, sensor_type
"""

HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', window_start AT TIME ZONE 'UTC') AS hour_start,
  date_trunc('hour', window_start AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS hour_end,
  sensor_type, sum(frame_count) AS frame_count,
  sum(avg_speed_kmh * frame_count) FILTER (WHERE avg_speed_kmh IS NOT NULL)
    / sum(frame_count) FILTER (WHERE avg_speed_kmh IS NOT NULL) AS avg_speed_kmh,
  max(max_speed_kmh) AS max_speed_kmh,
  sum(avg_rpm * frame_count) FILTER (WHERE avg_rpm IS NOT NULL)
    / sum(frame_count) FILTER (WHERE avg_rpm IS NOT NULL) AS avg_rpm,
  min(min_fuel_pct) AS min_fuel_pct
FROM ({CURRENT_SUMMARY_SQL}) AS c GROUP BY 1, 2, sensor_type
"""

CHANGE_HISTORY_SQL = f"""
SELECT h.window_start, h.sensor_type, revisions, first_commit_at, last_commit_at,
  c.frame_count AS final_frame_count, (epoch_us(last_commit_at) - epoch_us(c.window_end)) / 1e6 AS settle_s
FROM (SELECT window_start, sensor_type, count(DISTINCT change_id) AS revisions,
             min(committed_at) AS first_commit_at, max(committed_at) AS last_commit_at
      FROM summary_changes GROUP BY window_start, sensor_type) AS h
JOIN ({CURRENT_SUMMARY_DECIMAL_SQL}) AS c USING (window_start, sensor_type)
"""

RECONCILE_COUNTS_SQL = f"""
SELECT coalesce(s.window_start, r.window_start) AS window_start, coalesce(s.sensor_type, r.sensor_type) AS sensor_type,
  s.frame_count AS summary_frames, r.frame_count AS recounted_frames, s.frame_count - r.frame_count AS difference
FROM ({CURRENT_SUMMARY_SQL}) AS s
FULL OUTER JOIN ({MINUTE_SUMMARY_SQL}) AS r
  ON s.window_start = r.window_start AND s.sensor_type = r.sensor_type
WHERE s.frame_count IS NULL OR r.frame_count IS NULL OR s.frame_count <> r.frame_count
"""

# summary_measure_drift: stored measures versus a recount, per key present on both sides.
MEASURE_DRIFT_SQL = f"""
WITH j AS (
  SELECT s.window_start, s.sensor_type,
    CAST(s.frame_count AS DOUBLE) AS s_frame_count, CAST(r.frame_count AS DOUBLE) AS r_frame_count,
    s.avg_speed_kmh AS s_avg_speed_kmh, r.avg_speed_kmh AS r_avg_speed_kmh,
    s.max_speed_kmh AS s_max_speed_kmh, r.max_speed_kmh AS r_max_speed_kmh,
    s.avg_rpm AS s_avg_rpm, r.avg_rpm AS r_avg_rpm,
    s.min_fuel_pct AS s_min_fuel_pct, r.min_fuel_pct AS r_min_fuel_pct
  FROM ({CURRENT_SUMMARY_SQL}) AS s JOIN ({MINUTE_SUMMARY_SQL}) AS r
    ON s.window_start = r.window_start AND s.sensor_type = r.sensor_type),
l AS (
  SELECT window_start, sensor_type, 'frame_count' AS measure, s_frame_count AS stored, r_frame_count AS recomputed FROM j
  UNION ALL SELECT window_start, sensor_type, 'avg_speed_kmh', s_avg_speed_kmh, r_avg_speed_kmh FROM j
  UNION ALL SELECT window_start, sensor_type, 'max_speed_kmh', s_max_speed_kmh, r_max_speed_kmh FROM j
  UNION ALL SELECT window_start, sensor_type, 'avg_rpm', s_avg_rpm, r_avg_rpm FROM j
  UNION ALL SELECT window_start, sensor_type, 'min_fuel_pct', s_min_fuel_pct, r_min_fuel_pct FROM j)
SELECT window_start, sensor_type, measure, stored, recomputed, stored - recomputed AS difference
FROM l
WHERE abs(stored - recomputed) > 1e-6 * greatest(1.0, abs(recomputed))
   OR ((stored IS NULL) <> (recomputed IS NULL))
"""
