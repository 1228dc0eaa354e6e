"""DuckDB SQL stating what the frame-table jobs return (used by the tests).

Tables are registered as views under their names.  Bytes are read from the
upper-case hex of the payload with ``('0x' || substr(...))`` casts, and the
signals are rounded half up with integer arithmetic, independently of the
Spark expressions in :mod:`canopy.operators.decode`.
"""

# Every frame decoded (the base decoder), plus payload and helper columns.
DECODED_FRAMES_BASE_SQL = """
SELECT seq, vin, payload, processed_at, h, ok, can_id,
  CASE WHEN ok THEN CAST(CASE WHEN u_ts >= 9223372036854775808 THEN u_ts - 18446744073709551616
                              ELSE u_ts END AS BIGINT) END AS ts_ms,
  CASE WHEN ok THEN lower(printf('%x', can_id)) END AS can_id_hex,
  CASE can_id WHEN 176 THEN 'SPEED' WHEN 192 THEN 'RPM' WHEN 416 THEN 'FUEL' WHEN 768 THEN 'GPS'
              WHEN 1024 THEN 'ACCEL' WHEN 1280 THEN 'BATTERY' ELSE 'UNKNOWN' END AS sensor_type,
  CASE WHEN ok THEN lower(substr(h, 23, 16)) END AS data_hex,
  CASE WHEN can_id = 176 THEN CAST(('0x' || substr(h, 23, 4))::BIGINT AS DOUBLE) / 100 END AS speed_kmh,
  CASE WHEN can_id = 192 THEN CAST((('0x' || substr(h, 23, 4))::BIGINT + 2) // 4 AS DOUBLE) END AS rpm,
  CASE WHEN can_id = 416 THEN CAST((('0x' || substr(h, 23, 2))::BIGINT * 2000 + 255) // 510 AS DOUBLE) / 10
       END AS fuel_pct,
  CASE WHEN can_id = 768 THEN CAST(('0x' || substr(h, 23, 8))::BIGINT - 9000000 AS DOUBLE) / 100000
       END AS latitude,
  CASE WHEN can_id = 768 THEN CAST(('0x' || substr(h, 31, 8))::BIGINT - 18000000 AS DOUBLE) / 100000
       END AS longitude,
  CASE WHEN ok THEN lower(printf('%x', ('0x' || substr(h, 39, 2))::INTEGER)) END AS crc_hex
FROM (
  SELECT *, CASE WHEN ok THEN ('0x' || substr(h, 17, 4))::INTEGER END AS can_id,
         CASE WHEN ok THEN ('0x' || substr(h, 1, 16))::UBIGINT::HUGEINT END AS u_ts
  FROM (SELECT seq, vin, payload, processed_at, hex(payload) AS h,
               coalesce(octet_length(payload) = 20, false) AS ok
        FROM can_frames) AS x
) AS y
"""

DECODED_COLUMNS_SQL = ("seq, vin, ts_ms, can_id, can_id_hex, sensor_type, data_hex, speed_kmh, rpm, "
                       "fuel_pct, latitude, longitude, crc_hex, processed_at")

# decode_frames: one decoded row per raw frame.
DECODED_FRAMES_SQL = f"SELECT {DECODED_COLUMNS_SQL} FROM ({DECODED_FRAMES_BASE_SQL}) AS d"

# decode_frames_all_signals: the base columns plus acceleration and battery.
DECODED_FRAMES_ALL_SIGNALS_SQL = f"""
SELECT {DECODED_COLUMNS_SQL},
  CASE WHEN can_id = 1024 THEN (CAST(ax - CASE WHEN ax >= 32768 THEN 65536 ELSE 0 END AS DOUBLE) - 8000) / 1000 END AS accel_x,
  CASE WHEN can_id = 1024 THEN (CAST(ay - CASE WHEN ay >= 32768 THEN 65536 ELSE 0 END AS DOUBLE) - 8000) / 1000 END AS accel_y,
  CASE WHEN can_id = 1024 THEN (CAST(az - CASE WHEN az >= 32768 THEN 65536 ELSE 0 END AS DOUBLE) - 8000) / 1000 END AS accel_z,
  CASE WHEN can_id = 1280 THEN CAST(('0x' || substr(h, 23, 4))::BIGINT AS DOUBLE) / 100 END AS battery_v,
  CASE WHEN can_id = 1280 THEN CAST(('0x' || substr(h, 27, 2))::BIGINT AS DOUBLE) END AS battery_soc
FROM (SELECT *, CASE WHEN ok THEN ('0x' || substr(h, 23, 4))::BIGINT END AS ax,
                CASE WHEN ok THEN ('0x' || substr(h, 27, 4))::BIGINT END AS ay,
                CASE WHEN ok THEN ('0x' || substr(h, 31, 4))::BIGINT END AS az
      FROM ({DECODED_FRAMES_BASE_SQL}) AS d) AS e
"""

# validate_frames: broken layout rules per frame.
VALIDATED_FRAMES_SQL = """
SELECT seq, vin, processed_at, payload_len, violations, len(violations) = 0 AS is_valid
FROM (
  SELECT seq, vin, processed_at, CAST(octet_length(payload) AS INTEGER) AS payload_len,
    CASE WHEN payload IS NULL THEN ['NULL_PAYLOAD']
         WHEN octet_length(payload) <> 20 THEN ['BAD_LENGTH']
         ELSE list_filter([
           CASE WHEN TRY_CAST('0x' || substr(h, 21, 2) AS INTEGER) <> 8 THEN 'BAD_DLC' END,
           CASE WHEN xor_all <> 0 THEN 'BAD_CHECKSUM' END,
           CASE WHEN TRY_CAST('0x' || substr(h, 17, 4) AS INTEGER) NOT IN (176, 192, 416, 768, 1024, 1280)
                THEN 'UNKNOWN_ID' END], lambda x: x IS NOT NULL)
    END AS violations
  FROM (
    SELECT *, CASE WHEN octet_length(payload) = 20 THEN
      list_reduce([TRY_CAST('0x' || substr(h, 2 * i + 1, 2) AS INTEGER) FOR i IN range(8, 20)], lambda a, b: xor(a, b))
      END AS xor_all
    FROM (SELECT seq, vin, processed_at, payload, hex(payload) AS h FROM can_frames) AS a
  ) AS b
) AS c
"""


def _epoch_bucket(micros: str, width_us: int) -> str:
    return f"make_timestamp(({micros}) - ((({micros}) % {width_us}) + {width_us}) % {width_us})"


_SUMMARY_MEASURES = """
  count(*) AS frame_count,
  CAST(sum(round(speed_kmh * 100)) AS DOUBLE) / (count(speed_kmh) * 100) AS avg_speed_kmh,
  max(speed_kmh) AS max_speed_kmh,
  CAST(sum(rpm) AS DOUBLE) / count(rpm) AS avg_rpm,
  min(fuel_pct) AS min_fuel_pct
"""

# window_summary: per one-minute arrival window and sensor.
MINUTE_SUMMARY_SQL = f"""
SELECT {_epoch_bucket('epoch_us(processed_at)', 60_000_000)} AS window_start,
       {_epoch_bucket('epoch_us(processed_at)', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       sensor_type, {_SUMMARY_MEASURES}
FROM ({DECODED_FRAMES_BASE_SQL}) AS d
WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL')
GROUP BY 1, 2, sensor_type
"""

# event_time_window_summary: per five-minute event-time window and sensor.
EVENT_TIME_SUMMARY_SQL = f"""
SELECT {_epoch_bucket('ts_ms * 1000', 300_000_000)} AS window_start,
       {_epoch_bucket('ts_ms * 1000', 300_000_000)} + INTERVAL 5 MINUTE AS window_end,
       sensor_type, {_SUMMARY_MEASURES}
FROM ({DECODED_FRAMES_BASE_SQL}) AS d
WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL')
GROUP BY 1, 2, sensor_type
"""

# vehicle_minute_summary: per vehicle and one-minute event-time window.
VEHICLE_MINUTE_SUMMARY_SQL = f"""
SELECT vin, {_epoch_bucket('ts_ms * 1000', 60_000_000)} AS window_start,
       {_epoch_bucket('ts_ms * 1000', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS frames,
       CAST(sum(round(speed_kmh * 100)) AS DOUBLE) / (count(speed_kmh) * 100) AS avg_speed_kmh,
       max(speed_kmh) AS max_speed_kmh, CAST(sum(rpm) AS DOUBLE) / count(rpm) AS avg_rpm,
       min(fuel_pct) AS min_fuel_pct
FROM ({DECODED_FRAMES_BASE_SQL}) AS d
WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL')
GROUP BY vin, 2, 3
"""

# dedupe_frames: first arrival per seq.
FIRST_COPIES_SQL = """
SELECT seq, vin, payload, processed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY processed_at, payload NULLS FIRST, vin) AS r
  FROM can_frames) AS x
WHERE r = 1
"""

_KNOWN = "('SPEED', 'RPM', 'FUEL', 'GPS', 'ACCEL', 'BATTERY')"

# pivot_by_key: one wide row per (vin, ts_ms), latest frame per sensor.
KEYED_WIDE_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_FRAMES_BASE_SQL}) AS x WHERE sensor_type IN {_KNOWN}),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY vin, ts_ms, sensor_type ORDER BY seq DESC, processed_at DESC) AS r
  FROM d)
SELECT vin, ts_ms, make_timestamp(ts_ms * 1000) AS event_time,
  max(CASE WHEN sensor_type = 'SPEED' THEN speed_kmh END) AS speed_kmh,
  max(CASE WHEN sensor_type = 'RPM' THEN rpm END) AS rpm,
  max(CASE WHEN sensor_type = 'FUEL' THEN fuel_pct END) AS fuel_pct,
  max(CASE WHEN sensor_type = 'GPS' THEN latitude END) AS latitude,
  max(CASE WHEN sensor_type = 'GPS' THEN longitude END) AS longitude,
  max(CASE WHEN sensor_type = 'ACCEL' THEN data_hex END) AS accel_hex,
  max(CASE WHEN sensor_type = 'BATTERY' THEN data_hex END) AS battery_hex
FROM latest WHERE r = 1
GROUP BY vin, ts_ms
"""

# pivot_by_ordinal: the n-th frame of each sensor paired into one row.
ORDINAL_WIDE_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_FRAMES_BASE_SQL}) AS x WHERE sensor_type IN {_KNOWN}),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_type
                                   ORDER BY ts_ms NULLS FIRST, seq, processed_at, payload) AS rn FROM d)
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

# missing_frame_report: keys lacking some sensors.
MISSING_FRAMES_SQL = f"""
SELECT vin, ts_ms, CAST(count(DISTINCT sensor_type) AS INTEGER) AS present,
  list_filter([
    CASE WHEN bool_or(sensor_type = 'SPEED') THEN NULL ELSE 'SPEED' END,
    CASE WHEN bool_or(sensor_type = 'RPM') THEN NULL ELSE 'RPM' END,
    CASE WHEN bool_or(sensor_type = 'FUEL') THEN NULL ELSE 'FUEL' END,
    CASE WHEN bool_or(sensor_type = 'GPS') THEN NULL ELSE 'GPS' END,
    CASE WHEN bool_or(sensor_type = 'ACCEL') THEN NULL ELSE 'ACCEL' END,
    CASE WHEN bool_or(sensor_type = 'BATTERY') THEN NULL ELSE 'BATTERY' END], lambda x: x IS NOT NULL) AS missing
FROM ({DECODED_FRAMES_BASE_SQL}) AS d
WHERE sensor_type IN {_KNOWN}
GROUP BY vin, ts_ms
HAVING count(DISTINCT sensor_type) < 6
"""

# frame_error_rates_by_vehicle.
ERROR_RATES_SQL = f"""
SELECT vin, count(*) AS frames, count(*) FILTER (WHERE NOT is_valid) AS invalid_frames,
  count(*) FILTER (WHERE list_contains(violations, 'NULL_PAYLOAD')) AS null_payload,
  count(*) FILTER (WHERE list_contains(violations, 'BAD_LENGTH')) AS bad_length,
  count(*) FILTER (WHERE list_contains(violations, 'BAD_DLC')) AS bad_dlc,
  count(*) FILTER (WHERE list_contains(violations, 'BAD_CHECKSUM')) AS bad_checksum,
  count(*) FILTER (WHERE list_contains(violations, 'UNKNOWN_ID')) AS unknown_id,
  CAST((count(*) FILTER (WHERE NOT is_valid) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS invalid_pct
FROM ({VALIDATED_FRAMES_SQL}) AS v
GROUP BY vin
"""

# top_vehicles_by_frames.
TOP_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY frames DESC, vin) AS INTEGER) AS rank, vin, frames,
       frames * 100.0 / (SELECT count(*) FROM can_frames) AS share_pct
FROM (SELECT vin, count(*) AS frames FROM can_frames GROUP BY vin) AS c
ORDER BY frames DESC, vin LIMIT 20
"""

# arrival_lag_profile.
ARRIVAL_LAG_SQL = f"""
WITH l AS (
  SELECT (epoch_us(processed_at) - (epoch_us(processed_at) % 1000 + 1000) % 1000) // 1000 - ts_ms AS lag_ms FROM ({DECODED_FRAMES_BASE_SQL}) AS d
  WHERE ts_ms IS NOT NULL),
b AS (
  SELECT CASE WHEN lag_ms < 0 THEN 'negative' WHEN lag_ms < 1000 THEN '0-1s'
              WHEN lag_ms < 10000 THEN '1-10s' WHEN lag_ms < 60000 THEN '10-60s'
              WHEN lag_ms < 600000 THEN '1-10min' WHEN lag_ms < 3600000 THEN '10-60min'
              ELSE '1h+' END AS lag_bucket, lag_ms FROM l)
SELECT lag_bucket, count(*) AS frames, count(*) * 100.0 / (SELECT count(*) FROM l) AS share_pct,
       max(lag_ms) AS max_lag_ms
FROM b GROUP BY lag_bucket
"""

# vehicle_last_position.
LAST_POSITION_SQL = f"""
SELECT vin, ts_ms, make_timestamp(ts_ms * 1000) AS event_time, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY ts_ms DESC, seq DESC, processed_at DESC) AS r
  FROM ({DECODED_FRAMES_BASE_SQL}) AS d WHERE sensor_type = 'GPS') AS x
WHERE r = 1
"""

# throughput_by_minute.
MINUTE_THROUGHPUT_SQL = f"""
SELECT {_epoch_bucket('epoch_us(processed_at)', 60_000_000)} AS window_start,
       {_epoch_bucket('epoch_us(processed_at)', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS frames, CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS bytes,
       count(DISTINCT vin) AS vehicles, count(*) / 60.0 AS frames_per_s
FROM can_frames GROUP BY 1, 2
"""

# redelivery_report.
REDELIVERY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY processed_at) AS k FROM can_frames)
SELECT {_epoch_bucket('epoch_us(processed_at)', 60_000_000)} AS window_start,
       {_epoch_bucket('epoch_us(processed_at)', 60_000_000)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS frames, count(*) FILTER (WHERE k > 1) AS repeat_frames,
       CAST((count(*) FILTER (WHERE k > 1) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS repeat_pct
FROM r GROUP BY 1, 2
"""

# sensor_counts.
SENSOR_COUNTS_SQL = f"""
SELECT sensor_type, count(*) AS frames, min(processed_at) AS first_arrival, max(processed_at) AS last_arrival,
  CASE WHEN epoch_us(max(processed_at)) > epoch_us(min(processed_at))
       THEN count(*) / ((epoch_us(max(processed_at)) - epoch_us(min(processed_at))) / 1e6) END
       AS frames_per_second
FROM ({DECODED_FRAMES_BASE_SQL}) AS d GROUP BY sensor_type
"""

# latest_frames.
LATEST_FRAMES_SQL = f"""
SELECT ts_ms, sensor_type, speed_kmh, rpm, fuel_pct, latitude, longitude
FROM ({DECODED_FRAMES_BASE_SQL}) AS d
ORDER BY ts_ms DESC NULLS LAST, seq DESC NULLS LAST, processed_at DESC NULLS LAST LIMIT 5
"""

# decode_signals_long with the shipped dictionary joined on the frame's id.
SIGNALS_LONG_SQL = """
WITH f AS (
  SELECT seq, vin, processed_at, hex(payload) AS h FROM can_frames WHERE octet_length(payload) = 20),
r AS (
  SELECT f.seq, f.vin, f.processed_at, s.signal, s.unit, s.min_value, s.max_value, s.divisor, s.bias,
    s.decimals,
    CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS ts_ms,
    CASE WHEN s.is_signed AND raw_u >= (1::HUGEINT << (8 * s.byte_width - 1))
         THEN raw_u - (1::HUGEINT << (8 * s.byte_width)) ELSE raw_u END AS raw
  FROM (SELECT *, ('0x' || substr(h, 1, 16))::UBIGINT::HUGEINT AS u,
               ('0x' || substr(h, 17, 4))::INTEGER AS can_id FROM f) AS f
  JOIN (SELECT *, 0 AS z FROM can_signals) AS s ON s.can_id = f.can_id,
  LATERAL (SELECT ('0x' || substr(f.h, 2 * s.byte_offset + 1, 2 * s.byte_width))::UBIGINT::HUGEINT AS raw_u)
)
SELECT seq, vin, ts_ms, processed_at, signal,
  CAST(round(CAST(raw AS DECIMAL(38, 10)) / CAST(CAST(divisor AS VARCHAR) AS DECIMAL(20, 8))
             + CAST(CAST(bias AS VARCHAR) AS DECIMAL(20, 8)), decimals) AS DOUBLE) AS value,
  unit, min_value, max_value
FROM r
"""

# out_of_range_signals.
OUT_OF_RANGE_SQL = f"""
SELECT seq, vin, ts_ms, processed_at, signal, value, min_value, max_value
FROM ({SIGNALS_LONG_SQL}) AS v WHERE value < min_value OR value > max_value
"""

# stream_vehicle_latest_state: per vin, newest event time and each signal from its newest frame.
VEHICLE_LATEST_STATE_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_FRAMES_BASE_SQL}) AS x WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL', 'GPS')),
r AS (SELECT *, row_number() OVER (PARTITION BY vin, sensor_type ORDER BY ts_ms DESC, seq DESC, processed_at DESC) AS k
      FROM d)
SELECT vin, max(ts_ms) AS last_ts_ms,
  max(CASE WHEN k = 1 AND sensor_type = 'SPEED' THEN speed_kmh END) AS speed_kmh,
  max(CASE WHEN k = 1 AND sensor_type = 'RPM' THEN rpm END) AS rpm,
  max(CASE WHEN k = 1 AND sensor_type = 'FUEL' THEN fuel_pct END) AS fuel_pct,
  max(CASE WHEN k = 1 AND sensor_type = 'GPS' THEN latitude END) AS latitude,
  max(CASE WHEN k = 1 AND sensor_type = 'GPS' THEN longitude END) AS longitude
FROM r GROUP BY vin
"""

# stream_validate_quarantine: the invalid frames with their reasons.
QUARANTINE_SQL = f"SELECT * FROM ({VALIDATED_FRAMES_SQL}) AS v WHERE NOT is_valid"

# layered_stream_ingest: the raw layer holds every input row unchanged.
RAW_LAYER_SQL = "SELECT seq, vin, payload, processed_at FROM can_frames"

# clock_fault_report: per vin, frames with unset clocks (before 2000) or clocks over 5 minutes ahead.
CLOCK_FAULTS_SQL = f"""
WITH d AS (
  SELECT vin, ts_ms, processed_at, ts_ms < 946684800000 AS unset,
         ts_ms > epoch_us(processed_at) // 1000 + 300000 AS ahead
  FROM ({DECODED_FRAMES_BASE_SQL}) AS x WHERE ts_ms IS NOT NULL)
SELECT vin, count(*) AS frames, count(*) FILTER (WHERE unset) AS unset_clock_frames,
  count(*) FILTER (WHERE ahead) AS ahead_clock_frames,
  CAST(((count(*) FILTER (WHERE unset) + count(*) FILTER (WHERE ahead)) * 20000 + count(*))
       // (2 * count(*)) AS DOUBLE) / 100 AS fault_pct,
  min(processed_at) FILTER (WHERE unset OR ahead) AS first_fault_arrival,
  max(processed_at) FILTER (WHERE unset OR ahead) AS last_fault_arrival
FROM d GROUP BY vin
HAVING count(*) FILTER (WHERE unset OR ahead) > 0
"""

# sensor_dropout_report: per vin and known sensor, event-time gaps over 60 s between consecutive frames.
SENSOR_DROPOUTS_SQL = f"""
WITH d AS (
  SELECT vin, sensor_type, ts_ms,
         lag(ts_ms) OVER (PARTITION BY vin, sensor_type ORDER BY ts_ms) AS prev_ms
  FROM ({DECODED_FRAMES_BASE_SQL}) AS x
  WHERE sensor_type IN ('SPEED', 'RPM', 'FUEL', 'GPS', 'ACCEL', 'BATTERY') AND ts_ms IS NOT NULL)
SELECT vin, sensor_type, prev_ms AS gap_start_ms, ts_ms AS gap_end_ms, ts_ms - prev_ms AS gap_ms,
       make_timestamp(prev_ms * 1000) AS gap_start_time, make_timestamp(ts_ms * 1000) AS gap_end_time
FROM d WHERE ts_ms - prev_ms > 60000
"""
