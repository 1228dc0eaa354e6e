"""Every job with DuckDB SQL gives the same rows as DuckDB over the same tables."""

import pytest

from canopy.plans import frames, ingest, readings, streams, summary, tables, wide
from canopy.plans import frames_sql as FQ
from canopy.plans import readings_sql as RQ
from canopy.plans import summary_sql as SQ
from canopy.plans import wide_sql as WQ
from tests.compare import assert_same_rows, data_dir, duck

CASES = [
    (frames.decode_frames_job, FQ.DECODED_FRAMES_SQL, False),
    (frames.decode_frames_all_signals_job, FQ.DECODED_FRAMES_ALL_SIGNALS_SQL, False),
    (frames.decode_signals_long_job,
     f"SELECT seq, vin, ts_ms, processed_at, signal, value, unit FROM ({FQ.SIGNALS_LONG_SQL}) AS s", False),
    (frames.validate_frames_job, FQ.VALIDATED_FRAMES_SQL, False),
    (frames.window_summary_job, FQ.MINUTE_SUMMARY_SQL, False),
    (frames.event_time_window_summary_job, FQ.EVENT_TIME_SUMMARY_SQL, False),
    (frames.vehicle_minute_summary_job, FQ.VEHICLE_MINUTE_SUMMARY_SQL, False),
    (frames.dedupe_frames_job, FQ.FIRST_COPIES_SQL, False),
    (frames.pivot_by_key_job, FQ.KEYED_WIDE_SQL, False),
    (frames.pivot_by_ordinal_job, FQ.ORDINAL_WIDE_SQL, False),
    (frames.missing_frame_report_job, FQ.MISSING_FRAMES_SQL, False),
    (frames.frame_error_rates_by_vehicle_job, FQ.ERROR_RATES_SQL, False),
    (frames.top_vehicles_by_frames_job, FQ.TOP_VEHICLES_SQL, False),
    (frames.arrival_lag_profile_job, FQ.ARRIVAL_LAG_SQL, False),
    (frames.vehicle_last_position_job, FQ.LAST_POSITION_SQL, False),
    (frames.throughput_by_minute_job, FQ.MINUTE_THROUGHPUT_SQL, False),
    (frames.redelivery_report_job, FQ.REDELIVERY_SQL, False),
    (frames.sensor_counts_job, FQ.SENSOR_COUNTS_SQL, False),
    (frames.latest_frames_job, FQ.LATEST_FRAMES_SQL, True),
    (frames.out_of_range_signals_job, FQ.OUT_OF_RANGE_SQL, False),
    (frames.clock_fault_report_job, FQ.CLOCK_FAULTS_SQL, False),
    (frames.sensor_dropout_report_job, FQ.SENSOR_DROPOUTS_SQL, False),
    (wide.fleet_overview_job, WQ.FLEET_OVERVIEW_SQL, False),
    (wide.speed_histogram_job, WQ.SPEED_HISTOGRAM_SQL, True),
    (wide.quality_report_job, WQ.QUALITY_REPORT_SQL, False),
    (wide.signal_profile_job, WQ.SIGNAL_PROFILE_SQL, False),
    (wide.throughput_estimate_job, WQ.THROUGHPUT_ESTIMATE_SQL, False),
    (wide.latest_positions_job, WQ.LATEST_POSITIONS_SQL, True),
    (wide.speed_rpm_pairs_job, WQ.SPEED_RPM_PAIRS_SQL, True),
    (wide.speed_rpm_correlation_job, WQ.SPEED_RPM_CORRELATION_SQL, False),
    (wide.fill_rates_by_hour_job, WQ.FILL_RATES_BY_HOUR_SQL, False),
    (summary.summary_preview_job, SQ.SUMMARY_PREVIEW_SQL, True),
    (summary.summary_report_job, SQ.SUMMARY_REPORT_SQL, True),
    (summary.summary_listing_job, SQ.SUMMARY_LISTING_SQL, True),
    (summary.latest_summary_rows_job, SQ.LATEST_SUMMARY_ROWS_SQL, True),
    (summary.hourly_summary_rollup_job, SQ.HOURLY_ROLLUP_SQL, False),
    (summary.summary_change_history_job, SQ.CHANGE_HISTORY_SQL, False),
    (summary.reconcile_summary_counts_job, SQ.RECONCILE_COUNTS_SQL, False),
    (summary.summary_measure_drift_job, SQ.MEASURE_DRIFT_SQL, False),
    (readings.validate_readings_job, RQ.VALIDATED_READINGS_SQL, False),
    (readings.round_trip_error_profile_job, RQ.ROUND_TRIP_ERROR_SQL, False),
    (ingest.refresh_wide_table_job, RQ.WIDE_FROM_SNAPSHOT_SQL, False),
    (ingest.refresh_summary_table_job, SQ.CURRENT_SUMMARY_SQL, False),
    (ingest.merge_summary_changes_job, SQ.CURRENT_SUMMARY_DECIMAL_SQL, False),
    (ingest.catalog_ingest_job, RQ.INGEST_COUNTS_SQL, False),
    (ingest.backfill_decoded_partitioned_job, RQ.BACKFILL_DECODED_SQL, False),
    (tables.table_row_counts_job, RQ.TABLE_ROW_COUNTS_SQL, False),
    (streams.stream_decode_append_job, FQ.DECODED_FRAMES_SQL, False),
    (streams.stream_summary_upsert_job, FQ.MINUTE_SUMMARY_SQL, False),
    (streams.stream_decode_and_summary_job, FQ.MINUTE_SUMMARY_SQL, False),
    (streams.layered_stream_ingest_job, FQ.RAW_LAYER_SQL, False),
    (streams.stream_validate_quarantine_job, FQ.QUARANTINE_SQL, False),
    (streams.stream_event_time_summary_job, FQ.EVENT_TIME_SUMMARY_SQL, False),
    (streams.stream_vehicle_latest_state_job, FQ.VEHICLE_LATEST_STATE_SQL, False),
    (streams.stream_sensor_counts_job, FQ.SENSOR_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, folder, job, sql, ordered):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered=ordered, digits=10)
