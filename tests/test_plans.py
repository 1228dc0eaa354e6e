"""Physical plans: no Python in the hot path, decode without shuffle, pushed-down scans."""

import pytest

from canopy.operators.decode import decode_frames
from canopy.operators.summary import window_summary
from canopy.plans import frames, summary, wide
from canopy.sources.tables import read_table
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_is_one_codegen_stage_without_shuffle(spark):
    plan = _plan(decode_frames(read_table(spark, data_dir("odd"), "can_frames")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_window_summary_aggregates_before_its_only_shuffle(spark):
    plan = _plan(window_summary(decode_frames(read_table(spark, data_dir("odd"), "can_frames"))))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(wide.fleet_overview_job(spark, data_dir("odd")))
    assert "ReadSchema: struct<event_time:timestamp,speed_kmh:double,rpm:double,fuel_pct:double," \
           "latitude:double,longitude:double>" in plan or "accel_hex" not in plan


@pytest.mark.parametrize("job", [
    frames.decode_frames_job, frames.window_summary_job, frames.pivot_by_key_job, frames.dedupe_frames_job,
    frames.validate_frames_job, frames.vehicle_last_position_job, frames.top_vehicles_by_frames_job,
    frames.redelivery_report_job, frames.decode_signals_long_job, summary.summary_listing_job,
    wide.signal_profile_job, wide.fill_rates_by_hour_job,
], ids=lambda f: f.__name__)
def test_no_python_udf(spark, job):
    assert "EvalPython" not in _plan(job(spark, data_dir("odd")))


def test_ordinal_numbering_is_range_partitioned(spark):
    df = frames.pivot_by_ordinal_job(spark, data_dir("odd"))
    plan = _plan(df)
    # the sorted slices come from a checkpoint; the only window runs over the small offsets table
    assert "EvalPython" not in plan
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
