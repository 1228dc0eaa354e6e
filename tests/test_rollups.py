"""Activity rollups: error bounds in every window against exact values, and stores that grow."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from canopy.operators.decode import decode_frames
from canopy.operators.rollups import GRAINS, activity_rollups, add_minutes, minute_table
from canopy.plans.vehicles import fleet_activity_rollups_job
from canopy.sources.tables import read_table
from tests.compare import data_dir

EPOCH = datetime(1970, 1, 1)


def _start(ts, grain):
    return EPOCH + timedelta(seconds=(ts - EPOCH) // timedelta(seconds=GRAINS[grain]) * GRAINS[grain])


def _check(rows, decoded):
    windows = defaultdict(list)
    for r in decoded.select("vin", "processed_at", "sensor_type", "speed_kmh").collect():
        for grain in GRAINS:
            windows[grain, _start(r.processed_at, grain)].append(r)
    assert len(rows) == len(windows) and {(r.grain, r.window_start) for r in rows} == set(windows)
    for r in rows:
        frames = windows[r.grain, r.window_start]
        speeds = sorted(f.speed_kmh for f in frames if f.sensor_type == "SPEED" and f.speed_kmh is not None)
        vehicles = len({f.vin for f in frames})
        assert (r.frames, r.speed_frames) == (len(frames), len(speeds))
        assert abs(r.active_vehicles - vehicles) <= 0.05 * vehicles
        for q, got in ((0.5, r.p50_speed_kmh), (0.9, r.p90_speed_kmh), (0.99, r.p99_speed_kmh)):
            if not speeds:
                assert got is None
                continue
            want, slack = math.ceil(round(q * len(speeds), 9)), 0.01 * len(speeds)
            ranks = [i for i, s in enumerate(speeds, 1) if s == got]
            assert ranks and ranks[0] - slack <= want <= ranks[-1] + slack


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_every_window_keeps_its_bounds(spark, folder):
    path = data_dir(folder)
    _check(fleet_activity_rollups_job(spark, path).collect(), decode_frames(read_table(spark, path, "can_frames")))


def test_later_runs_add_minutes_without_old_frames(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "can_frames")
    times = sorted(r[0] for r in raw.select("processed_at").collect())
    cut = times[len(times) // 2]  # within a minute, which the later run completes
    store = minute_table(str(tmp_path / "minutes"))
    add_minutes(raw.where(raw.processed_at <= cut), store)
    # the frames of stored minutes are gone but for the last one's
    add_minutes(raw.where(raw.processed_at >= _start(cut, "minute")), store)
    add_minutes(raw.where("false"), store)
    _check(activity_rollups(spark, store).collect(), decode_frames(raw))


def test_empty_table_and_empty_names(spark, tmp_path):
    schema = "seq long, vin string, payload binary, processed_at timestamp"
    store = minute_table(str(tmp_path / "minutes"))
    add_minutes(spark.createDataFrame([], schema), store)
    assert activity_rollups(spark, store).collect() == []
    add_minutes(spark.createDataFrame([(1, "", None, datetime(2026, 1, 1)), (2, "A", b"x", datetime(2026, 1, 1))], schema), store)
    assert {tuple(r)[2:] for r in activity_rollups(spark, store).collect()} == {(2, 0, 2, None, None, None)}
