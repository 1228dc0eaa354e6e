"""As-of alignment and vehicle encounters: against DuckDB and brute force, with busy vehicles and odd places."""

import math
import random
from datetime import datetime

import pytest

from canopy.operators.asof import complete_speeds
from canopy.operators.encounters import EARTH_RADIUS_M, vehicle_encounters
from canopy.plans import vehicles
from canopy.plans.vehicles_sql import COMPLETED_SPEEDS_SQL, ENCOUNTERS_SQL
from tests.compare import assert_same_rows, data_dir, duck

READINGS = ("vin string, ts_ms long, speed_kmh double, rpm double, fuel_pct double, latitude double, longitude double, "
            "accel_hex string, battery_hex string")
DECODED = "sensor_type string, vin string, ts_ms long, latitude double, longitude double"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql, digits", [(vehicles.align_sensors_asof_job, COMPLETED_SPEEDS_SQL, 10),
                                              (vehicles.vehicle_encounters_job, ENCOUNTERS_SQL, 6)])
def test_job_matches_duckdb_sql(spark, folder, job, sql, digits):
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql, digits=digits)


@pytest.mark.parametrize("max_age_ms", [0, 7, 9_000])
def test_latest_values_equal_a_search_through_all_rows(spark, max_age_ms):
    rng = random.Random(max_age_ms)
    rows, seen = [], set()
    for vin, n in (("busy", 600), ("calm", 40), ("odd", 40)):
        for _ in range(n):
            ts = rng.choice([-1, 1]) * rng.randrange(200_000) if vin != "odd" else rng.choice([-2**63, 2**63 - 1 - 90, 0]) + rng.randrange(90)
            if (vin, ts) in seen:
                continue
            seen.add((vin, ts))
            value = lambda: rng.choice([None, float(rng.randrange(100))])
            place = rng.choice([None, 1.0])
            rows.append((vin, ts, value(), value(), value(), place, place and float(ts % 100), None, None))
    want = set()
    for vin, ts, speed, *_ in rows:
        if speed is None:
            continue
        found, oldest = [], ts
        for at in (3, 4, 6):
            earlier = [r for r in rows if r[0] == vin and ts - max_age_ms <= r[1] <= ts and r[at] is not None]
            last = max(earlier, key=lambda r: r[1], default=None)
            found.append(last and last[at])
            oldest = min(oldest, last[1] if last else ts)
        want.add((vin, ts, speed, *found, ts - oldest))
    got = complete_speeds(spark.createDataFrame(rows, READINGS), max_age_ms).select(
        "vin", "ts_ms", "speed_kmh", "rpm", "fuel_pct", "longitude", "max_age_ms").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_negative_age_is_refused(spark):
    with pytest.raises(ValueError):
        complete_speeds(spark.createDataFrame([], READINGS), -1)


def _metres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("within_m, crowd", [(1000.0, 10_000), (1000.0, 3), (50_000.0, 5), (3e7, 10_000), (0.0, 10_000)])
def test_encounters_equal_all_pairs(spark, within_m, crowd):
    rng = random.Random(5)
    # a town, the date line, and a pole
    rows = [("GPS", f"V{rng.randrange(12)}", minute * 60_000 + rng.randrange(60_000), lat + rng.uniform(-0.02, 0), (lon + rng.uniform(-0.02, 0.02) + 180) % 360 - 180)
            for minute in (-1, 0) for lat, lon in ((48.1, 11.5), (-17.0, 180.0), (90.0, 0.0)) for _ in range(25)]
    rows += [("GPS", "V1", 5, 10.0, 20.0), ("GPS", "V2", 6, 10.0, 20.0), ("GPS", "V2", 6, 10.0, 20.0)]
    best = {}
    for _, a, t, *p in rows:
        for _, b, u, *q in rows:
            if a < b and t // 60_000 == u // 60_000 and _metres(p, q) <= within_m:
                key = (t // 60_000, a, b)
                best[key] = min(best.get(key, math.inf), _metres(p, q))
    assert best
    unusable = [("GPS", "V1", 0, 91.0, 0.0), ("GPS", "V2", 0, 91.0, 0.0), ("GPS", "V1", 2**62, 0.0, 0.0), ("GPS", "V2", 2**62, 0.0, 0.0),
                ("SPEED", "V1", 1, None, None), ("GPS", "V3", None, 48.1, 11.5), ("GPS", "V3", 1, None, 11.5)]
    got = vehicle_encounters(spark.createDataFrame(rows + unusable, DECODED), within_m, crowd).collect()
    found = {((r.minute_start - datetime(1970, 1, 1)).total_seconds() // 60, r.vin_a, r.vin_b): r.min_distance_m for r in got}
    assert len(got) == len(best) and found == pytest.approx(best, abs=1e-6)


def test_nobody_meets_in_an_empty_table(spark):
    assert vehicle_encounters(spark.createDataFrame([], DECODED)).collect() == []
