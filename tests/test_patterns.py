"""Driving patterns: the condition that every grouping must meet, and degenerate fleets."""

import math
import random

import pytest

from canopy.operators.patterns import FEATURES, driving_features, driving_patterns, group_alike, scaled

READINGS = "vin string, ts_ms long, speed_kmh double, accel_hex string"


def _hex(accel_x):
    return (round((accel_x + 8) * 1000) & 0xFFFF).to_bytes(2, "big").hex() + "0" * 12


def _check(rows, groups=4):
    """Every vehicle is nearest to its own group's mean, but for 0.1 %."""
    columns = list(zip(*[[r[c] for c in FEATURES] for r in rows]))
    points = list(zip(*[[0.0] * len(c) if max(c) - min(c) < 1e-12 else [(x - sum(c) / len(c)) / _std(c) for x in c] for c in columns]))
    members = {}
    for r, p in zip(rows, points):
        members.setdefault(r["pattern"], []).append(p)
    assert sorted(members) == list(range(1, min(groups, len({tuple(round(x, 8) for x in p) for p in points})) + 1))
    means = {g: [sum(x) / len(ps) for x in zip(*ps)] for g, ps in members.items()}
    for r, p in zip(rows, points):
        assert math.dist(p, means[r["pattern"]]) * 0.999 <= min(math.dist(p, m) for m in means.values()) + 1e-7
    speeds = [sum(r["avg_speed_kmh"] for r in rows if r["pattern"] == g) / len(members[g]) for g in sorted(members)]
    assert speeds == sorted(speeds)


def _std(values):
    mean = sum(values) / len(values)
    return math.sqrt(sum((x - mean) ** 2 for x in values) / len(values))


def test_features(spark):
    rows = [("A", 1, 0.0, _hex(1.0)), ("A", 2, 60.0, _hex(-3.0)), ("A", 3, None, None), ("no speed", 1, None, _hex(0)), ("no accel", 1, 5.0, None)]
    (got,) = driving_features(spark.createDataFrame(rows, READINGS)).collect()
    assert tuple(got) == ("A", 30.0, 30.0, 0.5, 2.0)


def test_no_vehicle_belongs_elsewhere(spark):
    rnd = random.Random(2)
    rows = [(f"V{v}", t, max(0.0, round(rnd.gauss(20 + 25 * (v % 4), 5 + v % 3), 2)), _hex(round(rnd.gauss(0, 0.5 + v % 5), 3)))
            for v in range(120) for t in range(12)]
    got = driving_patterns(spark.createDataFrame(rows, READINGS)).collect()
    assert len(got) == 120
    _check(got)


@pytest.mark.parametrize("speeds, groups", [([], 0), ([50.0], 1), ([50.0] * 6, 1), ([50.0, 50.0, 90.0], 2), ([10.0, 20.0, 30.0, 40.0], 4)])
def test_constant_features_and_few_vehicles(spark, speeds, groups):
    rows = [(f"V{i}", t, s, _hex(0)) for i, s in enumerate(speeds) for t in range(3)]
    got = driving_patterns(spark.createDataFrame(rows, READINGS)).collect()
    assert len(got) == len(speeds) and len({r["pattern"] for r in got}) == groups
    if got:
        _check(got)


def test_far_points_and_copies_leave_no_group_empty(spark):
    points = [(i, [float(x), 0.0]) for i, x in enumerate([0] * 50 + [1] * 50 + [1000, 1001])]
    df = spark.createDataFrame(points, "id int, p array<double>")
    got = group_alike(df, "p", "id").collect()
    assert {r["group"] for r in got} == {0, 1, 2, 3} and len({(r["p"][0], r["group"]) for r in got}) == 4


def test_scaling(spark):
    df = scaled(spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double"), ["a", "b"], "p")
    assert sorted(r["p"] for r in df.collect()) == [[-1.0, 0.0], [1.0, 0.0]]
