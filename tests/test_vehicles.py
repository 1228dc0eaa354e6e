"""Vehicle reports against plain loops over small tables."""

import random
from decimal import Decimal

import pytest

from canopy import signals as S
from canopy.operators.vehicles import battery_health_forecast, implausible_jump_report, vehicle_readings, vehicle_trips

WIDE = ("vin string, ts_ms long, speed_kmh double, fuel_pct double, latitude double, longitude double, "
        "battery_hex string")


def _jumps(rows):
    found = set()
    for vin in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == vin)
        for at, name in enumerate(("speed_kmh", "fuel_pct", "latitude", "longitude"), 2):
            held = [r for r in mine if r[at] is not None]
            for a, b in zip(held, held[1:]):
                rise = Decimal(str(b[at])) - Decimal(str(a[at]))
                change = min(abs(rise), abs(360 - abs(rise))) if name == "longitude" else abs(rise)
                seconds = Decimal(max(b[1] - a[1], 1000)) / 1000
                if name == "fuel_pct":
                    stood = any(r[2] == 0 for r in mine if a[1] <= r[1] <= b[1])
                    wrong = rise > 1 and seconds <= 600 and not stood
                else:
                    wrong = change / seconds > (36 if name == "speed_kmh" else Decimal("0.005"))
                if wrong:
                    found.add((vin, name, a[1], b[1], a[at], b[at]))
    return found


def test_jumps_across_hours_and_gaps(spark):
    rnd = random.Random(3)
    rows = []
    for vin in ("A", "B", "hot"):
        for t in rnd.sample(range(-9_000, 30_000), 900 if vin == "hot" else 150):
            def some(value):
                return value if rnd.random() < 0.6 else None
            rows.append((vin, t * 1000 + rnd.choice([0, 500]), some(rnd.choice([0.0, 36.0, 72.0, 500.0, 655.35])),
                         some(round(rnd.uniform(40, 43), 1)), some(rnd.choice([35.0, 35.005, 36.1])),
                         some(rnd.choice([-179.999, 179.999, 179.0])), None))
    rows += [("far", -2**63, 1.0, None, None, None, None), ("far", 2**62, 600.0, None, None, None, None)]
    df = spark.createDataFrame(rows, WIDE)
    got = [tuple(r)[:6] for r in implausible_jump_report(df).collect()]
    want = _jumps(rows)
    assert len(got) == len(set(got)) and set(got) == want and {g[1] for g in got} == {"speed_kmh", "fuel_pct", "latitude", "longitude"}


def _battery(volts: float, soc: float) -> str:
    """DATA bytes of a battery frame as hex."""
    data = bytearray(8)
    for name, value in (("battery_v", volts), ("battery_soc", soc)):
        sig = next(s for s in S.SIGNALS if s.name == name)
        raw = round((value - float(sig.bias)) * float(sig.divisor))
        at = sig.offset - S.DATA_OFFSET
        data[at:at + sig.width] = raw.to_bytes(sig.width, "big")
    return data.hex()


def test_battery_trend_and_hours_left(spark):
    hour = 3_600_000
    start = 1_772_431_200_000
    rows = [("falls", start + i * hour, 0.0 if i < 2 else 50.0, None, None, None, _battery(12.5, soc))
            for i, soc in enumerate((100, 80, 60))]
    rows += [("flat", start, None, None, None, None, _battery(12.0, 40)), ("flat", start + hour, 5.0, None, None, None, _battery(12.0, 40)),
             ("one", start, 0.0, None, None, None, _battery(12.0, 40)), ("none", start, 0.0, None, None, None, None)]
    got = {r.vin: r for r in battery_health_forecast(spark.createDataFrame(rows, WIDE)).collect()}
    assert set(got) == {"falls", "flat", "one"}
    falls = got["falls"]
    assert falls.readings == 3 and falls.last_soc_pct == pytest.approx(60, abs=0.5)
    assert falls.resting_v == pytest.approx(12.5) and falls.soc_per_h == pytest.approx(-20, abs=0.3)
    assert falls.hours_left == pytest.approx(2, abs=0.05)
    assert (got["flat"].soc_per_h, got["flat"].resting_v, got["flat"].hours_left) == (0.0, None, None)
    assert (got["one"].soc_per_h, got["one"].hours_left) == (None, None)


def test_vehicle_names_are_cleaned(spark):
    frame = (1000).to_bytes(8, "big") + bytes([0, 0xB0, 8]) + bytes(9)
    raw = spark.createDataFrame([(1, " abc ", frame, None), (2, "ABC", frame, None)], S.RAW_FRAMES)
    assert [(r.vin, r.speed_kmh) for r in vehicle_readings(raw, valid_only=False).collect()] == [("ABC", 0.0)]


def _trips(rows):
    """Trips by going through each vehicle's rows in order."""
    found = {}
    for vin in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == vin), key=lambda r: r[1])
        runs = []
        for t in [r[1] for r in mine if r[2]]:
            if runs and t - runs[-1][1] <= 300_000:
                runs[-1][1] = t
            else:
                runs.append([t, t])
        for start, end in runs:
            inside = [r for r in mine if start <= r[1] <= end]
            speeds = [(r[1], r[2]) for r in inside if r[2] is not None]
            fuel = [r[3] for r in inside if r[3] is not None] or [None]
            places = [r[4:6] for r in inside if r[4] is not None] or [(None, None)]
            found[vin, start] = (end, sum((b[1] + a[1]) / 2 * (b[0] - a[0]) / 3_600_000 for a, b in zip(speeds, speeds[1:])),
                                 max(s for _, s in speeds), None if fuel[0] is None else fuel[0] - fuel[-1], *places[0], *places[-1])
    return found


def test_trips_across_spans_and_pauses(spark):
    rnd = random.Random(5)
    rows = []
    for vin, n in (("A", 60), ("B", 300), ("hot", 1500)):
        for t in rnd.sample(range(-20_000, 20_000, 20), n):
            def some(value):
                return value if rnd.random() < 0.7 else None
            place = some((round(rnd.uniform(35, 36), 5), round(rnd.uniform(139, 140), 5))) or (None, None)
            rows.append((vin, t * 1000, some(rnd.choice([0.0, 0.0, 30.5, 80.0])), some(round(rnd.uniform(20, 60), 1)), *place, None))
    rows += [("edge", t, 10.0, None, None, None, None) for t in (-300_000, 0, 300_000, 600_001)]  # 300 s apart, then one more millisecond
    rows += [("far", t, 10.0, None, None, None, None) for t in (-2**63, 2**63 - 1)] + [("parked", 0, 0.0, 50.0, None, None, None)]
    got = {(r.vin, r.start_ms): tuple(r)[2:] for r in vehicle_trips(spark.createDataFrame(rows, WIDE)).collect()}
    want = _trips(rows)
    assert set(got) == set(want) and ("edge", 600_001) in got and len(want) > 50
    for key, trip in want.items():
        assert got[key] == pytest.approx(trip), key
