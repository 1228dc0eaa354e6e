"""Charging faults from the stream: each pair of frames once, in whatever batches they arrive, and state that shrinks."""

import random
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import xor

from canopy import signals as S
from canopy.streaming.charging import charging_faults, read_charging_faults, start_charging_faults

ONCE = {"availableNow": True}
START_MS = 1_772_431_200_000


def _frame(ts_ms, can_id, *data):
    body = can_id.to_bytes(2, "big") + b"\x08" + b"".join(x.to_bytes(2, "big") for x in data).ljust(8, b"\0")
    return ts_ms.to_bytes(8, "big") + body + bytes([reduce(xor, body)])


def _at(ms):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


def _expected(events):
    """All pairs of ``(vin, ts_ms, arrival, sensor, value)`` events."""
    good = [e for e in events if -300_000 <= e[2] - e[1] <= 7_200_000]
    return {(a[0], a[1], a[4] / 100, b[1], b[4] / 100) for a in good if a[3] == "BATTERY" and a[4] < 1300
            for b in good if b[3] == "SPEED" and b[4] > 0 and a[0] == b[0] and 0 <= a[1] - b[1] <= 5000}


def test_stream_equals_all_pairs(spark, tmp_path):
    rnd = random.Random(6)
    events = []
    for vin, n in (("HOT", 300), ("B", 60), ("C", 60)):
        for _ in range(n):
            ts = START_MS + rnd.randrange(0, 40 if vin != "HOT" else 200) * 1000
            late = rnd.choice([0, 0, 500, 60_000, 7_200_000, 7_200_001, -300_000, -300_001])
            sensor = rnd.choice(["BATTERY", "SPEED"])
            events.append((vin, ts, ts + late, sensor, rnd.choice([1200, 1299, 1300, 1400] if sensor == "BATTERY" else [0, 1, 8000])))
    events += events[::7]  # redelivered
    last = START_MS + 30 * 3_600_000
    events += [("D", last + h * 3_600_000, last + h * 3_600_000, "SPEED", 100) for h in range(3)]
    events.sort(key=lambda e: e[2])
    cuts = [0, 150, len(events) - 3, len(events) - 1, len(events)]
    ids = S.SENSOR_IDS
    frame_rows = [(i, f" {v.lower()}" if i % 5 == 0 else v, _frame(ts, ids[s], x), _at(arrival)) for i, (v, ts, arrival, s, x) in enumerate(events)]
    kept = []
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(frame_rows[a:b], S.RAW_FRAMES).coalesce(1).write.parquet(f"{tmp_path}/source/batch{n}")
        query = start_charging_faults(spark, f"{tmp_path}/source/*", f"{tmp_path}/faults", f"{tmp_path}/ck", trigger=ONCE)
        query.awaitTermination()
        kept.append(sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]))
    want = _expected(events)
    got = [tuple(r) for r in read_charging_faults(spark, f"{tmp_path}/faults").collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50
    assert kept[-1] < max(kept) / 10  # frames without a possible partner are forgotten
    assert {tuple(r) for r in charging_faults(spark.createDataFrame(frame_rows, S.RAW_FRAMES)).collect()} == want


def test_a_busy_vehicle_is_dealt_out_by_time(spark, tmp_path):
    events = [(START_MS + s * 1000, sensor, x) for s in range(600) for sensor, x in (("BATTERY", 1200), ("SPEED", 8000))]
    rows = [(i, "HOT", _frame(ts, S.SENSOR_IDS[sensor], x), _at(ts)) for i, (ts, sensor, x) in enumerate(events)]
    spark.createDataFrame(rows, S.RAW_FRAMES).coalesce(1).write.parquet(f"{tmp_path}/source")
    start_charging_faults(spark, f"{tmp_path}/source", f"{tmp_path}/faults", f"{tmp_path}/ck", trigger=ONCE).awaitTermination()
    assert read_charging_faults(spark, f"{tmp_path}/faults").count() == 600 * 6 - 15  # the first five have fewer before them
    state = spark.read.format("state-metadata").load(f"{tmp_path}/ck")
    join = state.where("operatorName = 'symmetricHashJoin'").first()["operatorId"]
    kept = spark.read.format("statestore").option("operatorId", join).option("joinSide", "right").load(f"{tmp_path}/ck")
    held = [r["count"] for r in kept.groupBy("partition_id").count().collect()]
    assert sum(held) == 600 and max(held) < 300
