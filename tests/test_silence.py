"""Silent vehicles: raised in time, completed on return, the same for any cut into micro-batches."""

import random
from datetime import datetime, timedelta, timezone

from canopy import signals as S
from canopy.sources.upsert import UpsertTable
from canopy.streaming.silence import CHANGES, read_silent_vehicle_alerts, start_silent_vehicle_alerts

ONCE = {"availableNow": True}
START = datetime(2026, 3, 2, 6, tzinfo=timezone.utc)


def _silences(rows):
    """By going through each vehicle's arrivals in order."""
    now, found = max(at for _, at in rows), set()
    for vin in {vin.strip().upper() for vin, _ in rows}:
        mine = sorted(at for v, at in rows if v.strip().upper() == vin)
        found |= {(vin, a, b, b - a) for a, b in zip(mine, mine[1:]) if b - a > 300_000_000}
        if now - mine[-1] > 300_000_000:
            found.add((vin, mine[-1], None, now - mine[-1]))
    return found


def _micros(t):
    return None if t is None else round((t.replace(tzinfo=timezone.utc) - START) / timedelta(microseconds=1))


def _land(spark, rows, source, n):
    frames = [(i, vin, None, START + timedelta(microseconds=at)) for i, (vin, at) in enumerate(rows)]
    spark.createDataFrame(frames, S.RAW_FRAMES).coalesce(1).write.parquet(f"{source}/batch{n}")


def _found(spark, target):
    return {(r.vin, _micros(r.silent_since), _micros(r.back_at), round(r.silent_s * 1e6))
            for r in read_silent_vehicle_alerts(spark, target).collect()}


def test_silences_across_batches_and_restarts(spark, tmp_path):
    rnd = random.Random(4)
    rows = [(vin, rnd.randrange(7_200_000_000)) for vin, n in (("HOT", 400), ("a ", 15), ("A", 15), ("B", 12), ("once", 1)) for _ in range(n)]
    # exactly at the bound, one microsecond beyond it, and alone at the end
    rows += [("EDGE", 0), ("EDGE", 300_000_000), ("EDGE", 600_000_001), ("LATE", 6_899_999_999), ("JUST", 6_900_000_000), ("HOT", 7_200_000_000)]
    rows.sort(key=lambda r: r[1])
    cuts = [0, 150, 290, 330, len(rows)]
    target, checkpoint = f"{tmp_path}/alerts", f"{tmp_path}/ck"
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = rows[a:b]
        rnd.shuffle(part)
        _land(spark, part, tmp_path / "source", n)
        # a stop and a restart after every batch, once with nothing new
        for _ in range(1 + (n == 2)):
            start_silent_vehicle_alerts(spark, f"{tmp_path}/source/*", target, checkpoint, trigger=ONCE).awaitTermination()
        assert _found(spark, target) == _silences(rows[:b])
    assert ("EDGE", 300_000_000, 600_000_001, 300_000_001) in _found(spark, target)
    assert ("JUST", 6_900_000_000, None, 300_000_000) not in _found(spark, target)
    raised = UpsertTable(target, ["vin", "silent_since"], order=["back_at"])
    assert raised.read(spark, CHANGES).where("silent_since IS NOT NULL").groupBy("vin", "silent_since").count().where("count > 1").count() == 0
