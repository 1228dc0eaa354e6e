"""Numbering frames per sensor without a single-task window, and the ordinal pivot."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.operators.align import number_within, pivot_by_ordinal
from canopy.operators.decode import decode_frames
from canopy.sources.tables import read_table
from tests.compare import data_dir


def test_number_within_equals_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # a third of all rows in one group; many ties on k; NULLs in k
        g = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", "d"])
        k = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        rows.append((g, k, i))
    df = spark.createDataFrame(rows, "g string, k int, u int")
    for slices in (1, 3, 8, 16):
        got = number_within(df, "g", ["k", "u"], slices=slices)
        want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("k", "u")))
        joined = got.join(want.select("u", "want"), "u")  # u is unique
        assert joined.count() == 3000
        assert joined.where(F.col("rn") != F.col("want")).count() == 0


def test_pivot_by_ordinal_pairs_the_nth_frames(spark):
    # per sensor, by time: two speeds, three engine speeds, two of the rest, and one unknown frame
    frames = [("SPEED", 20, 51.5), ("SPEED", 10, 50.0), ("RPM", 12, 900.0), ("RPM", 11, 800.0), ("RPM", 30, 950.0), ("FUEL", 15, 40.5),
              ("FUEL", 5, 41.0), ("GPS", 9, 35.1), ("GPS", 8, 35.2), ("ACCEL", 1, 0.0), ("ACCEL", 2, 0.0), ("BATTERY", 3, 0.0),
              ("BATTERY", 4, 0.0), ("UNKNOWN", 1, 0.0)]
    rows = [(t, s, *(v if s == name else None for name in ("SPEED", "RPM", "FUEL", "GPS", "GPS")), f"{s.lower()}{t}") for s, t, v in frames]
    decoded = spark.createDataFrame(rows, "ts_ms long, sensor_type string, speed_kmh double, rpm double, fuel_pct double, "
                                          "latitude double, longitude double, data_hex string")
    got = pivot_by_ordinal(decoded, order=["ts_ms"]).drop("event_time").orderBy("ts_ms").collect()
    assert [tuple(r) for r in got] == [(10, 50.0, 800.0, 41.0, 35.2, 35.2, "accel1", "battery3"),
                                       (20, 51.5, 900.0, 40.5, 35.1, 35.1, "accel2", "battery4")]


def test_one_lost_frame_shortens_and_one_missing_sensor_empties(spark):
    raw = read_table(spark, data_dir("sf0.001"), "can_frames")
    decoded = decode_frames(raw, keep=("seq", "vin", "payload"))
    full = pivot_by_ordinal(decoded).count()
    counts = {r["sensor_type"]: r["count"] for r in decoded.groupBy("sensor_type").count().collect()}
    assert full == min(counts[s] for s in S.SENSORS)
    first_rpm = decoded.where("sensor_type = 'RPM'").agg(F.min("seq")).collect()[0][0]
    fewer = decoded.where(~((F.col("sensor_type") == "RPM") & (F.col("seq") == first_rpm)))
    assert pivot_by_ordinal(fewer).count() == min(full, counts["RPM"] - 1)
    assert pivot_by_ordinal(decoded.where("sensor_type <> 'GPS'")).count() == 0


def test_dropouts_are_the_gaps_between_neighbouring_frames(spark):
    from canopy.operators.align import sensor_dropout_report
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        vin = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c"])
        rows.append((vin, rnd.choice(["SPEED", "GPS", "UNKNOWN"]), rnd.randint(-20_000, 20_000)))
    rows += [("a", "GPS", None), ("far", "GPS", -2**63), ("far", "GPS", 2**62)]
    df = spark.createDataFrame(rows, "vin string, sensor_type string, ts_ms long")
    times = {}
    for vin, sensor, t in rows:
        if sensor != "UNKNOWN" and t is not None:
            times.setdefault((vin, sensor), set()).add(t)
    for least in (7, 20, 50):
        want = {(*key, a, b, min(b - a, 2**63 - 1)) for key, ts in times.items()
                for a, b in zip(sorted(ts), sorted(ts)[1:]) if b - a > least}
        got = [tuple(r)[:5] for r in sensor_dropout_report(df, least).collect()]
        assert len(got) == len(want) and set(got) == want
