"""Streaming jobs equal their batch definitions across micro-batches, stops and restarts."""

import pytest
from pyspark.sql import functions as F

from canopy import signals as S
from canopy.operators.decode import decode_frames
from canopy.operators.summary import event_time_window_summary, window_summary
from canopy.operators.traffic import dedupe_frames, sensor_counts
from canopy.operators.validate import validate_frames_keep_payload
from canopy.sources.tables import read_table
from canopy.sources.upsert import UpsertTable
from canopy.streaming import jobs as J
from canopy.streaming.jobs import vehicle_latest_state
from tests.compare import data_dir

ONCE = {"availableNow": True}
PARTS = 6


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("odd"), "can_frames")


def _land(raw, folder, parts):
    """Write the given slices of the frame table as new files in the source folder."""
    for p in parts:
        (raw.where(F.pmod(F.col("seq"), F.lit(PARTS)) == p).coalesce(1)
         .write.mode("append").parquet(folder))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _summary_cols(df):
    return df.select(*S.SUMMARY_COLUMNS)


def test_decode_and_summary_across_restarts(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    paths = J.PipelinePaths(source, str(tmp_path / "job"))
    _land(raw, source, [0, 1, 2])
    for q in J.start_decode_and_summary(spark, paths, trigger=ONCE, prefix="t1"):
        q.awaitTermination()
    _land(raw, source, [3, 4, 5])
    for _ in range(2):  # restart with new files, then once more with nothing new
        for q in J.start_decode_and_summary(spark, paths, trigger=ONCE, prefix="t1"):
            q.awaitTermination()
    decoded = spark.read.parquet(paths.decoded)
    _same(decoded.select(*decode_frames(raw).columns), decode_frames(raw))
    _same(_summary_cols(J.read_summary(spark, paths.summary)), _summary_cols(window_summary(decode_frames(raw))))


def test_layered_raw_layer_keeps_bytes(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    _land(raw, source, range(PARTS))
    paths = J.PipelinePaths(source, str(tmp_path / "job"))
    for q in J.start_layered(spark, paths, trigger=ONCE, prefix="t2"):
        q.awaitTermination()
    _same(spark.read.schema(S.RAW_FRAMES).parquet(paths.raw), raw)
    rebuilt = window_summary(decode_frames(spark.read.schema(S.RAW_FRAMES).parquet(paths.raw)))
    _same(_summary_cols(J.read_summary(spark, paths.summary)), _summary_cols(rebuilt))


def test_quarantine_and_clean_partition_the_input(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    _land(raw, source, [0, 1, 2])
    args = (spark, source, str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "ck"))
    J.start_validate_quarantine(*args, trigger=ONCE, name="t3").awaitTermination()
    _land(raw, source, [3, 4, 5])
    J.start_validate_quarantine(*args, trigger=ONCE, name="t3").awaitTermination()
    quarantine = J.read_quarantine(spark, str(tmp_path / "quarantine"))
    clean = J.read_clean(spark, str(tmp_path / "clean"))
    assert quarantine.count() + clean.count() == raw.count()
    assert quarantine.where(F.size("violations") == 0).count() == 0
    valid = validate_frames_keep_payload(raw).where("is_valid")
    _same(clean, decode_frames(valid).select(*clean.columns))


def test_dedupe_across_batches(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    _land(raw, source, range(PARTS))
    # the same records delivered again in a later file, as after a producer restart (made up for the test)
    raw.limit(50).withColumn("processed_at", F.col("processed_at") + F.expr("INTERVAL 2 HOURS")) \
        .coalesce(1).write.mode("append").parquet(source)
    target, ck = str(tmp_path / "dedup"), str(tmp_path / "ck")
    J.start_dedupe(spark, source, target, ck, trigger=ONCE).awaitTermination()
    J.start_dedupe(spark, source, target, ck, trigger=ONCE).awaitTermination()
    out = spark.read.parquet(target)
    assert out.count() == out.select("seq").distinct().count() == dedupe_frames(raw).count()


def test_event_time_state_and_counts(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    _land(raw, source, [0, 1, 2])
    runs = [
        (J.start_event_time_summary, "et", lambda: J.read_summary(spark, str(tmp_path / "et")),
         lambda: event_time_window_summary(decode_frames(raw))),
        (J.start_vehicle_latest_state, "vs", lambda: J.read_vehicle_state(spark, str(tmp_path / "vs")),
         lambda: vehicle_latest_state(decode_frames(raw))),
        (J.start_sensor_counts, "sc", lambda: J.read_sensor_counts(spark, str(tmp_path / "sc")),
         lambda: sensor_counts(decode_frames(raw))),
    ]
    for start, name, _, _ in runs:
        start(spark, source, str(tmp_path / name), str(tmp_path / f"ck_{name}"), trigger=ONCE).awaitTermination()
    _land(raw, source, [3, 4, 5])
    for start, name, read, want in runs:
        start(spark, source, str(tmp_path / name), str(tmp_path / f"ck_{name}"), trigger=ONCE).awaitTermination()
        got = read()
        _same(got.select(*want().columns), want())


def test_upsert_table_replay_is_harmless(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "t"), ["k"])
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    second = spark.createDataFrame([(2, 21), (3, 30)], "k int, v int")
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    before = sorted(table.read(spark).collect())
    table.write_batch(second, 1)  # the same micro-batch again after a failure
    assert sorted(table.read(spark).collect()) == before == [(1, 10), (2, 21), (3, 30)]
    assert table.last_batch(spark) == 1


def test_upsert_table_compaction_keeps_the_content(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "t"), ["k"], compact_every=2)
    for batch in range(5):
        rows = spark.createDataFrame([(batch % 3, batch), (7, 100 + batch)], "k int, v int")
        table.write_batch(rows, batch)
    # snapshots were written at batches 2 and 4; the table is the same as without them
    assert sorted(table.read(spark).collect()) == [(0, 3), (1, 4), (2, 2), (7, 104)]
    table.write_batch(spark.createDataFrame([(1, 50)], "k int, v int"), 5)
    assert sorted(table.read(spark).collect()) == [(0, 3), (1, 50), (2, 2), (7, 104)]


def test_uncommitted_batch_is_neither_read_nor_counted(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "t"), ["k"])
    table.write_batch(spark.createDataFrame([(1, 10)], "k int, v int"), 0)
    # a write cut short: files of batch 1 are present but the job never committed
    spark.createDataFrame([(1, 99)], "k int, v int").write.parquet(str(tmp_path / "partial"))
    import shutil
    shutil.copytree(str(tmp_path / "partial"), str(tmp_path / "t" / "batch=1"),
                    ignore=shutil.ignore_patterns("_SUCCESS"))
    assert table.last_batch(spark) == 0
    assert table.read(spark).collect() == [(1, 10)]


def test_dedupe_with_bounded_state(spark, raw, tmp_path):
    source = str(tmp_path / "source")
    _land(raw, source, range(PARTS))
    target = str(tmp_path / "dedup")
    J.start_dedupe(spark, source, target, str(tmp_path / "ck"), trigger=ONCE, within="3 hours").awaitTermination()
    out = spark.read.parquet(target)
    # every copy of a seq arrives within three hours here, so the bounded form is exact too
    assert out.count() == out.select("seq").distinct().count() == dedupe_frames(raw).count()


def _frame(seq, ts_ms, can_id, data, vin="A"):
    """A well-formed frame with its checksum; made up for the test."""
    body = can_id.to_bytes(2, "big") + bytes([8]) + data.ljust(8, b"\0")
    check = 0
    for b in body:
        check ^= b
    return seq, vin, ts_ms.to_bytes(8, "big") + body + bytes([check]), None


def _accel(value):
    sig = next(s for s in S.SIGNALS if s.name == "accel_x")
    raw = round((value - float(sig.bias)) * float(sig.divisor))
    return bytes(sig.offset - S.DATA_OFFSET) + raw.to_bytes(sig.width, "big", signed=True)


def test_braking_alerts_are_completed_and_corrected(spark, tmp_path):
    source, alerts, checkpoint = (str(tmp_path / n) for n in ("source", "alerts", "checkpoint"))
    speed = (5000).to_bytes(2, "big")
    batches = [
        [_frame(1, 1000, 0x0B0, speed), _frame(2, 2000, 0x400, _accel(-6), " a "), _frame(3, 3000, 0x400, _accel(-3)), _frame(4, 4000, 0x400, _accel(-9))],
        [_frame(5, 1000, 0x400, _accel(-5)), _frame(2, 2000, 0x400, _accel(-6), "A"), _frame(6, 4000, 0x400, _accel(0))],  # the last corrects frame 4
        [_frame(7, 2000, 0x0B0, speed)],
    ]
    seen = []
    for rows in batches:  # stops after each part and goes on from the checkpoint
        spark.createDataFrame(rows, S.RAW_FRAMES).coalesce(1).write.mode("append").parquet(source)
        J.start_harsh_braking_alerts(spark, source, alerts, checkpoint, trigger=ONCE).awaitTermination()
        seen.append(sorted((r.vin, r.ts_ms, round(r.accel_x), r.speed_kmh) for r in J.read_harsh_braking_alerts(spark, alerts).collect()))
    assert seen[0] == [("A", 2000, -6, None), ("A", 4000, -9, None)]
    assert seen[1] == [("A", 1000, -5, 50.0), ("A", 2000, -6, None)]
    assert seen[2] == [("A", 1000, -5, 50.0), ("A", 2000, -6, 50.0)]
