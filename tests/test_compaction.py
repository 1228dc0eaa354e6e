"""Merged stream tables: few files, the same rows, and no harm from a stop halfway."""

import os

import pytest
from pyspark.sql import functions as F

from canopy.operators.decode import decode_frames
from canopy.sources.compaction import CompactedTable, Leftovers
from canopy.sources.tables import read_table
from canopy.sources.upsert import UpsertTable
from canopy.streaming import jobs as J
from canopy.streaming.schemas import DECODED
from tests.compare import data_dir

ONCE = {"availableNow": True}


@pytest.fixture(scope="module")
def raw(spark):
    return read_table(spark, data_dir("odd"), "can_frames")


def _append(spark, raw, tmp_path, part, files=4):
    """Land one half of the frames as several files and let the stream append them, a file per micro-batch."""
    raw.where(F.pmod(F.hash("seq"), F.lit(2)) == part).repartition(files).write.mode("append").parquet(f"{tmp_path}/source")
    J.start_decode_append(spark, f"{tmp_path}/source", f"{tmp_path}/decoded", f"{tmp_path}/ck", trigger=ONCE,
                          max_files_per_trigger=1).awaitTermination()


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _table(spark, tmp_path, **options):
    return CompactedTable(spark, f"{tmp_path}/decoded", f"{tmp_path}/compacted", DECODED, **options)


def test_hours_end_in_one_file_and_the_stream_goes_on(spark, raw, tmp_path):
    table = _table(spark, tmp_path, grace=0)
    table.own_appends(lambda: _append(spark, raw, tmp_path, 0))
    first = decode_frames(raw.where(F.pmod(F.hash("seq"), F.lit(2)) == 0))
    old_reader = table.read()
    small = table.files()
    report = table.compact().collect()
    assert len(report) > 1 and all(r.files_before == 4 and r.files_after == 1 for r in report)
    assert sum(r.rows for r in report) == first.count() and len(table.files()) == len(report)
    _same(table.read(), first)
    assert not any(os.path.exists(f.removeprefix("file://")) for f in small)
    assert old_reader.columns == table.read().columns

    files = table.files()
    again = table.compact().collect()
    assert table.files() == files and all(r.files_before == r.files_after == 1 for r in again)

    _append(spark, raw, tmp_path, 1)  # by what could be another process
    appended = set(table.files()) - set(files)
    _same(table.read(), decode_frames(raw))
    assert all(r.files_before == 5 and r.files_after == 1 for r in table.compact().collect())
    _same(table.read(), decode_frames(raw))
    assert all(os.path.exists(f.removeprefix("file://")) for f in appended)  # not made by this table's run


def test_a_stop_before_the_switch_changes_nothing(spark, raw, tmp_path, monkeypatch):
    _append(spark, raw, tmp_path, 0)
    table = _table(spark, tmp_path)
    before = table.files()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(CompactedTable, "_switch", stop)
        table.compact()
    assert _table(spark, tmp_path).files() == before
    # a manifest without its _SUCCESS doesn't count either
    spark.createDataFrame([("nothing", True)], "file string, live boolean").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/compacted/manifests/manifest=1")
    assert _table(spark, tmp_path).files() == before
    _table(spark, tmp_path).compact()
    _same(_table(spark, tmp_path).read(), decode_frames(raw.where(F.pmod(F.hash("seq"), F.lit(2)) == 0)))


def test_target_size_and_rows_without_arrival(spark, tmp_path):
    frames = spark.range(4000).selectExpr("id AS seq", "'V' AS vin", "CAST(NULL AS BINARY) AS payload",
                                          "IF(id % 4 = 0, NULL, TIMESTAMP '2026-03-02 06:00:00') AS processed_at")
    for part in range(4):
        decode_frames(frames.where(F.expr("seq % 1000 DIV 250") == part)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/decoded")
    table = _table(spark, tmp_path)
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in table.files())
    report = {r.arrival_hour is None: r for r in table.compact(int(size * 0.75 / 2) + 1).collect()}
    assert (report[False].files_before, report[False].files_after) == (4, 2)
    assert (report[True].rows, report[True].files_after) == (1000, 1)
    _same(table.read(), decode_frames(frames))


def test_only_own_files_go_and_only_after_the_grace(spark, tmp_path):
    (tmp_path / "mine").write_text("x")
    (tmp_path / "other").write_text("x")
    left = Leftovers(grace=3600)
    left.made(str(tmp_path / "mine"))
    left.replaced(str(tmp_path / "mine"), str(tmp_path / "other"))
    assert left.sweep(spark) == [] and (tmp_path / "mine").exists()
    left.grace = 0
    assert left.sweep(spark) == [str(tmp_path / "mine")]
    assert not (tmp_path / "mine").exists() and (tmp_path / "other").exists()


def test_upsert_table_drops_what_a_snapshot_replaces(spark, tmp_path):
    def rows(n):
        return spark.createDataFrame([(k, n) for k in range(n, n + 3)], "k int, v int")

    path = str(tmp_path / "table")
    UpsertTable(path, ["k"], compact_every=None).write_batch(rows(0), 0)  # an earlier run
    table = UpsertTable(path, ["k"], compact_every=2, grace=0)
    for batch in range(1, 6):
        table.write_batch(rows(batch), batch)
    assert sorted(os.listdir(path)) == ["batch=0", "batch=5", "snapshot=5"]
    assert sorted(map(tuple, table.read(spark).collect())) == [(k, min(k, 5)) for k in range(8)]
    assert UpsertTable(path, ["k"]).last_batch(spark) == 5


def test_merging_does_not_sort_the_rows(spark, raw, tmp_path, monkeypatch):
    _append(spark, raw, tmp_path, 0)
    folders = []
    rewrite = CompactedTable._rewrite
    monkeypatch.setattr(CompactedTable, "_rewrite", lambda self, *a: folders.extend(rewrite(self, *a)) or folders)
    table = _table(spark, tmp_path)
    report = table.compact().collect()
    # output in folders by hour is sorted by them before it is written, a whole file's rows at once
    assert len(folders) == len(report) > 1 and not any("=" in f.split("/merged/")[1] for f in folders)
    hours = table.read().groupBy(F.input_file_name()).agg(F.count_distinct(F.date_trunc("hour", "processed_at")).alias("n"))
    assert {r["n"] for r in hours.collect()} == {1}
