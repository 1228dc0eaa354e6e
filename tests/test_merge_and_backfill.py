"""Replay-safe merge of summary changes and partition-scoped backfill."""

from pyspark.sql import functions as F

from canopy import signals as S
from canopy.operators.changes import current_summary
from canopy.plans.ingest import backfill_decoded, merge_changes, read_merged_summary, summary_merge_table
from canopy.sources.tables import read_table
from tests.compare import data_dir


def test_merge_in_several_runs_and_replays(spark, tmp_path):
    changes = read_table(spark, data_dir("odd"), "summary_changes", schema=S.SUMMARY_CHANGES)
    middle = changes.agg(F.percentile_approx("commit_id", 0.5)).collect()[0][0]
    table = summary_merge_table(str(tmp_path / "summary"))
    merge_changes(changes.where(F.col("commit_id") <= middle), table)
    merge_changes(changes, table)  # resumes after the last applied commit
    merge_changes(changes, table)  # a replay changes nothing
    merge_changes(changes.where(F.col("commit_id") == middle), table)  # an old commit again
    got = read_merged_summary(spark, str(tmp_path / "summary"))
    want = current_summary(changes, as_double=False)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_merge_of_late_and_partial_commits(spark, tmp_path):
    changes = read_table(spark, data_dir("odd"), "summary_changes", schema=S.SUMMARY_CHANGES)
    want = current_summary(changes, as_double=False)
    odd = F.col("commit_id") % 2 == 1
    for name, parts in {"late": [odd, ~odd], "halves": [F.col("change_id") % 2 == 0, F.col("change_id") % 2 == 1]}.items():
        table = summary_merge_table(str(tmp_path / name))
        for part in parts:
            merge_changes(changes.where(part), table)
        got = read_merged_summary(spark, str(tmp_path / name))
        assert got.count() == want.count()
        assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_backfill_rerun_replaces_only_its_partitions(spark, tmp_path):
    raw = read_table(spark, data_dir("odd"), "can_frames")
    target = str(tmp_path / "decoded")
    backfill_decoded(raw, target)
    first_hour = raw.select(F.min(F.date_trunc("hour", "processed_at"))).collect()[0][0]
    some = raw.where(F.date_trunc("hour", "processed_at") == F.lit(first_hour))
    out = backfill_decoded(some, target)  # rerun over one hour only
    assert out.count() == raw.count()
    assert out.select("arrival_date", "arrival_hour").distinct().count() >= 1


def test_backfill_writes_bounded_slices_of_one_split(spark, tmp_path):
    raw = read_table(spark, data_dir("odd"), "can_frames").withColumn("processed_at", F.lit("2026-03-02 06:30:00").cast("timestamp"))
    rows = raw.count()
    out = backfill_decoded(raw.coalesce(1), str(tmp_path / "decoded"), rows=rows // 20)
    held = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]
    assert sum(held) == rows and max(held) < rows / 10
