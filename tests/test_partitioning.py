"""Results do not depend on how the input is partitioned."""

import pytest

from canopy.operators.align import pivot_by_key, pivot_by_ordinal
from canopy.operators.decode import decode_frames
from canopy.operators.summary import window_summary
from canopy.operators.traffic import dedupe_frames, redelivery_report, top_vehicles_by_frames
from canopy.sources.tables import read_table
from tests.compare import data_dir


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("op", [
    lambda raw: window_summary(decode_frames(raw)),
    lambda raw: pivot_by_key(decode_frames(raw)),
    lambda raw: pivot_by_ordinal(decode_frames(raw, keep=("seq", "vin", "payload"))),
    dedupe_frames, redelivery_report, top_vehicles_by_frames,
], ids=["window_summary", "pivot_by_key", "pivot_by_ordinal", "dedupe", "redelivery", "top_vehicles"])
def test_same_result_for_any_input_partitioning(spark, op):
    raw = read_table(spark, data_dir("odd"), "can_frames")
    base = op(raw.coalesce(1))
    for n in (3, 11):
        _same(op(raw.repartition(n)), base)


def test_spread_leaves_well_split_inputs_alone(spark):
    from canopy.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    many = spark.range(0, 1000, numPartitions=cores + 3)
    assert spread(many) is many
    few = spark.range(0, 1000, numPartitions=1)
    assert spread(few).rdd.getNumPartitions() == cores
