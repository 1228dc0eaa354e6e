"""Alerts for vehicles that fall silent.

The event is that nothing arrives, so no row can raise the alert.  Each vehicle has
the time of its latest row in state, and a timer that the arrivals of other
vehicles set off.  When the vehicle returns, its alert is completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from canopy.functions.time import span_seconds
from canopy.operators.vehicles import clean_vin
from canopy.sources.upsert import UpsertTable
from canopy.streaming.jobs import DECODE_COMMIT_EVERY, start_upsert
from canopy.streaming.sources import read_frame_stream, trigger_for

SILENT_AFTER_S = 300
SECOND = 1_000_000
CHANGES = T.StructType([T.StructField("vin", T.StringType()), T.StructField("silent_since", T.TimestampType()),
                        T.StructField("back_at", T.TimestampType())])


def silence_changes(frames: DataFrame, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """A stream of ``vin, silent_since, back_at``: alerts as they are raised (``back_at`` NULL) and completed.

    Rows without ``silent_since`` tell by ``back_at`` how far the stream has been read.
    Micro-batches must follow each other in order of ``processed_at``, give or take a tenth
    of ``silent_after_s``; within one, rows have no order.
    """
    silent, slack = silent_after_s * SECOND, silent_after_s * SECOND // 10

    def follow(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            yield pd.DataFrame({"vin": [key[0]], "since": [state.get[0]], "back": [None]})  # the state stays for its return
            return
        # no silence fits into a span of its length, so the first and last row of each span are enough
        first, last = {}, {}
        for chunk in chunks:
            spans = chunk["at"].groupby(chunk["at"] // silent).agg(["min", "max"])
            for span, low, high in spans.itertuples():
                first[span], last[span] = min(low, first.get(span, low)), max(high, last.get(span, high))
        ends = [(first[span], last[span]) for span in sorted(first)]
        if state.exists:
            ends.insert(0, (state.get[0], state.get[0]))
        found = [(key[0], a, b) for (_, a), (b, _) in zip(ends, ends[1:]) if b - a > silent]
        latest = max(b for _, b in ends)
        state.update((latest,))
        # the watermark runs ``slack`` behind the newest arrival, so timers are set early by as much
        state.setTimeoutTimestamp(max((latest + silent - slack) // 1000 - 1, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame([*found, (key[0], None, latest)], columns=["vin", "since", "back"], dtype=object)

    arrivals = (frames.withWatermark("processed_at", f"{slack} microseconds")
                .select(clean_vin().alias("vin"), "processed_at", F.unix_micros("processed_at").alias("at")))
    changes = arrivals.groupBy("vin").applyInPandasWithState(
        follow, "vin string, since bigint, back bigint", "latest bigint", "update", GroupStateTimeout.EventTimeTimeout)
    return changes.select("vin", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("back").alias("back_at"))


def _table(path: str) -> UpsertTable:
    return UpsertTable(path, ["vin", "silent_since"], order=["back_at"])


def start_silent_vehicle_alerts(spark: SparkSession, source: str, target: str, checkpoint: str,
                                silent_after_s: int = SILENT_AFTER_S, trigger: dict | None = None, name: str | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table of silences: raised while the vehicle is silent, completed when it returns."""
    frames = read_frame_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return start_upsert(silence_changes(frames, silent_after_s), _table(target), checkpoint,
                        trigger_for(DECODE_COMMIT_EVERY, trigger), name)


def read_silent_vehicle_alerts(spark: SparkSession, target: str, silent_after_s: int = SILENT_AFTER_S) -> DataFrame:
    """``vin, silent_since, back_at, silent_s``; a silence that goes on is measured up to the newest arrival of any vehicle."""
    rows = _table(target).read(spark, CHANGES)
    now = rows.where("silent_since IS NULL").agg(F.max("back_at").alias("now"))
    length = span_seconds(F.col("silent_since"), F.coalesce("back_at", "now"))
    return (rows.where("silent_since IS NOT NULL").join(F.broadcast(now))  # one row
            .select("vin", "silent_since", "back_at", length.alias("silent_s")).where(F.col("silent_s") > silent_after_s))
