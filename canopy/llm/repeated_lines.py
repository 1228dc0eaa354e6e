"""Delete runs of lines that appeared before, found by winnowing over line hashes.

A run is a passage of consecutive lines with ``least_words`` words or more, so
single common lines stay.  From every line on, and back from every line, the
shortest stretch with that many words is a window; a repeated run consists of
repeated windows, and windows from both directions reach both of its ends.

The line with the least hash of a window is its fingerprint: equal windows
have equal fingerprints, and neighbours mostly share theirs.  A fingerprint
found in one place only rules its windows out.  The others are compared by
content, each with the first place where that content stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.tables import keep, unused_name


def windows(sizes: np.ndarray, least_words: int) -> np.ndarray:
    """Pairs of first and last line: the shortest stretches with enough words, from each line on and back from each."""
    if not len(sizes):
        return np.zeros((0, 2), np.int64)
    total = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(sizes))
    last = np.searchsorted(total, total[:-1] + least_words) - 1
    first = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    found = np.concatenate([np.stack([place, last], 1)[last < len(sizes)], np.stack([first, place], 1)[first >= 0]])
    return np.unique(found, axis=0)


def line_windows(docs: DataFrame, id_col: str, text_col: str, least_words: int) -> DataFrame:
    """A row per window: document, first and last line, ``fingerprint`` with its line, and ``content`` hash.

    White space within lines is not compared, and lines without words are passed over.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, out = [], []
            for row, text in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                lines = [(i, line.split()) for i, line in enumerate((text or b"").split(b"\n"))]
                lines = [(i, line) for i, line in lines if line]
                found = windows(np.array([len(line) for _, line in lines], np.int64), least_words)
                hashes = [xxhash.xxh64_intdigest(b" ".join(line)) for _, line in lines]
                packed = np.array(hashes, "<u8").tobytes()
                for a, b in found.tolist():
                    at = min(range(a, b + 1), key=hashes.__getitem__)
                    out.append((lines[a][0], lines[b][0], hashes[at], lines[at][0], xxhash.xxh64_intdigest(packed[8 * a:8 * b + 8])))
                docs += [row] * len(found)
            columns = np.array(out, np.uint64).reshape(-1, 5).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(docs, pa.int64())), *map(pa.array, columns)],
                                             names=["id", "first", "last", "fingerprint", "at", "content"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        of, f"id {kind}, first bigint, last bigint, fingerprint bigint, at bigint, content bigint")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """``(id, first, last)``: lines that stand earlier too, in a smaller id or further up; runs don't overlap.

    NULL texts have no lines.  Every row needs an id of its own.
    """
    found = keep(line_windows(docs, id_col, text_col, least_words), "line-windows")
    place = F.struct("id", "at")
    shared = (found.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b"))
              .where(~F.col("a").eqNullSafe(F.col("b"))).select("fingerprint"))
    candidates = found.join(shared, "fingerprint", "left_semi").select("content", "id", "first", "last")
    origin = (candidates.groupBy("content").agg(F.min(F.struct("id", "first", "last")).alias("origin"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).drop("n"))
    later = ~F.col("id").eqNullSafe(F.col("origin.id")) | (F.col("first") > F.col("origin.last"))
    repeats = candidates.join(origin, "content").where(later).select("id", "first", "last")
    # windows that touch are one run
    in_doc = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum(F.when(F.col("first") <= F.col("reached") + 1, 0).otherwise(1)).over(in_doc.rowsBetween(Window.unboundedPreceding, 0))
    return (repeats.withColumn("reached", reached).withColumn("run", run)
            .groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                        out: str = "removed") -> DataFrame:
    """``docs`` with later repeats deleted from the text, and the array ``out`` of the line ranges deleted.

    Rows are in order of their ids; those without one come first, and those that share one are
    told apart, so of two equal rows one stays.  A text that repeats earlier ones throughout
    becomes empty; a NULL text stays NULL.  ``out`` gets underscores appended if ``docs`` has it.
    """
    out, row = unused_name(docs, out), unused_name(docs, "row")
    docs = keep(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")  # fixed by being written
    places = docs.select(F.struct(F.col(id_col).alias("id"), F.col(row).alias("row")).alias("place"), text_col)
    runs = keep(repeated_runs(places, "place", text_col, least_words).groupBy(F.col("id.row").alias(row))
                .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias(out)), "repeated-lines")
    lines = F.split(F.col(text_col), "\n", -1)
    none = F.array().cast(runs.schema[out].dataType)
    joined = docs.join(runs, row, "left").drop(row).withColumn(out, F.coalesce(out, none))
    # the lines between the runs
    bounds = F.zip_with(F.concat(F.array(F.lit(-1).cast("long")), F.transform(out, lambda r: r["last"])),
                        F.transform(out, lambda r: r["first"]), lambda last, first: F.struct(last.alias("last"), first.alias("first")))
    kept = F.transform(F.array(lines), lambda all_lines: F.flatten(F.transform(bounds, lambda b: F.slice(
        all_lines, (b["last"] + 2).cast("int"), (F.coalesce(b["first"], F.size(all_lines).cast("long")) - b["last"] - 1).cast("int")))))[0]
    return joined.withColumn(text_col, F.when(F.size(out) > 0, F.array_join(kept, "\n")).otherwise(F.col(text_col)))


def repeated_line_report(docs: DataFrame) -> DataFrame:
    """Per document: the text without passages that stand in earlier documents, and the line ranges taken out."""
    done = drop_repeated_lines(docs.select("doc_id", "text"))
    ranges = F.transform("removed", lambda r: F.concat_ws("-", r["first"], r["last"]))
    count = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return done.select("doc_id", count.alias("n_removed_lines"), F.array_join(ranges, ",").alias("removed_lines"), "text")
