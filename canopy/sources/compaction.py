"""Merging the small files of a stream's append table, while readers and the stream go on.

A stream leaves at least one file per micro-batch.  :class:`CompactedTable` rewrites
them hour by hour into few large ones beside the stream's folder, and then lists
the result in a new manifest.  A manifest counts once its folder holds ``_SUCCESS``,
so the switch is one step: a reader sees the old files or the new ones, never both
and never neither.  A run that stops before it has changed nothing.

The stream's own folder and log are never written to, so the stream goes on as
before, and what it appends counts from the moment it is committed.

Layout under ``root``: ``merged/<run>`` for data, ``manifests/manifest=<n>`` for the lists.
"""

from __future__ import annotations

import re
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions.time import utc_hour_start
from canopy.sources.tables import delete_path, list_dirs, path_exists

TARGET_FILE_BYTES = 256 * 1024 * 1024
MANIFEST = "file string, live boolean"


def plain_path(uri: str) -> str:
    """A file's URI, as Spark lists it in one form or another, as the path to read it by."""
    return re.sub(r"^(\w+):/(?=[^/])", r"\1:///", unquote(uri))


def data_files(df: DataFrame) -> list[str]:
    return [plain_path(f) for f in df.inputFiles()]


class Leftovers:
    """Files written during this run that newer ones replace; each goes once readers have had ``grace`` seconds.

    Files of earlier runs are never deleted.
    """

    def __init__(self, grace: float = 3600.0):
        self.grace = grace
        self._made: set[str] = set()
        self._since: dict[str, float] = {}

    def made(self, *paths: str) -> None:
        self._made.update(paths)

    def replaced(self, *paths: str) -> None:
        for path in self._made.intersection(paths):
            self._since.setdefault(path, time.monotonic())

    def sweep(self, spark: SparkSession) -> list[str]:
        """Delete what has been replaced for long enough; returns it."""
        due = [path for path, since in self._since.items() if time.monotonic() - since >= self.grace]
        for path in due:
            delete_path(spark, path)
            del self._since[path]
            self._made.remove(path)
        return due


class CompactedTable:
    """The table that a stream appends to under ``appended``, with its small files merged under ``root``.

    One process may compact at a time; any number may read.
    """

    def __init__(self, spark: SparkSession, appended: str, root: str, schema: T.StructType,
                 arrival: str = "processed_at", grace: float = 3600.0):
        self.spark, self.appended, self.root, self.schema, self.arrival = spark, appended, root.rstrip("/"), schema, arrival
        self.leftovers = Leftovers(grace)

    def _appended(self) -> list[str]:
        """Data files that the stream has committed."""
        if not path_exists(self.spark, self.appended):
            return []
        return data_files(self.spark.read.schema(self.schema).parquet(self.appended))

    def own_appends(self, append) -> None:
        """Call ``append``, which runs a stream of this process into the folder, and count its files as made in this run."""
        before = set(self._appended())
        append()
        self.leftovers.made(*set(self._appended()) - before)

    def _manifests(self) -> list[int]:
        """Numbers of all manifests, the newest first, also of those that don't count."""
        names = list_dirs(self.spark, f"{self.root}/manifests")
        return sorted((int(n.split("=")[1]) for n in names if n.startswith("manifest=")), reverse=True)

    def _manifest(self) -> tuple[list[str], set[str]]:
        """Merged files that hold rows now, and appended files that no longer count."""
        folders = (f"{self.root}/manifests/manifest={n}" for n in self._manifests())
        newest = next((f for f in folders if path_exists(self.spark, f"{f}/_SUCCESS")), None)
        if not newest:
            return [], set()
        rows = self.spark.read.schema(MANIFEST).parquet(newest).collect()  # a row per file
        return [r["file"] for r in rows if r["live"]], {r["file"] for r in rows if not r["live"]}

    def files(self) -> list[str]:
        """The data files that hold the table now, each row in exactly one of them."""
        live, replaced = self._manifest()
        return live + [f for f in self._appended() if f not in replaced]

    def _read(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*files)

    def read(self) -> DataFrame:
        """The table as of now; what is committed later doesn't change the returned DataFrame."""
        return self._read(self.files())

    def _held(self, files: list[str]) -> DataFrame:
        """``arrival_hour, file, rows, bytes``: what each file holds of each hour.  Reads one column."""
        if not files:
            return self.spark.createDataFrame([], "arrival_hour timestamp, file string, rows bigint, bytes double")
        found = (self._read(files).select(utc_hour_start(self.arrival).alias("arrival_hour"), F.col("_metadata.file_path").alias("file"),
                                          F.col("_metadata.file_size").alias("size"))
                 .groupBy("arrival_hour", "file").agg(F.count(F.lit(1)).alias("rows"), F.first("size").alias("size")))
        of_file = found.groupBy("file").agg(F.sum("rows").alias("all"))
        return found.join(of_file, "file").select("arrival_hour", "file", "rows", (F.col("size") * F.col("rows") / F.col("all")).alias("bytes"))

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Merge every hour that has more files than it needs; returns ``arrival_hour, rows, files_before, files_after``.

        An hour needs one file for each ``target_bytes``.  Files that hold rows of other
        hours too are split, which gives those hours no more files than before.
        Rows without an arrival time are an hour of their own.
        """
        live, gone = self._manifest()
        appended = self._appended()
        current = live + [f for f in appended if f not in gone]
        before = self._held(current).collect()  # a row per file and hour in it
        by_hour: dict = {}
        for r in before:
            by_hour.setdefault(r["arrival_hour"], []).append(r.asDict() | {"file": plain_path(r["file"])})
        needs = lambda rows: max(1, -int(-sum(r["bytes"] for r in rows) // target_bytes))
        worked = {r["file"] for rows in by_hour.values() if len(rows) > needs(rows) for r in rows}
        after = {hour: len(rows) for hour, rows in by_hour.items()}
        if worked:
            pieces = []
            for hour, rows in by_hour.items():
                moved = [r for r in rows if r["file"] in worked]
                if moved:
                    pieces.append((hour, min(len(moved), needs(moved))))
                    after[hour] += pieces[-1][1] - len(moved)
            merged = self._rewrite(sorted(worked), pieces)
            self._switch([f for f in live if f not in worked] + merged, gone | (worked & set(appended)))
            self.leftovers.made(*merged)
            self.leftovers.replaced(*worked)
        self.leftovers.sweep(self.spark)
        report = [(hour, sum(r["rows"] for r in rows), len(rows), after[hour]) for hour, rows in by_hour.items()]
        return self.spark.createDataFrame(report, "arrival_hour timestamp, rows bigint, files_before bigint, files_after bigint")

    def _rewrite(self, files: list[str], pieces: list[tuple]) -> list[str]:
        """Write the rows of ``files`` anew, one file for each piece of an hour; returns the new files.

        A task gets one piece and writes it as it comes: with partitioned output it would first sort the whole piece.
        """
        numbered, total = [], 0
        for hour, n in pieces:
            numbered.append((hour, total, n))
            total += n
        counts = self.spark.createDataFrame(numbered, "_hour timestamp, _first int, _n int")
        rows = self._read(files).withColumn("_hour", utc_hour_start(self.arrival))
        dealt = (rows.join(F.broadcast(counts), rows["_hour"].eqNullSafe(counts["_hour"]))  # a row per hour
                 .withColumn("_piece", (F.col("_first") + F.pmod(F.xxhash64(*self.schema.names), F.col("_n"))).cast("int")))
        folder = f"{self.root}/merged/{uuid.uuid4().hex}"
        dealt.repartitionById(total, "_piece").select(*self.schema.names).write.parquet(folder)
        return data_files(self.spark.read.schema(self.schema).parquet(folder))

    def _switch(self, live: list[str], replaced: set[str]) -> None:
        rows = [(f, True) for f in live] + [(f, False) for f in replaced]
        number = max(self._manifests(), default=0) + 1
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{self.root}/manifests/manifest={number}")
