"""A keyed table updated by batches of changed rows, safe to replay.

Plain Parquet has no ``MERGE``.  Each batch of changes is written to its own
folder ``batch=<n>`` (overwriting that folder only), and the table is the
latest row per key across batches.  Writing batch ``n`` again -- a replayed
micro-batch or a rerun of a commit -- leaves the table unchanged, and the
highest batch number tells where to resume.  Only committed batch folders (those
holding ``_SUCCESS``) count, so a write cut short by a failure is neither
read nor taken as applied.  On a table format that supports it, ``MERGE INTO``
does the same in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.sources.compaction import Leftovers
from canopy.sources.tables import list_dirs, path_exists

BATCH_COL = "batch"
SNAPSHOT_COL = "snapshot"


class UpsertTable:
    """Merge-on-read keyed table under ``path``.

    Layout: ``batch=<n>`` folders of changed rows and, after compaction,
    ``snapshot=<n>`` folders holding the whole table as of batch ``n``.  A
    read takes the newest committed snapshot and the batches after it, so its
    cost stays bounded however long a stream has run.  Folders that this object
    wrote and a snapshot replaces are deleted once readers have had ``grace`` seconds.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = (),
                 compact_every: int | None = 100, batch_order: bool = True, grace: float = 3600.0):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        # columns that order rows of one key inside a batch (later wins)
        self.order = list(order)
        self.compact_every = compact_every
        # whether a later batch wins over an earlier one, whatever ``order`` says
        self.batch_order = batch_order
        self.leftovers = Leftovers(grace)

    def write_batch(self, changes: DataFrame, batch: int) -> None:
        """Write (or rewrite) the changed rows of batch ``batch``; compact every ``compact_every``."""
        folder = f"{self.path}/{BATCH_COL}={int(batch)}"
        new = not path_exists(changes.sparkSession, folder)
        changes.write.mode("overwrite").parquet(folder)
        if new:
            self.leftovers.made(folder)
        spark = changes.sparkSession
        if self.keys and self.compact_every and len(self._since_snapshot(spark)) >= self.compact_every:
            self.compact(spark)

    def _committed(self, spark: SparkSession, kind: str, after: int | None = None) -> list[int]:
        names = list_dirs(spark, self.path)
        found = [int(n.split("=", 1)[1]) for n in names if n.startswith(f"{kind}=")]
        found = [b for b in found if after is None or b > after]  # older folders are not looked into
        return sorted(b for b in found if path_exists(spark, f"{self.path}/{kind}={b}/_SUCCESS"))

    def _newest(self, spark: SparkSession, kind: str) -> int | None:
        """The highest committed number of a kind; looks into no more folders than it must."""
        numbers = [int(n.split("=", 1)[1]) for n in list_dirs(spark, self.path) if n.startswith(f"{kind}=")]
        return next((b for b in sorted(numbers, reverse=True)
                     if path_exists(spark, f"{self.path}/{kind}={b}/_SUCCESS")), None)

    def batches(self, spark: SparkSession) -> list[int]:
        """Batch numbers whose write was committed (their folder holds ``_SUCCESS``)."""
        return self._committed(spark, BATCH_COL)

    def _since_snapshot(self, spark: SparkSession) -> list[int]:
        return self._committed(spark, BATCH_COL, self._newest(spark, SNAPSHOT_COL))

    def last_batch(self, spark: SparkSession) -> int | None:
        return self._newest(spark, BATCH_COL)

    def exists(self, spark: SparkSession) -> bool:
        """True once at least one batch has been committed."""
        return self.last_batch(spark) is not None

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        since = self._newest(spark, SNAPSHOT_COL)
        parts = []
        if since is not None:
            parts.append(spark.read.parquet(f"{self.path}/{SNAPSHOT_COL}={since}")
                         .withColumn(BATCH_COL, F.lit(since).cast("long")))
        later = self._committed(spark, BATCH_COL, since)
        if later:
            parts.append(spark.read.option("basePath", self.path)
                         .parquet(*[f"{self.path}/{BATCH_COL}={b}" for b in later])
                         .withColumn(BATCH_COL, F.col(BATCH_COL).cast("long")))
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        return rows

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current table: per key, the row of the highest batch (then ``order``)."""
        rows = self._rows(spark) if self.exists(spark) else None
        if rows is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COL]
        rank = F.struct(*[BATCH_COL] * self.batch_order, *self.order, *[BATCH_COL] * (not self.batch_order))
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
        out = latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
        if schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return out

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as ``snapshot=<last batch>``; later reads start from it."""
        last = self.last_batch(spark)
        if last is None:
            return None
        older = [f"{self.path}/{name}" for name in list_dirs(spark, self.path)
                 if name.startswith((f"{BATCH_COL}=", f"{SNAPSHOT_COL}=")) and int(name.split("=", 1)[1]) < last]
        snapshot = f"{self.path}/{SNAPSHOT_COL}={last}"
        new = not path_exists(spark, snapshot)
        self.read(spark).write.mode("overwrite").parquet(snapshot)
        if new:
            self.leftovers.made(snapshot)
        self.leftovers.replaced(*older)  # the last batch stays: it tells where to resume
        self.leftovers.sweep(spark)
        return last


class BatchFolders:
    """An append-only table written one folder per micro-batch, safe to replay.

    For streams that write several outputs from one pass (``foreachBatch``):
    rewriting batch ``n`` after a failure replaces that folder, and only
    committed folders are read, so every input row is held exactly once.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._keyed = UpsertTable(path, keys=(), compact_every=None)

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        self._keyed.write_batch(rows, batch)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        paths = [f"{self.path}/{BATCH_COL}={b}" for b in self._keyed.batches(spark)]
        if not paths:
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        rows = spark.read.option("basePath", self.path).parquet(*paths).drop(BATCH_COL)
        if schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return rows
