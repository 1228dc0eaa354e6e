"""Shuffle a corpus that fits no memory into shards, in two passes.

The first pass scatters documents by seeded hashes into buckets that each fit
in memory; the second gives each bucket a Fisher-Yates shuffle and writes it.
A document's shard is the one with the highest hash of (id, shard), so it
depends on the id and the number of shards alone, and one shard more takes
documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.config import run_dir
from canopy.llm.tables import unused_name


def shard_of(doc: Column, shards: int, seed: int = 11) -> Column:
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(doc, i, F.lit(seed)), i.alias("i")))
    return F.array_max(draws)["i"]


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = 32 << 20, seed: int = 11) -> DataFrame:
    """Write ``docs`` to ``path``, a folder per shard, and return what was written.

    Two columns are added: the shard and the row's place in it, without gaps
    from 0 (``shard`` and ``slot``, with underscores appended if ``docs`` has
    such names).  Rows without an id share a shard, but not a bucket.  Which documents a shard
    has is the same in every run; their order is drawn anew.
    """
    shard, slot, bucket, rows = (unused_name(docs, n) for n in ("shard", "slot", "bucket", "rows"))
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    placed = (docs.withColumn(shard, shard_of(F.col(id_col), shards, seed))
              .withColumn(bucket, F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(buckets)).cast("int")))
    earlier = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias(slot))
              .withColumn(slot, F.coalesce(F.sum(slot).over(earlier), F.lit(0))))
    shuffled = (placed.repartition(shards * buckets, shard, bucket).groupBy(shard, bucket)
                .agg(F.shuffle(F.collect_list(F.struct(*docs.columns)), seed).alias(rows)))
    (shuffled.join(F.broadcast(starts), [shard, bucket])  # a row per bucket
     .select(shard, F.col(slot).alias("start"), F.posexplode(rows).alias("at", "row"))
     .select(*[F.col("row")[c].alias(c) for c in docs.columns], (F.col("start") + F.col("at")).alias(slot), shard)
     .write.partitionBy(shard).parquet(path))
    schema = docs.select(*docs.columns, F.lit(0).cast("long").alias(slot), F.lit(0).alias(shard)).schema
    return docs.sparkSession.read.schema(schema).parquet(path)


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shuffle ``docs`` into shards and list every document as found there, with its shard if there were one more."""
    written = write_shards(docs.select("doc_id", "text"), run_dir(docs.sparkSession, "shards"), shards)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
