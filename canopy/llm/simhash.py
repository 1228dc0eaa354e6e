"""Near-duplicate documents by SimHash, compared bit-sliced.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it, so similar texts differ in few bits.  Two fingerprints that differ in
at most ``radius`` bits agree on two whole blocks if the bits are cut into
``radius + 2``; sorting by every pair of blocks brings all such fingerprints
together.  There they are compared many at a time: bit k of 64 fingerprints is
one machine word, a carry-save counter adds up 64 distances with a few bitwise
operations, and words whose 64 distances all exceed the radius are abandoned.

Copies share a fingerprint and are compared once.  Only the links that hold a
group together leave a comparison, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from canopy.llm.components import components
from canopy.llm.tables import keep, row_key, unused_name

SEED = 42
BITS = 64
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text as an unsigned integer; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` per row; the fingerprint is a signed long."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in batch.column(1).cast(pa.large_binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "fingerprint"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fingerprint", LongType())])
    return docs.select(id_col, text_col).mapInArrow(of, schema)


def links(marks: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """For distinct unsigned fingerprints: each one that has others within ``radius`` steps, and the first of its group."""
    n = len(marks)
    bits = np.unpackbits(marks.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.pad(bits.T, ((0, 0), (0, -n % 64)))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view("<u8")  # 64 planes x words
    flips = np.where(bits.T, ALL, np.uint64(0))  # 64 planes x fingerprints
    query, word = (x.ravel() for x in np.indices((n, planes.shape[1]), np.int32))
    counter = [np.zeros(len(query), np.uint64) for _ in range(max(radius, 1).bit_length())]
    over = np.zeros(len(query), np.uint64)  # past the counter's range
    for k in range(BITS):
        carry = planes[k, word] ^ flips[k, query]
        for digit in counter:
            digit ^= carry
            carry &= ~digit
        over |= carry
        if k % 8 == 7:
            far = over | _above(counter, radius)
            left = far != ALL
            if not left.all():
                query, word, over = query[left], word[left], over[left]
                counter = [digit[left] for digit in counter]
    near = ~(over | _above(counter, radius))
    near &= ~np.where(query // 64 == word, np.uint64(1) << (query % 64).astype(np.uint64), np.uint64(0))  # itself
    last = np.where(word == planes.shape[1] - 1, (ALL >> np.uint64(-n % 64)), ALL)  # no fingerprints beyond the end
    near &= last
    left = near != 0
    if not left.any():
        return []
    rows, place = np.unique(query[left], return_inverse=True)
    beside = np.zeros((len(rows), planes.shape[1]), np.uint64)
    beside[place, word[left]] = near[left]
    found, waiting = [], np.ones(len(rows), bool)
    row_of = np.full(n, -1)
    row_of[rows] = np.arange(len(rows))
    for first in range(len(rows)):
        new = np.array([first]) if waiting[first] else np.array([], int)
        while len(new):
            waiting[new] = False
            reached = np.unpackbits(np.bitwise_or.reduce(beside[new]).view(np.uint8), bitorder="little")[:n].nonzero()[0]
            new = row_of[reached]
            new = new[waiting[new]]
            found += [(int(marks[rows[i]]), int(marks[rows[first]])) for i in new]
    return found


def _above(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Which of the 64 counts in each word are more than ``radius``."""
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], ALL)
    for i in reversed(range(len(counter))):
        if radius >> i & 1:
            equal &= counter[i]
        else:
            above |= equal & counter[i]
            equal &= ~counter[i]
    return above


def near_links(marks: DataFrame, radius: int = 3, block: int = 1024, most: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits of each other.

    A bucket of more than ``most`` fingerprints is cut into parts, and every
    pair of parts is compared in a place of its own, so no task gets a whole
    large bucket and no pair is missed.
    """
    blocks = radius + 2
    edge = [BITS * i // blocks for i in range(blocks + 1)]
    part = lambda i: F.shiftrightunsigned("fingerprint", edge[i]).bitwiseAND(F.lit((1 << (edge[i + 1] - edge[i])) - 1))
    keys = [F.struct(F.lit(t).alias("t"), part(i).alias("x"), part(j).alias("y")) for t, (i, j) in enumerate(combinations(range(blocks), 2))]
    placed = marks.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = keep(placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most), "large-buckets")
    parts = F.coalesce(F.ceil(F.col("n") / most), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    cells = (placed.join(large, "key", "left").select("fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rest, [batch.column(i).to_numpy() for i in (0, 1)]])
            ends = np.flatnonzero(np.diff(rows[1])) + 1  # a cell is never cut
            start = 0
            for end in ends:
                if end - start >= block:
                    yield linked(rows[0, start:end])
                    start = end
            rest = rows[:, start:]
        if rest.shape[1]:
            yield linked(rest[0])

    def linked(found: np.ndarray) -> pa.RecordBatch:
        pairs = np.array(links(np.unique(found.astype(np.int64).view(np.uint64)), radius), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Per row: its id, ``fingerprint`` and ``component_id``, the least id among all texts linked to it directly or by others.

    NULL and empty texts have fingerprint 0 and are linked like any other.  A
    row without an id gets its group's id; a group without any has NULL.
    """
    marked = keep(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = keep(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(keep(near_links(distinct, radius), "near-links"))
    grouped = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of_mark = keep(grouped.join(least, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(of_mark, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: that with the least id, also where ids are missing or repeated."""
    key = unused_name(docs, "row")
    keyed = docs.withColumn(key, row_key())
    rows = keep(near_duplicates(keyed, key, shingle=shingle, radius=radius)
                .groupBy(key, (F.col(key) == F.col("component_id")).alias("first")).agg(F.count(F.lit(1)).alias("n")), "near-copies")
    once = keyed.join(rows.where(~F.col("first") | (F.col("n") > 1)), key, "left_anti")
    # equal rows, of which one stays
    repeated = keyed.join(rows.where(F.col("first") & (F.col("n") > 1)), key, "left_semi").dropDuplicates([key])
    return once.unionByName(repeated).select(docs.columns)


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Per document: its SimHash in hex and the group of near-duplicates it belongs to."""
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
