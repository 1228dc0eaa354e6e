"""Find benchmark passages inside training documents with a prefix-filtered join.

A document is contaminated where ``window`` consecutive words of a benchmark
item appear in it (or a whole item that is shorter).  Looking for every window
at every place is needless: a window can only occur where its rarest shingle
occurs.  So the shingles of the items are counted over the corpus, each window
is filed under its rarest one, and only documents with that shingle at a place
that leaves room for the window are compared word by word.

Words are runs of letters and digits, ASCII letters in lower case; everything
else in ASCII separates them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from canopy.llm.tables import keep, row_key, unused_name

SHINGLE = 3
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def folded_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def shingles(words: list[bytes] | tuple[bytes, ...], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[k:] for k in range(size)))


def item_windows(items: list[tuple[str, bytes]], window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every distinct window and the items that hold it."""
    found = defaultdict(set)
    for item, text in items:
        words = tuple(folded_words(text))
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            found[words[start:start + window]].add(item)
    return found


def _texts(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    return batch.column(name).cast(pa.large_binary()).to_pylist()


def shingle_counts(texts: DataFrame, wanted: set[tuple[bytes, ...]]) -> dict[tuple[bytes, ...], int]:
    """How often each wanted shingle occurs in all ``texts``; one row per task and shingle is shuffled."""
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, total = shared.value, Counter()
        sizes = {len(s) for s in wanted}
        for batch in batches:
            for text in _texts(batch, "text"):
                words = folded_words(text)
                for size in sizes:
                    total.update([s for s in shingles(words, size) if s in wanted])
        yield pa.RecordBatch.from_pydict({"shingle": [b" ".join(s) for s in total], "n": list(total.values())},
                                         pa.schema([("shingle", pa.binary()), ("n", pa.int64())]))

    counts = texts.select("text").mapInArrow(count, "shingle binary, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {tuple(bytes(r["shingle"]).split(b" ")): r["n"] for r in counts.toLocalIterator()}


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  block_bytes: int = 32 << 20) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside any window found) and the ``items`` found.

    The benchmark is worked through in blocks of about ``block_bytes`` of text,
    so that a worker never holds more than one; each block is held against all
    documents.  NULL texts have no words; an item without an id counts under
    the empty string; an empty benchmark finds nothing.
    """
    item_text = F.coalesce(F.col(item_text_col), F.lit(""))
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                             item_text.cast("binary").alias("text")).distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("binary").alias("hit"),
                        F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"))
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        windows = item_windows([(r["item"], bytes(r["text"])) for r in some.toLocalIterator()], window)
        more = block + 1 < blocks
        found = _held_against(found, windows, with_text=more)
        if more:
            found = keep(found, "contamination")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items")


def _held_against(docs: DataFrame, windows: dict[tuple[bytes, ...], set[str]], with_text: bool) -> DataFrame:
    size_of = {w: min(SHINGLE, len(w)) for w in windows}
    seen = shingle_counts(docs, {s for w, size in size_of.items() for s in shingles(w, size)})
    index = defaultdict(list)  # rarest shingle -> (its place in the window, window, items)
    for w, names in windows.items():
        places = list(shingles(w, size_of[w]))
        at = min(range(len(places)), key=lambda i: (seen.get(places[i], 0), i))
        if seen.get(places[at]):  # a shingle that no document has rules its windows out
            index[places[at]].append((at, list(w), names))
    shared = docs.sparkSession.sparkContext.broadcast(dict(index))
    schema = StructType([StructField("id", docs.schema["id"].dataType), StructField("text", StringType()), *docs.schema.fields[2:]])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        sizes = {len(s) for s in index}
        for batch in batches:
            rows = zip(_texts(batch, "text"), batch.column("hit").to_pylist(), batch.column("items").to_pylist())
            hits, items, n_words = [], [], []
            for text, hit, names in rows:
                words, names = folded_words(text), set(names)
                marks = bytearray(hit or b"")
                for size in sizes:
                    for i, s in [(i, s) for i, s in enumerate(shingles(words, size)) if s in index]:
                        for at, w, of in index[s]:
                            start = i - at
                            if start >= 0 and words[start:start + len(w)] == w:
                                marks = marks or bytearray(len(words))
                                marks[start:start + len(w)] = b"\1" * len(w)
                                names |= of
                hits.append(bytes(marks) or None)
                items.append(sorted(names))
                n_words.append(len(words))
            text = batch.column("text") if with_text else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), text, pa.array(hits if with_text else [None] * len(hits), pa.binary()),
                 pa.array(items, pa.list_(pa.string())), pa.array(n_words, pa.int64()),
                 pa.array([h.count(1) if h else 0 for h in hits], pa.int64())],
                names=["id", "text", "hit", "items", "n_words", "n_hit"])

    return docs.mapInArrow(match, schema)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""
    key = unused_name(docs, "row")
    keyed = docs.withColumn(key, row_key())
    dirty = keep(contamination(keyed, benchmark, key).where(F.col("n_hit") > 0).select(key).distinct(), "contaminated")
    return keyed.join(dirty, key, "left_anti").select(docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many of its words are benchmark passages, and of how many items."""
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
