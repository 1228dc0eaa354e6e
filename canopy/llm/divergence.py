"""Which sources of a language write alike, and which terms set each one apart.

Term frequencies come from single-pass indexing: a task counts terms in memory
until its block is full, then writes the block as term-sorted runs, one for each
hash shard.  The runs of a shard are merged with a heap, so each term's counts
over all sources meet in one place and rare terms can be dropped.

The divergence of two sources is a sum over all terms, but most terms are missing
from most sources.  A missing term adds the same for every term, so these shares are
computed once per pair, and the terms that do occur are streamed past to correct them.

All arithmetic is on whole numbers, so the result doesn't depend on the order of work.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.tables import keep
from canopy.operators.align import slices_for

#: Terms that a task counts before it writes a run.
BLOCK = 500_000
#: Probabilities are in units of a billionth.
UNIT = 1_000_000_000
#: ASCII letters in lower case; all other ASCII characters separate terms.
_FOLD = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def term_runs(docs: DataFrame, shards: int, block: int = BLOCK) -> DataFrame:
    """Runs of ``docs`` (``lang``, ``source``, ``text``), a row for each hash shard.

    ``terms`` are sorted and joined by spaces; ``numbers`` has three 64-bit integers for each: its place in
    ``sources``, how often it occurs in that source, and in how many documents.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0

        def runs() -> Iterator[pa.RecordBatch]:
            for lang in {lang for lang, _ in counts}:
                sources = [source for of, source in counts if of == lang]
                terms, numbers = [], []
                for k, source in enumerate(sources):
                    found = counts[lang, source]
                    terms += found
                    numbers.append(np.array([np.full(len(found), k), list(found.values()), [*map(documents[lang, source].get, found)]], np.int64))
                numbers = np.concatenate(numbers, 1)
                shard = np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % shards
                order = np.array(sorted(range(len(terms)), key=terms.__getitem__), np.int64)
                for k in np.unique(shard).tolist():
                    rows = order[shard[order] == k]
                    packed = b" ".join([terms[i] for i in rows.tolist()]), numbers[:, rows].tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([k], pa.int32()), pa.array([sources], pa.list_(pa.string())), *(pa.array([x], pa.binary()) for x in packed)],
                        names=["lang", "shard", "sources", "terms", "numbers"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2).cast(pa.large_binary()).to_pylist()):
                words, group = text.translate(_FOLD).split(), (lang, source)
                held -= len(counts[group])
                counts[group].update(words)
                documents[group].update(set(words))
                held += len(counts[group])
                if held >= block:
                    yield from runs()
                    counts.clear()
                    documents.clear()
                    held = 0
        yield from runs()

    return docs.select("lang", "source", "text").mapInArrow(of, "lang string, shard int, sources array<string>, terms binary, numbers binary")


def term_frequencies(docs: DataFrame, least_documents: int = 10, block: int = BLOCK) -> DataFrame:
    """``lang, term, sources, counts`` of every term in at least ``least_documents`` of its language's documents."""
    def merge(table: pa.Table) -> pa.Table:
        runs = [zip(terms.split(), repeat(names), *np.frombuffer(numbers, np.int64).reshape(3, -1).tolist())
                for names, terms, numbers in zip(*(table.column(c).to_pylist() for c in ("sources", "terms", "numbers")))]
        found = []
        for term, rows in groupby(heapq.merge(*runs, key=itemgetter(0)), itemgetter(0)):
            rows = list(rows)
            if sum(row[4] for row in rows) >= least_documents:
                counts = Counter()
                for _, names, source, n, _ in rows:
                    counts[names[source]] += n
                found.append((term.decode(), list(counts), list(counts.values())))
        terms, sources, counts = zip(*found) if found else ((), (), ())
        return pa.table({"lang": pa.array(table.column("lang").to_pylist()[:1] * len(terms), pa.string()), "term": pa.array(terms, pa.string()),
                         "sources": pa.array(sources, pa.list_(pa.string())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return (term_runs(docs, slices_for(docs), block).groupBy("lang", "shard")
            .applyInArrow(merge, "lang string, term string, sources array<string>, counts array<bigint>"))


@dataclass(frozen=True)
class Language:
    """The sources of a language, with the number of occurrences of kept terms in each, and the number of kept terms."""
    sources: list[str]
    sizes: np.ndarray
    terms: int

    def probabilities(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """1 + floor(UNIT * (count + 2) / (size + 2 * terms)), three digits at a time so that nothing overflows."""
        whole, rest = np.zeros_like(counts), counts + 2
        for _ in range(3):
            more, rest = np.divmod(rest * 1000, sizes + 2 * self.terms)
            whole = whole * 1000 + more
        return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _corrections(languages: dict[str, Language], top: int):
    """What the occurring terms add to each pair of sources, and each source's ``top`` terms so far."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {}
        for batch in batches:
            order = defaultdict(list)
            for i, lang in enumerate(batch.column(0).to_pylist()):
                order[lang].append(i)
            for lang, rows in order.items():
                known = languages[lang]
                n, step = len(known.sources), max(1, (1 << 18) // len(known.sources))
                place = {source: k for k, source in enumerate(known.sources)}
                absent = known.probabilities(np.zeros(n, np.int64), known.sizes)
                missing = divergence(absent[:, None], absent)
                sums = pairs.setdefault(lang, np.zeros((n, n), np.int64))
                for start in range(0, len(rows), step):
                    terms, sources, numbers = (batch.column(k).take(pa.array(rows[start:start + step])) for k in (1, 2, 3))
                    counts = np.zeros((len(terms), n), np.int64)
                    row = np.repeat(np.arange(len(terms)), np.diff(sources.offsets.to_numpy()))
                    counts[row, [place[s] for s in sources.flatten().to_pylist()]] = numbers.flatten().to_numpy()
                    p = known.probabilities(counts, known.sizes)
                    q = known.probabilities(counts.sum(1), known.sizes.sum())
                    best = []
                    for k in range(n):
                        has = np.flatnonzero(counts[:, k])
                        more = divergence(p[has, k, None], p[has]) - missing[k]
                        sums[k] += more.sum(0)
                        sums[:, k] += np.where(counts[has] > 0, 0, more).sum(0)
                        has = has[p[has, k] > q[has]]
                        value = divergence(p[has, k], q[has])
                        if len(has) > top:  # ties with the last stay for now
                            enough = value >= np.partition(value, -top)[-top]
                            has, value = has[enough], value[enough]
                        found = sorted(zip((-value).tolist(), terms.take(pa.array(has)).cast(pa.binary()).to_pylist()))[:top]
                        best += [(lang, known.sources[k], "term", term.decode(), -value) for value, term in found]
                    yield _rows(best)
        for lang, sums in pairs.items():
            names = languages[lang].sources
            for k, source in enumerate(names):
                yield _rows([(lang, source, "pair", item, v) for item, v in zip(names, sums[k].tolist()) if item != source])

    return of


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int64())],
                                      names=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_documents: int = 10, top: int = 10, block: int = BLOCK) -> DataFrame:
    """``lang, source, part, item, value, rank``: the divergence of each source from every other of its language
    (part ``pair``), and the ``top`` terms that it uses more than its language does (part ``term``).

    NULL languages, sources and texts are empty ones.  Sources whose texts have no
    kept term count too.  The driver and each task hold a number for each pair of
    sources, of which the result has a row each.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    frequencies = keep(term_frequencies(docs, least_documents, block), "term-frequencies")
    sizes = (frequencies.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
             .groupBy("lang", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("size")))
    terms = frequencies.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = keep(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left")
                  .fillna(0, ["size", "terms"]), "sources")
    languages = {}
    for lang, rows in groupby(groups.orderBy("lang", "source").collect(), itemgetter("lang")):
        rows = list(rows)
        languages[lang] = Language([r["source"] for r in rows], np.array([r["size"] for r in rows], np.int64), rows[0]["terms"])

    found = keep(frequencies.mapInArrow(_corrections(languages, top), "lang string, source string, part string, item string, value bigint"),
                 "divergence")
    absent = 1 + F.call_function("div", F.lit(2 * UNIT), F.col("size") + 2 * F.col("terms"))
    known = groups.select("lang", "source", "terms", F.when(F.col("terms") > 0, absent).alias("p"))
    other = known.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    missing: Column = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    pairs = (known.join(other, "lang").where(F.col("source") != F.col("item"))  # every pair is a row of the result
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(F.col("terms") * missing, F.lit(0)).alias("value"))
             .union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = pairs.union(found.where("part = 'term'")).withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def divergence_report(docs: DataFrame) -> DataFrame:
    """How far each source is from the others of its language, and by which terms."""
    return source_divergence(docs)
