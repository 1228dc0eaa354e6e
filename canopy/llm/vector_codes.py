"""Compress vectors to short codes: each part of a vector becomes the number of the nearest entry of a small codebook.

Codebooks are fitted by k-means over all vectors.  Nearly all time goes into
finding the nearest entry.  Space is cut into coarse grid cells, and for each cell
that a part falls into, the entries that can be nearest somewhere in it are
remembered: one whose least distance to the cell is above another's greatest
distance never is.  Only the remembered entries are then measured.

Components are whole numbers, so sums, means and codes are exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.tables import keep

#: A component of 1.0.
SCALE = 4096
#: Components beyond this can't be squared and summed in 64 bits.
LARGEST = 1 << 27
_MIX = np.random.default_rng(3).integers(1, 2**63, 4096, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Nearest:
    """Finds the nearest of a codebook's entries, ties going to the first one."""

    def __init__(self, entries: np.ndarray, cell_bits: int = 9, most_cells: int = 100_000):
        self.entries, self.cell_bits, self.most_cells = entries, cell_bits, most_cells
        self.known: dict[int, np.ndarray] = {}  # by cell hash: the cell, then a flag for each entry

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point in it."""
        low = (cells << self.cell_bits)[:, None]
        high = low + (1 << self.cell_bits) - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(high - self.entries, self.entries - low)
        return (least ** 2).sum(2) <= (most ** 2).sum(2).min(1)[:, None]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's entry and its squared distance."""
        cells = parts >> self.cell_bits
        hashed, first, of = np.unique((cells.astype(np.uint64) * _MIX[:cells.shape[1]]).sum(1, dtype=np.uint64), return_index=True, return_inverse=True)
        if len(self.known) > self.most_cells:
            self.known.clear()
        new = [i for i, h in enumerate(hashed.tolist()) if h not in self.known]
        if new:
            met = cells[first[new]]
            self.known.update(zip(hashed[new].tolist(), np.concatenate([met, self.candidates(met)], 1)))
        known = np.stack([self.known[h] for h in hashed.tolist()]) if len(hashed) else np.zeros((0, cells.shape[1] + len(self.entries)), np.int64)
        width = cells.shape[1]
        possible = known[of, width:] > 0
        possible |= (known[of, :width] != cells).any(1)[:, None]  # another cell with the same hash
        row, entry = np.nonzero(possible)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts) if len(parts) else distance
        best = np.flatnonzero(distance == least[row])
        return entry[best[np.searchsorted(row[best], np.arange(len(parts)))]], least


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` as whole numbers, without rows whose vector is NULL or holds a NULL or a number that isn't finite."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))  # NaN is above infinity
    return vectors.where(x.isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("vector"))


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch as (row, part, place)."""
    flat = column.flatten().to_numpy()
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // SCALE}; scale the vectors first")
    return flat.reshape(len(column), parts, -1)


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks by (part, entry, place) for ``vectors`` (``id`` and whole ``vector``, all of one length, a multiple of ``parts``).

    They start as the vectors with the least ids and move to the means of what is
    nearest to them, rounded down, ``rounds`` times.  Tasks send one sum for each
    number in the codebooks.
    """
    first = [r["vector"] for r in vectors.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nearest, total = [Nearest(book) for book in books], np.zeros_like(books)
            n = np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                split = _matrix(batch.column(0), parts)
                for k in range(parts):
                    entry, _ = nearest[k](split[:, k])
                    np.add.at(total[k], entry, split[:, k])
                    n[k] += np.bincount(entry, minlength=n.shape[1])
            place = np.arange(books.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(n.ravel(), books.shape[2]))],
                                             names=["place", "total", "n"])

        found = (vectors.select("vector").mapInArrow(sums, "place int, total bigint, n bigint").groupBy("place")
                 .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect())
        moved = books.ravel().copy()
        for r in found:
            moved[r["place"]] = r["total"] // r["n"]
        books = moved.reshape(books.shape)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (the entry of each part as two hex digits) and ``error`` (squared distances summed) instead of the vector."""
    place, parts, rest = vectors.columns.index("vector"), len(books), [c for c in vectors.columns if c != "vector"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [Nearest(book) for book in books]
        for batch in batches:
            split = _matrix(batch.column(place), parts)
            found = [nearest[k](split[:, k]) for k in range(parts)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
            step = 2 * parts
            yield pa.RecordBatch.from_arrays(
                [*(c for i, c in enumerate(batch.columns) if i != place), pa.array([codes[i:i + step] for i in range(0, len(codes), step)], pa.string()),
                 pa.array(sum(error for _, error in found))],
                names=[*rest, "code", "error"])

    return vectors.mapInArrow(of, vectors.drop("vector").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema)


def code_report(vectors: DataFrame) -> DataFrame:
    """Per vector: its code, what the code loses, what the codes of its label lose together, and a checksum of the codebooks."""
    labels = vectors.select("vec_id", "label", "embedding")
    whole = keep(whole_vectors(labels.withColumn("row", F.struct("vec_id", "label")), "row", "embedding"), "whole-vectors")
    books = fit_codebooks(whole)
    coded = encode(whole, books)
    text = F.lit(",".join(map(str, books.ravel().tolist())))
    by_label = keep(coded, "vector-codes")
    sums = by_label.groupBy(F.col("id.label").alias("label")).agg(F.sum("error").alias("label_error"))
    return (by_label.join(sums, F.col("id.label").eqNullSafe(F.col("label")))
            .select("id.vec_id", "code", "error", "label_error", F.sha2(text, 256).alias("codebooks_sha256")))
