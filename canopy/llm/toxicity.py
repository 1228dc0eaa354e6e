"""Score texts for toxicity by the pieces of their words.

A text is a bag of character n-grams, taken inside words and over their edges.
Each n-gram has a small vector; a text is the average of its n-grams' vectors,
rare n-grams counting more, and a linear softmax on that average tells toxic
from other texts.  Vectors and softmax are trained together.  A misspelt insult
that no labelled text had still shares most n-grams with the usual spelling,
and so its vectors.

Once trained, the average can be taken after the softmax weights, so scoring
needs one number per n-gram and a single pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.tables import unused_name

#: Lengths of n-grams in bytes, a word's edge counting as one.
SIZES = (4, 5, 6)
BUCKETS = 1 << 17
#: Bytes of text worked on at once.
SLICE = 1 << 20
#: ASCII characters other than letters and digits separate words.
_SPACED = np.array([c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one slice of text after another: the place in ``texts`` and the bucket of every n-gram.  NULL is empty."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")).cast(pa.large_binary())
    raw = b"".join([b" %b " % text for text in lowered.to_pylist()])
    ends = np.cumsum(pc.binary_length(lowered).to_numpy(zero_copy_only=False) + 2, dtype=np.int64)
    for start in range(0, len(raw), SLICE):
        codes = _SPACED[np.frombuffer(raw[start:start + SLICE + SIZES[-1] - 1], np.uint8)]
        first, last = np.searchsorted(ends, [start, start + len(codes) - 1], side="right")
        lengths = np.diff(np.minimum(ends[first:last + 1], start + len(codes)), prepend=start)
        text = np.repeat(np.arange(first, last + 1, dtype=np.int32), lengths)
        spaces = np.concatenate([[0], np.cumsum(codes == 32, dtype=np.int32)])
        hashed, wide = np.zeros(len(codes), np.uint32), codes.astype(np.uint32)
        for n in range(1, min(SIZES[-1], len(codes)) + 1):
            hashed = hashed[:len(codes) - n + 1] * np.uint32(0x01000193) + wide[n - 1:]
            if n in SIZES:
                fits = min(len(hashed), SLICE)  # later ones belong to the next slice
                inside = spaces[n - 1:n - 1 + fits] == spaces[1:1 + fits]
                at = np.flatnonzero(inside & (spaces[n:n + fits] - spaces[:fits] < 2))  # a space at one edge at most
                mixed = hashed[at]
                mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                yield text[at], mixed >> np.uint32(32 - 17)


@dataclass(frozen=True)
class Toxicity:
    """``weights``: by n-gram bucket, what it adds to the log-odds of a text that consists of nothing else."""
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; that of an empty one is the share of toxic texts in training."""
        total, n = np.zeros(len(texts)), np.zeros(len(texts))
        for text, bucket in grams(texts):
            total += np.bincount(text, self.weights[bucket], len(texts))
            n += np.bincount(text, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + self.bias, -50, 50)))


def text_grams(texts: DataFrame) -> DataFrame:
    """``label`` and the n-grams of each text: ``buckets`` (32-bit integers) and ``shares`` of all its n-grams (32-bit floats)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                counts = np.zeros(BUCKETS, np.int64)
                for _, bucket in grams(batch.column(1)[i:i + 1]):
                    counts += np.bincount(bucket, minlength=BUCKETS)
                found = np.flatnonzero(counts)
                shares = counts[found] / max(counts.sum(), 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], pa.array([found.astype(np.int32).tobytes()]), pa.array([shares.astype(np.float32).tobytes()])],
                    names=["label", "buckets", "shares"])

    return texts.select("label", "text").mapInArrow(of, "label int, buckets binary, shares binary")


def some_labelled(docs: DataFrame, labels: DataFrame, most_texts: int = 4_000, id_col: str = "doc_id") -> DataFrame:
    """``label`` and ``text`` of at most ``most_texts`` labelled documents, picked by the hash of their id.

    ``labels`` has ``id_col`` and ``label``; rows without a label of 1 or 0 don't count.  Only
    ids are compared to pick them, so no other text is moved.
    """
    known = labels.where("label IN (0, 1)").join(docs.select(id_col), id_col, "left_semi")
    picked = known.orderBy(F.xxhash64(id_col), id_col, "label").limit(most_texts)
    return docs.select(id_col, "text").join(F.broadcast(picked), id_col).select(F.col("label").cast("int").alias("label"), "text")


def train(labelled: DataFrame, least_texts: int = 5, size: int = 4, steps: int = 600,
          rate: float = 2.0, gain: float = 20.0, batch: int = 64, seed: int = 0) -> Toxicity:
    """Fit vectors and softmax to ``labelled`` (``label`` 1 or 0, and ``text``), on the driver.

    The driver gets the shares of each text's n-grams, so the number of texts must be
    bounded (see :func:`some_labelled`).  N-grams that fewer than ``least_texts`` of them
    have say nothing.  Without texts all scores are alike.
    """
    rows = sorted(text_grams(labelled).collect())  # the same order in every run
    label = np.array([r["label"] for r in rows], np.int64)
    bias = np.log((label.sum() + 0.5) / (len(label) - label.sum() + 1))
    bucket = [np.frombuffer(r["buckets"], np.int32) for r in rows]
    texts_with = np.bincount(np.concatenate([np.zeros(0, np.int32), *bucket]), minlength=BUCKETS)
    rarity = np.where(texts_with >= least_texts, np.log(max(len(rows), 1) / np.maximum(texts_with, 1)), 0).astype(np.float32)
    share = [np.frombuffer(r["shares"], np.float32) * rarity[b] * np.float32(gain) for r, b in zip(rows, bucket)]
    bucket, share = [b[s > 0] for b, s in zip(bucket, share)], [s[s > 0] for s in share]

    # vectors and softmax together, by gradient descent on the cross entropy
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    softmax, level = random.normal(0, 0.3, (size, 2)).astype(np.float32), np.array([0, bias], np.float32)
    squares = 1e-8
    batches = -(-len(rows) // batch)
    for _ in range(-(-steps // batches) if 0 < label.sum() < len(label) else 0):
        for some in np.array_split(random.permutation(len(rows)), batches):
            bag = np.concatenate([bucket[i] for i in some])
            part = np.concatenate([share[i] for i in some])
            text = np.repeat(np.arange(len(some)), [len(bucket[i]) for i in some])
            each = vectors[bag]
            average = np.stack([np.bincount(text, part * each[:, d], len(some)) for d in range(size)], 1)
            odds = average @ softmax + level
            miss = np.exp(odds - odds.max(1, keepdims=True))
            miss /= miss.sum(1, keepdims=True)
            miss[np.arange(len(some)), label[some]] -= 1
            miss /= len(some)
            back = miss @ softmax.T
            for d in range(size):
                vectors[:, d] -= np.float32(rate) * np.bincount(bag, part * back[text, d], BUCKETS).astype(np.float32)
            turn = average.T @ miss
            squares += (turn ** 2).mean()
            softmax -= (0.05 * turn / np.sqrt(squares)).astype(np.float32)
            level -= (0.05 * miss.sum(0)).astype(np.float32)
    towards = (vectors @ (softmax[:, 1] - softmax[:, 0])) * rarity * np.float32(gain)
    return Toxicity(towards, float(level[1] - level[0]))


def with_toxicity(docs: DataFrame, model: Toxicity, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each text in the new column ``out``, which gets underscores appended if it is taken."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    out = unused_name(docs, out)
    place = docs.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column(place)))],
                                             names=[*batch.schema.names, out])

    return docs.mapInArrow(scored, docs.withColumn(out, F.lit(0.0)).schema)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its toxicity, learnt from ``labels`` (``doc_id``, ``toxic``), and whether it was held out.

    A fifth of the documents, by the checksum of their id, is never learnt
    from, so that held-out labels can judge the scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = some_labelled(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = with_toxicity(docs.select("doc_id", "text"), train(known), out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
