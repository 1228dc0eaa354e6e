"""Which texts are near copies of each other, by min-wise hashes of their words.

Of a text's words, each of many hash functions keeps the least value; two texts
agree in a value as often as they share words.  Single words, as a few changes
scattered over a copy break most longer runs.  Texts that agree in a whole band
of values are compared in all of them, so documents that only share a signature
stay apart.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import components
from canopy.llm.tables import bind, keep, words

BANDS, ROWS = 16, 8
#: Share of values in which near copies agree.
ALIKE = 0.75
_random = random.Random(1)
_MASKS = [_random.getrandbits(64) - 2**63 for _ in range(BANDS * ROWS)]


def least_hashes(text: Column) -> Column:
    """The least hash of a text's words under each function; NULL values if it has no words."""
    least = lambda hashes: F.transform(F.array(*map(F.lit, _MASKS)),
                                       lambda mask: F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(mask))))
    return bind(F.transform(words(F.lower(text)), lambda w: F.xxhash64(w)), least)


def near_copy_groups(texts: DataFrame) -> DataFrame:
    """``(text_key, copies)`` for distinct ``(text_key, text)``: near copies, also by way of others, have the same ``copies``."""
    marks = keep(texts.select("text_key", least_hashes(F.col("text")).alias("marks")), "least-hashes")
    bands = F.array(*[F.xxhash64(F.lit(b), F.slice("marks", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    placed = marks.select("text_key", F.explode(bands).alias("band"))
    first = placed.groupBy("band").agg(F.min("text_key").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    pairs = placed.join(first, "band").where(F.col("text_key") != F.col("first")).select("text_key", "first").distinct()
    same = F.size(F.filter(F.zip_with("marks", "others", lambda a, b: a == b), lambda equal: equal))
    links = (pairs.join(marks, "text_key").join(marks.select(F.col("text_key").alias("first"), F.col("marks").alias("others")), "first")
             .where(same >= ALIKE * BANDS * ROWS).select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    roots = components(keep(links, "near-copy-links"))
    return (texts.select("text_key").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
            .select("text_key", F.coalesce("root", "text_key").alias("copies")))
