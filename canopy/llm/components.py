"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.tables import keep


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``): root is the component's least node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the least node it knows.  The number
    of edges never grows, and the number of rounds is logarithmic.
    """
    def hang(both: DataFrame, larger: bool) -> DataFrame:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = both.join(least, "a")
        if larger:
            return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        return (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
                .union(least.select("a", F.col("root").alias("b"))))

    now, before = edges.select("a", "b").where(F.col("a") != F.col("b")), None
    while True:
        turned = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        star = hang(turned, larger=True).distinct()  # from the larger node to the smaller
        now = keep(hang(star, larger=False).where(F.col("a") != F.col("b")).distinct(), "components")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
