"""Mix sources to target weights, each cut at its word budget in random order.

Every document has a random key, the hash of its id.  In the order of the keys
a source is taken once, again for every further whole epoch, and last up to the
key at which its budget is used up.  So the plan is one small row per source,
and a document knows its part from its own key.  To find the cut, sizes are
summed over ranges of keys first; only the range that holds the cut is looked
at document by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.tables import SPACE, keep, unused_name, words

#: Key ranges per source: the 2 ** 16 values of a key's first 16 bits.
RANGE_BITS = 16


def _source(source: Column) -> Column:
    """Sorts like the sources, NULL last, and joins NULL with NULL."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def _key(doc: Column, seed: int) -> Column:
    return F.xxhash64(doc, F.lit(seed))


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to its ``n``-th word and the white space behind it."""
    pieces = F.split(text, SPACE + "+", (n + 1 + text.rlike("^" + SPACE).cast("int")).cast("int"))  # the last one has all the rest
    rest = F.when(F.size(pieces) > n + text.rlike("^" + SPACE).cast("int"), F.length(F.element_at(pieces, -1))).otherwise(0)
    return F.left(text, F.length(text) - rest)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows, one per source in the result.

    Sources in order get the weights in turn and share the sum of all sizes.
    None gets more than ``most_epochs`` times its size; what is over goes to
    the others by weight.  All that are below their limit get the same amount
    per unit of weight, which follows from the limits sorted by ``limit / weight``.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source")) - 1  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_epochs
    ranked = by_source.withColumn("weight", weight).withColumn("ratio", limit / F.col("weight"))
    order = Window.orderBy("ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(order), F.lit(0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    shared = ranked.withColumn("level", left / weight_left)
    level = F.coalesce(F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(all_rows), F.lit(0.0))
    return shared.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """One row per source: ``source, source_size, target, epochs, cut, part``.

    A document is taken ``epochs`` times, and once more if its key is below
    ``cut``; from the one at the cut, ``part`` words are left to take.  A NULL
    text has no words.  Rows that share an id share a key and are cut alike.
    """
    sizes = keep(docs.select(_source(F.col(source_col)).alias("source"), _key(F.col(id_col), seed).alias("key"),
                             F.size(words(F.col(text_col))).cast("long").alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, most_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = keep(targets.withColumn("epochs", epochs.cast("long"))
                   .withColumn("budget", F.when(F.col("epochs") < most_epochs, F.round(
                       F.col("target") - F.col("epochs") * F.col("source_size"))).otherwise(F.lit(0)).cast("long")), "source-targets")

    part = F.shiftright("key", 64 - RANGE_BITS)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = (sizes.groupBy("source", part.alias("range")).agg(F.sum("size").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(targets.select("source", "budget"), "source")
              .where((F.col("before") < F.col("budget")) & (F.col("budget") <= F.col("before") + F.col("n"))))
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (sizes.withColumn("range", part).join(at_cut.select("source", "range", "before", "budget"), ["source", "range"])
           .groupBy("source", "key", "before", "budget").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows"))
           .withColumn("left", F.col("budget") - F.col("before") - F.coalesce(F.sum("n").over(by_key), F.lit(0)))
           .where((F.col("left") > 0) & (F.col("left") <= F.col("n")))
           .select("source", F.col("key").alias("cut"), F.floor(F.col("left") / F.col("rows")).alias("part")))
    return keep(targets.drop("budget").join(cut, "source", "left"), "mixing-plan")


def _with_plan(docs: DataFrame, plan: DataFrame, name: str, id_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` with the plan of its source and its own key in the struct ``name``."""
    own = plan.select(F.col("source").alias(f"{name}_source"), F.struct(*plan.columns).alias(name))
    joined = docs.join(own, _source(docs[source_col]) == own[f"{name}_source"])
    return joined.withColumn(name, F.col(name).withField("key", _key(F.col(id_col), seed))).drop(f"{name}_source")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    The document at a source's cut ends with the last word of the budget; all others stay whole.
    """
    plan = mixing_plan(docs, id_col, source_col, text_col, weights, most_epochs, seed)
    name = unused_name(docs, "mix")
    p, text = F.col(name), F.col(text_col)
    whole = F.array_repeat(F.lit(False), (p["epochs"] + F.when(p["key"] < p["cut"], 1).otherwise(0)).cast("int"))
    part = F.when((p["key"] == p["cut"]) & (p["part"] > 0) & (F.size(words(text)) > 0), F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    taken = _with_plan(docs, plan, name, id_col, source_col, seed).select("*", F.explode(F.concat(whole, part)).alias(f"{name}_part"))
    return (taken.withColumn(text_col, F.when(F.col(f"{name}_part"), first_words(text, p["part"])).otherwise(text))
            .select(docs.columns))


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and how many of its words the mix takes."""
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    p = F.col("mix")
    more = F.when(p["key"] < p["cut"], F.col("size")).when(p["key"] == p["cut"], F.least("size", p["part"])).otherwise(F.lit(0))
    return (_with_plan(sized, mixing_plan(docs), "mix", "doc_id", "source", 7)
            .select("doc_id", "size", p["source_size"].alias("source_size"), p["target"].alias("target"),
                    (p["epochs"] * F.col("size") + more).cast("long").alias("taken")))
