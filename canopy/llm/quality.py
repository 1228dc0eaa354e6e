"""Weak supervision of document quality: rules vote, and their agreement says how far to trust each.

Filtering by "every rule must pass" throws away good documents that one odd
rule dislikes.  Here each rule votes good, bad or abstains.  Expectation
maximisation over the vote patterns of the whole corpus estimates how often
each rule is right on good and on bad documents, without labels, and a
document is kept if its posterior probability of being good is high enough.
Only counts per vote pattern are needed (at most ``3 ** rules`` rows).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.tables import SPACE, bind, keep, unused_name, words

SYMBOLS = r"[#*$%&|<>]"

#: Very common words of English, German, French and Spanish: running text is full of them, lists and noise are not.
COMMON_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it",
                "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "nicht",
                "de", "la", "le", "et", "les", "des", "en", "un", "du", "une",
                "que", "el", "y", "los", "se", "del", "las", "por", "con", "para")


def _repeated_words(w: Column) -> Column:
    """Words inside a window of three consecutive words that occurs twice or more in the array."""
    windows = F.when(F.size(w) > 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        # equal windows are neighbours once sorted
        twice = F.filter(F.transform(ordered, lambda x, j: F.when(
            x["h"].eqNullSafe(F.get(ordered, j - 1)["h"]) | x["h"].eqNullSafe(F.get(ordered, j + 1)["h"]),
            x["i"])), lambda i: i.isNotNull())
        return bind(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.coalesce(F.get(at, j + 1) - i, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def count(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))

    return bind(windows, count)


def text_counts(text: Column) -> Column:
    """What the rules look at, counted over the whole text (all zero for NULL)."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*COMMON_WORDS))).cast("long").alias("n_common"),
            F.size(F.filter(w, lambda x: x.rlike(r"^[(\"']?[\p{L}\p{M}\p{N}'’-]+[.,;:!?)\"']?$"))).cast("long").alias("n_plain"))

    return F.struct(
        bind(words(text), of_words).alias("words"),
        F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS + "+", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}&&[^\p{IsLatin}]]+", ""))).cast("long").alias("n_not_latin"),
        F.length(F.regexp_replace(text, "[^!?]+", "")).cast("long").alias("n_shouts"))


def base_failed(c: Column) -> Column:
    """Too short to judge, or more than half of it repeats."""
    n = c["words"]["n_words"]
    return (n < 50) | (100 * c["words"]["n_repeat_words"] > 50 * n)


@dataclass(frozen=True)
class Rule:
    """Votes bad above ``bad``, good up to ``good``, and abstains between."""
    value: Callable[[Column], Column]
    good: float
    bad: float

    def vote(self, counts: Column) -> Column:
        x = self.value(counts)
        return F.when(x > self.bad, F.lit(-1)).when(x <= self.good, F.lit(1)).otherwise(F.lit(0))


def _share(part: Callable[[Column], Column], whole: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda c: part(c) / F.greatest(whole(c), F.lit(1))


def _words(c: Column) -> Column:
    return c["words"]["n_words"]


#: Each fault of a text shows in more than one rule, so that the rules can be held against each other.
RULES: Mapping[str, Rule] = {
    "symbols": Rule(_share(lambda c: c["n_symbols"], _words), 0.05, 0.2),
    "odd_words": Rule(_share(lambda c: _words(c) - c["words"]["n_plain"], _words), 0.15, 0.35),
    # no vote on other scripts, of which no common words are known
    "few_common_words": Rule(lambda c: F.when(c["n_not_latin"] <= 0.3 * c["word_chars"],
                                              1 - c["words"]["n_common"] / F.greatest(_words(c), F.lit(1))), 0.94, 0.98),
    "capitals": Rule(_share(lambda c: c["n_capitals"], lambda c: c["word_chars"]), 0.15, 0.4),
    "shouts": Rule(_share(lambda c: c["n_shouts"], _words), 0.05, 0.3),
    "repeated_lines": Rule(_share(lambda c: c["lines"]["n_dup_lines"], lambda c: c["lines"]["n_lines"]), 0.05, 0.3),
    "repeated_words": Rule(_share(lambda c: c["words"]["n_repeat_words"], _words), 0.15, 0.35),
    "word_length": Rule(lambda c: F.abs(c["word_chars"] / F.greatest(_words(c), F.lit(1)) - 6), 2.5, 5.0),
}


@dataclass(frozen=True)
class Accuracies:
    """``on_good``: how often a rule that votes says good of a good document; ``on_bad``: bad of a bad one."""
    good_share: float
    on_good: Mapping[str, float]
    on_bad: Mapping[str, float]

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, g in self.on_good.items():
            b = self.on_bad[rule]
            odds = odds + F.when(votes[rule] == 1, math.log(g / (1 - b))).when(votes[rule] == -1, math.log((1 - g) / b)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, column: str, rules: Mapping[str, Rule] = RULES, rounds: int = 30,
             tolerance: float = 1e-3) -> Accuracies:
    """Expectation maximisation over the vote patterns in ``column``.

    A rule stays better than a coin, and counts are smoothed by one vote, so
    the classes keep their meaning even where no document is bad.
    """
    patterns = keep(votes.groupBy(column).agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    now = Accuracies(0.8, dict.fromkeys(rules, 0.9), dict.fromkeys(rules, 0.7))
    bounded = lambda hits, votes: min(max((hits + 0.7) / (votes + 1), 0.55), 0.999)
    for _ in range(rounds):
        p, n = now.posterior(F.col(column)), F.col("n")
        sums = [F.sum(n).alias("all"), F.sum(n * p).alias("good")]
        for r in rules:
            vote = F.col(column)[r]
            sums += [F.sum(F.when(vote == 1, n * p)).alias(f"{r}_good_right"), F.sum(F.when(vote != 0, n * p)).alias(f"{r}_good"),
                     F.sum(F.when(vote == -1, n * (1 - p))).alias(f"{r}_bad_right"), F.sum(F.when(vote != 0, n * (1 - p))).alias(f"{r}_bad")]
        s = {k: v or 0.0 for k, v in patterns.agg(*sums).first().asDict().items()}
        new = Accuracies(min(max((s["good"] + 0.8) / (s["all"] + 1), 0.05), 0.95),
                         {r: bounded(s[f"{r}_good_right"], s[f"{r}_good"]) for r in rules},
                         {r: bounded(s[f"{r}_bad_right"], s[f"{r}_bad"]) for r in rules})
        moved = max(abs(a - b) for x, y in ((now.on_good, new.on_good), (now.on_bad, new.on_bad)) for a, b in zip(x.values(), y.values()))
        now = new
        if moved < tolerance:
            break
    return now


def judge(docs: DataFrame, text_col: str = "text", keep_text: bool = True, rules: Mapping[str, Rule] = RULES,
          least_quality: float = 0.5, out: str = "quality") -> DataFrame:
    """``docs`` with a struct ``out``: ``counts``, ``votes``, ``good`` (posterior), ``base_failed``, ``kept``.

    A NULL or empty text has no words and fails.  Repeated rows are judged
    alike.  ``keep_text=False`` leaves the text out, for reports.
    ``out`` must not be a column of ``docs``.
    """
    counted = docs.withColumn(out, text_counts(F.col(text_col)))
    counted = keep(counted if keep_text else counted.drop(text_col), "text-counts")
    counts = F.col(out)
    votes = F.struct(*[rule.vote(counts).alias(name) for name, rule in rules.items()])
    judgeable = counted.where(~base_failed(counts)).select(votes.alias("votes"))
    learned = estimate(judgeable, "votes", rules)
    good = learned.posterior(votes)
    return counted.withColumn(out, F.struct(
        counts.alias("counts"), votes.alias("votes"), good.alias("good"), base_failed(counts).alias("base_failed"),
        (~base_failed(counts) & (good >= least_quality)).alias("kept")))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules together find good."""
    out = unused_name(docs, "quality")
    return judge(docs, text_col, out=out).where(F.col(out)["kept"]).select(docs.columns)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the counts behind the rules, the probability of being good, and the verdict."""
    q = F.col("quality")
    c = q["counts"]
    return judge(docs.select("doc_id", "text"), keep_text=False).select(
        "doc_id", c["words"]["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
        c["lines"]["n_dup_lines"].alias("n_dup_lines"), c["words"]["n_repeat_words"].alias("n_repeat_words"),
        q["base_failed"].alias("base_failed"), q["kept"].alias("kept"), q["good"].alias("good_probability"))
