"""Find and remove personal data, and the words that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  A name
or a nickname can reveal the same person without matching any pattern, so the
corpus itself tells which words do: a word that keeps turning up in documents
with one particular address, and hardly anywhere else, discloses it.

For a protected value ``c`` (one address or number) and a word ``t``, with
probabilities counted over documents, the disclosure of ``c`` by ``t`` is

    PMI(c; t) / IC(c)  =  log(p(c, t) / (p(c) p(t))) / -log p(c),

1 when the word never occurs without the value, and 0 when they are independent.
Words at or above ``remove_at`` are removed, those from ``generalise_at`` on are
replaced by a placeholder.  Copies of one document, exact or near, are one
context, and a pair counts only if it was seen in ``min_contexts`` of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.near_copies import near_copy_groups
from canopy.llm.tables import keep, unused_name

SPAN = "struct<kind:string,start:int,end:int,value:string>"
TERM = "term"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what a text must hold for a match to be possible, the
    pattern (possessive, so that no text makes it backtrack), and the test of a match."""
    name: str
    needs: str
    pattern: str
    valid: Callable[[Column], Column]


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    # a match starts where a run of its first characters starts, or right after the last match
    Kind("email", "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True)),
    Kind("ip", "[0-9]\\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++",
         lambda v: F.length(_digits(v)).between(13, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", "\\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15)),
)


def pattern_spans(text: Column, kind: str, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """All leftmost non-overlapping matches with their places in code points.

    The pieces between matches and the matches alternate, so a running sum of
    their lengths is the place of each.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def step(done: Column, part: Column) -> Column:
        value = part["value"]
        start = (done["at"] + part["gap"]).cast("int")
        end = (start + F.coalesce(F.length(value), F.lit(0))).cast("int")
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.when(value.isNotNull() & valid(value), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(parts, none, step, lambda done: done["spans"])


def personal_spans(text: Column) -> Column:
    """Every pattern match of a text, in the order of ``KINDS`` and then by place."""
    none = F.array().cast(f"array<{SPAN}>")
    return F.concat(*[
        F.when(text.rlike(k.needs), pattern_spans(text, k.name, F.lit(k.pattern), k.valid)).otherwise(none)
        for k in KINDS])


def _terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), r"[^\p{L}]+", -1), ""))


def _entity(span: Column) -> Column:
    """The same address or number however it is written."""
    return F.concat_ws(":", span["kind"], F.when(span["kind"].isin("card", "phone"), _digits(span["value"]))
                       .otherwise(F.lower(span["value"])))


@dataclass(frozen=True)
class Disclosure:
    """Thresholds: see the module's description."""
    generalise_at: float = 0.8
    remove_at: float = 0.95
    min_contexts: int = 5


def disclosing_terms(texts: DataFrame, spans: DataFrame, limits: Disclosure) -> DataFrame:
    """Words that disclose a protected value: ``(term, disclosure)``.  ``texts`` has a row with ``text`` per document;
    ``spans`` has ``text_key``, the ``entities`` in the text, and ``rest``, the text without them."""
    by_text = spans.where(F.size("entities") > 0).groupBy("text_key")
    held = keep(by_text.agg(F.count(F.lit(1)).alias("n"), F.first(F.struct("entities", "rest")).alias("of"))
                .select("text_key", "n", "of.*"), "texts-with-values")
    # a value in too few different texts can't have enough contexts
    of_entity = keep(held.select("n", F.explode("entities").alias("entity")).groupBy("entity")
                     .agg(F.sum("n").alias("n_entity"), F.count(F.lit(1)).alias("texts"))
                     .where(F.col("texts") >= limits.min_contexts), "frequent-values")
    often = (held.select("text_key", F.explode("entities").alias("entity")).join(of_entity, "entity")
             .groupBy("text_key").agg(F.collect_list("entity").alias("entities")))
    held = keep(held.drop("entities").join(often, "text_key"), "texts-with-frequent-values")
    groups = near_copy_groups(held.select("text_key", F.col("rest").alias("text")))
    pairs = keep(held.join(groups, "text_key").select("copies", "n", "entities", F.explode(_terms(F.col("rest"))).alias("term"))
                 .select("copies", "n", "term", F.explode("entities").alias("entity"))
                 .groupBy("entity", "term", "copies").agg(F.sum("n").alias("n"))
                 .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count(F.lit(1)).alias("contexts"))
                 .where(F.col("contexts") >= limits.min_contexts), "disclosure-pairs")
    of_term = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    n = F.lit(float(max(texts.count(), 1)))
    rare = -F.log(F.col("n_entity") / n)
    pmi = F.log(F.col("n_both") * n / (F.col("n_entity") * F.col("n_term")))
    return keep(pairs.join(of_term, "term").join(of_entity, "entity")
                .withColumn("disclosure", F.when(rare > 0, pmi / rare).otherwise(F.lit(0.0)))
                .groupBy("term").agg(F.max("disclosure").alias("disclosure"))
                .where(F.col("disclosure") >= limits.generalise_at), "disclosing-terms")


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     limits: Disclosure = Disclosure()) -> DataFrame:
    """One row per document: its id, ``text_key``, and ``spans`` of patterns and of disclosing words.

    A NULL text is empty and has no spans.  Repeated rows each get their row.
    A word's ``value`` is what replaces it: nothing, or a placeholder.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # within a struct, missing ids are equal and join
    texts = docs.select(F.struct(F.col(id_col).alias("id")).alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = texts.withColumn("spans", personal_spans(F.col("text")))
    blank = F.transform("spans", lambda s: s.withField("kind", F.lit(TERM)).withField("value", F.lit(" ")))
    spans = keep(found.select("doc", "text_key", "spans", F.array_distinct(F.transform("spans", _entity)).alias("entities"),
                              F.when(F.size("spans") > 0, redact(F.col("text"), blank)).alias("rest")), "personal-spans")
    terms = disclosing_terms(texts, spans, limits)
    per_doc = keep(texts.select("doc", "text_key", F.explode(_terms(F.col("text"))).alias("term"))
                   .join(terms, "term").distinct().groupBy("doc", "text_key")
                   .agg(F.collect_list(F.struct("term", "disclosure")).alias("terms")), "disclosing-words")

    # every disclosing word of a text, as one pattern
    def word_spans(text: Column, terms: Column, placeholder: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms["term"], "|"), F.lit(r")(?!\p{L})"))
        return F.transform(
            F.when(F.size(terms) > 0, pattern_spans(text, TERM, pattern, lambda v: F.lit(True)))
            .otherwise(F.array().cast(f"array<{SPAN}>")),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                               F.lit(placeholder).alias("value")))

    strong = F.filter("terms", lambda t: t["disclosure"] >= limits.remove_at)
    weak = F.filter("terms", lambda t: t["disclosure"] < limits.remove_at)
    worded = (texts.join(per_doc, ["doc", "text_key"]).dropDuplicates(["doc", "text_key"])
              .select("doc", "text_key", F.array_sort(F.concat(
                  word_spans(F.col("text"), strong, ""), word_spans(F.col("text"), weak, "[WORD]"))).alias("words")))
    return (spans.join(worded, ["doc", "text_key"], "left")
            .select(F.col("doc.id").alias(id_col), "text_key",
                    F.concat("spans", F.coalesce("words", F.array().cast(f"array<{SPAN}>"))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced: ``[EMAIL]`` and so on for patterns, a word's own replacement for words."""
    def step(done: Column, span: Column) -> Column:
        new = F.when(span["kind"] == TERM, span["value"]).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return (F.when(span["start"] < done["at"], done)  # inside what was replaced before
                .otherwise(F.struct(span["end"].alias("at"), F.concat(done["out"], F.array(kept, new)).alias("out"))))

    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("longest"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["value"].alias("value"))))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(by_place, none, step, lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             limits: Disclosure = Disclosure()) -> DataFrame:
    """``docs`` with personal data and disclosing words taken out of the text.  A NULL text stays NULL."""
    key, spans, doc = (unused_name(docs, n) for n in ("text_key", "spans", "doc"))
    found = (find_disclosures(docs, id_col, text_col, limits).dropDuplicates([id_col, "text_key"])
             .select(F.col(id_col).alias(doc), F.col("text_key").alias(key), F.col("spans").alias(spans)))
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    same = keyed[id_col].eqNullSafe(found[doc]) & (keyed[key] == found[key])
    return (keyed.join(found, same, "left")
            .select(*[F.when(F.size(found[spans]) > 0, redact(keyed[c], found[spans])).otherwise(keyed[c]).alias(c)
                      if c == text_col else keyed[c] for c in docs.columns]))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def disclosure_report(docs: DataFrame) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = find_disclosures(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *[count(k.name) for k in KINDS], F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"), count(TERM))
