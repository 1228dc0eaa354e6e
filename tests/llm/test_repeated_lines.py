"""Repeated runs of lines against a plain search, with ids that repeat or are missing."""

import random

from pyspark.sql import functions as F

from canopy.llm.mixing import first_words, mix, mixing_report
from canopy.llm.repeated_lines import drop_repeated_lines


def _line(rnd):
    return " ".join(rnd.choice("abcdefghij") * rnd.randint(1, 4) for _ in range(6))


def test_unique_text_stays_whatever_the_ids(spark):
    rnd = random.Random(1)
    passage = [_line(rnd) for _ in range(12)]
    own = ["\n".join(_line(rnd) for _ in range(12)) for _ in range(5)]
    rows = [(1, own[0] + "\n" + "\n".join(passage), "x"), (7, own[1], "x"), (7, "\n".join(passage) + "\n" + own[2], "x"),
            (None, own[3], None), (None, "\n".join(passage), None), (9, own[4], "x"), (9, own[4], "x"), (10, None, "x")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed string")).collect()
    texts = sorted(r["text"] or "" for r in got)
    assert len(got) == len(rows) and [r["removed"] for r in got].count("x") == 6
    # the passage stays where it is first: in the row without an id; of two equal rows one stays
    assert texts == sorted([own[0], own[1], own[2], own[3], "\n".join(passage), own[4], "", ""])


def test_no_line_is_lost_and_no_run_is_left(spark):
    rnd = random.Random(2)
    shared = [[_line(rnd) for _ in range(rnd.randint(9, 20))] for _ in range(4)]
    rows = []
    for i in range(60):
        lines = [_line(rnd) for _ in range(rnd.randint(0, 5))]
        for _ in range(rnd.randint(0, 2)):  # lines of its own on both sides, so that nothing new joins up
            lines += [*rnd.choice(shared), *(_line(rnd) for _ in range(rnd.randint(1, 5)))]
        rows.append((i, "\n".join(lines)))
    got = {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before, after = {x for _, t in rows for x in t.split("\n") if x}, [x for t in got.values() for x in t if x]
    assert before == set(after)
    runs = [tuple(t[k:k + 9]) for t in got.values() for k in range(len(t) - 8)]  # nine lines have 54 words
    assert len(runs) == len(set(runs))


def test_report_counts_what_the_mix_takes(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(["w"] * rnd.choice([1, 5, 40])), rnd.choice(["a", "b", "c", None])) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {}
    for r in mix(docs).collect():
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + len(r["text"].split())
    report = mixing_report(docs).collect()
    assert {r["doc_id"]: r["taken"] for r in report if r["taken"]} == taken
    sources = {i: s for i, _, s in rows}
    for source in ("a", "b", "c", None):
        mine = [r for r in report if sources[r["doc_id"]] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= 1


def test_first_words(spark):
    texts = spark.createDataFrame([("  a b\n c d ", 2), ("a b", 2), ("a b ", 1), ("a", 5), ("\ta", 1), ("x  y", 1)], "t string, n long")
    assert [r[0] for r in texts.select(first_words(F.col("t"), F.col("n"))).collect()] == ["  a b\n ", "a b", "a ", "a", "\ta", "x  "]
