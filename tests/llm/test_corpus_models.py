"""Toxicity, divergence of sources and vector codes against held-out labels and plain loops."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from canopy.llm import divergence, toxicity, vector_codes

DOCS = "doc_id long, text string, lang string, source string"


def _texts(rnd, n, toxic_share=0.3):
    """Made-up prose, part of it with a made-up insult."""
    syllables = ["ba", "lo", "mi", "ter", "on", "sha", "ri", "ne", "gu", "pel"]
    for i in range(n):
        words = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(rnd.randint(40, 120))]
        toxic = rnd.random() < toxic_share
        if toxic:
            for _ in range(3):
                words[rnd.randrange(len(words))] = rnd.choice(["Zwackelhead", "zwackelheads", "blorfface"])
        yield i, " ".join(words), int(toxic)


def test_toxicity_of_held_out_texts_and_misspellings(spark):
    rows = list(_texts(random.Random(1), 400))
    docs = spark.createDataFrame([(i, text, "en", "s") for i, text, _ in rows] + [(900, None, None, None), (901, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(900, None), (950, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    held = [i for i, _, _ in rows if got[i].held_out]
    assert len(got) == 402 and 40 < len(held) < 120
    assert sum(got[i].predicted == rows[i][2] for i in held) > 0.95 * len(held)
    assert got[900].score == got[901].score and all(0 <= r.score <= 1 for r in got.values())

    model = toxicity.train(toxicity.some_labelled(docs, labels.withColumnRenamed("toxic", "label")))
    clean = " ".join(next(_texts(random.Random(9), 1, 0))[1].split()[:40])
    plain, misspelt = model.score(pa.array([clean, clean + " zwakelhead zwackelhed blorfacce"]))
    assert plain < 0.5 < misspelt


def test_toxicity_doesnt_depend_on_slices(monkeypatch):
    model = toxicity.Toxicity(np.random.default_rng(1).normal(size=toxicity.BUCKETS), 0.1)
    texts = pa.array([text for _, text, _ in _texts(random.Random(3), 20)] + ["", None, "é" * 50])
    whole = model.score(texts)
    monkeypatch.setattr(toxicity, "SLICE", 997)
    assert np.allclose(model.score(texts), whole)


@pytest.mark.parametrize("labelled", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_toxicity_with_hardly_any_labels(spark, labelled):
    docs = spark.createDataFrame([(i, "some words here", "en", "s") for i in range(3)], DOCS)
    got = toxicity.toxicity_report(docs, spark.createDataFrame(labelled, "doc_id long, toxic int")).collect()
    assert len(got) == 3 and len({r.score for r in got}) == 1


def _divergence(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    f, out = lambda p, q: (p - q) ** 2 // (p + q), set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = [g for g in counts if g[0] == lang]
        chance = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        p, q = {g: chance(counts[g]) for g in groups}, chance(sum((counts[g] for g in groups), Counter()))
        for g in groups:
            pairs = sorted((-sum(f(p[g][t], p[h][t]) for t in kept), h[1].encode()) for h in groups if h != g)
            terms = sorted((-f(p[g][t], q[t]), t.encode()) for t in kept if counts[g][t] and p[g][t] > q[t])[:top]
            out |= {(*g, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("block", [7, 500_000])
def test_divergence_of_sources(spark, block):
    rnd = random.Random(5)
    vocabulary = [f"w{chr(97 + i % 26)}{'é' * (i % 3)}{'x' * (i // 26)}" for i in range(60)]
    rows = [(i, " ".join(rnd.choices(vocabulary, k=rnd.randint(0, 30))).title() + "; A_b 12c", rnd.choice(["en", "de", None]), rnd.choice(["hot", "hot", "s1", "s2", None]))
            for i in range(150)]
    rows += [(200, None, "fr", "only"), (201, "", "xx", "a"), (202, None, "xx", "b"), *rows[:5]]
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, DOCS), least_documents=4, top=5, block=block).collect()]
    assert len(got) == len(set(got)) and set(got) == _divergence(rows, 4, 5)
    assert divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def _codes(rows):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    parts = [[v[k * len(v) // 8:(k + 1) * len(v) // 8] for k in range(8)] for _, v, _ in kept]
    books = [[p[k] for p in parts[:16]] for k in range(8)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(6):
        for k, book in enumerate(books):
            groups = defaultdict(list)
            for p in parts:
                groups[nearest(p[k], book)[1]].append(p[k])
            books[k] = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    found = [[nearest(p[k], books[k]) for k in range(8)] for p in parts]
    sums = Counter()
    for (_, _, label), f in zip(kept, found):
        sums[label] += sum(d for d, _ in f)
    text = ",".join(str(x) for book in books for e in book for x in e)
    return {(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), sums[label], hashlib.sha256(text.encode()).hexdigest())
            for (i, _, label), f in zip(kept, found)}


@pytest.mark.parametrize("n", [0, 5, 200])
def test_vector_codes(spark, n):
    rnd = random.Random(n)
    rows = [(i, [round(rnd.gauss(i % 3, 0.4), 2) for _ in range(16)], rnd.choice([None, 1, 2])) for i in range(n)]
    rows += [(1000, None, 1), (1001, [None] + [0.0] * 15, 1), (1002, [math.nan] * 16, 1), (1003, [math.inf] + [0.0] * 15, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    exact = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    got = [tuple(r) for r in vector_codes.code_report(vectors).collect()]
    assert len(got) == n and set(got) == _codes(exact)


def test_pruned_entries_are_never_the_nearest():
    random_ = np.random.default_rng(2)
    entries, points = random_.integers(-3000, 3000, (16, 4)), random_.integers(-4000, 4000, (3000, 4))
    find = vector_codes.Nearest(entries, cell_bits=10, most_cells=50)
    distance = ((points[:, None] - entries) ** 2).sum(2)
    for some in np.array_split(np.arange(len(points)), 7):
        entry, least = find(points[some])
        assert (entry == distance[some].argmin(1)).all() and (least == distance[some].min(1)).all()
    assert find.candidates(points[:50] >> 10).mean() < 0.7
