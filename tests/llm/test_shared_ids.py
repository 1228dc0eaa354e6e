"""Rows with missing or repeated ids, other scripts, and deeply nested pages.  All texts are made up for the tests."""

import random
import time
from collections import Counter

import pytest

from canopy.llm import contamination, disclosure, html_text, quality, sharding, simhash

SCHEMA = "doc_id long, text string, row string"


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_copies_and_benchmark_passages_go_by_row(spark, broadcast):
    a, b, c, passage = _text(1), _text(2), _text(3), _text(4, 20)
    rows = [(None, a), (None, a), (5, a), (5, b), (5, b), (None, c), (7, None), (8, ""), (5, "so " + passage), (None, passage + " end")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        once = simhash.one_of_each(docs)
        assert once.columns == docs.columns
        kept = Counter(r["text"] or "" for r in once.collect())
        clean = contamination.clean_documents(docs, spark.createDataFrame([("q", passage)], "item_id string, text string"))
        left = Counter((r["doc_id"], r["text"]) for r in clean.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {kept[t] for t in (a, b, c, "")} == {1}
    assert left == Counter(rows[:8])


def test_disclosing_words_go_from_rows_without_an_id(spark):
    fill = [f"f{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = [(i if i < 6 else None, f"{fill[i]} {fill[i + 50]} Zorblax zor@mail.example {fill[i + 90]}", "x") for i in range(8)]
    rows += [(100 + i, f"{fill[i]} went home {fill[i + 60]}", "x") for i in range(100)]
    clean = disclosure.sanitise(spark.createDataFrame(rows, SCHEMA))
    assert clean.count() == len(rows) and clean.where("text LIKE '%Zorblax%'").count() == 0


def test_rows_without_an_id_share_a_shard_but_no_bucket(spark, tmp_path):
    docs = spark.createDataFrame([(None, _text(i), "x") for i in range(60)], SCHEMA)
    written = sharding.write_shards(docs, str(tmp_path / "shards"), 3, bucket_bytes=2000).collect()
    assert len({r["shard"] for r in written}) == 1 and sorted(r["slot"] for r in written) == list(range(60))
    assert Counter(r["text"] for r in written) == Counter(r["text"] for r in docs.collect())


def test_ordinary_hindi_text_is_kept(spark):
    words = ("यह एक साधारण वाक्य है और इसमें कुछ सामान्य शब्द हैं जो हर दिन बोले जाते हैं लोग घर से बाज़ार गए वहाँ उन्होंने फल सब्ज़ी दूध रोटी "
             "किताबें कपड़े खरीदे फिर शाम को वापस आकर खाना बनाया बच्चों ने खेल खेला पढ़ाई की रात में कहानी सुनी").split()
    rng = random.Random(3)
    hindi = [(i, " ".join(rng.choices(words, k=90)) + "।", "x") for i in range(20)]
    english = "the of and to in a is that for it house river walked evening people market bought small green quiet window table letter".split()
    rest = [(100 + i, " ".join(rng.choices(english, k=90)) + ".", "x") for i in range(60)]
    noise = [(200 + i, " ".join("".join(rng.choices("#$%&XQZ09!?", k=9)) for _ in range(90)), "x") for i in range(20)]
    kept = {r["doc_id"] for r in quality.good_documents(spark.createDataFrame(hindi + rest + noise, SCHEMA)).collect()}
    assert kept == set(range(20)) | set(range(100, 160))


def test_reading_time_of_nested_pages_grows_with_their_length():
    def seconds(depth):
        page = "".join(f"<t{i}>" for i in range(depth)) + "x" + "".join(f"</t{i}>" for i in reversed(range(depth)))
        start = time.process_time()
        html_text.parse(page)
        return time.process_time() - start

    seconds(1000)
    assert min(seconds(16_000) for _ in range(3)) < 8 * min(seconds(4000) for _ in range(3)) + 0.05
