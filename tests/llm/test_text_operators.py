"""The text operators against plain Python versions, on small rows with odd cases.  All texts are made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers, trainers

from canopy.llm import chat, contamination, disclosure, html_text, mixing, quality, rans, repeated_lines, sharding, simhash, tokens
from canopy.llm.labelled_pages import KEEP, PAGES

LONG = " ".join(f"word{i % 70}" for i in range(60))
TEXTS = [None, "", " \n\t ", "one", "Mail a.b@c.example or +1 (555) 010-9999, host 10.0.0.256 and 10.0.0.25.", "4111 1111 1111 1111 4111-1111-1111-1112",
         LONG, LONG, LONG + " more", "x\n" + LONG + "\ny", "é ü ß a  b   c \n d <|endoftext|> don't", "the cat sat on the mat " * 20, "#$% !! " * 60,
         "Take " + " ".join(f"b{i}" for i in range(12)) + " home"]
SCHEMA = "doc_id long, text string, source string, shard string, slot int, quality string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "s", 1, "q") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_personal_data_places(docs):
    got = by_id(disclosure.disclosure_report(docs))
    assert len(got) == len(TEXTS)
    spans = [(k, TEXTS[4][int(a):int(b)]) for k, a, b in (s.split(":") for s in got[4]["spans"].split(","))]
    assert spans == [("email", "a.b@c.example"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 010-9999")]
    assert got[5]["spans"] == ""  # one run of too many digits
    assert got[0]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    clean = by_id(disclosure.sanitise(docs))
    assert "[EMAIL]" in clean[4]["text"] and "example" not in clean[4]["text"] and clean[0]["text"] is None and clean[6]["text"] == LONG


def test_a_nickname_that_only_stands_with_one_address_is_disclosing(spark):
    fill = [f"f{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = [(i, f"{fill[i]} {fill[i + 50]} Zorblax zor@mail.example {fill[i + 90]}") for i in range(8)]
    rows += [(100 + i, f"{fill[i]} went home {fill[i + 60]}") for i in range(100)]
    got = by_id(disclosure.disclosure_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(got[i]["n_term"] == 1 for i in range(8)) and not any(got[100 + i]["n_term"] for i in range(100))


def made_up_words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(n))


def test_a_name_in_a_shared_signature_is_disclosing_but_not_in_copies_of_one_text(spark):
    # made-up names and addresses
    rows = [(i, f"{made_up_words(i, 40)} of works, Zorblax, bridges and pumps, Harbour Road, Elsewhere zor@mail.example") for i in range(8)]
    copied = made_up_words(99, 80).split()
    for i in range(12):  # each copy has other words changed, far apart
        changed = " ".join(f"{w}x" if k % 20 == i else w for k, w in enumerate(copied))
        rows.append((20 + i, f"{changed} Vexnard vex@mail.example"))
    rows += [(100 + i, f"{made_up_words(100 + i, 20)} of works") for i in range(100)]
    clean = by_id(disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")))
    assert not any("Zorblax" in clean[i]["text"] for i in range(8))
    assert all("Vexnard" in clean[20 + i]["text"] for i in range(12))


def test_a_name_far_from_the_address_is_disclosing(spark):
    # made-up names and addresses
    rows = [(i, f"Dear Zorblax, {made_up_words(i, 60)} zor@mail.example") for i in range(8)]
    rows += [(100 + i, f"Dear {made_up_words(100 + i, 20)}") for i in range(100)]
    clean = by_id(disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(clean[i]["text"].startswith("Dear , ") and clean[i]["text"].endswith(" [EMAIL]") for i in range(8))


def test_quality_counts(docs, empty):
    got = by_id(quality.quality_report(docs))
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        repeated = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
    assert not got[0]["kept"] and not got[12]["kept"]
    assert quality.good_documents(docs).columns == docs.columns
    assert quality.good_documents(empty).count() == 0


def test_benchmark_passages(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(f"B{i}," for i in range(12))), (2, "Home"), (3, None), (4, "nowhere to be found")], "item_id long, text string")
    for block in (32 << 20, 20):  # in one block, and in several
        got = by_id(contamination.contamination(docs, items, block_bytes=block))
        assert (got[13]["n_hit"], got[13]["items"]) == (13, ["1", "2"])
        assert not any(r["n_hit"] for i, r in got.items() if i != 13)
    assert contamination.clean_documents(docs, items).count() == len(TEXTS) - 1
    assert contamination.contamination(docs, items.limit(0)).count() == len(TEXTS)
    assert contamination.contamination(empty, items).count() == 0


@pytest.mark.parametrize("n, radius", [(1, 3), (65, 3), (700, 3), (300, 1)])
def test_links_connect_what_is_near(n, radius):
    rng = np.random.default_rng(n)
    marks = rng.integers(0, 2**64, n // 3 + 1, dtype=np.uint64)[rng.integers(0, n // 3 + 1, n)]
    for _ in range(4):
        marks = marks ^ np.where(rng.random(n) < 0.4, np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64), np.uint64(0))
    marks = np.unique(marks)

    def groups(pairs):
        root = {int(m): int(m) for m in marks}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {m: find(m) for m in root}

    near = [(int(a), int(b)) for i, a in enumerate(marks) for b in marks[i + 1:][np.bitwise_count(marks[i + 1:] ^ a) <= radius]]
    assert groups(simhash.links(marks, radius)) == groups(near)


def test_near_duplicates(docs, empty):
    got = by_id(simhash.near_duplicate_report(docs))
    assert {got[i]["component_id"] for i in (0, 1, 2)} == {0} and got[6]["component_id"] == got[7]["component_id"] == 6
    assert got[3]["fingerprint"] == f"{xxhash.xxh64_intdigest(b'one', 42):016x}"
    assert simhash.one_of_each(docs).count() == len({r["component_id"] for r in got.values()})
    assert simhash.near_duplicates(empty).count() == 0


def test_main_text_of_pages_left_out_of_training():
    right = total = 0
    for i, html in enumerate(PAGES):
        model, page = html_text.ContentModel(PAGES[:i] + PAGES[i + 1:]), html_text.parse(html)
        labels = []
        for node in page.nodes:
            above = labels[node.parent] if labels else html.startswith(KEEP)
            own = "keep" in node.attributes or "drop" not in node.attributes and above
            labels.append(own)
        content = model.marginals(page)
        right += sum((content[n] > 0.5) == labels[n] for n, _ in page.blocks)
        total += len(page.blocks)
    assert right / total > 0.8
    text = html_text.ContentModel().main_text("<nav><a href=/>Menu</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three<script>x</p></script></article><footer>End")
    assert text == "A & B\nOne two.\nThree"
    assert html_text.ContentModel().main_text("") == ""


def test_main_text_in_a_page_wide_form_and_outside_blocks():
    main_text = html_text.ContentModel().main_text
    article = "<h1>Fog</h1><p>The harbour was quiet, and all boats stayed in until the fog had lifted.</p>"
    assert main_text(f'<body><form id="form1"><div class="menu"><a href="/">Home</a></div><div class="article">{article}<select><option>One</select>'
                     '<button>Go</button></div></form></body>') == "Fog\nThe harbour was quiet, and all boats stayed in until the fog had lifted."
    plain = "The harbour was <b>quiet</b> today.<br>All boats stayed in until the fog had lifted."
    text = "The harbour was quiet today. All boats stayed in until the fog had lifted."
    assert main_text(plain) == main_text(f"<html><body>{plain}</body></html>") == text
    assert main_text('<a href="/">Home</a> <a href="/news">News</a>') == ""


@given(st.lists(st.integers(0, 300), max_size=3000))
@settings(max_examples=20, deadline=None)
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.int64)
    table = rans.FrequencyTable.of(np.bincount(ids, minlength=1))
    assert (rans.decode(*rans.encode(ids, table), len(ids), table) == ids).all()


#: Made up to meet every way in which white space, letters and signs can touch.
PIECES = (" ", "\n", "\t", "\r\n", "\x0b", "\x1f", "\x85", "\xa0", "\u3000", "\u200b", "a", "don't", "'s", "'", "\u00e9", "12", "\u00b2", ".", ",", "!?", "\u00ab",
          "<|endoftext|>", "\u0120", "\U0001f600", "\u6f22", "\x00")


def plain_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most=200)


def test_added_tokens_in_a_text_keep_their_ids(tmp_path):
    small = Tokenizer(models.BPE())
    small.pre_tokenizer, path = pre_tokenizers.ByteLevel(add_prefix_space=False), str(tmp_path / "small.json")
    small.train_from_iterator(TEXTS[4:], trainers.BpeTrainer(vocab_size=400, initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    small.add_special_tokens(["<|endoftext|>", AddedToken("<mask>", lstrip=True)])
    small.add_tokens(["the cat"])
    small.save(path)
    texts = [None, "a  <|endoftext|> b", "<|endoftext|><|endoftext|>", "one  <mask> two", "on the", "cat sat", "see the cat", "<|endoftext |>"]
    encoder = tokens.PieceEncoder(path)
    got = [np.frombuffer(ids, encoder.width).tolist() for ids in encoder.encode_all(pa.array(texts, pa.string()))]
    assert got == [plain_ids(Tokenizer.from_file(path), text) for text in texts]
    assert got[2] == [small.token_to_id("<|endoftext|>")] * 2


@given(st.lists(st.none() | st.text() | st.lists(st.sampled_from(PIECES)).map("".join), max_size=20))
@settings(max_examples=200, deadline=None)
def test_pieces_encode_like_whole_texts(encoder, tokenizer, texts):
    got = [np.frombuffer(ids, encoder.width).tolist() for ids in encoder.encode_all(pa.array(texts, pa.string()))]
    assert got == [plain_ids(tokenizer, text) for text in texts]


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = tokens.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for word in (" parrot", " perroqu\u00e9"):
        texts = [f"a{word}{after}" for after in ("", " ", ",", "!?", "'s", "12", "-a", "/b.c", "\tx")]
        list(encoder.encode_all(pa.array(texts)))
        assert [x for x in encoder.known if word.encode() in x] == [word.encode()]


def test_token_archive(docs, empty, tokenizer):
    got, start = by_id(tokens.token_report(docs)), 0
    for i, text in enumerate(TEXTS):
        ids = np.append(plain_ids(tokenizer, text), tokens.END).astype("<u4")
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert tokens.token_report(empty).count() == 0


def test_mix_meets_each_target(docs, empty):
    rows = mixing.mixing_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1 and all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(tuple, mixing.mixing_report(docs).collect())) == sorted(tuple(r)[:5] for r in rows)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_shards_are_whole_and_gapless(docs, empty, tmp_path):
    written = sharding.write_shards(docs, str(tmp_path / "shards"), 4, bucket_bytes=200)
    assert written.columns == [*docs.columns, "slot_", "shard_"]
    rows = written.collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for shard in range(4):
        slots = sorted(r["slot_"] for r in rows if r["shard_"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 24) for r in sharding.shard_report(docs).collect())
    assert sharding.shard_report(empty).count() == 0


def test_later_runs_of_lines_go(docs, empty):
    got = by_id(repeated_lines.repeated_line_report(docs))
    assert (got[6]["text"], got[7]["text"], got[9]["text"], got[0]["text"]) == (LONG, "", "x\ny", None)
    assert all(got[i]["text"] == TEXTS[i] for i in range(len(TEXTS)) if i not in (7, 9))
    assert repeated_lines.repeated_line_report(empty).count() == 0


@given(st.text(alphabet="<>[]/\\sINTSYROLE \n", max_size=60), st.sampled_from(["user", "assistant", "system", "tool", None]))
@settings(max_examples=300, deadline=None)
def test_turns_come_back(text, role):
    turn, start, end = chat.format_turn(role, text)
    assert list(chat.parse_turns(turn + turn)) == [(role or "", text)] * 2
    assert chat.unescape(turn[start:end]) == text


def test_best_branch_of_a_reply_tree(spark):
    tree = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 5.0), (4, 3, 2.0), (5, 3, 9.0), (6, 5, None), (7, None, 1.0)]
    paths = chat.ranked_paths(spark.createDataFrame(tree, "node long, parent long, score double")).collect()
    found = {}
    for r in sorted(paths, key=lambda r: r["turn"]):
        found.setdefault(r["root"], []).append(r["node"])
    assert found == {1: [1, 3, 5, 6], 7: [7]}
