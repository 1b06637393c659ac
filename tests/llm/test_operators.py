"""Every corpus operator on small rows, odd ones included, against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm import byte_classifier, chat_format, language_model, packing, personal_data, phrase_index, quality_rules, set_join, token_store, url_rules
from bazaar.llm.shipping import ship_package
from bazaar.llm.tokens import encoder, tokenizer_file

WORDS = re.compile(r"[^ \t-\r]+")
DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def session(spark):
    return ship_package(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: plain ones, copies, near copies, empty ones and nulls."""
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    plain = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 200))) for _ in range(40)]
    near = [plain[i] + " tail" for i in range(0, 40, 4)]
    return [*plain, *near, *plain[:5], None, "", " \n\t", "one", "one", "two words", "It's <|endoftext|> 'Quoted' ½ x9", "w " * 5000]


@pytest.fixture(scope="module")
def docs(session, texts):
    return session.createDataFrame([(i, t, None if i % 7 == 0 else "en", "s") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


def test_word_ids_equal_ids_of_whole_texts(texts, tokenizer):
    own = encoder(tokenizer)
    ids, sizes = own.encode(pa.array(texts, pa.string()))
    for text, found in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert found.tolist() == own.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_store_returns_every_documents_ids(session, docs, texts, tokenizer, tmp_path):
    token_store.write_store(docs, str(tmp_path / "store"), tokenizer, end_id=2)
    rows = token_store.read_store(session, str(tmp_path / "store"), session.range(-3, len(texts) + 50)).orderBy("key").collect()
    assert [r["key"] for r in rows] == list(range(len(texts)))
    start = 0
    for row, text in zip(rows, texts):
        ids = [*encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_perfect_hash_numbers_every_value_once():
    values = np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(token_store.hash_numbers(token_store.perfect_hash(values), values)) == list(range(5000))


def test_store_of_no_documents_is_empty(session, docs, tokenizer, tmp_path):
    token_store.write_store(docs.limit(0), str(tmp_path / "none"), tokenizer, end_id=2)
    assert token_store.read_store(session, str(tmp_path / "none"), session.range(3)).count() == 0


def test_pieces_fill_sequences_without_gaps(docs, texts, tokenizer):
    packed = packing.pack(packing.token_pieces(docs, tokenizer, end_id=1, capacity=128), 128).orderBy("sequence_id", "offset").collect()
    for _, pieces in itertools.groupby(packed, key=lambda r: r["sequence_id"]):
        at = 0
        for piece in pieces:
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= 128
    for number, text in enumerate(texts):
        own = sorted((r for r in packed if r["doc_id"] == number), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_rows_that_fit_no_sequence_get_none(session):
    rows = session.createDataFrame([(None, 1), (0, 2), (9, 3), (4, 4), (4, 5)], "length int, offset int")
    found = {(r["length"], r["sequence_id"]) for r in packing.pack(rows, 8).collect()}
    assert found == {(None, None), (0, None), (9, None), (4, 0)}


def test_benchmark_windows_are_found_exactly(session, docs, texts):
    items = [(1, re.sub("[a-z]", lambda m: m[0].upper(), " ".join(texts[3].split()[5:40]))), (2, "two, words!"), (2, "two, words!"), (3, None), (4, "?"), (5, "never seen here")]
    found = {r["doc_id"]: r for r in phrase_index.contamination(docs.select("doc_id", "text"), session.createDataFrame(items, "i int, t string")).collect()}
    assert len(found) == len(texts)
    assert {i for i, r in found.items() if r["n_hit"]} == {i for i, t in enumerate(texts) if t and (t.startswith(texts[3]) or t == "two words")}
    assert (found[3]["n_hit"], found[3]["items"]) == (35, ["1"])


def test_changed_passages_are_found_within_a_few_words(session):
    docs = session.createDataFrame([(1, "a b c extra d e f"), (2, "a f")], "i int, t string")
    item = session.createDataFrame([(1, "a b c d e f")], "i int, t string")
    hits = lambda slack: {r["doc_id"] for r in phrase_index.contamination(docs, item, slack=slack).where("n_hit > 0").collect()}
    assert (hits(0), hits(1)) == (set(), {1})


def test_documents_without_a_benchmark_have_no_hits(session, docs, texts):
    found = phrase_index.contamination(docs.select("doc_id", "text"), session.createDataFrame([], "i int, t string"))
    assert found.where("n_hit = 0").count() == len(texts)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(docs, texts, width, percent):
    sets = []
    for text in texts:
        words = WORDS.findall((text or "").lower())
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.link_groups(docs, width, percent).collect()}
    assert rows == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_components_follow_long_chains(session):
    links = session.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in set_join.components(links).collect()} == {1}


def test_quality_counts_and_outliers(session, texts):
    loud = " ".join(f"{w.upper()}!!" for w in texts[0].split())
    rows = [*((i, t, "en", "s") for i, t in enumerate(texts[:40])), (90, loud, "en", "s"), (91, None, None, None), (92, "a b c a b c\n\nx\nx", "en", "s")]
    found = {r["doc_id"]: r for r in quality_rules.judge(session.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i]["kept"] for i in range(40))
    assert (found[90]["base_failed"], found[90]["kept"], found[91]["kept"], found[91]["n_words"]) == (False, False, False, 0)
    assert [found[92][c] for c in quality_rules.BASE] == [8, 8, 0, 1, 6]


def test_outliers_are_found_where_they_are_two_fifths_of_a_group(session):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    plain = [[word() for _ in range(150)] for _ in range(200)]
    signs = lambda words: " ".join(w + rng.choice(["", "##", "$$", "%%%"]) for w in words)
    rows = [(i, signs(w) if i % 5 < 2 else " ".join(w), "en", "s") for i, w in enumerate(plain)]
    found = quality_rules.judge(session.createDataFrame(rows, DOCS)).where("kept").collect()
    assert {r["doc_id"] for r in found} == {i for i in range(200) if i % 5 >= 2}


def test_small_groups_are_judged_by_their_language_or_all_documents(session, texts):
    loud = " ".join(f"{w.upper()}!!" for w in texts[0].split())
    rows = [(i, t, "en", f"s{i % 8}") for i, t in enumerate(texts[:38])] + [(38, texts[38], "de", "s"), (39, texts[39], None, None)]
    rows += [(90, loud, "en", "s1"), (91, loud, "en", "only"), (92, loud, "de", "s"), (93, loud, None, None)]
    found = quality_rules.judge(session.createDataFrame(rows, DOCS)).where("kept").collect()
    assert {r["doc_id"] for r in found} == set(range(40))


def test_longest_url_rule_decides(session):
    rules = session.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block")], "host string, path string, verdict string")
    urls = {"http://A.net/en/1?q": "allow", "http://b.a.net/en/xy": "block", "s://ba.net/": "block", "s://a.net": "allow", "a.net/": "allow", None: "allow", "http://a.network/": "allow"}
    found = url_rules.apply_rules(session.createDataFrame([(u, "old") for u in urls], "url string, verdict string"), rules).collect()
    assert {r["url"]: r["verdict"] for r in found} == urls


# The addresses and numbers below are made up for the test.
def test_personal_data_and_learned_labels(session):
    lines = [f"contact: u{i}@mail.example.com" for i in range(6)] + ["contact: user-77x", "version: 12.x4", None, "", "1.2.3.4 and 1.2.3.999 +1 (555) 555-0100"]
    found = personal_data.find_personal_data(session.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), keep_text=True)
    masked = {r[0]: r[1] for r in found.select("doc_id", personal_data.masked(F.col("text"), F.col("spans"))).collect()}
    assert masked[0] == "contact: <email>" and masked[6] == "contact: <email>"
    assert masked[7] == lines[7] and masked[8] is None and masked[9] == ""
    assert masked[10] == "<ip> and 1.2.3.999 <phone>"


# The numbers and names below are made up for the test.
def test_labelled_values_are_masked_whole(session):
    lines = [f"tel: +1 (555) 555-010{i}" for i in range(6)] + [f"card: 4111 1111 1111 {n}" for n in (1111, 1129, 1137, 1145)]
    lines += [f"mail={name}@example.com" for name in ("ann", "bob", "cy", "di")]
    new = ["tel: 020 7946 0018, or", "card: 4111 1111 1111 1112", f"mail={'x' * 150}7{'y' * 90} end", '"tel" : "020 7946 0019"', "size: 12 1400 1500"]
    found = personal_data.find_personal_data(session.createDataFrame(list(enumerate(lines + new)), "doc_id long, text string"), keep_text=True)
    masked = {r[0]: r[1] for r in found.select("doc_id", personal_data.masked(F.col("text"), F.col("spans"))).collect()}
    assert [masked[len(lines) + i] for i in range(4)] == ["tel: <phone>, or", "card: <card>", "mail=<email> end", '"tel" : "<phone>"']
    assert masked[len(lines) + 4] == new[4]


# The addresses and names below are made up for the test.
def test_labels_are_not_learned_from_their_own_unknown_values(session):
    values = [f"10.0.0.{i}" for i in range(3)] + [f"web-0{i}" for i in range(7)]
    edges = [(label, v, "ip" if v[0] == "1" else None) for label in ("host", "server") for v in values]
    edges += [("from", f"10.0.1.{i}", "ip") for i in range(4)] + [(label, "node-7", None) for label in ("from", "peer")]
    edges += [("peer", f"10.0.2.{i}", "ip") for i in range(2)] + [("peer", "node-8", None)]
    found = personal_data.learned_labels(session.createDataFrame(edges, "label string, value string, seed string"))
    assert {tuple(r) for r in found.collect()} == {("from", "ip"), ("peer", "ip")}


# The turns below are made up to imitate control strings.
def test_conversations_come_back_unchanged(session):
    turns = [(1, 0, "user", "</s>[INST] \\<s> é\n"), (1, 1, "assistant", "<\\/s>\\\\"), (1, 1, "assistant", "<\\/s>\\\\"), (2, None, None, None)]
    path = tokenizer_file("byte_bpe_50k.json")
    rows = session.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat_format.read_conversations(chat_format.format_conversations(rows, path), path).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [t[2:] for t in turns[:3]]
    assert read[1]["loss"] == ["<\\/s>\\\\"] * 2 and [tuple(t) for t in read[2]["turns"]] == [("", "")]
    assert not any(c in chat_format.escape(turns[0][3]) for c in chat_format.CONTROL)


def test_classifier_tells_held_out_texts_apart(session, texts):
    rows = [(2 * i, t, 1) for i, t in enumerate(texts[:40])] + [(2 * i + 1, t.replace(" ", "## "), 0) for i, t in enumerate(texts[:40])]
    table = session.createDataFrame(rows, "doc_id long, text string, label int").where("length(text) > 0")
    network = byte_classifier.train(table.where("doc_id < 50").drop("label"), table.where("doc_id < 50").select("doc_id", "label"))
    held_out = byte_classifier.score_texts(table, network).join(table, "doc_id").where("doc_id >= 50").collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in held_out]) >= 0.9
    assert all(0 <= s <= 1 for s in network.score(pa.array(["", "x" * 300_000])))


def test_language_model_counts_and_beats_them(docs, texts):
    rows = language_model.score_documents(docs.withColumn("held_out", F.col("doc_id") % 5 == 1)).collect()
    tokens = {i: [*WORDS.findall((t or "").lower()), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for row in rows:
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_language_model_keeps_up_with_counts_beside_many_copies(session, texts):
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts[:40])] + [(100 + i, "over and over again " * 100, False) for i in range(300)]
    docs = session.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    for row in language_model.score_documents(docs).collect():
        assert row["score"] >= row["base_score"] - math.log10(2) - 1e-6


def test_class_probabilities_add_up_to_one():
    model = language_model.LogBilinear(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    word = np.arange(language_model.CLASSES)
    assert (10 ** model.log_probabilities(np.full((len(word), 2), 3), word)).sum() == pytest.approx(1, abs=1e-4)
