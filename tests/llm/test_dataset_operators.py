"""Line dedup, token alignment and dataset proofs on small odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bazaar.llm import jobs, line_dedup, merkle, token_alignment
from bazaar.llm.shipping import ship_package
from bazaar.llm.tokens import tokenizer_file

SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def session(spark):
    return ship_package(spark)


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts by id, with shared lines in several spellings."""
    rng = random.Random(3)
    shared = ["All rights reserved, and so on and so forth.", "É" * 39 + "x", "É" * 39, "short line", "Shared by four documents, which is too few here"]
    found: dict[int, str | None] = {-5: None, 0: "", 1: "\n", 2: " " * 50, 3: "▁ <s> ▁", 4: "word" * 30_000}
    for i in range(10, 40):
        lines = ["".join(rng.choices("abc DEF é", k=rng.randint(0, 90))) for _ in range(4)]
        lines += [shared[k] + rng.choice(["", "\t", "\r"]) for k in range(5) if i % (k + 2) == 0 and (k < 4 or i < 30)]
        found[i] = "\n".join(rng.choice([line, line.upper() if line.isascii() else line]) for line in lines * rng.randint(1, 2))
    return found


@pytest.fixture(scope="module")
def docs(session, texts):
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return session.createDataFrame(rows, "doc_id long, text string, key string, dropped int").repartition(5)


def test_repeated_lines_stay_in_the_last_document_only(docs, texts):
    key = lambda line: lower(line.strip(SPACE))
    held = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and max(held[key(line)]) != i
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not gone(i, line)]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == (text and "\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r["n_dropped"] for r in found.values()) > 10


def test_rows_that_share_or_lack_an_id_are_no_further_documents(session):
    line = "a line that is long enough to be compared at all"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, line)]
    found = line_dedup.drop_repeated_lines(session.createDataFrame(rows, "doc_id int, text string"), min_documents=2)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [(0, line), (0, line), (1, ""), (1, ""), (2, line)]
    assert line_dedup.drop_repeated_lines(session.createDataFrame(rows, "doc_id int, text string"), min_documents=3).where("n_dropped > 0").count() == 0


def test_a_full_filter_changes_no_result(docs, monkeypatch):
    whole = sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect()))
    monkeypatch.setattr(line_dedup, "FILTER_BITS", line_dedup.PART_BITS)
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs.union(docs.limit(0))).collect())) == whole


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")


def linked(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links of a text, by walking over its characters' bytes with both tokenizers."""
    a_side = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    piece = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    a, b = a_side.encode(" " + (text or ""), add_special_tokens=False).ids, b_side.encode(text or "")
    if not text or b"".join(map(piece, b)) != (" " + text).encode():
        return "", []
    a_of = [n for n, i in enumerate(a) for _ in a_side.id_to_token(i)]  # a character for each byte
    b_of = [n for n, i in enumerate(b) for _ in piece(i)]
    pairs = list(dict.fromkeys(zip(a_of, b_of, strict=True)))
    groups, own = [], ([], [])
    for at, pair in enumerate(zip(a_of, b_of)):
        for ids, side, n in zip((a, b), own, pair):
            if not side or side[-1] != (n, ids[n]):
                side.append((n, ids[n]))
        if at + 1 == len(a_of) or (a_of[at + 1] != pair[0] and b_of[at + 1] != pair[1]):
            groups.append("|".join(",".join(str(i) for _, i in side) for side in own))
            own = [], []
    return ";".join(groups), [(a[i], b[j]) for i, j in pairs]


def test_aligned_tokens_equal_a_walk_over_all_bytes(docs, texts, files):
    want = {i: linked(text) for i, text in texts.items()}
    counts = Counter(pair for _, links in want.values() for pair in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    aligned = token_alignment.align_tokens(docs, *files)
    found = {r["doc_id"]: r for r in token_alignment.score_documents(aligned).collect()}
    assert found.keys() == texts.keys()
    for i, (groups, links) in want.items():
        scores = sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links)
        assert (found[i]["groups"], found[i]["n_links"], found[i]["n_best"], found[i]["count_sum"]) == (groups, len(links), *scores)
    pairs = {(r["a"], r["b"]): (r["documents"], r["links"]) for r in token_alignment.pair_scores(aligned).collect()}
    held = Counter(pair for _, links in want.values() for pair in set(links))
    assert pairs == {pair: (held[pair], n) for pair, n in counts.items()}


def rows_to_prove(session, sizes):
    rows = [(group, i, f"{group}{i}") for group, n in sizes.items() for i in range(n)]
    own = F.sha2("name", 256)
    return session.createDataFrame(rows, "group string, id long, name string").select("group", "id", own.alias("digest"), F.when(F.col("id") == 5, F.sha2(F.lit("other"), 256)).otherwise(own).alias("found"))


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashlib.sha256("".join(nodes[i : i + 8]).encode()).hexdigest() for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{None: 1}, {None: 3, "": 9, "b": 4097, "é": 1, "a": 4096}, {f"g{i:02}": 1 + i % 2 * 8 for i in range(12)}])
def test_every_row_folds_to_the_root_unless_changed(session, sizes):
    found = merkle.prove_rows(rows_to_prove(session, sizes)).collect()
    own = defaultdict(list)
    for row in rows_to_prove(session, sizes).orderBy(F.col("group").asc_nulls_first(), "id").collect():
        own[row["group"]].append(row["digest"])
    root = plain_root([plain_root(nodes) for nodes in own.values()])
    assert len(found) == sum(sizes.values())
    assert all((r["root"], r["folded_root"] == root) == (root, r["id"] != 5) for r in found)
    assert {r["subroot"] for r in found} == {plain_root(nodes) for nodes in own.values()}
    assert all(merkle.fold(r["digest"], r["proof"]) == root for r in found)


def test_no_rows_give_no_rows(session, docs, files):
    none = docs.limit(0)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert token_alignment.score_documents(token_alignment.align_tokens(none, *files)).count() == 0
    assert merkle.prove_rows(rows_to_prove(session, {"a": 1}).limit(0)).count() == 0


@pytest.mark.parametrize("job", [jobs.repeated_lines, jobs.aligned_tokens, jobs.dataset_manifest])
def test_jobs_cover_every_odd_document(session, odd, job):
    want = {r[0] for r in session.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    found = job(session, odd).collect()
    assert {r["doc_id"] for r in found} == want and len(found) == len(want)
    assert not any(value is None for row in found for value in row)
