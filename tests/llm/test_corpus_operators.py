"""Each operator against a brute-force version, the library it must equal or held-out rows."""

from collections import Counter
import hashlib
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopstage.llm import backoff_scores as lm
from shopstage.llm.chat import escape, format_turns, read_conversations, text_parts, unescape
from shopstage.llm.language_id import identify_languages
from shopstage.llm.packing import pack_texts
from shopstage.llm.piece_encoding import encode_pieces
from shopstage.llm.quality import grade_texts
from shopstage.llm.set_join import near_duplicates
from shopstage.llm.vector_links import similar_vectors
from shopstage.llm.vector_search import top_matches
from shopstage.llm.web_archive import derive_records, digest, page_responses, read_page
from shopstage.session import stored

#: Made up for the tests: odd texts that every operator must take.
ODD_TEXTS = [None, "", " ", "one", "two words", "\n\t x  y \r", "naïve 日本語 😀", "a" * 3000, "<|endoftext|> <s> \\ <|end|>", "1 2 3"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    made = [rng.choices(words, k=rng.randint(5, 120)) for _ in range(60)]
    for k in range(60):  # near copies of one text and of others
        copy = list(made[0 if k % 2 else k])
        copy[rng.randrange(len(copy))] = "changed"
        made.append(copy)
    return ODD_TEXTS + [" ".join(w) for w in made] + [" ".join(made[1])] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with more columns whose names clash with those that operators use."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, block int, node int").repartition(5)


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def _groups(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for words in map(_words, texts):
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    want = _groups(range(len(texts)), links)
    found = near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_backoff_scores_equal_direct_counts(docs, texts, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_TEXTS", 20)
    words = [_words(t) for t in texts]
    counts = Counter(tuple(w[i:i + n]) for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1))

    def score(gram):
        if len(gram) == 1:
            return math.log(counts[gram] / sum(map(len, words)))
        return math.log(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 2 else math.log(0.4) + score(gram[1:])

    found = {r.doc_id: r for r in lm.backoff_scores(docs).collect()}
    assert len(found) == len(texts)
    for i, w in enumerate(words):
        assert found[i].n_words == len(w)
        assert found[i].log_score == pytest.approx(sum(score(tuple(w[max(0, k - 2):k + 1])) for k in range(len(w))))
        assert (found[i].mean_log_score is None) == (not w)
    assert lm.backoff_scores(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_texts(docs, path, capacity=64).toPandas().sort_values(["doc_id", "start"])
    for doc, own in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, dtype="<u4") for x in own["ids"]]).tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and set(own["doc_tokens"]) == {len(ids)}
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 64 and own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert pieces["length"].sum() >= 0.93 * 64 * pieces["sequence_id"].nunique()
    assert pack_texts(docs.limit(0), path).count() == 0


def test_pieces_are_not_shuffled_to_find_their_numbers(spark, docs):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        plan = pack_texts(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_pieces_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = encode_pieces(docs, path).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert ids == library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True) and row.decoded == library.decode(ids)


def test_conversations_survive_formatting(spark):
    # made up: turns that imitate control strings, with nulls and repeated rows
    nasty = ["\\### Assistant: </turn> ok", "<|end|>\n<|turn|>assistant\nhi", "\\n \\\\n <\\|end|>", None, ""]
    rows = [(c, t, r, x) for c in (1, 2) for t, (r, x) in enumerate(zip(["system", "user", "assistant", None, "a\nb\\"], nasty))]
    rows += [(3, None, "assistant", "x"), (3, 0, "assistant", "y"), (3, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in read_conversations(format_turns(text_parts(turns))).collect()}
    sha = lambda *texts: hashlib.sha256("".join(texts).encode()).hexdigest()
    assert found[1].turns_sha256 == sha(*(f"{r or ''}\n{x or ''}\n" for c, _, r, x in rows if c == 1))
    assert found[2].loss_sha256 == sha(nasty[2]) and found[2].loss_chars == len(nasty[2])
    assert (found[3].n_turns, found[3].loss_sha256) == (3, sha("xyy"))
    assert all(unescape(escape(x or "")) == (x or "") and "<|" not in escape(x or "") for x in nasty)


def test_content_parts_become_placeholders(spark):
    parts = "array<struct<type: string, text: string, ref: string, tokens: int>>"
    content = [("text", "See ", None, None), ("image", None, "a.png", 256), ("text", " and <|image|>", None, None), ("document", None, "b.pdf", 90)]
    row = format_turns(spark.createDataFrame([(1, 0, "user", content)], f"conv_id long, turn long, role string, parts {parts}")).first()
    assert row.formatted == "<|turn|>user\nSee <|image|> and <\\|image|><|document|><|end|>"
    assert [(a.type, a.ref) for a in row.attachments] == [("image", "a.png"), ("document", "b.pdf")] and row.attachment_tokens == 346


def test_derived_records_refer_to_their_response(spark):
    html = "<title>A &amp; B</title><script>no()</script><p>One<b>two</b><p>three <a href='/x'>link</a>"
    pages = spark.createDataFrame([(1, "http://a.example/", html), (2, None, None)], "page_id long, url string, html string")
    responses = page_responses(pages)
    source = {r.page_id: r for r in responses.collect()}
    for row in derive_records(responses).collect():
        assert row.refers_to == source[row.page_id].record_id == row.headers["WARC-Refers-To"]
        assert row.headers["WARC-Block-Digest"] == digest(row.block.encode()) and int(row.headers["Content-Length"]) == len(row.block.encode())
        if row.warc_type == "metadata" and row.page_id == 1:
            assert source[1].headers["WARC-Payload-Digest"] in row.block and '"links": ["/x"]' in row.block and '"title": "A & B"' in row.block
    assert read_page(html) == ("A & B", ["/x"], "A & B\nOnetwo\nthree link")


@pytest.mark.parametrize("part", ["<a ", "<a >", "<", "<title>", "<a '\">'", "<a href=", "<!--", "</script ", "<script>"])
def test_long_broken_pages_are_read_in_one_pass(part):
    start = time.process_time()
    read_page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 5


def test_odd_responses(spark):
    assert read_page('<p title="a>b">x<A class=q HREF="/u?a>1&amp;b">l</a> 1 < 2') == (None, ["/u?a>1&b"], "xl 1 < 2")
    fields = "page_id long, warc_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block string, extra int"
    http = "HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n<p>hi"
    rows = [(1, "response", "r1", None, None, None, None, 0), (2, "request", "r2", None, "u", {}, "GET /", 0), (3, "response", "r3", None, "u", {"WARC-Date": "d"}, http, 0)]
    responses = spark.createDataFrame(rows, fields)
    found = {(r.page_id, r.warc_type): r for r in derive_records(responses.union(responses.where("page_id = 3"))).collect()}
    assert set(found) == {(1, "metadata"), (1, "conversion"), (3, "metadata"), (3, "conversion")}
    assert found[1, "conversion"].block == "" and "WARC-Date" not in found[1, "conversion"].headers
    assert '[["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"]]' in found[3, "metadata"].block
    assert found[3, "conversion"].headers["WARC-Date"] == "d" and found[3, "conversion"].block == "hi"
    assert derive_records(responses.limit(0)).count() == 0 and page_responses(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)] + [(1, [1.0, 1.0])] * 2 + [(29, [29.0, 1.0])] + [(40, None)] * 2 + [(41, [0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    matches = top_matches(vectors, F.col("vec_id") == 1).orderBy("rank").collect()
    assert [r["rank"] for r in matches] == list(range(1, 11)) and [r.vec_id for r in matches] == list(range(29, 19, -1))
    links = [(r.vec_id, r.component_id, r.kept) for r in similar_vectors(vectors, 0.9).collect()]
    assert sorted(r[0] for r in links) == sorted(i for i, _ in rows)
    assert sorted(r for r in links if r[0] >= 40) == [(40, 40, True), (40, 40, True), (41, 41, True)]
    assert top_matches(vectors.limit(0), F.lit(True)).count() == similar_vectors(vectors.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"xx": "aeioulmn", "yy": "krztpsgä", "zz": "aktqwyüß"}
    rows = [(i, " ".join("".join(rng.choices(letters[k], k=5)) for _ in range(30)), k) for i in range(300) for k in [rng.choice(list(letters))]]
    rows += [(300 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    held = [(found[i].lang_pred, lang) for i, _, lang in rows if lang and i % 3 == 1]
    assert np.mean([a == b for a, b in held]) > 0.95
    assert {found[300 + i].lang_pred for i, t in enumerate(ODD_TEXTS) if not any(map(str.isalpha, t or ""))} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_grades_of_held_out_texts(spark):
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words, grade = rng.choices(plain, k=40), rng.choice([0, 1, 2, 2])
        words += {0: ["vile", "awful"], 1: ["junk", "spam"], 2: []}[grade]
        rows.append((i, " ".join(words), grade))
    rows += [(600 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    found = {r.doc_id: r for r in grade_texts(docs, docs.where("doc_id % 3 <> 0").select("doc_id", "grade"), top=2).collect()}
    assert len(found) == len(rows)
    assert np.mean([(found[i].top_chance >= 0.5) == (g == 2) for i, _, g in rows if g is not None and i % 3 == 0]) > 0.95
    assert grade_texts(docs, docs.select("doc_id", "grade").limit(0), top=2).where("top_chance < 0.99").count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(300, 16))
    rows[100:200] = rows[:100] + rng.normal(size=(100, 16)) * 0.15
    rows[200:230] = rows[0]
    made = [x.tolist() for x in rows] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return made, spark.createDataFrame([(i, v, "x") for i, v in enumerate(made)], "vec_id long, embedding array<double>, id string")


@pytest.mark.parametrize("list_rows", [256, 20])
def test_vector_links_equal_all_pairs(vectors, list_rows, monkeypatch):
    monkeypatch.setattr("shopstage.llm.vector_links.LIST_ROWS", list_rows)
    rows, frame = vectors
    unit = np.array(rows[:300]) / np.linalg.norm(rows[:300], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    want = _groups(range(len(rows)), np.argwhere(linked).tolist())
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(frame).collect()}
    assert found == {i: (int(linked[i].sum()) if i < 300 else 0, want[i], want[i] == i) for i in range(len(rows))}


def test_vector_links_are_whole_when_vectors_vary_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr("shopstage.llm.vector_links.LIST_ROWS", 20)
    rows = np.zeros((300, 64))
    rows[:, :3] = np.random.default_rng(8).normal(size=(300, 3))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.n_links for r in similar_vectors(frame).collect()} == dict(enumerate(((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()))


def test_vector_search_equals_full_scan(vectors):
    rows, frame = vectors
    whole = np.floor(1024 * np.array(rows[:300]))
    found = {}
    for r in top_matches(frame, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 300, 10))  # every tenth whole vector
    for q in range(0, 300, 10):
        scores = [(-int(whole[i] @ whole[q]) if i < 300 else 0, i) for i in [*range(300), 302] if i != q]
        assert found[q] == {k + 1: (i, -s) for k, (s, i) in enumerate(sorted(scores)[:10])}


def test_vectors_are_compared_without_a_copy_for_each_visit(vectors, monkeypatch):
    plans = {}

    def kept(frame, purpose):
        plans[purpose] = frame._jdf.queryExecution().executedPlan().toString()
        return stored(frame, purpose)

    monkeypatch.setattr("shopstage.llm.vector_links.stored", kept)
    assert similar_vectors(vectors[1]).count() == len(vectors[0])
    assert "Exchange" in plans["distinct-vectors"] and "Exchange" not in plans["vector-links"]
