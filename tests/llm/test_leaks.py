"""Leaked passages against a look-up of every window."""

import random
import re

import pytest

from shopstage.llm.leaks import cut_words, find_leaks, remove_leaks


def _words(text):
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items, window):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(str(item))
    out = []
    for doc, text in texts:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    found |= windows[tuple(words[at:at + size])]
                    hit |= set(range(at, at + size))
        out.append((doc, len(words), len(hit), tuple(sorted(found))))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choices(["a", "b", "C", "日本"], k=n))
    items = [(i, say(rng.choice([2, 3, 4, 5, 9, 30]))) for i in range(12)] + [(12, None), (13, " .,"), (3, "a b"), (3, "a b")]
    texts = [(i, say(rng.randint(0, 60))) for i in range(60)] + [(60, None), (61, ""), (62, "??"), (7, "x a-b, B!"), (7, "x a-b, B!")]
    return texts, items


@pytest.mark.parametrize("block_words", [200_000, 40])
@pytest.mark.parametrize("window", [4, 10])
def test_leaks_equal_a_look_up_of_every_window(spark, rows, window, block_words):
    texts, items = rows
    docs = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, items string").repartition(3)
    tests = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, n int")
    got = find_leaks(docs, tests, window, block_words)
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == _expected(texts, items, window)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_leaks(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in find_leaks(docs, items.limit(0)).collect()] == [0]


def test_leaks_are_cut_out(spark):
    assert cut_words("One, two THREE. four five", [(1, 3), (2, 4)]) == "One,  five"
    passage = "the quick brown fox jumps over the lazy dog today"
    docs = spark.createDataFrame([(1, f"Before: {passage.upper()}! " + "after " * 12, "x"), (2, passage, None), (3, None, "y"), (4, "clean", "z")],
                                 "doc_id long, text string, spans string")
    leaks = find_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    kept = remove_leaks(docs, leaks)
    assert kept.columns == docs.columns
    assert {r.doc_id: (r.text, r.spans) for r in kept.collect()} == {1: ("Before: ! " + "after " * 12, "x"), 3: (None, "y"), 4: ("clean", "z")}
