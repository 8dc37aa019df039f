"""Spelling variants against a comparison of all words."""

from collections import Counter
import random
import re

from shopstage.llm.spelling import near_words, spelling_variants

#: Made up for the test: letters beyond ASCII, repeated letters, a very long word, no letters at all.
ODD_TEXTS = [None, "", "12 34", "STRASSE Straße straße", "aaaaaaa aaaaaaaa aaaaaaaaa " * 3, "z" * 5000 + " " + "z" * 5000, "mañanaÀ mañanaà mañanaà"]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(texts):
    n = Counter()
    for text in texts:
        n.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 10 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aab", k=rng.choice([7, 8, 9, 13, 26]))) for _ in range(120)]
    counts = [2, 3, 25, 260, 2700]
    texts = ODD_TEXTS + [" ".join([w] * rng.choice(counts)) for w in words]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int").repartition(4)
    want = _expected(texts)
    assert any(form and root != form for _, form, root, *_ in want)
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == want
    assert got.count() == len(want)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_words_that_share_a_half_don_t_meet(spark):
    """Words with a common beginning are keyed by more than that, so few pairs are compared."""
    words = spark.createDataFrame([(f"common{chr(97 + a)}{chr(97 + b)}{chr(97 + a)}{chr(97 + b)}xy", 2) for a in range(26) for b in range(26)], "word string, n long")
    assert near_words(words).count() == 0
