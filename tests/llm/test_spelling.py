"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from faretrail.llm import spelling

SCHEMA = "doc_id bigint, text string, word string"


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain(counts, min_length, min_count):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def made_up_words(rng):
    """Words of few letters, so that many are near each other, with counts that form chains."""
    letters = list("aehmpuéÿ")
    words = {"".join(rng.choice(letters, size=rng.integers(2, 6))) for _ in range(400)}
    return {w: int(5 ** rng.integers(0, 5)) for w in words}


def test_variants_match_all_pairs(spark):
    counts = made_up_words(np.random.default_rng(5))
    rows = [(w, n - n // 2) for w, n in counts.items()] + [(w, n // 2) for w, n in counts.items()] + [(None, 9)]
    words = spark.createDataFrame(rows, "word string, n bigint")
    got = {tuple(r) for r in spelling.spelling_variants(words, min_length=3, min_count=5).collect()}
    want = plain(counts, 3, 5)
    assert got == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_BYTES", 10)
    texts = ["Straße straße, ÉTÉ l'été 12été; naïve-x", "word " * 500 + "a" * 90, "", None, "中文 łódź œuf", "×÷ÿ Word"]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.word): r.n for r in spelling.document_words(docs).collect()}
    want = {}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        want |= {(i, w): n for w, n in Counter(re.findall("[a-zÀ-ÿ]+", lower)).items()}
    assert got == want


def test_equally_common_forms_go_by_code_point(spark):
    words = spark.createDataFrame([("colour", 10), ("colours", 60), ("colourz", 60)], "word string, n bigint")
    got = {r.word: (r.form, r.root, r.n_near) for r in spelling.spelling_variants(words).collect()}
    assert got == {"colour": ("colours", "colours", 2), "colours": (None, "colours", 2), "colourz": (None, "colourz", 2)}


def test_no_words(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_variants(spelling.document_words(none)).collect() == []
