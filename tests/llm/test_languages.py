"""Language of texts: held-out accuracy, a plain version of the model, and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faretrail.llm import languages

# Made-up sentences from a few common words of each language.
WORDS = {
    "de": "der die und nicht ist ein schöne straße über wir haben gegen schon".split(),
    "en": "the and that with have this from which they would there their about".split(),
    "fr": "le les une dans être où nous avec après déjà leur très même".split(),
}


def sentences(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang], size=n)).capitalize() + "."


def test_unseen_texts_get_their_language(spark):
    rng = np.random.default_rng(1)
    rows = [(i, sentences(rng, lang, 12), lang, 0.5) for i, lang in enumerate([*WORDS] * 30)]
    model = languages.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double"))
    new = [(i, sentences(rng, lang, 4), lang, 0.5) for i, lang in enumerate([*WORDS] * 20)]
    found = languages.identify(spark.createDataFrame(new, "doc_id bigint, text string, lang string, score double"), model)
    got = {r.doc_id: r for r in found.collect()}
    assert found.columns == ["doc_id", "lang_pred", "score"]
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in new) >= 57
    assert all(0 < r.score <= 1 for r in got.values())


def test_odd_rows_have_a_defined_language(spark):
    schema = "doc_id bigint, text string, lang string"
    model = languages.learn(
        spark.createDataFrame([(1, "the cat", "en"), (2, "die katze", "de"), (3, None, "fr"), (4, "le chat", None)], schema)
    )
    assert model.languages == ["de", "en"]
    rows = [(1, None, None), (2, "", None), (3, "12 !? 34", None), (4, "THE CAT", None), (4, "the cat", None), (None, "katze", None)]
    got = [tuple(r) for r in languages.identify(spark.createDataFrame(rows, schema), model).collect()]
    assert [g[:2] for g in got] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de")]
    assert [g[2] for g in got[:3]] == [0, 0, 0] and got[3][2] == got[4][2]


def test_without_anything_to_learn_from_every_text_is_unknown(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    model = languages.learn(none)
    texts = spark.createDataFrame([(1, "some words", "en")], none.schema)
    assert [tuple(r) for r in languages.identify(texts, model).collect()] == [(1, "und", 0.0)]
    assert languages.identify(none, model).collect() == []


def test_equally_likely_languages_go_by_name(spark):
    rows = [(i, "the same text", lang) for i, lang in enumerate(["nl", "af"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {(r.lang_pred, r.score) for r in languages.identify(docs, languages.learn(docs)).collect()} == {("af", 0.5)}


def test_too_many_values_are_no_languages(spark):
    rows = [(i, "text", f"value {i}") for i in range(languages.LANGUAGES + 1)]
    with pytest.raises(ValueError):
        languages.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def plain_grams(text):
    """N-grams of 1 and 3 characters with "_" for whatever isn't a letter."""
    marked = "".join(c if c.isalpha() else "_" for c in f"\n{text.lower()}\n")
    for size in languages.SIZES:
        for at in range(len(marked) - size + 1):
            gram = marked[at : at + size]
            if "_" not in (gram[1:-1] if size > 2 else gram):
                yield gram


@pytest.mark.parametrize("block", [7, 64, 1 << 17])
def test_grams_are_those_of_the_whole_text(monkeypatch, block):
    monkeypatch.setattr(languages, "BLOCK_BYTES", block)
    texts = ["Größe, übrigens: ÉTÉ", "", None, "a", "中文 字 word", "x" * 200, "many small words " * 20]
    found = [Counter() for _ in texts]
    for places, owner in languages.Grams()(pa.array(texts)):
        for place, text in zip(places.tolist(), owner.tolist()):
            found[text][place] += 1
    for text, own in zip(texts, found):
        want = Counter(plain_grams(text or ""))
        assert sorted(own.values()) == sorted(want.values())


def test_score_is_the_probability_of_the_language(spark):
    rows = [(1, "aab", "x"), (2, "abb", "y"), (3, "abb", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    counts = {"x": Counter(plain_grams("aab")), "y": Counter(plain_grams("abb")) + Counter(plain_grams("abb"))}
    logs = {}
    for lang, share in (("x", 1 / 3), ("y", 2 / 3)):
        total = sum(counts[lang].values()) + languages.SMOOTHING * (1 << languages.BITS)
        logs[lang] = math.log(share) + sum(
            math.log((counts[lang][g] + languages.SMOOTHING) / total) for g in plain_grams("ab")
        )
    want = 1 / (1 + math.exp(logs["x"] - logs["y"]))
    text = spark.createDataFrame([(1, "ab", "")], docs.schema)
    [row] = languages.identify(text, languages.learn(docs)).collect()
    assert (row.lang_pred, row.score) == ("y", pytest.approx(want, abs=1e-5))
