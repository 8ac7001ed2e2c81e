"""Every stage of the corpus pipeline on rows with nulls, repeats and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint,"
    " score double, secrets string, copies int, copy int, component_id bigint, kept boolean, size int"
)


def table(spark, rows):
    """Documents from (doc_id, text, source), with columns named as those that stages work with."""
    return spark.createDataFrame(
        [(i, t, None, s, None if t is None else len(t), 0.1, "own", 9, 8, 7, None, 6) for i, t, s in rows], SCHEMA
    )


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    rng = random.Random(1)
    good = [(i, " ".join(rng.choices("the of and it was here".split(), k=30)), "a") for i in range(150)]
    bad = [(i + 150, " ".join(w + "%%%" for w in t.split()), "b") for i, t, _ in good]
    folder = str(tmp_path_factory.mktemp("labels"))
    rows = [(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)]
    spark.createDataFrame(rows, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, good, bad


def test_quality_keeps_good_documents(spark, labelled):
    folder, good, bad = labelled
    docs = table(spark, [*good, good[0], (None, good[1][1], None), *bad])
    kept = pipeline.drop_low_quality(spark, docs, folder)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {0.1}
    assert texts(kept) == sorted([(i, t) for i, t, _ in [*good, good[0]]] + [(None, good[1][1])], key=str)


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(3, words, "a"), (1, words + " more", "b"), (2, "something else", None), (2, "something else", None)]
    docs = table(spark, [*rows, (4, None, "a"), (5, "", "a"), (None, words, "a")])
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == sorted([(1, words + " more"), (2, "something else"), (4, None), (5, ""), (None, words)], key=str)


def test_secrets_are_blanked_and_all_rows_stay(spark):
    # The password is made up for the test.
    docs = table(spark, [(1, "password=abcdefgh12 end", "a"), (1, None, None), (None, "", "a"), (2, "plain", "a")])
    clean = pipeline.blank_secrets(spark, docs, "")
    assert clean.columns == docs.columns and {r.secrets for r in clean.collect()} == {"own"}
    assert texts(clean) == sorted([(1, "[secret] end"), (1, None), (None, ""), (2, "plain")], key=str)


def test_mixing_repeats_and_drops_whole_documents(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", None])) for i in range(200)]
    docs = table(spark, [*rows, (900, None, "a"), (901, "", None), (None, "w w", "a")])
    mixed = pipeline.mix_sources(spark, docs, "")
    taken = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert mixed.columns == docs.columns and {r.copies for r in mixed.collect()} == {9}
    assert set(taken) <= {(i, t) for i, t, _ in rows} and set(taken.values()) <= {1, 2, 3}


def test_encoding_gives_the_text_back(spark):
    rows = [(1, "Some text", "a"), (1, "Some text", "a"), (2, None, "a"), (None, "été", None)]
    got = pipeline.encode_texts(spark, table(spark, rows), "")
    assert texts(got) == sorted([(i, t or "") for i, t, _ in rows], key=str)
    assert all(r.n_tokens == len(r.ids) for r in got.collect())


def test_no_documents_pass_through_every_stage(spark, labelled):
    none = table(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, labelled[0]).collect() == []
