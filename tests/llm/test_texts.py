"""Text operators against plain Python versions, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from faretrail.llm import bpe, mixing, near_duplicates, pseudo_likelihood, quality, secrets, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, secrets string, edits string"
BLANK = re.compile("[^\x20\x09-\x0d]+")


def docs(spark, texts):
    """Rows with columns that operators add themselves, to show that names may clash."""
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    base = [rng.choices(words, k=120) for _ in range(20)]
    near = []
    for k in range(60):  # near copies around the threshold
        own = list(base[k % 3])
        for at in rng.sample(range(120), k % 6):
            own[at] = "changed"
        near.append(" ".join(own))
    odd = [None, "", " \n ", "one", "One two", "one two", "a b c d", "x" * 5000, near[0], near[0].upper(), "a b c"]
    return [" ".join(b) for b in base] + near + odd + [" ".join(rng.choices(words, k=20_000))]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = BLANK.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = sorted(tuple(r) for r in near_duplicates.near_duplicates(docs(spark, texts)).collect())
    assert got == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_every_text_of_a_repeated_id_is_linked(spark):
    rng = random.Random(8)
    one, two, three = (" ".join(f"w{rng.randint(0, 999)}" for _ in range(100)) for _ in range(3))
    rows = [(5, one), (5, two), (5, three), (5, three), (3, one + " end"), (7, two + " end"), (8, "end " + three), (9, "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(table).collect())
    assert got == [
        (3, 3, True), (5, 3, False), (5, 5, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False), (9, 9, True)
    ]


def test_encoding_is_the_same_in_chunks_of_any_size(spark, texts):
    ranks = bpe.default_ranks()
    whole = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = docs(spark, texts + texts[:1])
    for chunk, overlap in ((50, 7), (3000, 20), (1 << 20, 10)):
        encoded = bpe.encode(table, ranks, chunk, overlap)
        got = {r.doc_id: (list(r.ids), bytes(r.bytes).decode()) for r in bpe.decode(encoded, ranks).collect()}
        assert got == {i: (whole.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts + texts[:1])}


def test_edited_counts_equal_a_fresh_count(spark):
    ranks = bpe.default_ranks()
    count = lambda text: len(whole.encode_ordinary(text))
    whole = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices("ab 1  \n.é's", k=rng.choice([0, 3, 700, 3000])))
        parts = token_counts.leaves(text)
        tree = token_counts.TokenTree.of([len(p) for p in parts], [count(p) for p in parts])
        at = rng.randint(0, len(text))
        change = {"start": at, "end": at + rng.choice([0, 2, 900]), "text": "".join(rng.choices("a  1", k=rng.choice([0, 3, 800])))}
        tree, new, _ = token_counts.edit(tree, text, [change], count)
        assert new == text[:at] + change["text"] + text[change["end"] :]
        assert (tree.tokens[1], tree.chars[1]) == (count(new), len(new))


def test_an_edit_encodes_little_of_any_script(spark):
    ranks = bpe.default_ranks()
    encoding = bpe.Encoder(ranks).encoding
    count = lambda text: len(encoding.encode_ordinary(text))
    for sentence in ("今天天气很好，我们去公园。\n", "some plain words here. ", "one-word-with-signs/", "été,où?"):
        text = sentence * 900
        parts = token_counts.leaves(text)
        tree = token_counts.TokenTree.of([len(p) for p in parts], [count(p) for p in parts])
        tree, new, encoded = token_counts.edit(tree, text, [{"start": 5000, "end": 5003, "text": "好 a"}], count)
        assert tree.tokens[1] == count(new) and encoded < 3 * token_counts.LEAF_CHARS


def test_secrets_of_known_and_random_forms(spark):
    # All keys here are made up for the test.
    random_key = "q8Zt5LkW2pXv9RbN4mYc7HsD"
    table = docs(spark, [
        "é password=abcdefgh12 and token=short",
        f"key {random_key} end",
        "id 123e4567-e89b-12d3-a456-426614174000 ok",
        "AKIAABCDEFGHIJKL " + "0123456789abcdef" * 2,
        "thingretionwhingerbleerndthing plain words",
        None,
        "",
    ])
    found = [
        [(secrets.KINDS[s.kind], s.start, s.end) for s in r.secrets]
        for r in secrets.find_secrets(table).orderBy("doc_id").collect()
    ]
    assert found == [[("assign", 2, 21)], [("entropy", 4, 28)], [], [("access", 0, 16), ("hex", 17, 49)], [], [], []]
    clean = secrets.redact_secrets(table)
    assert clean.columns == table.columns
    assert [(r.text, r.secrets) for r in clean.orderBy("doc_id").limit(2).collect()] == [
        ("é [secret] and token=short", "x"), ("key [secret] end", "x")
    ]


def test_allowed_forms_clear_only_themselves(spark):
    # The keys are made up for the test; the last secret is the fixed start of OpenSSH key files.
    key = "q8Zt5LkW2pXv9RbN4mYc7HsD"
    secret = [
        f"/examples/config/{key}",
        f"example_key={key}",
        f"2024-01-01_{key}",
        f"{key}_placeholder",
        "b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAEbm9uZQAAAAAAAAABAAAAMwAAAAtzc2gtZW",
    ]
    harmless = [
        "123e4567-e89b-12d3-a456-426614174000",
        "2024-01-01T123000Z_backup",
        "2024-01-01-a-title-of-some-words",
        "placeholder-xxxxxxxx-example-1",
        "a" * 30 + "1",
    ]
    found = secrets.find_secrets(docs(spark, secret + harmless)).orderBy("doc_id").collect()
    spans = [[(secrets.KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in found]
    assert spans == [[("entropy", 0, len(t))] for t in secret] + [[] for _ in harmless]


def test_entropy_of_the_best_window(spark):
    df = spark.createDataFrame([("aaaa",), ("aabb",), ("aaaabcd",), ("ab",)], "t string")
    assert [round(r[0], 9) for r in df.select(secrets.window_entropy(F.col("t"), 4)).collect()] == [0, 1, 2, 0]


def test_mix_reaches_its_targets_in_whole_copies(spark):
    rng = random.Random(2)
    table = docs(spark, [None, "", *("w " * rng.randint(1, 90) for _ in range(400))])
    rows = mixing.mix(table).collect()
    assert len(rows) == 402 and {r.copies for r in rows} <= {0, 1, 2, 3}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 2
        assert own[0].target <= 3 * own[0].source_size
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(table).collect()))


def test_rates_are_those_of_a_plain_solver(spark):
    rng = random.Random(8)
    sizes = {s: [rng.choice([1, 3, 40, 200, 5000]) for _ in range(300)] for s in (1, 2, 3, 4)}
    shares = {1: 0.3, 2: 1.0, 3: 2.2, 4: 3.0}
    strata = spark.createDataFrame([(s, x, 1) for s, own in sizes.items() for x in own], "source_no int, size bigint, n bigint")
    targets = spark.createDataFrame([(s, shares[s] * sum(own)) for s, own in sizes.items()], "source_no int, target double")
    got = {r.source_no: r.tilt for r in mixing.balanced(strata, targets).collect()}
    for source, own in sizes.items():
        words = lambda tilt: sum(x * math.exp(min(tilt * x, math.log(3))) for x in own)
        low, high = -50.0, math.log(3)
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (low, middle) if words(middle) > shares[source] * sum(own) else (middle, high)
        assert words(got[source]) == pytest.approx(shares[source] * sum(own), rel=1e-5)
        # With a share of 3 all rates are at their limit, and the shortest texts hardly matter.
        assert shares[source] == 3 or all(
            math.exp(min(got[source] * x, math.log(3))) == pytest.approx(math.exp(min(low * x, math.log(3))), abs=1e-3) for x in own
        )


def test_quality_is_learnt_for_documents_held_out(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices("the of and it was here".split(), k=30)) for _ in range(150)]
    bad = [" ".join(w + "%%%" for w in t.split()) for t in good]
    table = docs(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id bigint, quality int")
    weights = quality.learn_quality(table, labels)
    scores = {r.doc_id: r.score for r in quality.score(table, weights, ["doc_id"]).collect()}
    assert len(scores) == 302 and all((scores[i] >= 0.5) == (i < 150) for i in range(300))
    assert set(r.score for r in quality.score(table, quality.learn_quality(table, labels.limit(0)), ["doc_id"]).collect()) == {0.5}


def test_likelihood_prefers_the_order_of_the_corpus(spark):
    rng = random.Random(5)
    usual = [" ".join(["red blue green gold"] * rng.randint(100, 200)) for _ in range(400)]
    shuffled = usual[0].split()
    rng.shuffle(shuffled)
    rows = pseudo_likelihood.pseudo_likelihood(docs(spark, [*usual, " ".join(shuffled), None, ""])).collect()
    score = {r.doc_id: r.mean_log_likelihood for r in rows}
    assert score[0] > -1.2 > score[400]  # a model without context has -1.39 for both
    assert score[401] is None and score[402] is None


def test_likelihood_knows_every_word_by_its_own_count(spark, monkeypatch):
    rng = random.Random(6)
    usual = [" ".join(rng.choices([f"word{'abcdefghij'[i % 10]}{i}" for i in range(900)], k=100)) for _ in range(300)]
    once = " ".join(f"once{i}" for i in range(2000))  # made-up words that occur nowhere else
    table = docs(spark, [*usual, once, None])
    score = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.pseudo_likelihood(table).collect()}
    assert score[300] < score[0] - 2
    monkeypatch.setattr(pseudo_likelihood, "HELD", 50)  # the other words' shares are joined
    joined = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.pseudo_likelihood(table).collect()}
    assert joined[301] is None and all(abs(joined[i] - score[i]) < 1e-3 for i in range(301))


def test_likelihood_learns_from_every_position(spark):
    pairs = F.array(*(F.lit(p) for p in ("red blue", "green gold", "one two", "salt pepper")))
    table = spark.range(0, 200_000, 1, 2).select(F.col("id").alias("doc_id"), F.get(pairs, F.col("id") % 4).alias("text"))
    found = pseudo_likelihood.pseudo_likelihood(table)
    assert found.agg(F.avg("mean_log_likelihood")).first()[0] > -0.5  # 2.08 without context


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, ["x"]).limit(0)
    ranks = bpe.default_ranks()
    for result in (
        near_duplicates.near_duplicates(none),
        bpe.digests(none, ranks),
        token_counts.count_tokens(none.drop("edits"), ranks),
        secrets.redact_secrets(none),
        mixing.mix(none),
        pseudo_likelihood.pseudo_likelihood(none),
    ):
        assert result.collect() == []


def test_digest_of_ids(spark):
    row = bpe.digests(docs(spark, ["hello"]), bpe.default_ranks()).first()
    ids = bpe.Encoder(bpe.default_ranks())(pa.array(["hello"]))[0].as_py()
    assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
