"""Vector operators against all pairs, and page texts of made-up templates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from faretrail.llm import html_text, nearest, similar_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, links int"


def vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    near = base[:100] + rng.normal(scale=0.05, size=(100, 16))
    rows = [(i, [float(x) for x in v], i % 3, 0) for i, v in enumerate([*base, *near, *base[:40], *base[:40] * 2])]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16]
    rows += [(n + i, v, 0, 0) for i, v in enumerate(odd)] + [(n + 6, rows[0][1], None, 0)]
    return spark.createDataFrame(rows, SCHEMA), rows


def usable(rows):
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE_ROWS", 40)
    df, rows = vectors(spark)
    sound = [r for r in usable(rows) if r[2] is not None]
    x = np.array([np.float32(r[1]) for r in sound], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & (np.array([[a[2] == b[2] for a in sound] for b in sound]))
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in sound])
    while True:
        new = np.array([min(group[i], *group[linked[i]]) if linked[i].any() else group[i] for i in range(len(group))])
        if (new == group).all():
            break
        group = new
    want = {r[0]: (0, r[0]) for r in rows} | {r[0]: (int(linked[i].sum()), int(group[i])) for i, r in enumerate(sound)}
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(df).collect()}
    assert got == want


def test_nearest_vectors_are_found_and_scored(spark):
    df, rows = vectors(spark)
    sound = usable(rows)
    x = np.array([np.float32(r[1]) for r in sound], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    got = {}
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 10 == 0, lists=8, probes=6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    queries = [i for i, r in enumerate(sound) if r[0] % 10 == 0]
    for i in queries:
        own = x @ x[i]
        own[i] = -2
        best = {sound[j][0] for j in np.argsort(-np.round(own, 9), kind="stable")[:5]}
        found = got[sound[i][0]]
        assert len(found) == 5 and found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits += len(best & {v for v, _ in found})
    assert set(got) == {sound[i][0] for i in queries} and hits >= 0.9 * 5 * len(queries)
    few = df.where("vec_id < 3")
    assert nearest.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest.nearest_neighbours(df.limit(0), F.col("vec_id") == 0).collect() == []


PAGE = """<!doctype html><html><head><title>T</title><script>if (a<b) "</p>"</script></head><body class=home>
<header class="site"><h2>Site name</h2></header><nav><a href=/>Home</a></nav>
<div class="wrap w-{n}"><div id="cookie-notice">We use cookies</div>
<div class="post post-{n}"><h1>Title &amp; {n}</h1><p>First   <b>bold</b>&nbsp;text {long}<p>Second<br>line
<ul><li>one<li>two</ul><div class="share">Share this</div></div>
<div class="sidebar"><p>Other things to read here</p></div>
<section id="comments"><p>{long}{long} I disagree</p></section></div><footer>&copy; us</footer></body></html>"""


def test_pages_give_the_article_only(spark):
    rows = [(n, f"https://A.example/{n}", PAGE.replace("{n}", str(n)).replace("{long}", "word " * 30)) for n in range(4)]
    rows += [(4, None, None), (5, "", ""), (6, "https://b.example/", "just text"), (7, "https://a.example/x", "<p>other</p> <i>page")]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    words = " ".join(["word"] * 30)
    for n in range(4):
        assert got[n] == f"Title & {n}\nFirst bold text {words}\nSecond line\none\ntwo"
    assert [got[n] for n in (4, 5, 6, 7)] == ["", "", "just text", "other\npage"]
