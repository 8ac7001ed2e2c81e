"""Main text of web pages, on small pages made up for the tests."""

from __future__ import annotations

import pytest

from faretrail.llm import html_text

LONG = "Some words of the article. " * 40
STORY = f"<h1>Title</h1><p>{LONG}</p>"
TEXT = f"Title\n{LONG.strip()}"


def texts(spark, pages):
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    return [r.text for r in html_text.extract(table).orderBy("page_id").collect()]


def alone(page):
    found = html_text.blocks(page)
    best = html_text.best_container(found)
    return "\n".join(b.text for b in found if best is not None and f"{b.path}/".startswith(f"{best}/"))


@pytest.mark.parametrize("names", ["layout has-sidebar", "no-sidebar", "with-comments", "sidebar-layout", "widget"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_article_in_a_wrapper_named_after_side_parts(names, tag):
    side = '<div class="sidebar"><p>Other things</p></div>'
    assert alone(f'<body><div class="{names}"><{tag}>{STORY}</{tag}>{side}</div></body>') == TEXT


def test_side_parts_stay_out():
    comments = f'<div class="comments"><article><p>{LONG[:500]}</p></article><article><p>{LONG}</p></article></div>'
    assert alone(f"<body><article>{STORY}</article>{comments}</body>") == TEXT
    assert alone('<body><div class="cookie-notice"><p>We use cookies</p></div></body>') == ""


def test_title_and_lead_belong_to_the_article():
    parts = f'<h1>Title</h1><div class="lead">{"A lead. " * 12}</div><div class="content">{LONG}</div>'
    whole = f"Title\n{('A lead. ' * 12).strip()}\n{LONG.strip()}"
    assert alone(f"<body><article>{parts}</article></body>") == whole
    assert alone(f'<body><div class="post">{parts}</div><div><a href="/">Home</a></div></body>') == whole


def test_blurb_below_the_path_of_another_template(spark):
    usual = f'<body><div class="text">{STORY}</div></body>'
    other = f'<body><div class="text">A blurb</div><article>{STORY}</article></body>'
    for url in ("http://a.example/1", None):
        assert texts(spark, [(url, usual)] * 3 + [(url, other), (url, None)]) == [TEXT] * 4 + [""]


def test_pages_of_a_host_correct_the_one_with_a_longer_notice(spark):
    terms = f"<div><p>{'Terms of use apply. ' * 90}</p></div>"
    usual = f'<body><div class="story">{STORY}</div></body>'
    short = f'<body><div class="story"><h1>Brief</h1><p>Few words.</p></div>{terms}</body>'
    pages = [("http://a.example/1", usual)] * 20 + [("http://A.example:80/2", short)]
    assert texts(spark, pages) == [TEXT] * 20 + ["Brief\nFew words."]
    # On its own, and among pages of other hosts, the page says nothing better.
    assert texts(spark, [("http://b.example/1", short), *pages[:3]])[0].startswith("Terms of use")


def test_notice_on_every_page_wins_only_where_it_is_the_longest_text(spark):
    terms = f'<div class="terms"><p>{"Terms of use apply. " * 90}</p></div>'
    long = f'<body><div class="story">{STORY * 3}</div>{terms}</body>'
    short = f'<body><div class="story"><p>Few words.</p></div>{terms}</body>'
    pages = [("http://a.example/1", long)] * 5 + [("http://a.example/2", short)] * 3
    assert texts(spark, pages) == ["\n".join([TEXT] * 3)] * 5 + ["Few words."] * 3


def test_second_template_with_votes_of_its_own_keeps_its_path(spark):
    usual = f'<body><div class="story">{STORY}</div></body>'
    about = f'<body><div class="story">Read our latest story</div><div class="about">{STORY}</div></body>'
    pages = [("http://a.example/1", usual)] * 9 + [("http://a.example/2", about)] * 2
    assert texts(spark, pages) == [TEXT] * 11


def test_pages_without_host_text_or_rows(spark):
    usual = f'<body><div class="story">{STORY}</div></body>'
    other = f'<body><div class="story">Teaser</div><div class="x">{STORY}</div></body>'
    assert texts(spark, [(None, usual)] * 3 + [("no address", other), (None, other)]) == [TEXT] * 5
    host = "http://a.example/"
    assert texts(spark, [(host, ""), (host, None), (host, "<body></body>"), (host, "Plain words")]) == ["", "", "", "Plain words"]
    assert texts(spark, []) == []


def test_votes_choose_among_likely_containers(spark):
    inner = f'<div class="inner">{STORY}</div>'
    usual = f'<body><div class="outer">{inner}<div><a href="/">{"More links " * 9}</a></div></div></body>'
    added = f'<body><div class="outer">{inner}<div>Posted today</div></div></body>'
    assert texts(spark, [("http://a.example/1", usual)] * 3 + [("http://a.example/2", added)]) == [TEXT] * 4


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', "<svg/>", "<math />", "<svg hidden/>", "<svg a=b/></svg>"])
def test_nothing_is_skipped_after_a_self_closed_icon(icon):
    assert alone(f"<body>{icon}<article>{STORY}</article></body>") == TEXT
