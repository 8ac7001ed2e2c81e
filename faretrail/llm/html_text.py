"""Main text of web pages, from the container path that the pages of a host agree on.

1. Each page is split into blocks of text, and its containers (article, div, ...) are scored
   by the text they hold outside links. A container is named by the tags and classes that
   lead to it, with numbers generalised, so pages of one template share the names.
2. Every page votes for the path of its best container. Per host, Spark counts these votes
   and the pages that have the path at all. A path stands if most of those pages vote for it.
3. A page whose own path stands keeps it. Any other page gives the text below the standing
   path with most votes among its containers, or below its own path if it has none of them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretrail.llm.components import stored

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no text of the page and may hold anything up to the closing tag.
RAW = frozenset("script style title textarea noscript template svg math iframe select object".split())
CONTAINERS = frozenset("body main article section div td".split())
BLOCKS = CONTAINERS | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre blockquote "
    "figure figcaption address hr nav aside header footer form fieldset details summary dialog center".split()
)
#: Tags and words in classes, ids and roles that mark what isn't the article.
SIDE_TAGS = frozenset("nav aside footer form button dialog menu".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager "
    "sidebar aside footer comment comments disqus respond replies share sharing social related recommended "
    "newsletter subscribe signup login search widget toolbar complementary contentinfo skip".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
#: Those of them that also name whole layouts, which may hold the article.
LAYOUT_WORDS = HEADER_WORDS | frozenset("sidebar nav navbar menu footer widget toolbar banner search".split())
_WORD = re.compile(r"[a-z]+")
#: Names like has-sidebar tell what else the page has, not what the element is.
_ABOUT_OTHERS = re.compile(r"(?<![a-z])(?:has|no|not|with|without)[-_]+[a-z]+")
#: A self-closed tag; a slash right after an unquoted value belongs to the value.
_SELF_CLOSED = re.compile(r"(?:^|[\s\"']|(?:^|\s)[^\s\"'=]+)/\Z")


class Block:
    """A block of text: the path of its container, its text, how much of it is in links, its part.

    Part 0 is all that isn't marked as beside the article; others are parts in doubt.
    """

    __slots__ = ("path", "text", "linked", "part")

    def __init__(self, path: str, text: str, linked: int, part: int = 0):
        self.path, self.text, self.linked, self.part = path, text, linked, part

    @property
    def own(self) -> int:
        """Characters outside links."""
        return len(self.text) - self.linked


def _side_words(names: str, in_article: bool) -> set[str]:
    if not names:
        return set()
    words = set(_WORD.findall(_ABOUT_OTHERS.sub(" ", re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower())))
    return words & (SIDE_WORDS if in_article else SIDE_WORDS | HEADER_WORDS)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without those outside any article text.

    Unclosed and misplaced tags are taken as browsers do: a new block ends an open paragraph,
    a closing tag ends all that is open within, and one that matches nothing is ignored.

    An element that only its class, id or role marks as beside the article may still hold it:
    an article or main in a layout counts, and so does any other such part that alone has more
    text than all that is unmarked.
    """
    found: list[Block] = []
    # Open elements: tag, path of containers, part (-1 if its text never counts), whether in an article.
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
    # Parts in doubt: the part around each, whether it may hold the article, whether it is a layout.
    parts: list[tuple[int, bool, bool]] = [(0, False, False)]
    text: list[str] = []
    links = linked = at = part = 0

    def flush() -> None:
        nonlocal linked
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                found.append(Block(stack[-1][1], joined, min(linked, len(joined)), part))
            text.clear()
        linked = 0

    size = len(page)
    while at < size:
        mark = _MARKUP.search(page, at)
        piece = page[at : mark.start() if mark else size]
        if piece and stack[-1][2] >= 0:
            part = stack[-1][2]
            piece = html.unescape(piece)
            text.append(piece)
            if links:
                linked += len(piece)
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if mark[1]:
            if tag == "a":
                links = max(0, links - 1)
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    if any(e[0] in BLOCKS for e in stack[depth:]):
                        if tag not in BLOCKS:
                            break
                        flush()
                    del stack[depth:]
                    break
            continue
        if tag in ("svg", "math") and _SELF_CLOSED.search(mark[3]):
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            flush()
            ends = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == "p" or stack[depth][0] in ends.get(tag, ()):
                    del stack[depth:]
                    break
                if stack[depth][0] in BLOCKS:
                    break
        if tag in VOID or mark[3].endswith("/") and tag not in BLOCKS:
            continue
        links += tag == "a"
        _, path, inside, in_article = stack[-1]
        names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(mark[3])} if "=" in mark[3] else {}
        if inside >= 0 and (tag in SIDE_TAGS or (tag == "header" and not in_article)):
            inside = -1
        elif inside >= 0 and tag not in ("html", "body"):
            words = _side_words(" ".join(names.values()), in_article)
            if tag in ("article", "main"):
                if inside and parts[inside][2] and not words:
                    inside = 0
                elif inside:
                    parts.append((inside, True, False))
                    inside = len(parts) - 1
            elif words and tag in BLOCKS:
                layout = words <= LAYOUT_WORDS
                parts.append((inside, layout, layout and (not inside or parts[inside][2])))
                inside = len(parts) - 1
            elif words:
                inside = -1
        if tag in CONTAINERS:
            kinds = sorted({re.sub(r"\d+", "#", c) for c in names.get("class", "").split()})
            path = f"{path}/{'.'.join([tag, *kinds])}"
        stack.append((tag, path, inside, in_article or tag in ("article", "main")))
    flush()
    return _without_sides(found, parts)


def _without_sides(found: list[Block], parts: list[tuple[int, bool, bool]]) -> list[Block]:
    """The unmarked blocks, and those of the part in doubt that holds the article, if one does."""
    if len(parts) == 1:
        return found
    sizes = [0] * len(parts)
    for block in found:
        sizes[block.part] += block.own if block.part else len(block.text)
    counts, best = {0}, max(range(len(parts)), key=lambda p: sizes[p] if parts[p][1] else -1)
    if parts[best][1] and sizes[best] > sizes[0]:
        while best and parts[best][1]:
            counts.add(best)
            best = parts[best][0]
    return [block for block in found if block.part in counts]


def _below(path: str, top: str) -> bool:
    return path == top or path.startswith(f"{top}/")


def best_container(found: list[Block]) -> str | None:
    """The path of the container that holds the article.

    The container with most text outside links is found first. Half of a container's text
    counts for the one around it, a quarter for the next. The article or main around it is the
    result, so that titles and leads stay; without one, the outermost container within the body
    that adds no more links than text.
    """
    scores: dict[str, float] = {}
    for block in found:
        value, path = float(block.own), block.path
        while True:
            scores[path] = scores.get(path, 0.0) + value
            if not path:
                break
            value, path = value / 2, path.rpartition("/")[0]
    if not scores:
        return None
    best = max(scores, key=lambda p: (scores[p], p))
    steps = best.split("/")
    for tag in ("article", "main"):
        for depth, step in enumerate(steps):
            if step.partition(".")[0] == tag:
                return "/".join(steps[: depth + 1])
    for depth in range(len(steps) - 1, 1, -1):
        wider = "/".join(steps[:depth])
        added = [b for b in found if _below(b.path, wider) and not _below(b.path, best)]
        if steps[depth - 1].partition(".")[0] == "body" or 2 * sum(b.linked for b in added) > sum(len(b.text) for b in added):
            break
        best = wider
    return best


def containers(found: list[Block]) -> list[str]:
    """The paths of all containers with text, but not of the page's body, which tells nothing."""
    paths: set[str] = set()
    for block in found:
        path = block.path
        while path and path not in paths:
            paths.add(path)
            path = path.rpartition("/")[0]
    return sorted(p for p in paths if p.rpartition("/")[2].partition(".")[0] != "body")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
    for batch in batches:
        bests, paths, texts = [], [], []
        for page in batch.column("html").to_pylist():
            found = blocks(page)
            best = best_container(found)
            bests.append(best)
            paths.append(containers(found))
            texts.append([{"path": b.path, "text": b.text} for b in found])
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("row", "page_id", "url", "host")),
                pa.array(bests, pa.string()),
                pa.array(paths, pa.list_(pa.string())),
                pa.array(texts, kind),
            ],
            names=["row", "page_id", "url", "host", "best", "paths", "blocks"],
        )


def host(url: Column) -> Column:
    """The host of an address in lower case, without its port; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Takes page_id, url and html; other columns are ignored. Returns page_id, url and text:
    blocks in page order, one per line, with character references decoded and white space
    within a block as single spaces. Menus, page headers, footers, sidebars, notices, adverts,
    forms and comments are left out. A page that is null or empty, or has no such text, gives
    an empty text. Pages without a host have nothing in common, so each keeps its own path.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    read = stored(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            "url",
            host(F.col("url")).alias("host"),
            F.coalesce("html", F.lit("")).alias("html"),
        ).mapInArrow(
            _read,
            f"row bigint, page_id {kind}, url string, host string, best string, paths array<string>, "
            "blocks array<struct<path:string,text:string>>",
        ),
        "pages",
    )
    changed = stored(_outvoted(read.where("host != ''").select("row", "host", "best", "paths")), "page-paths")
    # Few pages change, as a rule: Spark sends them to the texts if their size allows it.
    settled = read.join(changed, "row", "left").withColumn("path", F.coalesce("voted", "best"))
    below = F.filter(
        "blocks", lambda b: (b["path"] == F.col("path")) | F.startswith(b["path"], F.concat("path", F.lit("/")))
    )
    text = F.coalesce(F.array_join(F.transform(below, lambda b: b["text"]), "\n"), F.lit(""))
    return settled.select("page_id", "url", text.alias("text"))


def _outvoted(pages: DataFrame) -> DataFrame:
    """The pages that the others of their host correct: ``row`` and the path ``voted`` for them.

    A path that no other page has stands if it is an article or main, which names itself.
    """
    paths = pages.select("row", "host", "best", F.explode("paths").alias("path"))
    standing = (
        paths.groupBy("host", "path")
        .agg(F.count_if(F.col("path") == F.col("best")).alias("votes"), F.count("*").alias("pages"))
        .where(F.col("votes") * 2 > F.col("pages"))
        .where((F.col("votes") > 1) | F.col("path").rlike(r"/(article|main)(\.[^/]*)?$"))
    )
    return (
        paths.join(standing, ["host", "path"])
        .groupBy("row")
        .agg(
            F.min_by("path", F.struct(F.col("path") != F.col("best"), -F.col("votes"), "path")).alias("voted"),
            F.first("best").alias("best"),
        )
        .where("voted != best")
        .select("row", "voted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length."""
    found = extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
