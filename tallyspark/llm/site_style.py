"""Main text of web pages, told from boilerplate by a style tree of each site.

The pages of a host are merged into one tree, whose nodes are elements with the same path of
tags, classes and places among their siblings. A node's importance is the entropy of its
presentation (the sequence of its children) together with its content, from 0 if they are the
same on every page to 1 if they are different on each. From a node of low importance, a page
loses what other pages say there too, and keeps what only it says.

Copies of a page aren't further evidence. What pages mark as furniture themselves (navigation,
adverts, comments and so on) has no importance, however much it varies.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyspark.llm.common import stored

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text.
FURNITURE = frozenset(
    "head title script style noscript template nav footer aside button input select option textarea fieldset iframe "
    "object svg canvas dialog menu".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words of class names and ids that mark furniture, unless the element wraps the page's main part.
FURNITURE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted "
    "promotion related sharing share sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
COMMENT_WORDS = frozenset(("comment", "comments", "disqus"))
MAIN = frozenset(("article", "main"))
#: Elements that hold an article's own text. Siblings of a kind are one node of the style tree, and names don't make them furniture.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr td th".split())
#: Elements whose start ends an open element of the same kind, up to one of the others.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLANKS = re.compile(r"\s+")
CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


@dataclass(slots=True)
class Node:
    """An element: its name, its place in the site's tree, the number of the one around it, and the text it holds."""

    tag: str
    style: str
    path: int
    above: int
    furniture: bool = False
    doubtful: bool = False
    comments: bool = False
    own: int = 0
    size: int = 0
    article: int = 0
    seen: dict = field(default_factory=dict)


@dataclass(slots=True)
class Branch:
    """A node's part of one page: a hash of layout and content, its own characters, and its blocks."""

    path: int
    value: int
    own: int
    first: int
    last: int


@dataclass(slots=True)
class Page:
    """Blocks of text outside furniture, and the branches that hold them."""

    blocks: list[str]
    branches: list[Branch]


class _Reader(HTMLParser):
    """Lists the elements of a page and, in order, their starts (n), ends (~n) and texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", "", 0, 0)]
        self.open = [0]
        self.events: list[int | str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag not in INLINE and tag not in VOID:
            self._close({"p"}, {"div", "article", "section", "main", "td", "th", "li", "blockquote", "body"})
        values = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        names = f"{values.get('class', '')} {values.get('id', '')}".split()
        style = ".".join([tag, *sorted(n for n in names if not any(c.isdigit() for c in n))])
        above = self.nodes[self.open[-1]]
        place = above.seen[style] = 0 if tag in TEXTUAL else above.seen.get(style, 0) + 1
        words = {w.lower() for n in names for w in NAME_PARTS.findall(n)} if names else ()
        furniture = (
            tag in FURNITURE
            or "hidden" in values
            or values.get("role", "").lower() in FURNITURE_ROLES
            or (tag in MAIN and not {"comment", "comments", "related", "promo"}.isdisjoint(words))
            or (tag == "header" and not any(self.nodes[n].tag in MAIN for n in self.open))
        )
        named = bool(words and tag not in ("html", "body", *MAIN, *TEXTUAL) and not FURNITURE_WORDS.isdisjoint(words))
        doubtful = not furniture and (named or tag == "form")
        path = xxhash.xxh3_64_intdigest(f"{above.path} {style} {place}") >> 1
        comments = doubtful and not COMMENT_WORDS.isdisjoint(words)
        self.open.append(len(self.nodes))
        self.events.append(len(self.nodes))
        self.nodes.append(Node(tag, style, path, self.open[-2], furniture or doubtful, doubtful, comments))
        if tag in VOID:
            self._end(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            found = self.nodes[self.open[i]].tag
            if found == tag:
                self._end(i)
                break
            if tag in INLINE and found not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        self.nodes[self.open[-1]].own += 0 if data.isspace() else len(data)
        self.events.append(data)

    def _close(self, tags: set, within: set) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            found = self.nodes[self.open[i]].tag
            if found in tags:
                self._end(i)
                break
            if found in within:
                break

    def _end(self, first: int) -> None:
        self.events += [~n for n in reversed(self.open[first:])]
        del self.open[first:]


def _weigh(nodes: list[Node]) -> Node:
    """Set each element's characters and those of the longest article in it; return the root.

    Furniture counts only while it is doubtful, and readers' comments never, however long.
    """
    for node in nodes:
        node.size, node.article = node.own, 0
    for node in reversed(nodes):
        if node.tag in MAIN:
            node.article = node.size
        if node is not nodes[0] and (node.doubtful or not node.furniture) and (node.article or not node.comments):
            above = nodes[node.above]
            above.size, above.article = above.size + node.size, max(above.article, node.article)
    return nodes[0]


def parse(html: str | None) -> Page:
    """Read a page. Unclosed, misplaced and cut elements end where browsers end them.

    Forms and elements with a furniture name are ordinary ones if they wrap the page's main
    part: over half of its text, or an article or main element with over a quarter of it. Only
    articles count if one holds over a tenth of the text, and over a quarter of it without
    elements that have a furniture name.
    """
    reader = _Reader()
    reader.feed(CUT_TAG.sub("", html or ""))
    reader.close()
    reader._end(1)
    nodes = reader.nodes
    total = _weigh(nodes).size
    large = [n for n in nodes if n.doubtful and 2 * n.size > total and not n.comments]
    for node in nodes:
        if node.doubtful:
            node.furniture = 4 * node.article <= total
            node.doubtful = False
    root = _weigh(nodes)
    for node in large:
        node.furniture = False
    return _blocks(nodes, reader.events, 4 * root.article > root.size and 10 * root.article > total)


def _blocks(nodes: list[Node], events: list[int | str], articles_only: bool) -> Page:
    page, parts = Page([], []), []
    # For each open element that isn't inline: its branch, and what it says so far.
    around = [(Branch(0, 0, 0, 0, 0), [])]
    hidden, inside = 0, 0 if articles_only else 1

    def end_block() -> None:
        if text := BLANKS.sub(" ", "".join(parts)).strip():
            page.blocks.append(text)
            around[-1][0].own += len(text)
            around[-1][1].append(text)
        parts.clear()

    for event in events:
        if isinstance(event, str):
            if inside and not hidden:
                parts.append(event)
            continue
        starts, node = event >= 0, nodes[max(event, ~event)]
        if hidden or node.furniture:
            hidden += 1 if starts else -1
            continue
        if node.tag in MAIN:
            inside += 1 if starts else -1
        if node.tag in INLINE:
            continue
        end_block()
        if starts:
            around.append((Branch(node.path, 0, 0, len(page.blocks), 0), []))
        else:
            branch, said = around.pop()
            branch.last = len(page.blocks)
            branch.value = xxhash.xxh3_64_intdigest("\n".join(said)) >> 1
            around[-1][1].append(f"{node.style} {branch.value}")
            if branch.last > branch.first:
                page.branches.append(branch)
    end_block()
    return page


def main_text(page: Page) -> str:
    """The page's text by its own marks alone: white space in a block is one space, as between blocks."""
    return " ".join(page.blocks)


def host_of(url: Column | str) -> Column:
    """Host in lower case, without user and port; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def importances(branches: DataFrame) -> DataFrame:
    """Importance of each node, from ``branches`` with its ``node`` and the ``value`` there.

    It is the entropy of the values over its greatest possible one. One more page that says
    something else is assumed, so that two or three equal pages aren't evidence enough: a node
    that is the same on all pages has an importance of 0.58 with two of them, 0.25 with five.
    """
    counts = branches.groupBy("node", "value").count()
    n = F.sum("count") + 1
    return counts.groupBy("node").agg((1 - F.sum(F.col("count") * F.log("count")) / (n * F.log(n))).alias("importance"))


def boilerplate(branches: DataFrame, below: float = 0.3) -> DataFrame:
    """The ``node, value`` pairs to remove, from the ``page, node, value, own`` of all pages.

    ``page`` is the same for copies, which count once. A page that shares over half of its text
    with others is a near copy and gives no evidence: what only such pages have in common is
    their article. Unmarked boilerplate therefore stays on sites where it outweighs the text of
    every page.
    """
    pages = branches.groupBy("node", "value").agg(F.min("page").alias("a"), F.max("page").alias("b"))
    again = pages.where("a < b").select("node", "value", F.lit(1).alias("again"))
    shared = F.sum(F.col("own") * F.coalesce("again", F.lit(0)))
    different = branches.join(again, ["node", "value"], "left").groupBy("page").agg(shared.alias("shared"), F.sum("own").alias("size"))
    evidence = branches.join(different.where("2 * shared <= size"), "page", "left_semi").select("page", "node", "value").distinct()
    low = importances(evidence).where(F.col("importance") < below)
    return evidence.groupBy("node", "value").count().where("count > 1").join(low, "node", "left_semi").select("node", "value")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", below: float = 0.3) -> DataFrame:
    """Main text of every page: ``row`` (all columns of ``pages`` but ``html``) and ``text``.

    Null and empty pages have an empty text. A page without a host is judged by its own marks.
    Pages with the same text count once. Each page is parsed once, whatever its size or depth.
    """

    def read(texts: pa.Array) -> pa.Array:
        rows = []
        for page in map(parse, texts.to_pylist()):
            branches = [{"path": b.path, "value": b.value, "own": b.own, "first": b.first, "last": b.last} for b in page.branches]
            rows.append({"main": xxhash.xxh3_64_intdigest(main_text(page)) >> 1, "blocks": page.blocks, "branches": branches})
        branch = pa.struct([(n, pa.int64()) for n in ("path", "value", "own", "first", "last")])
        return pa.array(rows, pa.struct([("main", pa.int64()), ("blocks", pa.list_(pa.string())), ("branches", pa.list_(branch))]))

    kind = "struct<main: bigint, blocks: array<string>, branches: array<struct<path: bigint, value: bigint, own: bigint, first: bigint, last: bigint>>>"
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html])
    parsed = pages.select(row.alias("row"), host_of(url).alias("host"), arrow_udf(read, kind)(html).alias("page"))
    parsed = stored(parsed.withColumn("id", F.monotonically_increasing_id()), "page-blocks", "zstd")

    branches = parsed.where("host IS NOT NULL").select("id", "host", "page.main", F.explode("page.branches").alias("b"))
    branches = branches.select("id", F.xxhash64("host", "main").alias("page"), F.xxhash64("host", "b.path").alias("node"), "b.*")
    # Both tables are written, so that Spark knows their size and moves the texts only if they are large.
    low = stored(boilerplate(branches.select("page", "node", "value", "own"), below), "boilerplate")
    spans = F.collect_set(F.struct("first", "last")).alias("removed")
    removed = stored(branches.join(low, ["node", "value"], "left_semi").groupBy("id").agg(spans), "removed-blocks")
    left = F.filter("page.blocks", lambda _, i: ~F.exists("removed", lambda r: (r.first <= i) & (i < r.last)))
    text = F.array_join(F.when(F.col("removed").isNull(), F.col("page.blocks")).otherwise(left), " ")
    return parsed.join(removed, "id", "left").select("row", text.alias("text"))
