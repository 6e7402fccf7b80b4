"""Main text of web pages by a consensus of each host's pages.

Pages of a host share templates. Every page scores its containers by the text they
hold outside of links. It votes for the path of the best one or, without an
``article`` or ``main`` element, of the one above that also holds the title, lead and
other text beside it. A path is the tags and classes from the root without digits.
Spark counts the votes of each host. A page whose best container isn't on the path
that won, as it has little text of its own, is then read along that path like its
neighbours; any other page is read whole.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import saved, table
from millrace.llm.url_filter import host_of

#: Elements whose content is no text of the page.
UNREAD = "script|style|noscript|template|textarea|title|iframe|svg|select|button|object|canvas|annotation-xml|annotation"
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({UNREAD})\b(?>\"[^\"]*\"|'[^']*'|[^>\"'])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
OTHER_SITE = re.compile(r"\bhref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]*)", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

CONTAINERS = set(
    "html body main article section div td th table tbody thead tr ul ol dl nav header footer aside form figure blockquote "
    "details center fieldset dialog menu".split()
)
BLOCKS = CONTAINERS | set("p br hr h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary option legend hgroup head".split())
VOID = set("br hr img input link meta area base col embed source track wbr param".split())
#: Elements, and words in classes, ids and roles, that mark what isn't part of the article.
ASIDE_TAGS = set("head nav header footer aside form menu dialog".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar widget menu nav navbar "
    "navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice notices popup modal overlay "
    "comment comments reply replies respond disqus discussion share sharing social related recommended newsletter subscribe "
    "subscription login signup search pagination pager toolbar copyright complementary contentinfo".split()
)
#: Elements that hold the whole article.
WHOLE_TAGS = {"article", "main"}
#: Inside an article a name counts only if it has nothing but these words and those above; ``discussion`` and others are then parts of the text.
PLAIN_WORDS = set("area bar block box buttons container form inner items links list section slot text unit wrap wrapper".split())
ARTICLE_PARTS = set("banner discussion header masthead search".split())
#: ``article-header`` heads the article itself, and ``with-sidebar`` stands beside one.
OWN_HEADER = {"article", "entry", "post", "story", "content"}
BESIDE = {"with", "has", "no"}


@dataclass(slots=True)
class Node:
    """A container, or a smaller element that is set aside; ``path`` is a digest of the tags and classes from the root."""

    tag: str
    parent: int
    path: str
    aside: bool
    in_article: bool = False
    only_links: bool = False


def is_aside(tag: str, names: list[set[str]], forms: bool, in_article: bool) -> bool:
    """Whether an element isn't part of the text, by its tag and the words of each of its names."""
    if tag in ("html", "body"):
        return False
    if in_article:
        marked = any(name & ASIDE_WORDS - ARTICLE_PARTS and name <= ASIDE_WORDS | PLAIN_WORDS and not name & ARTICLE_PARTS for name in names)
        return marked or (tag in ASIDE_TAGS - {"header"} and not (forms and tag == "form"))
    words = set().union(*names)
    found = words & ASIDE_WORDS
    if words & OWN_HEADER:
        found -= {"header"}
    if words & BESIDE:
        found -= {"sidebar", "comments", "ads"}
    return bool(found) or (tag in ASIDE_TAGS and not (forms and tag == "form"))


def parsed(page: str, host: str = "", forms: bool = False) -> tuple[list[Node], list[tuple[int, str, str | None]]]:
    """Containers of a page, and its text as (container, text, link) in page order.

    ``link`` is None outside links, ``away`` in one to another host and else ``here``.

    A text of one space marks the border of a block. Unclosed and stray tags are
    tolerated. ``forms`` reads what stands in forms too.
    """
    nodes, pieces = [Node("", -1, "", False)], []
    open_, at, link = [0], 0, None

    def add(text: str) -> None:
        if text:
            pieces.append((open_[-1], html.unescape(text) if "&" in text else text, link))

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            other = OTHER_SITE.search(token[4])
            link = None if token[2] else "away" if other and other[1].lower() != host else "here"
        if tag in BLOCKS:
            pieces.append((open_[-1], " ", None))
            if nodes[open_[-1]].tag == "p":
                open_.pop()
        if not tag or tag in VOID:
            continue
        if token[2]:
            for depth in range(len(open_) - 1, 0, -1):
                if nodes[open_[depth]].tag == tag:
                    del open_[depth:]
                    break
            continue
        above = nodes[open_[-1]]
        found = " ".join(filter(None, (x for m in NAMES.findall(token[4]) for x in m))) if token[4] else ""
        names = [{w.lower() for w in WORD.findall(name)} for name in found.split()]
        aside = is_aside(tag, names, forms, above.in_article)
        if (tag in CONTAINERS or aside) and not token[4].endswith("/"):
            step = f"{above.path}/{'.'.join([tag, *sorted(set().union(*names))])}"
            path = hashlib.blake2b(step.encode(errors="replace"), digest_size=8).hexdigest()
            nodes.append(Node(tag, open_[-1], path, above.aside or aside, above.in_article or tag in WHOLE_TAGS))
            open_.append(len(nodes) - 1)
    add(page[at:])
    return nodes, pieces


def own_text(nodes: list[Node], pieces: list[tuple[int, str, str | None]], links: tuple[str | None, ...] = (None,)) -> list[int]:
    """Characters that stand directly in each container, outside links unless some kind is named, and aren't set aside."""
    own = [0] * len(nodes)
    for node, text, link in pieces:
        if link in links and not nodes[node].aside:
            own[node] += len(text.strip())
    return own


def best_container(nodes: list[Node], own: list[int]) -> int:
    """The container with the most text of its own; half of it counts for the next one above, and so on.

    All text of an article counts for its ``article`` or ``main`` element. 0 if there is no text.
    """
    score, held = [float(size) for size in own], own[:]
    for i in range(len(nodes) - 1, 0, -1):
        score[nodes[i].parent] += score[i] / 2
        held[nodes[i].parent] += held[i]
        if nodes[i].tag in WHOLE_TAGS:
            score[i] = 1.5 * held[i]
    score[0] = 0.0
    return max(range(len(nodes)), key=lambda n: (score[n], -n)) if any(score) else 0


def whole_container(nodes: list[Node], pieces: list[tuple[int, str, str | None]], best: int) -> int:
    """``best`` if it is an article element, else the lowest container from it upwards that holds all text.

    Containers beside ``best`` with nothing but links are marked, as they are menus,
    unless all links lead to other hosts, as those of sources do.
    """
    held, here = own_text(nodes, pieces, (None, "away")), [False] * len(nodes)
    for node, text, link in pieces:
        here[node] |= link == "here"
    for i in range(len(nodes) - 1, 0, -1):
        held[nodes[i].parent] += held[i]
        here[nodes[i].parent] |= here[i]
    article = [False] * len(nodes)
    for i, node in enumerate(nodes):
        article[i] = i == best or node.tag in WHOLE_TAGS or (i > 0 and article[node.parent])
        node.only_links = i > 0 and not article[i] and not held[i] and here[i] and held[node.parent] > 0
    while nodes[best].tag not in WHOLE_TAGS and held[best] < held[0]:
        best = nodes[best].parent
    return best


def text_of(nodes: list[Node], pieces: list[tuple[int, str, str | None]], roots: set[int]) -> str:
    """Text of some containers without menus and what is set aside in them."""
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes):
        inside[i] = (i in roots or (i > 0 and inside[node.parent] and not node.only_links)) and not node.aside
    return " ".join("".join(text if inside[node] else " " for node, text, _ in pieces).split())


@dataclass
class Reading:
    """A page with its best container and the one that holds its whole article; both 0 if no container has text."""

    nodes: list[Node]
    pieces: list[tuple[int, str, str | None]]
    best: int
    whole: int


def read(page: str | None, host: str = "") -> Reading:
    nodes, pieces = parsed(page or "", host)
    own = own_text(nodes, pieces)
    best = best_container(nodes, own)
    if not best and page:
        # Some sites wrap the whole page in a form.
        nodes, pieces = parsed(page, host, forms=True)
        own = own_text(nodes, pieces)
        best = best_container(nodes, own)
    return Reading(nodes, pieces, best, whole_container(nodes, pieces, best) if best else 0)


def extracted(page: str | None, path: str | None, host: str = "") -> str:
    """Main text of a page: all of its article, or what stands on its host's path if its best container doesn't."""
    found = read(page, host)
    if not found.best:
        return ""
    nodes, above = found.nodes, found.best
    while above and nodes[above].path != path and above != found.whole:
        above = nodes[above].parent
    if above != found.whole and nodes[above].path == path or nodes[found.whole].path == path or nodes[found.best].tag in WHOLE_TAGS:
        return text_of(nodes, found.pieces, {found.whole})
    usual = {i for i, node in enumerate(nodes) if node.path == path}
    return text_of(nodes, found.pieces, usual) or text_of(nodes, found.pieces, {found.whole})


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path) over (host, html): the container path with the most votes; ties go to the smallest digest."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                paths = []
                for host, page in zip(rows.column(0), rows.column(1)):
                    found = read(page.as_py(), host.as_py())
                    paths.append(found.nodes[found.whole].path or None)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(paths, pa.string())], names=["host", "path"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string").where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    return counted.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path"))["path"].alias("path"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out, character references decoded, and white space is one
    space everywhere. Null and empty pages and pages without text give an empty text.
    Pages with a null url, or one without a host, vote together. Repeated rows are each
    returned. An empty table gives an empty result.
    """
    url = F.col(url_col).cast("string")
    rows = pages.select(
        F.col(id_col).alias("id"), url.alias("url"), F.col(html_col).cast("string").alias("html"), host_of(F.coalesce(url, F.lit(""))).alias("host")
    )
    paths = saved(host_paths(rows), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                texts = [extracted(*(value.as_py() for value in row)) for row in zip(*rows.columns[2:])]
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = dict(rows.dtypes)["id"]
    return rows.join(paths, "host", "left").select("id", "url", "html", "path", "host").mapInArrow(extract, f"id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = main_texts(table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
