"""The main text of web pages, found with a style tree of each site.

The pages of one host are merged into a tree: branches that stand at the same place with the same tag and
classes are one node. A node's importance is the entropy of what its branches look like (their child
elements) and of what they say, from 0 for the same on every page to 1 for something else on each. Branches
of low importance are the site's frame, such as menus and adverts, and leave every page. What changes from
page to page but is marked up as something else than the article, such as comments or a varying footer,
goes in a last check of tags and class names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.functions.html import APART, Element, parse
from pintscope.llm.common import map_batches, slices, staged

#: Elements without any text to read.
SILENT = {"script", "style", "template", "noscript", "title", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
#: Elements that never belong to an article.
APPARATUS = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
#: Words in a class, id or role that name something else than the article.
NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog", "discussion", "disqus",
    "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "pager", "popup", "promo", "promotion", "promotions", "recommendations", "recommended", "related", "replies", "respond", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget", "widgets",
}
#: "has-sidebar" and the like name what a page has, not what an element is.
MENTION = {"has", "with", "no", "without", "hide", "show"}
BLOCKS = (APART - {"br"}) | {"body", "caption", "center", "details", "figcaption", "figure", "summary", "tbody", "tfoot", "thead"}
#: Elements that repeat within their parent: all of one kind are one node.
REPEATED = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "option", "figure", "figcaption"}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


def names_apparatus(element: Element) -> bool:
    """Whether the tag, class, id or role of ``element`` names something that isn't the article."""
    if element.tag in APPARATUS or "hidden" in element.attrs:
        return True
    for key in ("class", "id", "role"):
        for name in (element.attrs.get(key) or "").split():
            words = [w.lower() for w in WORD.findall(name)]
            if not MENTION.intersection(words) and NAMES.intersection(words):
                return True
    return False


class _Branch:
    """An element on the way down: its node, the nodes above it, and what is known about its text."""

    __slots__ = ("node", "path", "named", "region", "listed", "first", "looks", "places")

    def __init__(self, node: int, path: tuple[int, ...], named: bool, region: int, listed: bool, first: int):
        self.node, self.path, self.named, self.region, self.listed, self.first = node, path, named, region, listed, first
        self.looks: list[int] = []
        self.places: Counter[int] = Counter()


def read_page(html: str | None, site: int) -> tuple[list[dict], list[tuple[int, int, int]]]:
    """The blocks of text of a page in order, and its branches as (node, look, content).

    A block has its ``text``, the ``nodes`` of the branches that hold it, and whether markup names it as
    something else than the article. Within ``main``, or else ``article``, paragraphs, headings and the like
    are no nodes of their own, so an article never loses single ones that other pages repeat. Branches of
    one page that are the same count once.
    """
    blocks: list[dict] = []
    branches: list[tuple[int, int, int]] = []
    text: list[str] = []
    top = _Branch(site, (), False, 0, False, 0)
    open_branches = [top]

    def end_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            own = open_branches[-1]
            blocks.append({"text": words, "nodes": own.path, "named": own.named, "region": own.region})

    todo: list = [parse(CUT_TAG.sub("", html or ""))]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            text.append(item)
        elif item is None:
            end_block()
            done = open_branches.pop()
            if done.listed and len(blocks) > done.first:
                content = hash(tuple(crc32(b["text"].encode("utf-8", "replace")) for b in blocks[done.first :]))
                branches.append((done.node, hash(tuple(done.looks)), content))
        elif item.tag == "br":
            text.append(" ")
        elif item.tag not in SILENT:
            above = open_branches[-1]
            named = item.tag not in ("html", "body", "main", "article", "#root") and names_apparatus(item)
            if item.tag == "article" and names_apparatus(item):
                named = True
            if item.tag == "header" and not above.region:
                named = True
            if named or item.tag in BLOCKS:
                end_block()
                label = crc32(f"{item.tag} {re.sub('[0-9]+', '', item.attrs.get('class') or '')}".encode("utf-8", "replace"))
                place = 0 if item.tag in REPEATED else above.places[label]
                above.places[label] += 1
                above.looks.append(label)
                node = hash((above.node, label, place))
                region = 2 if item.tag == "main" or item.attrs.get("role") == "main" else max(above.region, int(item.tag == "article"))
                # The page itself, its main part and the text in that are no branches to remove.
                listed = named or not (item.tag in ("html", "head", "body", "main", "article") or (region and item.tag in REPEATED))
                path = (*above.path, node) if listed else above.path
                open_branches.append(_Branch(node, path, above.named or named, region, listed, len(blocks)))
                todo.append(None)
            todo += reversed(item.children)
    end_block()
    region = max((b["region"] for b in blocks if not b["named"]), default=0)
    for block in blocks:
        block["named"] |= block.pop("region") < region
    return blocks, list(dict.fromkeys(branches))


def read_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, site, blocks, branches`` of every row; ``site`` stands for the host of its address."""
    block = pa.list_(pa.struct([("text", pa.string()), ("nodes", pa.list_(pa.int64())), ("named", pa.bool_())]))
    branch = pa.list_(pa.struct([("node", pa.int64()), ("look", pa.int64()), ("content", pa.int64())]))

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in slices(batch, "html"):
            found = [read_page(html.as_py(), site.as_py()) for html, site in zip(part.column("html"), part.column("site"))]
            blocks = pa.array([b for b, _ in found], block)
            branches = pa.array([[dict(zip(("node", "look", "content"), x)) for x in b] for _, b in found], branch)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("page_id", "url", "site")), blocks, branches], ["page_id", "url", "site", "blocks", "branches"])

    host = F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.xxhash64(F.coalesce(host, F.lit(""))).alias("site"), "html")
    return map_batches(rows, read, "page_id bigint, url string, site bigint, blocks array<struct<text:string,nodes:array<bigint>,named:boolean>>, branches array<struct<node:bigint,look:bigint,content:bigint>>")


def node_importance(read: DataFrame, unseen: int = 4) -> DataFrame:
    """``site, node, n, importance`` of every node of every site's tree; ``n`` counts its different branches on each page.

    Importance is the entropy of the branches' looks or that of their content, whichever is higher, as a
    share of the highest possible one. Each node counts as if ``unseen`` more branches differed from all
    others, so a few equal pages don't make a frame.
    """
    branches = read.select("site", F.explode("branches").alias("b"))
    sides = F.posexplode(F.array("b.look", "b.content")).alias("side", "value")
    counts = branches.select("site", F.col("b.node").alias("node"), sides).groupBy("site", "node", "side", "value").agg(F.count("*").alias("n"))
    equal = counts.groupBy("site", "node", "side").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("equal"))
    every = F.col("n") + unseen
    return equal.groupBy("site", "node").agg(F.max("n").alias("n"), F.max(1 - F.col("equal") / (every * F.log(every))).alias("importance"))


def extract_text(pages: DataFrame, least: float = 0.5, rarest: float = 0.005) -> DataFrame:
    """``page_id, url, text, n_unimportant, n_named`` of every row of ``pages``: the article's blocks, two line feeds between them.

    Branches whose node has an importance under ``least`` are left out, then blocks that markup names as
    something else; the last two columns count both. A node on less than the share ``rarest`` of a site's
    pages is no frame, which also bounds the list of a site's frame nodes. A page that would lose
    everything to the style tree keeps what markup doesn't rule out. NULL and empty pages have an empty
    text; rows without an address count as one site; repeated rows give repeated results; further columns
    are ignored.
    """
    read = staged(read_pages(pages), "page-blocks")
    sizes = read.groupBy("site").agg(F.count("*").alias("pages"))
    low = node_importance(read).where(F.col("importance") < least).join(sizes, "site").where(F.col("n") >= rarest * F.col("pages"))
    frames = staged(low.groupBy("site").agg(F.collect_list("node").alias("frame")), "site-frames")
    rows = read.drop("branches").join(frames, "site", "left")
    important = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["nodes"], F.col("frame")), F.lit(False)))
    rows = rows.withColumn("important", important)
    article = lambda blocks: F.filter(blocks, lambda b: ~b["named"])
    rows = rows.withColumn("article", F.when(F.size(article("important")) > 0, article("important")).otherwise(article("blocks")))
    n_unimportant = F.size("blocks") - F.size("important")
    return rows.select(
        "page_id", "url", F.array_join(F.col("article.text"), "\n\n").alias("text"),
        n_unimportant.cast("bigint").alias("n_unimportant"), (F.size("important") - F.size(article("important"))).cast("bigint").alias("n_named"))
