"""Page extraction passes: one HTML parse per page inside ``mapInPandas``.

Pages are read one at a time and their rows leave in parts, so a worker's memory
follows neither the number of pages nor what they hold beyond the batch at hand.
Everything after the raw text leaves the Python worker is done by native
Spark expressions. Input columns are pruned to what the pass needs before the
Python stage, and filters on site and kind run before it too, so Parquet skips
the rest.

A profile names what to take from a page, per field, as ``(selector, how)``:

* ``text``: rendered text of the first match; ``own``: the match's own text nodes
* ``attr:NAME``: an attribute of the first match; ``outer``: markup of the first match
* ``nth:K``: text of the K-th match (0-based); ``texts``: texts of all matches, joined by ``\\x1f``
* ``after:LABEL``: text following the first match whose text contains LABEL
* ``written``: like ``texts`` but untrimmed, without the matches that hold no text at all
* ``exists``: 'true' or 'false'; ``find:PATTERN``: group 1 of the first match in the raw markup (selector ignored)

A profile may also name ``items`` (one output row per matching element, fields
taken inside it) and ``subitems`` inside each item.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = "\x1f"

RAW_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("sub_pos", T.IntegerType()),
    T.StructField("f", T.MapType(T.StringType(), T.StringType())),
])


def _take(scope, selector: str, how: str, page_html: str):
    from pintscope.functions import html as H

    if how.startswith("find:"):
        hit = re.search(how[5:], page_html)
        return hit and hit[1]
    found = H.select(scope, selector)
    if how == "exists":
        return "true" if found else "false"
    if how == "texts":
        return SEP.join(e.text() for e in found) if found else None
    if how == "written":
        holds_text = lambda e: any(isinstance(c, str) for node in e.iter() for c in node.children)
        return SEP.join("".join(e.text_nodes()) for e in found if holds_text(e)) if found else None
    if how.startswith("nth:"):
        k = int(how[4:])
        return found[k].text() if len(found) > k else None
    if how.startswith("after:"):
        label = how[6:]
        hit = next((e for e in found if label in e.text()), None)
        return H.following_text(hit) if hit is not None else None
    if not found:
        return None
    first = found[0]
    if how == "text":
        return first.text()
    if how == "own":
        return "".join(first.own_text())
    if how.startswith("attr:"):
        return first.attrs.get(how[5:])
    if how == "outer":
        return H.outer_html(first)
    raise ValueError(f"unknown extraction: {how}")


def _fields(scope, spec: Mapping[str, tuple[str, str]], page_html: str) -> dict:
    return {name: _take(scope, sel, how, page_html) for name, (sel, how) in spec.items()}


def _page_rows(root, prof: Mapping, page_html: str) -> Iterator[tuple]:
    """``item_pos, sub_pos, f`` of every row that a page gives, in page order."""
    from pintscope.functions import html as H

    base = _fields(root, prof.get("fields", {}), page_html)
    if "items" not in prof:
        yield None, None, base
        return
    for i, item in enumerate(H.select(root, prof["items"])):
        row = base | _fields(item, prof.get("item_fields", {}), page_html)
        if "subitems" not in prof:
            yield i, None, row
            continue
        for j, sub in enumerate(H.select(item, prof["subitems"])):
            yield i, j, row | _fields(sub, prof.get("sub_fields", {}), page_html)


#: Rows leave a page pass in parts of about this many characters.
PART = 1 << 20


def _size(value) -> int:
    """About how many characters a value of a row takes."""
    if isinstance(value, dict):
        return 8 + sum(map(_size, value.values()))
    return 8 + len(value) if isinstance(value, str) else 8


def _page_by_page(take: Callable[..., Iterable[tuple]], types: Mapping[str, str], about: str, keep: Sequence[str] = ()):
    """The rows that ``take(markup, page[about])`` finds on each page, between its ``page_id`` and its columns ``keep``.

    Batches hold thousands of pages. So markup comes as bytes, only the page at work is decoded, each is let go
    once it is read, and rows are handed on in parts: beside its batch, a worker holds one page and one part.
    """
    def part(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["page_id", *types, *keep]).astype(
            {"page_id": "int64"} | {name: kind for name, kind in types.items() if kind != "object"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            markup = pdf["html"].tolist()[::-1]
            # Emptied in place, because the frame itself lives on until the next batch is read.
            pdf.loc[:, "html"] = None
            rows, held = [], 0
            kept = zip(*(pdf[c] for c in keep)) if keep else [()] * len(pdf)
            for page_id, other, own in zip(pdf["page_id"], pdf[about], kept):
                for row in take(markup.pop().decode(), other):
                    rows.append((page_id, *row, *own))
                    held += sum(map(_size, row))
                    if held > PART:
                        yield part(rows)
                        rows, held = [], 0
            if rows:
                yield part(rows)
    return run


def extract_raw(pages: DataFrame, profiles: Mapping[str, Mapping], keep: Sequence[str] = ()) -> DataFrame:
    """Raw field text per page (or per item / sub-item) for the sites that have a profile.

    Returns (page_id, pos, item_pos, sub_pos, f) where ``pos`` counts the rows of a page from 0 and ``f``
    maps field names to text, then the columns of ``pages`` named in ``keep``, so that no caller has to
    join back to the pages.
    """
    from pintscope.session import bound_batches, ship_package

    ship_package(pages.sparkSession)
    bound_batches(pages.sparkSession)
    src = pages.where(F.col("site").isin(*profiles) & F.col("html").isNotNull()).select(
        "page_id", "site", F.col("html").cast("binary").alias("html"), *[c for c in keep if c != "site"])
    schema = T.StructType(RAW_SCHEMA.fields + [src.schema[c] for c in keep])
    profiles = dict(profiles)

    def take(markup: str, site: str) -> Iterator[tuple]:
        from pintscope.functions import html as H

        for pos, row in enumerate(_page_rows(H.parse(markup), profiles[site], markup)):
            yield pos, *row

    types = {"pos": "int32", "item_pos": "Int32", "sub_pos": "Int32", "f": "object"}
    return src.mapInPandas(_page_by_page(take, types, "site", list(keep)), schema)


LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("href", T.StringType()),
    T.StructField("url", T.StringType()),
])


def extract_links(pages: DataFrame, selector: str = "a") -> DataFrame:
    """Anchors with an href, in document order, resolved against the page url."""
    from pintscope.session import bound_batches, ship_package

    def take(markup: str, page_url: str | None) -> Iterator[tuple]:
        from pintscope.functions import html as H

        hrefs = (a.attrs.get("href") for a in H.select(H.parse(markup), selector))
        for pos, href in enumerate(href for href in hrefs if href is not None):
            try:
                yield pos, href, urljoin(page_url or "", href)
            except ValueError:
                yield pos, href, None

    ship_package(pages.sparkSession)
    bound_batches(pages.sparkSession)
    src = pages.where(F.col("html").isNotNull()).select("page_id", "url", F.col("html").cast("binary").alias("html"))
    return src.mapInPandas(_page_by_page(take, {"pos": "int32", "href": "object", "url": "object"}, "url"), LINK_SCHEMA)


def extract_fields(pages: DataFrame, profiles: Mapping[str, Mapping]) -> DataFrame:
    """One row per page (or item / sub-item), one text column per field named in any profile.

    ``profiles`` maps a site to its field spec (see the module notes); fields a
    site does not name are NULL on its rows. The HTML is parsed once per page
    in the Python pass, and the map of raw texts is turned into columns by
    native expressions.
    """
    names: list[str] = []
    for prof in profiles.values():
        for part in ("fields", "item_fields", "sub_fields"):
            for name in prof.get(part, {}):
                if name not in names:
                    names.append(name)
    return extract_raw(pages, profiles, keep=["site"]).select(
        "page_id", "site", "item_pos", "sub_pos", *[F.col("f").getItem(n).alias(n) for n in names])


def text_blocks(pages: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Rendered text of every element a site's selector matches: (page_id, site, pos, text).

    ``pos`` counts the matches of a page from 0 in document order.
    """
    profiles = {site: {"fields": {"blocks": (sel, "texts")}} for site, sel in selectors.items()}
    raw = extract_raw(pages, profiles, keep=["site"])
    return raw.select("page_id", "site", F.posexplode(F.split(F.col("f").getItem("blocks"), SEP)).alias("pos", "text"))
