"""Page passes on small made-up pages: cards, variants, links, labels and the per-site offers."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urljoin

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pintscope import schemas
from pintscope.operators.labels import LabelRule, lookup_labelled
from pintscope.operators.pages import extract_links
from pintscope.plans import crawl as C

FETCHED = dt.datetime(2024, 9, 21, 8, 30)

# Made-up markup in the shapes the shops use; some of it is deliberately broken.
FLINK = """<html><body><div class="product-card-grid-item"><p data-testid="product-title"> Kˆnig Pils 6x0,33l </p>
<span class="price-tag">4,99&nbsp;€</span></div><div class="product-card-grid-item">
<p data-testid="product-title">Weiﬂbier 0,5</p></div><div class="product-card-grid-item"><span class="price-tag">1,00 €"""
FLASCHENPOST = """<div class="product"><h3>Talbräu Hell</h3>
<div data-testid="KkvSok_oKKBlcW0k_i_c3"><span class="amount_description">20 x 0,5L (Glas)</span>
<span data-testid="1720R6AKvkZb8WVvy4iDi">15,99 €</span></div>
<div data-testid="KkvSok_oKKBlcW0k_i_c3"><span class="amount_description">4 x 6 x 0,33L</span></div></div>
<div class="product"><h2>Ohne Varianten</h2></div>"""
LISTING = """<a href="/p/1">one</a><A HREF="p/2?x=1&amp;y=2">two</A><a name="top">no href</a>
<a href="https://other.example/p/3">three</a><a href="../c/4">four<div><a href="//cdn.example/p/5">"""
EDEKA = "<p><strong>Alkoholgehalt:</strong> 4.6% vol</p><p>Alkoholgehalt: 9.9% vol</p>"
METRO = ("<table class='table table-responsive table-striped'><tr><td>Volumenprozente</td><td>0</td></tr>"
         "<tr><td>Volumenprozente</td><td>4.5</td></tr><tr><td>Alkoholfrei</td><td>ja</td></tr></table>")
REWE = "<div class='pdpr-Attribute'>Eigenschaften: alkoholfrei</div><div class='pdpr-Attribute'>Alkoholgehalt: 0,4 %</div>"


def _pages(spark, rows):
    full = [(i + 1, site, kind, url, zipcode, FETCHED, FETCHED, html) for i, (site, kind, url, zipcode, html)
            in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SHOP_PAGES)


def test_cards_one_row_each_in_order(spark):
    pages = _pages(spark, [("flink", "product", "https://flink.example/c/bier", None, FLINK)])
    got = [(r["pos"], r["title"], r["price_text"]) for r in C.explode_cards(pages).orderBy("pos").collect()]
    assert got == [(0, "Kˆnig Pils 6x0,33l", "4,99 €".replace(" ", " ")), (1, "Weiﬂbier 0,5", None),
                   (2, None, "1,00 €")]


def test_variants_inherit_the_product_name(spark):
    pages = _pages(spark, [("flaschenpost", "product", "https://fp.example/bier", "22159", FLASCHENPOST)])
    got = [(r["card_pos"], r["variant_pos"], r["zipcode"], r["name"], r["amount_text"], r["price_text"])
           for r in C.explode_variants(pages).orderBy("card_pos", "variant_pos").collect()]
    assert got == [(0, 0, "22159", "Talbräu Hell", "20 x 0,5L (Glas)", "15,99 €"),
                   (0, 1, "22159", "Talbräu Hell", "4 x 6 x 0,33L", None)]


def test_links_resolve_like_urljoin(spark):
    base = "https://shop.example/c/bier/seite"
    pages = _pages(spark, [("netto", "listing", base, None, LISTING)])
    got = [(r["pos"], r["href"], r["url"]) for r in extract_links(pages).orderBy("pos").collect()]
    hrefs = ["/p/1", "p/2?x=1&y=2", "https://other.example/p/3", "../c/4", "//cdn.example/p/5"]
    assert got == [(i, h, urljoin(base, h)) for i, h in enumerate(hrefs)]


def test_label_rules(spark):
    blocks = spark.createDataFrame(
        [(1, "edeka24", 0, "Alkoholgehalt: 4.6% vol"), (1, "edeka24", 1, "Alkoholgehalt: 9.9% vol"),
         (2, "metro", 0, "Volumenprozente 0"), (2, "metro", 1, "Volumenprozente 4.5"), (2, "metro", 2, "Alkoholfrei ja"),
         (3, "rewe", 0, "Eigenschaften: alkoholfrei"), (3, "rewe", 1, "Alkoholgehalt: 0,4 %"),
         (4, "rewe", 0, "Eigenschaften: alkoholfrei"), (5, "edeka24", 0, "Zutaten: Wasser")],
        "page_id long, site string, pos int, text string")
    rules = {"edeka24": LabelRule("p", "after", ("Alkoholgehalt:",)),
             "metro": LabelRule("tr", "last", ("Volumenprozente", "Alkoholfrei"), skip_first=1),
             "rewe": LabelRule("div", "fallback", ("Alkoholgehalt", "Eigenschaften"))}
    got = sorted(tuple(r) for r in lookup_labelled(blocks, rules).collect())
    assert got == [(1, "edeka24", "Alkoholgehalt:", "4.6% vol"), (2, "metro", "Alkoholfrei", "Alkoholfrei ja"),
                   (3, "rewe", "Alkoholgehalt", "Alkoholgehalt: 0,4 %"),
                   (4, "rewe", "Eigenschaften", "Eigenschaften: alkoholfrei")]


def test_labelled_values_from_pages(spark):
    pages = _pages(spark, [("edeka24", "product", "https://e.example/p/1", None, EDEKA),
                           ("metro", "product", "https://m.example/p/2", None, METRO),
                           ("rewe", "product", "https://r.example/p/3", "10115", REWE),
                           ("rewe", "product", "https://r.example/p/4", "10115", None)])
    got = sorted((r["page_id"], r["value"]) for r in C.labelled_values(pages).collect())
    assert got == [(1, "4.6% vol"), (2, "Alkoholfrei ja"), (3, "Alkoholgehalt: 0,4 %")]


def test_flink_offers_from_cards(spark):
    pages = _pages(spark, [("flink", "product", "https://flink.example/c/bier", None, FLINK)])
    got = C.site_offers(pages, "flink").orderBy("pos").collect()
    assert [r["name"] for r in got][:2] == ["König Pils", "Weißbier"]
    assert {(r["reseller"], r["zipcode"], r["date"]) for r in got} == {("Flink", "online", FETCHED.date())}


@pytest.mark.parametrize("job", [C.extract_offers, C.explode_cards, C.page_fields, lambda pages: C.split_titles(C.explode_cards(pages))])
def test_rows_of_a_batch_leave_the_worker_in_parts(spark, monkeypatch, job):
    card = '<div class="product-card-grid-item"><p data-testid="product-title">{}</p></div>'
    long = "".join(card.format(f"{i} {'x' * 1000}") for i in range(1500))
    pages = _pages(spark, [("flink", "product", "https://flink.example/c/bier", None, html) for html in (long, FLINK, long)])
    passes, plain = [], type(pages).mapInPandas
    monkeypatch.setattr(type(pages), "mapInPandas", lambda df, run, schema: passes.append((df, run)) or plain(df, run, schema))
    job(pages)
    [(read, run)] = passes
    batch = read.toPandas()
    parts = list(run(iter([batch])))
    assert [*zip(*(pd.concat(parts)[c] for c in ("page_id", "pos")))] == [(p, i) for p, n in ((1, 1500), (2, 3), (3, 1500)) for i in range(n)]
    assert max(map(len, parts)) < 1100
    assert batch["html"].isna().all()


@pytest.mark.parametrize("job", [C.explode_cards, C.page_fields, lambda pages: C.split_titles(C.explode_cards(pages))])
def test_long_pages_reach_python_in_small_batches(spark, monkeypatch, job):
    page = _pages(spark, [("flink", "product", "https://flink.example/c/bier", None, FLINK)]).coalesce(1)
    pages = page.withColumn("html", F.repeat(F.lit("x"), 100_000)).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200))))
    passes, plain = [], type(pages).mapInPandas
    monkeypatch.setattr(type(pages), "mapInPandas", lambda df, run, schema: passes.append(df) or plain(df, run, schema))
    job(pages)
    held = plain(passes[0], lambda batches: (pd.DataFrame({"held": [batch["html"].map(len).sum()]}) for batch in batches), "held long")
    sizes = [r["held"] for r in held.collect()]
    assert sum(sizes) == 20_000_000 and max(sizes) < 5_000_000
