"""Link, postcode, stamp and breadcrumb jobs on small made-up pages, checked against plain rules."""

from __future__ import annotations

import datetime as dt

from pintscope import schemas
from pintscope.plans import crawl as C

DAY = dt.datetime(2024, 9, 21, 8, 30)

# Made-up markup in the shapes the shops use; some of it is deliberately broken.
NEXT = '<div class="pager"><a title="Nächste Seite" href="?p={n}">weiter</a></div>'
EMPTY = '<div class="message empty">Keine Artikel</div><a title="Nächste Seite" href="?p=9">weiter</a>'
RED = '<div class="box infotext red">Wir liefern leider nicht</div>'
SERVED = '<div class="box infotext">Wir liefern zu Ihnen</div>'
SUBCATS = ('<ul><li class="subCategory"><a href="/bier/pils">Pils</a></li>'
           '<li class="subCategory"><a href="https://shop.example/bier/hell">Hell</a></li>'
           '<li><a href="/wein">Wein</a></li><li class="subCategory"><a href="/bier/pils">Pils</a>')
STORE = '<div class="brandbar-popover-store-address">Großmarkt, Kornstraße 12, 28201 Bremen</div>'
CRUMBS = '<nav class="lr-breadcrumbs">Getränke / Bier / Pils</nav><nav class="lr-breadcrumbs">Wein</nav>'


def _pages(spark, rows):
    full = [(i + 1, site, kind, url, zipcode, fetched, fetched, html)
            for i, (site, kind, url, zipcode, fetched, html) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SHOP_PAGES)


def test_next_pages_follow_the_next_link_and_stop(spark):
    pages = _pages(spark, [
        ("banach", "listing", "https://www.banach.example/bier/?p=1", None, DAY, NEXT.format(n=2)),
        ("banach", "listing", "https://www.banach.example/bier/?p=7", None, DAY, EMPTY),
        ("kaufland", "listing", "https://www.kaufland.example/bier/?p=10", None, DAY, NEXT.format(n=11)),
        ("kaufland", "listing", "https://www.kaufland.example/bier/?p=9", None, DAY, NEXT.format(n=10)),
        ("hoffmann", "listing", "https://www.hoffmann.example/bier", None, DAY, "<p>keine Links</p>"),
        ("hoffmann", "listing", "https://www.hoffmann.example/bier", None, DAY, None),
    ])
    got = {r["page_id"]: (r["site"], r["next_url"], r["page_no"]) for r in C.next_pages(pages).collect()}
    assert got == {1: ("banach", "https://www.banach.example/bier/?p=2", 2),
                   4: ("kaufland", "https://www.kaufland.example/bier/?p=10", 10)}


def test_product_links_stay_on_the_listing_domain(spark):
    html = ('<a href="/p/1">a</a><a href="/p/1">again</a><a href="https://cdn.shop.example/p/2?x=1">b</a>'
            '<a href="https://other.example/p/3">c</a><a href="/c/4">d</a><a href="https://shop.example.evil/p/5">e</a>')
    pages = _pages(spark, [("netto", "listing", "https://shop.example/bier", None, DAY, html)])
    got = sorted((r["site"], r["url"]) for r in C.product_links(pages).collect())
    assert got == [("netto", "https://cdn.shop.example/p/2?x=1"), ("netto", "https://shop.example/p/1")]


def test_coverage_grid_pairs_first_postcodes_with_categories(spark):
    pages = _pages(spark, [("rewe", "zip_check", "https://shop.example/bier/", "10115", DAY, SUBCATS)])
    rows = spark.createDataFrame([(5, "20095", None), (1, " 10115 ", None), (2, "", None), (3, "10115", None),
                                  (4, "80331", None), (6, None, None)], schemas.POSTCODE_ROWS)
    got = sorted((r["pos"], r["zipcode"], r["category_url"]) for r in C.coverage_grid(pages, rows, limit=2).collect())
    cats = ["https://shop.example/bier/hell", "https://shop.example/bier/pils"]
    assert got == [(1, "10115", c) for c in cats] + [(2, "80331", c) for c in cats]


def test_store_postcodes_and_stamps(spark):
    pages = _pages(spark, [
        ("metro", "product", "https://metro.example/p/1", None, DAY, STORE),
        ("metro", "product", "https://metro.example/p/2", None, DAY, "<div>kein Markt</div>"),
        ("rewe", "product", "https://rewe.example/p/3", "50667", DAY, CRUMBS),
        ("banach", "product", "https://banach.example/p/4", None, DAY, "<h1>x</h1>"),
        ("netto", "listing", "https://netto.example/bier", None, DAY, "<a href='/p/5'>y</a>"),
    ])
    stores = {r["page_id"]: r["store_zipcode"] for r in C.store_zipcodes(pages).collect()}
    assert stores == {1: "28201", 2: None}
    stamps = {r["page_id"]: (str(r["date"]), r["reseller"], r["zipcode"]) for r in C.stamp_offers(pages).collect()}
    assert stamps == {1: ("2024-09-21", "Metro", "28201"), 2: ("2024-09-21", "Metro", None),
                      3: ("2024-09-21", "Rewe", "50667"), 4: ("2024-09-21", "Banach", "45356")}


def test_breadcrumb_filter_is_case_sensitive(spark):
    pages = _pages(spark, [
        ("rewe", "product", "https://rewe.example/p/1", "50667", DAY, CRUMBS),
        ("rewe", "product", "https://rewe.example/p/2", "50667", DAY, '<nav class="lr-breadcrumbs">Craftbier</nav>'),
        ("rewe", "product", "https://rewe.example/p/3", "50667", DAY, '<nav class="lr-breadcrumbs">bierähnlich</nav>'),
        ("rewe", "product", "https://rewe.example/p/4", "50667", DAY, None),
        ("rewe", "product", "https://rewe.example/p/5", "50667", DAY, '<nav class="crumbs">Bier</nav>'),
    ])
    assert sorted(r["page_id"] for r in C.filter_category(pages).collect()) == [1]
