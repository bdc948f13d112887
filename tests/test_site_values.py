"""Names, packs, prices and alcohol of offers from made-up shop pages, with and without no-break spaces."""

from __future__ import annotations

import datetime as dt

import pytest

from pintscope import schemas
from pintscope.functions import html as H
from pintscope.functions import text as X
from pintscope.plans import crawl as C

FETCHED = dt.datetime(2024, 9, 21, 8, 30)
REWE = """<div class="lr-breadcrumbs">Getränke Bier</div><h1 class="pdpr-Title">Talbräu Hell {pack}</h1>
<div class="pdpr-Price__Price rs-qa-price">0,87 €</div><div class="rs-qa-price-base pdsr-Grammage">{pack}</div>
<div class="pdpr-Attribute">Alkoholgehalt 4,9 %</div>"""
METRO = """<h2>Talbräu Hell {pack}</h2><div class="mfcss_article-detail--price-breakdown">netto</div>
<div class="mfcss_article-detail--price-breakdown">0,87 €</div><div class="brandbar-popover-store-address">Allee 162<br>74830 Ort</div>
<table class="table table-responsive table-striped"><tr><td>Kopf</td></tr>{rows}<tr><td>Volumenprozente</td><td>{abv}</td></tr></table>"""
NETTO = """<h1>Talbräu Hell 0,5l</h1><div class="product-property__base-price"><span class="product-property__value">0.87 je l</span></div>"""
BANACH = """<h1 class="product--title">Neu
Talbräu Hell 20x0,5</h1><meta itemprop="price" content="15.99"><span class="price--content content--default">15,99 € *</span>
<div class="product--price price--unit">Inhalt: 20 Stück</div>
<div class="product--description"><p><strong>Frisch</strong><strong>4,9%</strong></p></div>"""


def pages(spark, site, *html):
    rows = [(i, site, "product", f"https://{site}.example/p/{i}", "22159", FETCHED, FETCHED, h) for i, h in enumerate(html)]
    return spark.createDataFrame(rows, schemas.SHOP_PAGES)


def offers(spark, site, *html):
    rows = C.site_offers(pages(spark, site, *html), site).orderBy("page_id").collect()
    number = lambda v: None if v is None else float(v)
    return [(r["name"], number(r["quantity"]), r["unit"], number(r["price"]), r["currency"], number(r["alcohol_content"])) for r in rows]


@pytest.mark.parametrize("space", [" ", " "])
def test_rewe_and_metro_values(spark, space):
    fill = lambda page, **parts: page.format(**parts).replace(" €", f"{space}€").replace("Hell ", f"Hell{space}")
    want = ("Talbräu Hell", 0.5, "l", 0.87, "€")
    got = offers(spark, "rewe", fill(REWE, pack=f"0,5{space}l"), fill(REWE, pack="4x6x0,33l"))
    assert got == [(*want, 4.9), ("Talbräu Hell 4x", 1.32, "l", 0.87, "€", 4.9)]
    many = "<tr><td>x</td></tr>" * 1001
    got = offers(spark, "metro", fill(METRO, pack=f"0,5{space}l", abv="4.9", rows=many), fill(METRO, pack="0,5l", abv="4,9", rows=""))
    assert got == [(*want, 4.9), (*want, None)]


def test_netto_and_banach_values(spark):
    assert offers(spark, "netto", NETTO) == [("Talbräu Hell", 1.0, "L", 0.87, "€", None)]
    assert offers(spark, "banach", BANACH) == [("Talbräu Hell", 20.0, "Stück", 15.99, "€", 4.9)]


def test_store_postcode_is_set_apart_from_the_street(spark):
    metro = pages(spark, "metro", METRO.format(pack="", abv="", rows=""))
    assert C.store_zipcodes(metro).first()["store_zipcode"] == "74830"


def test_pages_with_over_a_thousand_cards_and_variants(spark):
    variant = '<div data-testid="KkvSok_oKKBlcW0k_i_c3"><span class="amount_description">0,5L</span></div>'
    card = lambda n: f'<div class="product"><h3>Talbräu</h3>{variant * n}</div>'
    rows = C.extract_offers(pages(spark, "flaschenpost", card(1001) + card(1) * 1001), ["rewe", "flaschenpost"]).collect()
    assert sorted(r["pos"] for r in rows) == list(range(2002)) and len({r["seq"] for r in rows}) == 2002


def test_deep_and_nested_markup():
    root = H.parse("<div>" * 3000 + "deep")
    assert root.text() == "deep" and H.outer_html(root.children[0]).endswith("</div>")
    root = H.parse('<ul><li class="top">a<ul><li>b<li>c</ul><a href="#">d</a></li></ul><table><tr><td class="t">x<table><tr><td>y</table>z')
    assert H.select_one(root, ".top").text() == "a b c d" and H.select_one(root, ".t").text() == "x y z"


def test_url_parts_and_long_numbers(spark):
    urls = ["https://Shop.example/p/pils 6x0,33", "http://u@a.example:80/x?q=a|b&p=11#p=3", "no url", "https://[x/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r) for r in df.select(X.url_host("url"), X.url_path("url"), X.url_parameter("url", "p")).collect()]
    assert got[:3] == [("shop.example", "/p/pils 6x0,33", None), ("a.example", "/x", "11"), (None, "no url", None)]
    text = spark.createDataFrame([("12345678901234567890 x 0,5",), ("99999999999999 x 99999999999999 x 9",), ("4 x 0,5",)], "t string")
    assert [None if r[0] is None else float(r[0]) for r in text.select(X.number_product("t")[0]).collect()] == [None, None, 2.0]
    assert text.select(*X.title_split("t")).count() == 3
    lines = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] is None for r in lines.select(X.plain_decimal("t")).collect()] == [True, False]


def test_attribute_lists(spark):
    pair = lambda label, value: f'<div class="type">{label}</div><div class="product-attribute-value"><span>{value}</span></div>'
    box = lambda inner: f'<div class="type">Marke</div><div class="product-info-attribute-container">{inner}</div>'
    html = [box(pair("Marke", "Tal&amp;Bräu") + pair("Pfand&nbsp;", " 3,10 € ") + pair("Marke", "Neu")),
            box(pair("", "Glas") + pair("Gebinde", "Dose")), box(pair(" ", "Glas") + pair("Gebinde", "Dose")), box(""), "", None]
    got = [r["attributes"] for r in C.page_attributes(pages(spark, "hoffmann", *html)).orderBy("page_id").collect()]
    assert got == [{"Marke": "Neu", "Pfand": "3,10 €"}, {"Gebinde": "Glas"}, {"Gebinde": "Dose"}, {}, None, None]


def test_offers_of_all_sites_come_from_one_scan_without_joins(spark):
    plan = C.extract_offers(pages(spark, "netto", NETTO))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and plan.count("MapInPandas") == 1


# One made-up page per site, with its offer: name, quantity, unit, price, currency, alcohol content.
HOFFMANN = """<span class="base">Talbräu Hell 20x0,5</span><span class="price">15,99&nbsp;€</span>
<div class="product-attribute product-attribute-m29"><div><span>{pack}</span></div></div>
<div class="product-attribute-logistikdetails">Alkoholgehalt: 4.9 %</div>"""
VARIANT = """<div class="product"><h3>Talbräu Hell</h3><div data-testid="KkvSok_oKKBlcW0k_i_c3"><span class="amount_description">{amount}</span>{price}</div></div>"""
EXPECTED = {
    "biertaxi": ("""<div class="my-article-wrapper"><h1>Talbräu Hell 20x0.5</h1><span class="price-now">15.99€ inkl.</span>
        <span class="info package">20 x 0.5l Glas</span></div><table class="table table-striped"><tr><td>Alkohol</td><td>4.9%</td></tr></table>""",
                 [("Talbräu Hell", 10.0, "l", 15.99, "€", 4.9)]),
    "durstquelle": ("""<h1 class="page-title"><span class="base">Talbräu Hell 20x0,5l</span></h1><span class="price">15,99&nbsp;€</span>""",
                    [("Talbräu Hell", 10.0, "l", 15.99, "€", None)]),
    "edeka24": ("<h1>Talbräu Hell</h1><div>1,29 €</div><p><strong>Alkoholgehalt:</strong> 4.9% vol</p>",
                [("Talbräu Hell", 1.0, "L", 1.29, "€", 4.9)]),
    "hoffmann": (HOFFMANN.format(pack="20x0.5 l"), [("Talbräu Hell", 10.0, "l", 15.99, "€", 4.9)]),
    "kaufland": ("""<div class="above-the-fold__title-container"><h1 title="Talbräu Hell 0,5l">x</h1></div><span class="rd-price-information__price">1.29 €</span>""",
                 [("Talbräu Hell", 1.0, "L", 1.29, "€", None)]),
    "lidl": ("""<h1 class="keyfacts__title">Talbräu Hell 20 x</h1><div class="m-price__price">15,99*</div>
        <ul><li class="wine bottlesize"><span>5-l</span></li><li class="wine alcoholiccontent"><span>4,9 % Vol</span></li></ul>""",
             [("Talbräu Hell 20 x", 100.0, "l", 15.99, "€", 4.9)]),
    "flaschenpost": (VARIANT.format(amount="20 x 0,5L (Glas)", price='<span data-testid="1720R6AKvkZb8WVvy4iDi">15,99 €</span>') + VARIANT.format(amount="Kiste", price=""),
                     [("Talbräu Hell", 10.0, "L", 15.99, "€", None), ("Talbräu Hell", 0.0, "", None, "", None)]),
}


@pytest.mark.parametrize("site", list(EXPECTED))
def test_values_of_each_site(spark, site):
    page, want = EXPECTED[site]
    assert offers(spark, site, page) == want


def test_a_size_without_a_count_is_no_pack(spark):
    assert offers(spark, "hoffmann", HOFFMANN.format(pack="500.0 ml"), HOFFMANN.format(pack="")) == []


def test_raw_fields_of_a_page(spark):
    page = EXPECTED["kaufland"][0]
    got = C.page_fields(pages(spark, "kaufland", page, None)).collect()
    assert [(r["page_id"], r["title"], r["price"]) for r in got] == [(0, "Talbräu Hell 0,5l", "1.29 €")]
