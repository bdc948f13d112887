"""Text rules on made-up shop strings, including the awkward shapes stores print."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

from pintscope.plans import crawl as C
from pintscope.plans import offers as O

NBSP = " "


def _exports(spark, quantities, units=None, names=None):
    units = units or ["l"] * len(quantities)
    names = names or ["Talbräu"] * len(quantities)
    rows = [("f/banach_exports/banach_20240821.csv", i + 2, n, q, u) for i, (q, u, n) in
            enumerate(zip(quantities, units, names))]
    schema = "file_name string, line_no int, name string, quantity string, unit string"
    return spark.createDataFrame(rows, schema)


def test_packs_multiply_every_factor(spark):
    quantities = ["20 x 0,5", "4 x 6 x 0,33", "6x0,33", "0,33", "1", f"{NBSP}24 × 0.33 ", "2X0,5", "k.A.", "",
                  None, "0,5 l", "1.5.2"]
    got = O.normalize_packs(_exports(spark, quantities, units=[" L "] * len(quantities))).orderBy("line_no").collect()
    want = [(Decimal("10.00"), 20), (Decimal("7.92"), 24), (Decimal("1.98"), 6), (Decimal("0.33"), 1),
            (Decimal("1.00"), 1), (Decimal("7.92"), 24), (Decimal("1.00"), 2), (None, None), (None, None),
            (None, None), (None, None), (None, None)]
    assert [(r["quantity"], r["pack_count"]) for r in got] == want
    assert {r["unit"] for r in got} == {"L"}


def test_repair_encoding_maps_four_characters_once(spark):
    names = ["Kˆnig Pils", "Weiﬂbier", "M‰rzen", "Br¸derle", "plain ˆﬂ‰¸", None]
    got = [r["name"] for r in O.repair_encoding(_exports(spark, ["1"] * 6, names=names)).orderBy("line_no").collect()]
    assert got == ["König Pils", "Weißbier", "Märzen", "Brüderle", "plain ößäü", None]


def test_abv_from_text(spark):
    texts = ["4.9", "5,2 % vol", "Alkoholfrei", "alkohol frei", "ALKOHOL  FREI!", "0.0", "abc", None, "1000", "4.995"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, alcohol_content string")
    got = [r["abv"] for r in O.normalize_abv(rows).orderBy("seq").collect()]
    assert got == [Decimal("4.90"), Decimal("5.20"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), None, None, None, Decimal("5.00")]


def test_generic_price_rule(spark):
    cases = [("1,29", "€", Decimal("1.29"), "€"), ("1.29", "$", Decimal("1.29"), "$"),
             (f"12,99{NBSP}€", None, Decimal("12.99"), "€"), ("1.234,50", "", Decimal("1234.50"), None),
             ("Out of stock", "", None, None), (None, "€", None, "€"), ("£3", "€", Decimal("3.00"), "£"),
             ("1.2345", "€", None, "€"), ("12", "€", Decimal("12.00"), "€")]
    rows = spark.createDataFrame([(i, p, c) for i, (p, c, _, _) in enumerate(cases)],
                                 "seq long, price string, currency string")
    got = O.normalize_prices(rows).orderBy("seq").collect()
    assert [(r["amount"], r["currency"], r["parsed"]) for r in got] == [
        (a, c, a is not None) for _, _, a, c in cases]


def test_stock_flag(spark):
    rows = spark.createDataFrame([(1, " Out of Stock ", ""), (2, "1,29", "€"), (3, None, None)],
                                 "seq long, price string, currency string")
    got = [tuple(r) for r in O.flag_stock(rows).orderBy("seq").collect()]
    assert got == [(1, False, None, None), (2, True, "1,29", "€"), (3, True, None, None)]


def test_title_rule(spark):
    titles = ["Talbräu Gold 6x0,33l", "Talbräu 20x0,5 MW", "Talbräu 6x 0,33l", "Kellerbier 0,5", "Ohne Angabe",
              None]
    rows = spark.createDataFrame([(1, i, t, None) for i, t in enumerate(titles)],
                                 T.StructType([T.StructField("page_id", T.LongType()),
                                               T.StructField("pos", T.IntegerType()),
                                               T.StructField("title", T.StringType()),
                                               T.StructField("price_text", T.StringType())]))
    got = [(r["name"], r["quantity"], r["unit"]) for r in C.split_titles(rows).orderBy("pos").collect()]
    assert got == [("Talbräu Gold", Decimal("1.98"), "l"), ("Talbräu", Decimal("10.00"), "l"),
                   ("Talbräu", Decimal("6.00"), "x"), ("Kellerbier", Decimal("0.50"), "l"),
                   ("Ohne Angabe", Decimal("0.00"), "k.A."), (None, None, None)]


def test_name_rules_match_plain_regex(spark):
    import re

    from pintscope.functions import text as X

    prefix = r"^[^\d\s]+(?:\s[^\d\s]+)*"
    cut = r"\d+(?:[.,]\d+)?\s*(ml|l)|(\d+\s*x\s*\d+(?:[.,]\d+)?\s*(ml|l)).*$"
    keg = [r"^\d+.*?(Bierfass|Bierfässer)\s*", r"\s+\d+\s*L.*$", r", Bierfass.*$", r" mit Zapfhahn.*$"]

    def want(title):
        if title is None:
            return None, None, None
        p = re.match(prefix, title)
        m = re.search(cut, title, re.I)
        k = title
        for step in keg:
            k = re.sub(step, "", k, flags=re.I)
        return (p.group(0) if p and p.group(0) else None,
                (title[:m.start()] if m else title).strip("- "),
                k.strip())

    titles = ["Talbräu Pils 0,5l", "Talbräu Pils 0,0% alkoholfrei", "Kronen Export - 20 x 0,5 L", "1664 Lager 0,33l",
              "5 Liter Bierfass Talbräu Hell mit Zapfhahn", "Partyfass 30 L Frischebier", "Talbräu Hell, Bierfass 5l",
              "2 Bierfässer Dunkel", "-Hopfenblüte 330 ml-", " leading space", "", None, "Nur Text"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, t string")
    got = [(r[0], r[1], r[2]) for r in df.select(X.name_prefix("t"), X.name_cut("t"), X.name_keg("t"), "i")
           .orderBy("i").collect()]
    assert got == [want(t) for t in titles]
