"""Linking spellings, matching brands and merging repeated rows, on names made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from pintscope import schemas
from pintscope.plans import products as B
from pintscope.sources.tables import read_catalog

MAKERS = ["Talbräu", "Brauhaus Lerchenfeld", "Öhringsberg", "Steinbrücker", "Sankt Odulf", "Weißenau"]
STYLES = ["Pils", "Helles", "Dunkel", "Weißbier", "Kölsch Art", "India Pale Ale", "Export", "Landbier", "Lager"]
KINDS = ["", " Mild", " Herb", " Gold", " Spezial", " Naturtrüb"]


def written_out(name):
    return name.replace("ä", "ae").replace("ö", "oe").replace("ü", "ue").replace("Ö", "Oe").replace("ß", "ss")


def typo(rng, name):
    at = rng.randrange(2, len(name) - 1)
    return name[:at] + rng.choice(["", name[at] * 2, "q"]) + name[at + 1 :]


def test_spellings_share_a_product_and_others_do_not(spark):
    rng = random.Random(5)
    rows, truth = [], {}
    for maker in MAKERS:
        for style in STYLES:
            for kind in KINDS:
                name = f"{maker} {style}{kind}"
                spellings = [name, name.upper(), written_out(name), name.replace(" ", "  ") + " ", name.replace(" ", "-"), typo(rng, name)]
                for spelling in spellings + [spellings[0]]:
                    truth[len(rows)] = name
                    rows.append((len(rows), spelling, None))
    got = {r["beer_id"]: r["product_id"] for r in B.link_products(spark.createDataFrame(rows, schemas.BEERS)).collect()}
    assert got.keys() == truth.keys()
    products, names = defaultdict(set), defaultdict(set)
    for beer, product in got.items():
        products[truth[beer]].add(product)
        names[product].add(truth[beer])
    assert all(len(n) == 1 for n in names.values()), "different beers were linked"
    assert sum(len(p) == 1 for p in products.values()) >= 0.98 * len(products)
    assert all(product == min(b for b in got if got[b] == product) for product in set(got.values()))


def test_packs_and_strengths_stay_apart(spark):
    same = [("Talbräu Pils 0,5l", "4.9"), ("TALBRÄU PILSENER 500 ml", None), ("Talbraeu Pils 0.5 L", "5.0")]
    other = [("Talbräu Pils 20x0,5l", "4.9"), ("Talbräu Pils 0,33l", "4.9"), ("Talbräu Pils 0,5l", "7.2"), ("Talbräu Pils 0,0% 0,5l", "0.0"), ("", None), ("12", None), (None, None)]
    rows = [(i, name, abv) for i, (name, abv) in enumerate(same + other)]
    beers = spark.createDataFrame(rows, "beer_id bigint, name string, abv string").selectExpr("beer_id", "name", "CAST(abv AS decimal(5,2)) AS alcohol_percentage")
    got = {r["beer_id"]: r["product_id"] for r in B.link_products(beers).collect()}
    assert got == {0: 0, 1: 0, 2: 0, **{i: i for i in range(3, 10)}}
    assert B.link_products(beers.limit(0)).count() == 0


def test_brands_equal_brute_force(spark):
    beers = [(1, "TALBRÄU  Pils", None), (2, "Talbräuer Pils", None), (3, "Talbräu", None), (4, " talbräu gold hell", None), (5, "", None), (6, None, None), (7, "Gold", None)]
    brands = [(9, "Talbräu", 1), (8, "talbräu ", 2), (3, "Talbräu Gold", 3), (None, "Gold", 4), (5, " ", 5), (6, None, 6), (9, "Talbräu", 1)]
    plain = lambda text: " ".join((text or "").lower().split())
    want = {}
    for beer, name, _ in beers:
        fits = [(-len(plain(b)), i) for i, b, _ in brands if i is not None and plain(b) and f"{plain(name)} ".startswith(f"{plain(b)} ")]
        want |= {beer: min(fits)[1]} if fits else {}
    got = B.match_brands(spark.createDataFrame(beers, schemas.BEERS), spark.createDataFrame(brands, schemas.BEERBRANDS))
    assert {r["beer_id"]: r["brand_id"] for r in got.collect()} == want == {1: 8, 3: 8, 4: 3}
    assert B.match_brands(spark.createDataFrame(beers, schemas.BEERS), spark.createDataFrame([], schemas.BEERBRANDS)).count() == 0


def test_a_merged_catalogue_has_no_repeats_and_stays_as_it_is(spark, data_root):
    once = B.consolidate_catalog(read_catalog(spark, f"{data_root}/odd"))
    for name, key in (("beers", ["name"]), ("formats", ["beer_id", "quantity", "unit"]), ("resellers", ["reseller_name", "zipcode"])):
        assert once[name].groupBy(*key).count().where("count > 1").count() == 0
    twice = B.consolidate_catalog(once)
    for name in ("beers", "formats", "resellers", "prices"):
        rows = sorted(map(str, once[name].collect()))
        assert rows and rows == sorted(map(str, twice[name].collect()))
