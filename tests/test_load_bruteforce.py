"""The set-based load against a row-at-a-time get-or-insert written out in plain Python.

The offers and the starting catalogue are made up for the test; they carry the
awkward cases: repeated and case-variant names, 'l' against 'L', NULL and ''
postcodes, comma decimals, bad dates, over-long names and rejections at every
stage.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pintscope import schemas
from pintscope.plans import load as L

BEERS = [(1, "Talbräu Pils", Decimal("4.90")), (5, "talbräu pils", None), (7, "Talbräu Pils", Decimal("5.00"))]
FORMATS = [(10, 1, Decimal("0.50"), "l"), (11, 1, Decimal("0.50"), "L"), (12, None, Decimal("1.00"), "l")]
RESELLERS = [(3, "Rewe", "12345"), (4, "Rewe", None), (6, "Rewe", "")]
PRICES = [(100, 1, 10, 3, Decimal("1.29"), "€", dt.date(2024, 9, 21), "https://shop.example/p/1")]

# seq, name, quantity, unit, price, currency, date, reseller, zipcode, alcohol_content, url
OFFERS = [
    (1, "Talbräu Pils", "0.5", "l", "1.29", "€", "2024-09-21", "Rewe", "12345", "4.9", "u1"),
    (2, "Neu Hell", "330.0", "ml", "0.99", "€", "2024-09-21 10:00:00.123456", "Rewe", None, None, "u2"),
    (3, "Neu Hell", "330.0", "ml", "0.99", "€", "2024-09-21", "Rewe", None, "5.0", "u2"),
    (4, "Neu Hell", "0.5", "L", "Out of stock", "", "2024-09-22", "Flink", "online", "5.0", "u3"),
    (5, None, "0.5", "l", "1.00", "€", "2024-09-22", "Lidl", "online", "4.0", "u4"),
    (6, "Dunkel", "abc", "l", "1.00", "€", "2024-09-22", "Lidl", "", "5.1", "u5"),
    (7, "Dunkel", "0.5", "l", "1,29", "€", "2024-09-22", "Lidl", "", "5.2", "u6"),
    (8, "Dunkel ", "0.5", "l", "2.00", "€", "22/09/2024", "Lidl", "", "5.3", "u7"),
    (9, "Talbräu Pils", "0.505", "l", "1.30", "€", None, "Rewe", "", "4.9", "u9"),
    (10, "X" * 256, "0.5", "l", "1.00", "€", "2024-09-23", "Rewe", "", "4.9", "u10"),
    (11, "Neu Hell", "330.0", "ml", "0.99", "€", "2024-09-21", "Rewe", None, "5.0", "u2"),
    (12, "Rauch", "6x0.5", "l", "9.99", "$", "2024-09-24", "Banach", "45356", "abc", "u12"),
    (13, "Rauch", "3.00", "l", "9.99", "$", "2024-09-24", "Banach", "45356", "6.5", "u13"),
]
FIELDS = ["seq", "name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode", "alcohol_content",
          "url"]
LIMITS = {"name": 255, "unit": 50, "reseller": 255, "zipcode": 20, "currency": 10, "url": 2000}
REQUIRED = {"name", "quantity", "unit", "reseller", "price", "currency", "url"}
STAGES = [("beer", ["name", "alcohol_content"]), ("format", ["quantity", "unit"]),
          ("reseller", ["reseller", "zipcode"]), ("price", ["price", "currency", "date", "url"])]


def _number(text, bound):
    if text is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None, False
    value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return (value, True) if abs(value) < bound else (None, False)


def validate(offer: dict) -> tuple[dict, str | None]:
    typed, ok = {}, {}
    for f in FIELDS[1:]:
        v = offer[f]
        if f in ("quantity", "price"):
            typed[f], ok[f] = _number(v, Decimal(10) ** 8)
        elif f == "alcohol_content":
            typed[f], ok[f] = _number(v, Decimal(10) ** 3)
        elif f == "date":
            m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?", v) if v is not None else None
            typed[f] = dt.date.fromisoformat(m.group(1)) if m else None
            ok[f] = v is None or m is not None
        else:
            ok[f] = v is None or len(v) <= LIMITS[f]
            typed[f] = v if ok[f] else None
        if f in REQUIRED and v is None:
            ok[f] = False
    stage = next((s for s, fs in STAGES if not all(ok[f] for f in fs)), None)
    return typed, stage


def brute_force_load():
    """Get-or-insert one offer at a time, the way a row-by-row loader would."""
    beers, formats, resellers = list(BEERS), list(FORMATS), list(RESELLERS)
    prices = list(PRICES)
    ids = {}
    order = [s for s, _ in STAGES]
    for row in sorted(OFFERS):
        offer = dict(zip(FIELDS, row))
        typed, stage = validate(offer)
        reach = len(order) if stage is None else order.index(stage)
        beer_id = format_id = reseller_id = price_id = None
        if reach > 0:
            hits = [b[0] for b in beers if b[1] == typed["name"]]
            if not hits:
                beers.append((max(b[0] for b in beers) + 1, typed["name"], typed["alcohol_content"]))
                hits = [beers[-1][0]]
            beer_id = min(hits)
        if reach > 1:
            key = (beer_id, typed["quantity"], typed["unit"])
            hits = [f[0] for f in formats if (f[1], f[2], f[3]) == key]
            if not hits:
                formats.append((max(f[0] for f in formats) + 1, *key))
                hits = [formats[-1][0]]
            format_id = min(hits)
        if reach > 2:
            key = (typed["reseller"], typed["zipcode"])
            hits = [r[0] for r in resellers if (r[1], r[2]) == key]
            if not hits:
                resellers.append((max(r[0] for r in resellers) + 1, *key))
                hits = [resellers[-1][0]]
            reseller_id = min(hits)
        if reach > 3:
            price_id = max(p[0] for p in prices) + 1
            prices.append((price_id, beer_id, format_id, reseller_id, typed["price"], typed["currency"],
                           typed["date"], typed["url"]))
        ids[offer["seq"]] = (beer_id, format_id, reseller_id, price_id)
    return beers, formats, resellers, prices, ids


def _catalog(spark):
    return {
        "beers": spark.createDataFrame(BEERS, schemas.BEERS),
        "formats": spark.createDataFrame(FORMATS, schemas.FORMATS),
        "resellers": spark.createDataFrame(RESELLERS, schemas.RESELLERS),
        "prices": spark.createDataFrame(PRICES, schemas.PRICES),
    }


def _offers(spark):
    rows = [(r[0], None, "x", *r[1:], None) for r in OFFERS]
    return spark.createDataFrame(rows, schemas.OFFER_ROWS)


def _canonical(beers, formats, resellers, prices, ids):
    """Tables and per-offer ids with every id replaced by the row's key, so id values may differ."""
    beer_key = {b[0]: (b[1], b[2]) for b in beers}
    fmt_key = {f[0]: (beer_key.get(f[1]), f[2], f[3]) for f in formats}
    res_key = {r[0]: (r[1], r[2]) for r in resellers}
    price_key = {p[0]: (beer_key.get(p[1]), fmt_key.get(p[2]), res_key.get(p[3]), p[4], p[5], p[6], p[7])
                 for p in prices}
    per_offer = {seq: (beer_key.get(b), fmt_key.get(f), res_key.get(r), price_key.get(p))
                 for seq, (b, f, r, p) in ids.items()}
    return (sorted(map(repr, beer_key.values())), sorted(map(repr, fmt_key.values())),
            sorted(map(repr, res_key.values())), sorted(map(repr, price_key.values())), per_offer)


def test_validation_matches_plain_rules(spark):
    got = {r["seq"]: r for r in L.validate_offers(_offers(spark)).collect()}
    for row in OFFERS:
        typed, stage = validate(dict(zip(FIELDS, row)))
        r = got[row[0]]
        assert r["reject_stage"] == stage, row
        assert (r["reject_reason"] is None) == (stage is None)
        for f in FIELDS[1:]:
            assert r[f] == typed[f], (row[0], f, r[f], typed[f])


def test_load_matches_row_at_a_time(spark):
    result = L.load_offers(_catalog(spark), _offers(spark))
    got_ids = {r["seq"]: (r["beer_id"], r["format_id"], r["reseller_id"], r["price_id"]) for r in result.ids.collect()}
    got = _canonical([tuple(r) for r in result.beers.collect()], [tuple(r) for r in result.formats.collect()],
                     [tuple(r) for r in result.resellers.collect()], [tuple(r) for r in result.prices.collect()],
                     got_ids)
    assert got == _canonical(*brute_force_load())


def test_new_ids_follow_arrival_and_are_stable(spark):
    first = L.load_offers(_catalog(spark), _offers(spark))
    beers = sorted((r["beer_id"], r["name"]) for r in first.beers.where(F.col("beer_id") > 7).collect())
    assert [n for _, n in beers] == ["Neu Hell", "Dunkel", "Dunkel ", "Rauch"]
    again = L.load_offers(_catalog(spark), _offers(spark))
    assert sorted(map(tuple, again.ids.collect())) == sorted(map(tuple, first.ids.collect()))
    prices = [r["price_id"] for r in first.prices.orderBy("price_id").collect()]
    assert len(prices) == len(set(prices)) and min(p for p in prices if p != 100) > 100


def test_rejects_keep_stage_and_reason(spark):
    rejects = L.load_offers(_catalog(spark), _offers(spark)).rejects
    stages = {r["seq"]: r["reject_stage"] for r in rejects.collect()}
    assert stages == {4: "price", 5: "beer", 6: "format", 7: "price", 8: "price", 10: "beer", 12: "beer"}
