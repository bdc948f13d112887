"""The snowflake load on made-up offers, against its rules written out in plain Python.

The offers are made up for the test: repeated keys whose later offers change or
clear an attribute, NULL keys, a rejected offer and a tuple-text name.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pintscope import schemas
from pintscope.plans import snowflake as S

LOADED_AT = dt.datetime(2024, 9, 30, 12, 0, 0)


def _attrs(**kv):
    return [{"label": k, "value": v} for k, v in kv.items()]


# seq, name, quantity, unit, price, currency, reseller, zipcode, alcohol_content, attrs
OFFERS = [
    (1, "Talbräu Pils", "0.5", "l", "1.29", "€", "Hoffmann", "15831", "4.9", _attrs(Marke="Talbräu", Gebinde="Glas")),
    (2, "Talbräu Pils", "0.5", "l", "1.19", "€", "Hoffmann", "15832", None, _attrs(Marke="Talbräu", Pfand="Mehrweg")),
    (3, "Neu Hell", "6.0", "L", "5.99", "$", "Banach", "45356", "5.0", None),
    (4, "Neu Hell", "x", "L", "5.99", "$", "Banach", "45356", "5.1", _attrs(Marke="Neu")),
    (5, "('Alt',)", "1.0", "", "2.49", "", "Banach", None, "4.0", _attrs(Gebinde="Dose")),
    (6, None, "1.0", "l", "2.49", "€", "Lidl", "online", None, None),
]


def _offers(spark):
    rows = [(seq, seq, "x", name, qty, unit, price, cur, "2024-09-21", seller, zipcode, abv, f"u{seq}", attrs)
            for seq, name, qty, unit, price, cur, seller, zipcode, abv, attrs in OFFERS]
    return spark.createDataFrame(rows, schemas.OFFER_ROWS)


def _expected_dimension(key_of, attrs_of=lambda o: ()):
    """Row-at-a-time upsert: insert on first sight, overwrite the attributes on every later offer."""
    table, order = {}, []
    for offer in sorted(OFFERS, key=lambda o: o[0]):
        key = key_of(offer)
        if key is None:
            continue
        if key not in table:
            order.append(key)
        table[key] = attrs_of(offer)
    return order, table


def test_dimensions_keep_first_order_and_latest_attributes(spark):
    result = S.load_snowflake(_offers(spark), LOADED_AT)
    attr = lambda o, label: {a["label"]: a["value"] for a in (o[9] or [])}.get(label)
    cases = [
        (result.currencies, "currency_code", "currency_id", lambda o: o[5] or None,
         lambda o: (S.CURRENCY_NAMES.get(o[5]),), ["currency_name"]),
        (result.units, "unit_name", "unit_id", lambda o: o[3] or None, lambda o: (), []),
        (result.suppliers, "supplier_name", "supplier_id", lambda o: o[6], lambda o: (o[7],), ["postal_code"]),
        (result.brands, "brand_name", "brand_id", lambda o: attr(o, "Marke"), lambda o: (), []),
        (result.materials, "material_name", "material_id", lambda o: attr(o, "Gebinde"), lambda o: (), []),
        (result.deposit_types, "deposit_type_name", "deposit_type_id", lambda o: attr(o, "Pfand"), lambda o: (), []),
    ]
    for df, key, id_col, key_of, attrs_of, attr_cols in cases:
        order, table = _expected_dimension(key_of, attrs_of)
        got = sorted(df.collect(), key=lambda r: r[id_col])
        assert [r[key] for r in got] == order, key
        assert len({r[id_col] for r in got}) == len(got)
        for r in got:
            assert tuple(r[c] for c in attr_cols) == table[r[key]], key


def test_beers_take_the_latest_abv_and_brand(spark):
    result = S.load_snowflake(_offers(spark), LOADED_AT)
    brands = {r["brand_name"]: r["brand_id"] for r in result.brands.collect()}
    beers = {r["name"]: r for r in result.beers.collect()}
    assert sorted(beers) == sorted(["Talbräu Pils", "Neu Hell", "('Alt',)"])
    assert beers["Talbräu Pils"]["alcohol_content"] is None, "the latest offer clears the ABV"
    assert beers["Talbräu Pils"]["brand_id"] == brands["Talbräu"]
    assert beers["Neu Hell"]["alcohol_content"] == Decimal("5.10")
    assert beers["Neu Hell"]["brand_id"] == brands["Neu"]
    assert beers["('Alt',)"]["brand_id"] is None


def test_facts_for_valid_offers_with_the_supplied_time(spark):
    result = S.load_snowflake(_offers(spark), LOADED_AT)
    beers = {r["beer_id"]: r["name"] for r in result.beers.collect()}
    units = {r["unit_id"]: r["unit_name"] for r in result.units.collect()}
    facts = {r["seq"]: r for r in result.beer_data.collect()}
    # Offer 4 has no number for its quantity and offer 6 no name: neither becomes a fact.
    assert sorted(facts) == [1, 2, 3, 5]
    assert {r["scrape_date"] for r in facts.values()} == {LOADED_AT}
    assert beers[facts[3]["beer_id"]] == "Neu Hell" and units[facts[3]["unit_id"]] == "L"
    assert facts[5]["unit_id"] is None and facts[5]["currency_id"] is None and facts[5]["deposit_type_id"] is None
    assert facts[2]["price"] == Decimal("1.19") and facts[2]["quantity"] == Decimal("0.50")


def test_a_second_load_keeps_ids_and_updates_attributes(spark):
    offers = _offers(spark)
    first = S.load_snowflake(offers.where("seq <= 2"), LOADED_AT).tables()
    second = S.load_snowflake(offers.where("seq > 2"), LOADED_AT, existing=first).tables()
    whole = S.load_snowflake(offers, LOADED_AT).tables()
    for name in S.DIMENSIONS:
        id_col, key = whole[name].columns[:2]
        old, new, want = ({r[key]: r for r in t[name].collect()} for t in (first, second, whole))
        assert {k: new[k][id_col] for k in old} == {k: r[id_col] for k, r in old.items()}, name
        assert len({r[id_col] for r in new.values()}) == len(new)
        plain = lambda rows: {k: [v for c, v in r.asDict().items() if not c.endswith("_id")] for k, r in rows.items()}
        assert plain(new) == plain(want), name
    assert second["beer_data"].where("beer_id IS NULL").count() == 0
