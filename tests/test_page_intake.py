"""Refetched pages: only changed offers pass, whatever the order and the batches in which pages arrive."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict

from pintscope import jobs, schemas
from pintscope.streaming.pages import read_changed_pages, start_page_intake

START = dt.datetime(2024, 8, 1, 9)
PAGE = '<h1>Talbräu Hell {name}</h1><div class="product-property__base-price"><span class="product-property__value">{price} je l</span></div>'


def fetches(rng, count=160):
    """Made-up refetches of eight pages over 90 days: price 0 stands for a page without an offer."""
    rows = []
    for i in range(count):
        price, at = rng.choice([0, 0.87, 0.87, 0.99]), START + dt.timedelta(hours=rng.randrange(90 * 24))
        html = PAGE.format(name="0,5l", price=price) if price else "<p>sold out"
        url, zipcode = rng.choice([(f"https://netto.example/p/{rng.randrange(4)}", None), ("https://netto.example/p/0", "22159")])
        rows.append((i, "netto", "product", url, zipcode, at, at, html, price))
    return rows


def expected(rows):
    pages, want = defaultdict(list), {}
    for r in rows:
        if r[8]:
            pages[r[3], r[4]].append((r[5], r[0], r[8]))
    for seen in pages.values():
        last = None
        for at, page, price in sorted(seen):
            recent = last is not None and at - last[0] <= dt.timedelta(30)
            if not recent or last[2] != price:
                want[page] = last[1] if recent else None
            last = (at, page, price)
    return want


def test_changed_pages_do_not_depend_on_arrival_batches_or_restarts(spark):
    rng = random.Random(6)
    rows = fetches(rng)
    want = expected(rows)
    assert any(v is None for v in want.values()) and any(v is not None for v in want.values())
    for cuts in ([160], [40, 41, 130, 160]):
        rng.shuffle(rows)
        root, begin = tempfile.mkdtemp(prefix="intake-"), 0
        for end in cuts:
            part = spark.createDataFrame([r[:8] for r in rows[begin:end]], schemas.SHOP_PAGES)
            part.coalesce(1).write.mode("append").parquet(f"{root}/source")
            start_page_intake(spark, f"{root}/source", f"{root}/pages", f"{root}/checkpoint").awaitTermination()
            begin = end
        got = read_changed_pages(spark, f"{root}/pages").collect()
        assert {r["page_id"]: r["previous_page_id"] for r in got} == want and len(got) == len(want)
        assert all(r["n_offers"] == 1 for r in got)


def test_stored_pages(spark, data_root):
    location = f"{data_root}/sf0.001"
    got = jobs.changed_pages(spark, location).collect()
    with_offers = {r["page_id"] for r in jobs.extract_offers(spark, location).select("page_id").distinct().collect()}
    assert got and {r["page_id"] for r in got} <= with_offers
