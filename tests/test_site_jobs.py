"""Every site job over the stored pages, checked against each site's stated rules."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pintscope import jobs
from pintscope.plans.crawl import SITE_RESELLER, SITE_ZIPCODE

# Job name -> site code of the stored pages.
SITES = {"banach": "banach", "biertaxi": "biertaxi", "durstquelle": "durstquelle", "edeka": "edeka24",
         "hoffmann": "hoffmann", "kaufland": "kaufland", "netto": "netto", "lidl": "lidl", "metro": "metro",
         "rewe": "rewe", "flink": "flink", "flaschenpost": "flaschenpost"}
MANY_PER_PAGE = {"flink", "flaschenpost"}
NO_ABV = {"durstquelle", "kaufland", "flink", "flaschenpost"}
ONE_LITRE = {"edeka", "kaufland", "netto"}


@pytest.fixture(scope="module")
def location(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", list(SITES))
def test_site_offers_follow_the_site_rules(spark, location, job):
    site = SITES[job]
    offers = getattr(jobs, f"offers_{job}")(spark, location)
    pages = jobs.scan_pages(spark, location).where((F.col("site") == site) & (F.col("kind") == "product"))
    rows = offers.join(pages.select("page_id", F.col("url").alias("page_url"), "fetch_date",
                                    F.col("zipcode").alias("page_zip")), "page_id", "left").collect()
    assert rows, "the stored pages hold offers of every site"
    assert all(r["page_url"] is not None for r in rows), "every offer comes from a product page of its site"
    assert {r["reseller"] for r in rows} == {SITE_RESELLER[site]}
    assert all(r["date"] == r["fetch_date"] for r in rows), "the offer day is the fetch day"
    assert all(r["url"] == r["page_url"] for r in rows)
    keys = [(r["page_id"], r["pos"]) for r in rows]
    assert len(keys) == len(set(keys))
    if job not in MANY_PER_PAGE:
        assert len({r["page_id"] for r in rows}) == len(rows), "one offer per product page"
    if SITE_ZIPCODE[site] is not None:
        assert {r["zipcode"] for r in rows} == {SITE_ZIPCODE[site]}
    elif site in ("rewe", "flaschenpost"):
        assert all(r["zipcode"] == r["page_zip"] for r in rows), "the delivery postcode of the session"
    if job in NO_ABV:
        assert all(r["alcohol_content"] is None for r in rows)
    if job == "biertaxi":
        assert all(r["alcohol_content"] is not None for r in rows), "a page without ABV gives no offer"
    if job == "banach":
        assert all(r["alcohol_content"] is None or r["alcohol_content"] != 0 for r in rows), "ABV 0 reads as NULL"
    if job in ONE_LITRE:
        assert {(r["quantity"], r["unit"]) for r in rows} == {(Decimal("1.00"), "L")}
    if job in ("edeka", "netto"):
        assert all(r["price"] is not None for r in rows), "a page without a price gives no offer"
    if job == "kaufland":
        assert all(r["name"] is not None for r in rows)
    if job == "hoffmann":
        assert all(r["quantity"] is not None for r in rows), "a page without a pack gives no offer"


def test_metro_offers_take_the_store_postcode(spark, location):
    stores = {r["page_id"]: r["store_zipcode"] for r in jobs.store_zipcodes(spark, location).collect()}
    offers = jobs.offers_metro(spark, location).collect()
    assert offers and all(r["zipcode"] == stores[r["page_id"]] for r in offers)


def test_rewe_offers_come_from_beer_pages_only(spark, location):
    beer_pages = {r["page_id"] for r in jobs.filter_category(spark, location).collect()}
    offers = jobs.offers_rewe(spark, location).collect()
    assert offers and {r["page_id"] for r in offers} <= beer_pages


def test_all_sites_in_one_pass_equal_the_site_jobs(spark, location):
    cols = ["page_id", "pos", "name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode",
            "alcohol_content", "url"]
    together = jobs.extract_offers(spark, location).select(*cols)
    separate = None
    for job in SITES:
        one = getattr(jobs, f"offers_{job}")(spark, location).select(*cols)
        separate = one if separate is None else separate.unionByName(one)
    assert together.exceptAll(separate).count() == 0
    assert separate.exceptAll(together).count() == 0
