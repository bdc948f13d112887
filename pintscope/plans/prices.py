"""Prices over time, between postcodes and between resellers, from the catalogue's price observations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFER = ["beer_id", "format_id", "reseller_id", "currency"]


def _dated(prices: DataFrame) -> DataFrame:
    """Observations that belong to an offer and a day."""
    return prices.where(" AND ".join(f"{c} IS NOT NULL" for c in ("beer_id", "format_id", "reseller_id", "date")))


def price_history(prices: DataFrame) -> DataFrame:
    """One row per period in which an offer's price stayed the same.

    Of several observations on one day the last (largest ``price_id``) counts. Days without an observation
    don't end a period. ``change`` is the step from the period before. After the first aggregation an offer
    has one row per day at most, so no window grows with the number of observations.
    """
    days = _dated(prices).groupBy(*OFFER, "date").agg(F.max_by("price", "price_id").alias("price"))
    offer = Window.partitionBy(*OFFER)
    in_order = offer.orderBy("date")
    days = days.select(
        "*", F.lag("price").over(in_order).alias("_before"), F.row_number().over(in_order).alias("_day"), F.count("*").over(offer).alias("_days"))
    starts = days.where(F.col("_before").isNull() | (F.col("_before") != F.col("price")))
    next_day = F.lead("_day").over(in_order)
    return starts.select(
        *OFFER,
        F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(in_order), 1).alias("valid_to"),
        "price",
        (F.coalesce(next_day, F.col("_days") + 1) - F.col("_day")).cast("long").alias("n_days"),
        (F.col("price") - F.col("_before")).cast("decimal(11,2)").alias("change"))


def last_known_prices(catalog: Mapping[str, DataFrame], day: dt.date, max_age: int = 7) -> DataFrame:
    """Every offer's price on ``day``, or else its latest one from up to ``max_age`` days before.

    The age limit is a filter on ``date``, so only those days' partitions are read. Ids without a row in
    their table keep the offer, with NULL details.
    """
    observed = _dated(catalog["prices"]).where(F.col("date").between(F.date_sub(F.lit(day), max_age), F.lit(day)))
    last = observed.groupBy(*OFFER).agg(F.max(F.struct("date", "price_id", "price", "url")).alias("_last"))
    rows = last.select(*OFFER, "_last.price", "_last.date", "_last.url")
    rows = (rows.join(catalog["beers"].select("beer_id", "name"), "beer_id", "left")
                .join(catalog["formats"].select("format_id", "quantity", "unit"), "format_id", "left")
                .join(catalog["resellers"].select("reseller_id", "reseller_name", "zipcode"), "reseller_id", "left"))
    return rows.select(
        *OFFER, "name", "quantity", "unit", "reseller_name", "zipcode", "price", "date",
        F.date_diff(F.lit(day), "date").alias("age_days"), "url")


def regional_prices(prices: DataFrame, resellers: DataFrame) -> DataFrame:
    """What one reseller asks on one day for one beer and pack in its different postcodes.

    Only rows with at least two postcodes are returned; ``spread`` is 0 where all ask the same.
    """
    places = resellers.where("zipcode IS NOT NULL AND zipcode != ''").select("reseller_id", "reseller_name", "zipcode")
    item = ["reseller_name", "beer_id", "format_id", "currency", "date"]
    asked = _dated(prices).join(places, "reseller_id").groupBy(*item, "zipcode").agg(F.max_by("price", "price_id").alias("price"))
    low, high = F.min("price"), F.max("price")
    found = asked.groupBy(*item).agg(
        F.count("*").alias("n_zipcodes"), low.alias("low"), high.alias("high"),
        F.min(F.struct("price", "zipcode"))["zipcode"].alias("cheapest_zipcode"), (high - low).cast("decimal(11,2)").alias("spread"))
    return found.where("n_zipcodes >= 2")


def cheapest_offers(snapshot: DataFrame) -> DataFrame:
    """Per beer name the reseller with the lowest price per litre, its offer, and what the next reseller asks.

    Takes the deduplicated rows of one day. They shrink to each reseller's best offer per name first, so
    the list of a name that is sorted for the runner-up is no longer than the list of resellers.
    """
    offers = snapshot.where(F.col("reseller_name").isNotNull())
    best = offers.groupBy("name", "reseller_name").agg(
        F.min(F.struct("ppl", "price_id", "price", "currency", "quantity", "unit", "url")).alias("offer"))
    ranked = best.groupBy("name").agg(
        F.min(F.struct("offer.ppl", "reseller_name", "offer")).alias("first"),
        F.count("*").alias("n_resellers"), F.sort_array(F.collect_list("offer.ppl")).alias("asked"))
    return ranked.select(
        "name", "first.reseller_name", "first.ppl",
        *[F.col(f"first.offer.{c}").alias(c) for c in ("price", "currency", "quantity", "unit", "url")],
        "n_resellers", F.get("asked", F.lit(1)).alias("next_ppl"))
