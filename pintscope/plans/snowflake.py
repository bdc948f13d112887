"""The alternative snowflake load: seven update-or-insert dimensions and a timestamped price fact.

Each dimension is keyed by one text value taken from the offers (currency,
unit, seller, brand, material, deposit type, beer name). Like an
``INSERT ... ON CONFLICT (key) DO UPDATE``, a key appears once, its id follows
the key's first offer, and the attributes of its latest offer win, NULL
included. Offers with a NULL key add no dimension row and carry a NULL id.

Every valid offer then appends one fact row with the ids of its dimensions and
the load time that the caller supplies (never the clock inside a task), so a rerun
of the same batch writes the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pintscope import schemas
from pintscope.functions import text
from pintscope.plans import load as L
from pintscope.plans.offers import attribute_map_expr
from pintscope.session import small_side

# Display names of the currency symbols that appear in offers.
CURRENCY_NAMES = {"€": "Euro", "$": "US Dollar", "£": "Pound Sterling"}

# Page labels holding the brand, the container material and the deposit type.
BRAND_LABEL = "Marke"
MATERIAL_LABEL = "Gebinde"
DEPOSIT_LABEL = "Pfand"

DIMENSIONS = ["currencies", "units", "suppliers", "brands", "materials", "deposit_types", "beers"]


def upsert_dimension(rows: DataFrame, key: str, id_col: str, attrs: dict[str, Column] | None = None,
                     existing: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL key: id in order of the key's first offer, the latest offer's attributes.

    Keys of ``existing`` keep their ids, and their attributes too if no offer has the key; new ids follow.

    ``max_by`` over ``seq`` is an ordinary partial aggregate, so each key's
    winner is found map-side before the shuffle on the key.
    """
    attrs = attrs or {}
    aggs = [F.min("seq").alias("first_seq")]
    if attrs:
        aggs.append(F.max_by(F.struct(*[c.alias(n) for n, c in attrs.items()]), F.col("seq")).alias("_w"))
    keyed = rows.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    latest = [F.col(f"_w.{n}").alias(n) for n in attrs]
    if existing is None:
        return L.assign_ids(keyed, None, id_col).select(id_col, key, *latest)
    merged = existing.select(id_col, key, *attrs).join(keyed, key, "full_outer")
    seen = F.col("first_seq").isNotNull()
    kept = merged.where(F.col(id_col).isNotNull()).select(
        id_col, key, *[F.when(seen, F.col(f"_w.{n}")).otherwise(F.col(n)).alias(n) for n in attrs])
    added = L.assign_ids(merged.where(F.col(id_col).isNull()).drop(id_col, *attrs), existing, id_col)
    return kept.unionByName(added.select(id_col, key, *latest))


@dataclass
class SnowflakeResult:
    currencies: DataFrame
    units: DataFrame
    suppliers: DataFrame
    brands: DataFrame
    materials: DataFrame
    deposit_types: DataFrame
    beers: DataFrame
    beer_data: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(vars(self))


def _lookup(facts: DataFrame, dim: DataFrame, key: str, id_col: str) -> DataFrame:
    # Most facts share one currency, unit or supplier.
    return facts.join(small_side(dim.select(key, id_col)), key, "left")


def load_snowflake(offers: DataFrame, loaded_at: dt.datetime, stage=None,
                   existing: Mapping[str, DataFrame] | None = None) -> SnowflakeResult:
    """Load text offer records (with their page attributes) into the snowflake tables.

    ``stage`` (for example a checkpoint) is applied to the prepared offers,
    which all seven dimensions and the fact read. ``existing`` holds the seven
    dimensions of an earlier load; the result then has their rows too, updated.
    """
    existing = existing or {}
    stage = stage or (lambda df: df)
    typed = L.validate_offers(offers.withColumn("_attrs", attribute_map_expr("attrs")), keep=["_attrs"])
    rows = stage(typed.select(
        "seq", "name", "quantity", "price", "alcohol_content", "reject_stage",
        text.blank_to_null(F.col("currency")).alias("currency_code"),
        text.blank_to_null(F.col("unit")).alias("unit_name"),
        F.col("reseller").alias("supplier_name"), F.col("zipcode").alias("postal_code"),
        F.try_element_at("_attrs", F.lit(BRAND_LABEL)).alias("brand_name"),
        F.try_element_at("_attrs", F.lit(MATERIAL_LABEL)).alias("material_name"),
        F.try_element_at("_attrs", F.lit(DEPOSIT_LABEL)).alias("deposit_type_name")))

    names = F.create_map(*[F.lit(x) for kv in CURRENCY_NAMES.items() for x in kv])
    currencies = upsert_dimension(rows, "currency_code", "currency_id",
                                  {"currency_name": F.try_element_at(names, F.col("currency_code"))}, existing.get("currencies"))
    units = upsert_dimension(rows, "unit_name", "unit_id", existing=existing.get("units"))
    suppliers = upsert_dimension(rows, "supplier_name", "supplier_id", {"postal_code": F.col("postal_code")},
                                 existing.get("suppliers"))
    brands = upsert_dimension(rows, "brand_name", "brand_id", existing=existing.get("brands"))
    materials = upsert_dimension(rows, "material_name", "material_id", existing=existing.get("materials"))
    deposit_types = upsert_dimension(rows, "deposit_type_name", "deposit_type_id",
                                     existing=existing.get("deposit_types"))
    known = _lookup(existing["beers"], brands, "brand_id", "brand_name") if existing else None
    beer_attrs = upsert_dimension(rows, "name", "beer_id", {
        "brand_name": F.col("brand_name"), "description": F.lit(None).cast("string"),
        "alcohol_content": F.col("alcohol_content")}, known)
    beers = _lookup(beer_attrs, brands, "brand_name", "brand_id").select(
        "beer_id", "name", "brand_id", "description", F.col("alcohol_content").cast(schemas.ABV))

    facts = rows.where(F.col("reject_stage").isNull())
    facts = _lookup(facts, beer_attrs, "name", "beer_id")
    for dim, key, id_col in [(currencies, "currency_code", "currency_id"), (units, "unit_name", "unit_id"),
                             (suppliers, "supplier_name", "supplier_id"),
                             (materials, "material_name", "material_id"),
                             (deposit_types, "deposit_type_name", "deposit_type_id")]:
        facts = _lookup(facts, dim, key, id_col)
    beer_data = facts.select(
        "seq", "beer_id", "price", "currency_id", "quantity", "unit_id", "supplier_id", "material_id",
        "deposit_type_id", F.lit(None).cast("string").alias("article_number"),
        F.lit(None).cast("string").alias("delivery_time"),
        F.lit(loaded_at).cast("timestamp").alias("scrape_date"))
    return SnowflakeResult(currencies, units, suppliers, brands, materials, deposit_types, beers, beer_data)
