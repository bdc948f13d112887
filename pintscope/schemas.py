"""Declared schemas of the stored tables and of the typed offer record."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
ABV = T.DecimalType(5, 2)

BEERS = T.StructType([
    T.StructField("beer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("alcohol_percentage", ABV),
])

FORMATS = T.StructType([
    T.StructField("format_id", T.LongType()),
    T.StructField("beer_id", T.LongType()),
    T.StructField("quantity", MONEY),
    T.StructField("unit", T.StringType()),
])

RESELLERS = T.StructType([
    T.StructField("reseller_id", T.LongType()),
    T.StructField("reseller_name", T.StringType()),
    T.StructField("zipcode", T.StringType()),
])

PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("beer_id", T.LongType()),
    T.StructField("format_id", T.LongType()),
    T.StructField("reseller_id", T.LongType()),
    T.StructField("price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("url", T.StringType()),
])

BEERBRANDS = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("id", T.LongType()),
])

BEER_BRAND_MATCH = T.StructType([
    T.StructField("beer_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
])

CATALOG = {
    "beers": BEERS,
    "formats": FORMATS,
    "resellers": RESELLERS,
    "prices": PRICES,
    "beerbrands": BEERBRANDS,
    "beer_brand_match": BEER_BRAND_MATCH,
}

# Offer records as site extractors emit them: every field is still text.
ATTR = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])
OFFER_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("reseller", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("alcohol_content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attrs", T.ArrayType(ATTR)),
])

SHOP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

POSTCODE_ROWS = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("city", T.StringType()),
])

SOURCES = {
    "offer_rows": OFFER_ROWS,
    "shop_pages": SHOP_PAGES,
    "export_lines": EXPORT_LINES,
    "postcode_rows": POSTCODE_ROWS,
}

# The typed ten-field offer, plus its arrival order.
OFFER_FIELDS = ["name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode", "alcohol_content", "url"]
TYPED_OFFER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("unit", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("reseller", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("alcohol_content", ABV),
    T.StructField("url", T.StringType()),
])

# Column limits and NOT NULL rules of the relational catalogue.
LENGTH_LIMITS = {"name": 255, "unit": 50, "reseller": 255, "zipcode": 20, "currency": 10, "url": 2000}
REQUIRED = ["name", "quantity", "unit", "reseller", "price", "currency", "url"]
