"""Column jobs over offer records: prices, stock, ABV, attributes, packs, names and the export feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.functions import text
from pintscope.schemas import OFFER_FIELDS


def normalize_prices(offers: DataFrame) -> DataFrame:
    """Generic price rule: amount and currency from German or English price text."""
    amount, currency = text.generic_price("price", "currency")
    return offers.select("seq", amount.alias("amount"), currency.alias("currency"),
                         amount.isNotNull().alias("parsed"))


def normalize_abv(offers: DataFrame) -> DataFrame:
    return offers.select("seq", text.abv_number("alcohol_content").alias("abv"))


def stock_flag(price="price") -> F.Column:
    return ~F.coalesce(F.lower(text.strip_ws(price)) == "out of stock", F.lit(False))


def flag_stock(offers: DataFrame) -> DataFrame:
    """Offers shown without a price become out of stock with NULL price and currency."""
    in_stock = stock_flag("price")
    return offers.select("seq", in_stock.alias("in_stock"),
                         F.when(in_stock, F.col("price")).alias("price"),
                         F.when(in_stock, F.col("currency")).alias("currency"))


def attribute_map_expr(attrs="attrs") -> F.Column:
    """Label/value pairs to a map: trimmed, empty pairs skipped, the latest repeat of a label wins."""
    cleaned = F.transform(F.col(attrs), lambda p: F.struct(text.strip_ws(p["label"]).alias("label"),
                                                           text.strip_ws(p["value"]).alias("value")))
    kept = F.filter(cleaned, lambda p: p["label"].isNotNull() & (p["label"] != "")
                    & p["value"].isNotNull() & (p["value"] != ""))
    last = F.filter(kept, lambda p, i: ~F.exists(
        F.slice(kept, i + 2, F.greatest(F.size(kept) - i - 1, F.lit(0))), lambda q: q["label"] == p["label"]))
    return F.when(F.col(attrs).isNotNull(), F.map_from_entries(last))


def attribute_map(offers: DataFrame) -> DataFrame:
    return offers.select("seq", attribute_map_expr().alias("attributes"))


# ----------------------------------------------------------- CSV export feed

def normalize_packs(exports: DataFrame) -> DataFrame:
    """Pack text such as '20 x 0,5' or '4 x 6 x 0,33' to the product of all its numbers."""
    qty, pack = text.number_product("quantity", only_if_shape=True)
    unit = text.blank_to_null(text.strip_ws("unit"))
    return exports.select("file_name", "line_no", qty.alias("quantity"), unit.alias("unit"), pack.alias("pack_count"))


def repair_encoding(exports: DataFrame) -> DataFrame:
    return exports.select("file_name", "line_no", text.repair_encoding("name").alias("name"))


def exports_to_offers(exports: DataFrame) -> DataFrame:
    """Typed offers from parsed snapshot lines with the corrected generic text rules.

    Postcode: the file name's when it has one (the rows repeat one postcode for
    every file), else the record's. A row that fails to parse keeps its values
    and gets a ``reject_reason``.
    """
    name = text.strip_ws(text.repair_encoding("name"))
    qty, _ = text.number_product("quantity")
    unit = text.strip_ws("unit")
    price_txt = text.strip_ws("price")
    out_of_stock = (F.lower(price_txt) == "out of stock") | (price_txt == "") | F.col("price").isNull()
    amount, _ = text.generic_price("price", "currency")
    price = F.when(~out_of_stock, amount)
    raw_date = text.strip_ws("date")
    date = F.coalesce(F.try_to_date(F.when(raw_date.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), raw_date), "dd/MM/yyyy"),
                      F.try_to_date(F.regexp_extract(raw_date, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"))
    zipcode = F.coalesce(text.blank_to_null(F.col("file_zipcode")), text.blank_to_null(F.col("zipcode")))
    reason = F.concat_ws("; ",
                         F.when(qty.isNull(), F.lit("quantity unparsed")),
                         F.when(F.coalesce(unit, F.lit("")) == "", F.lit("unit missing")),
                         F.when(date.isNull(), F.lit("date unparsed")),
                         F.when(~out_of_stock & amount.isNull(), F.lit("price unparsed")))
    return exports.select(
        "file_name", "line_no", name.alias("name"), qty.alias("quantity"), unit.alias("unit"),
        price.alias("price"), (~out_of_stock).alias("in_stock"),
        text.blank_to_null(F.col("currency")).alias("currency"), date.alias("date"), F.col("reseller"),
        zipcode.alias("zipcode"), F.nullif(reason, F.lit("")).alias("reject_reason"))


UNION_COLUMNS = ["source", "seq", "site"] + OFFER_FIELDS


def union_offers(feed: DataFrame, exports: DataFrame) -> DataFrame:
    """The extractor feed and the parsed exports as one text offer table, matched by column name."""
    a = feed.select(F.lit("feed").alias("source"), "seq", "site", *OFFER_FIELDS)
    b = exports.select(F.lit("export").alias("source"), F.lit(None).cast("long").alias("seq"),
                       F.col("file_site").alias("site"),
                       *[F.col(c) for c in OFFER_FIELDS if c not in ("alcohol_content", "url")])
    return a.unionByName(b, allowMissingColumns=True).select(*UNION_COLUMNS)
