"""Which catalogue rows mean the same: brands of beers, spellings of one product, rows stored twice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pintscope.session import materialize


def _plain(text: Column) -> Column:
    """Lower case, every run of white space (no-break spaces included) one space, ends trimmed."""
    return F.btrim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def match_brands(beers: DataFrame, brands: DataFrame) -> DataFrame:
    """``beer_id, brand_id`` of every beer whose name begins with a brand; the longest brand wins.

    Each beer looks up the beginnings of its name, from its first word up to as many words as the longest
    brand has, so brands are found by equality and no beer is compared with all of them.
    """
    known = brands.select(_plain(F.col("brand")).alias("start"), "brand_id").where("start != '' AND brand_id IS NOT NULL")
    known = known.groupBy("start").agg(F.min("brand_id").alias("brand_id"))
    most = known.agg(F.max(F.size(F.split("start", " ")))).first()[0] or 0
    words = F.split(_plain(F.col("name")), " ")
    lengths = F.sequence(F.lit(1), F.least(F.size(words), F.lit(max(most, 1))))
    starts = beers.where("name IS NOT NULL").select(
        "beer_id", F.explode(F.transform(lengths, lambda n: F.array_join(F.slice(words, 1, n), " "))).alias("start"))
    found = starts.join(known, "start")
    return found.groupBy("beer_id").agg(F.max_by("brand_id", F.length("start")).alias("brand_id"))


# ------------------------------------------------------------------ spellings of one product

#: Words that shops use for the same style.
SAME_STYLE = {"pilsener": "pils", "pilsner": "pils", "helles": "hell", "weisbier": "weizen", "weizenbier": "weizen"}
NUMBER = r"([0-9]+(?:[.,][0-9]+)?)\s*(ml|cl)?"


def product_name(name: Column) -> tuple[Column, Column, Column]:
    """A beer's name as letters, the same with one word for each style, and the numbers in the name.

    White space, punctuation and accents are dropped; an umlaut counts as its plain letter, written out or
    not. Numbers count as litres where a smaller unit follows, so that 500 ml equals 0,5 l.
    """
    text = F.translate(_plain(name), "äöüßáàâéèêëíìîóòôúùûçñ", "aousaaaeeeeiiiooouuucn")
    numbers = F.regexp_extract_all(text, F.lit(NUMBER), F.lit(1))
    units = F.regexp_extract_all(text, F.lit(NUMBER), F.lit(2))
    litres = F.zip_with(numbers, units, lambda number, unit: F.replace(number, F.lit(","), F.lit(".")).try_cast("double") / F.when(
        unit == "ml", 1000.0).when(unit == "cl", 100.0).otherwise(1.0))
    text = F.regexp_replace(text, NUMBER + r"\s*(?:l|liter|x|%)*(?![a-z])", " ")
    for written, letter in (("ae", "a"), ("oe", "o"), ("ue", "u"), ("ss", "s")):
        text = F.replace(text, F.lit(written), F.lit(letter))
    words = F.filter(F.split(text, r"[^\p{L}]+"), lambda w: w != "")
    styles = F.create_map(*[F.lit(w) for pair in SAME_STYLE.items() for w in pair])
    styled = F.transform(words, lambda w: F.coalesce(F.try_element_at(styles, w), w))
    return F.array_join(words, ""), F.array_join(styled, ""), F.array_join(litres.cast("array<string>"), " ")


def _spelling_groups(spellings: DataFrame, least: int) -> DataFrame:
    """``spelling, product``: the smallest spelling id that is reachable over shared keys.

    Keys are the letters with one word for each style and, from ``least`` letters on, the letters without
    any one of them. Two names share a key if at most one letter of each is left out: a typo, a missing or
    a doubled letter. Groups grow by passing the smallest id through the keys, so names are never paired
    with each other.
    """
    size = F.length("letters")
    places = F.when(size >= least, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("letters", F.lit(1), i - 1), F.substring("letters", i + 1, size)))
    keys = F.array_distinct(F.concat(shorter, F.array("letters", "styled")))
    keys = spellings.select("spelling", "numbers", F.explode(keys).alias("key")).select("spelling", F.xxhash64("key", "numbers").alias("key"))
    shared = keys.groupBy("key").agg(F.min("spelling").alias("low"), F.max("spelling").alias("high")).where("low < high").select("key")
    keys = materialize(keys.join(shared, "key"))
    product, changed = spellings.select("spelling", F.col("spelling").alias("product")), 1
    while changed:
        lowest = keys.join(product, "spelling").groupBy("key").agg(F.min("product").alias("product"))
        reached = keys.join(lowest, "key").groupBy("spelling").agg(F.min("product").alias("reached"))
        step = materialize(product.join(reached, "spelling", "left").select("spelling", "product", F.least("product", "reached").alias("reached")))
        changed = step.where("reached < product").count()
        product = step.select("spelling", F.col("reached").alias("product"))
    return product


def link_products(beers: DataFrame, least: int = 8, tolerance: float = 0.3) -> DataFrame:
    """``beer_id, product_id, name, alcohol_percentage``: beers that are the same product share a ``product_id``.

    Names mean the same product if their letters (see ``product_name``) are equal or differ by one typo and
    they hold the same numbers, so packs stay apart. Within a name, strengths that lie up to ``tolerance``
    apart from the next one are the same; beers without a strength go to the one that most beers have.
    ``product_id`` is the smallest ``beer_id`` of the product. A name without any letters is a product of
    its own spelling.
    """
    letters, styled, numbers = product_name(F.col("name"))
    named = F.when(letters == "", F.concat(F.lit("="), "name")).otherwise(letters)
    rows = beers.select("beer_id", "name", "alcohol_percentage", named.alias("letters"), styled.alias("styled"), numbers.alias("numbers"))
    rows = materialize(rows.withColumn("styled", F.when(F.col("styled") == "", F.col("letters")).otherwise(F.col("styled"))))
    spellings = materialize(rows.groupBy("letters", "styled", "numbers").agg(F.min("beer_id").alias("spelling")))
    product = _spelling_groups(spellings, least)
    named = materialize(spellings.join(product, "spelling").groupBy("letters", "numbers").agg(F.min("product").alias("product")))
    rows = rows.join(named, [rows.letters.eqNullSafe(named.letters), rows.numbers.eqNullSafe(named.numbers)], "left")
    rows = materialize(rows.select("beer_id", "name", "alcohol_percentage", F.coalesce("product", "beer_id").alias("product")))

    # Strengths of a name from low to high; a gap begins the next product.
    strengths = rows.where("alcohol_percentage IS NOT NULL").groupBy("product", "alcohol_percentage").agg(
        F.count("*").alias("n"), F.min("beer_id").alias("first"))
    upward = Window.partitionBy("product").orderBy("alcohol_percentage")
    gap = F.coalesce(F.col("alcohol_percentage") - F.lag("alcohol_percentage").over(upward) > tolerance, F.lit(False))
    strengths = strengths.withColumn("gap", gap.cast("int")).withColumn("strength", F.sum("gap").over(upward))
    strengths = materialize(strengths.select("product", "alcohol_percentage", "strength", "n", "first"))
    usual = strengths.groupBy("product", "strength").agg(F.sum("n").alias("n"))
    usual = usual.groupBy("product").agg(F.max_by("strength", F.struct("n", -F.col("strength"))).alias("usual"))
    rows = rows.join(strengths.select("product", "alcohol_percentage", "strength"), ["product", "alcohol_percentage"], "left")
    rows = rows.join(usual, "product", "left").withColumn("strength", F.coalesce("strength", "usual", F.lit(0)))
    rows = materialize(rows.select("beer_id", "name", "alcohol_percentage", "product", "strength"))
    ids = rows.groupBy("product", "strength").agg(F.min("beer_id").alias("product_id"))
    return rows.join(ids, ["product", "strength"]).select("beer_id", "product_id", "name", "alcohol_percentage")


# ------------------------------------------------------------------ rows stored more than once

def _merged_ids(table: DataFrame, key: list[str], id_column: str) -> DataFrame:
    """``old_id, new_id`` of the rows whose lookup key a row with a smaller id has already."""
    firsts = table.groupBy(*key).agg(F.min(id_column).alias("new_id"), F.max(id_column).alias("_last")).where("new_id < _last")
    firsts = firsts.select(*[F.col(c).alias(f"_{c}") for c in key], "new_id")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    pairs = table.select(F.col(id_column).alias("old_id"), *key).join(firsts, same)
    return materialize(pairs.where("old_id > new_id").select("old_id", "new_id"))


def _point(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``table`` with references to merged rows replaced; all others, NULL included, are unchanged."""
    found = table.join(merged.withColumnRenamed("old_id", column), column, "left")
    return found.withColumn(column, F.coalesce("new_id", column)).select(*table.columns)


def consolidate_catalog(catalog: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four catalogue tables with rows of equal lookup key merged into the one with the smallest id.

    Beers are merged by name, then formats by their new beer, quantity and unit, and resellers by name and
    postcode; formats and prices follow the rows that stay. Only the ids of merged rows are joined to the
    prices, so the joined side is small in a clean catalogue and a second run changes nothing.
    """
    beers, resellers = catalog["beers"], catalog["resellers"]
    beer_ids = _merged_ids(beers, ["name"], "beer_id")
    formats = _point(catalog["formats"], "beer_id", beer_ids)
    format_ids = _merged_ids(formats, ["beer_id", "quantity", "unit"], "format_id")
    reseller_ids = _merged_ids(resellers, ["reseller_name", "zipcode"], "reseller_id")
    prices = catalog["prices"]
    for column, merged in (("beer_id", beer_ids), ("format_id", format_ids), ("reseller_id", reseller_ids)):
        prices = _point(prices, column, merged)
    gone = lambda table, column, merged: table.join(merged.select(F.col("old_id").alias(column)), column, "left_anti").select(*table.columns)
    return {
        "beers": gone(beers, "beer_id", beer_ids), "formats": gone(formats, "format_id", format_ids),
        "resellers": gone(resellers, "reseller_id", reseller_ids), "prices": prices}
