"""Stored shop pages to offers: link and coverage jobs, stamping, and the twelve site jobs.

Each site is a declarative profile (what to read from its pages) plus native
column rules (how to turn that text into the ten-field offer). The HTML is
parsed once per page by ``extract_raw``; every rule after that is a Spark
expression, so adding a site means adding a profile and a rule function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pintscope.functions import text as X
from pintscope.operators.labels import LabelRule, lookup_labelled
from pintscope.operators.pages import SEP, extract_fields, extract_links, extract_raw, text_blocks
from pintscope.plans.offers import attribute_map_expr
from pintscope.schemas import ABV, MONEY

# Reseller name and fixed postcode of each site; None means the postcode comes from the page.
SITE_RESELLER = {
    "banach": "Banach", "biertaxi": "Biertaxi", "durstquelle": "Durstquelle", "edeka24": "Edeka24",
    "hoffmann": "Getränke Hoffmann", "kaufland": "Kaufland", "netto": "Netto Online", "lidl": "Lidl",
    "metro": "Metro", "rewe": "Rewe", "flink": "Flink", "flaschenpost": "Flaschenpost",
}
SITE_ZIPCODE = {
    "banach": "45356", "hoffmann": "15831", "durstquelle": "hamburg", "lidl": "online", "flink": "online",
    "biertaxi": "", "edeka24": "", "kaufland": "", "netto": "",
    "rewe": None, "flaschenpost": None, "metro": None,
}

# What each site's product pages hold, as (selector, extraction) per raw field.
PROFILES = {
    "banach": {"fields": {
        "title": ("h1.product--title", "own"),
        "price": ("meta[itemprop=price]", "attr:content"),
        "price_box": ("span.price--content.content--default", "text"),
        "pack_outer": ("div.product--price.price--unit", "outer"),
        "pack_text": ("div.product--price.price--unit", "text"),
        "abv": ("div.product--description > p > strong", "texts"),
    }},
    "biertaxi": {"fields": {
        "title": ("div[class*=article-wrapper] > h1", "own"),
        "price": ("span[class*=price]", "text"),
        "pack": ('span[class*="info package"]', "text"),
        "abv_table": ("table.table.table-striped", "outer"),
    }},
    "durstquelle": {"fields": {
        "title": ("h1.page-title span.base", "text"),
        "price": (".price", "text"),
    }},
    "edeka24": {"fields": {
        "title": ("h1", "own"),
        "price": ("", r"find:(\d+,\d+)"),
        "abv": ("strong", "after:Alkoholgehalt:"),
    }},
    "hoffmann": {"fields": {
        "title": ("span.base", "own"),
        "price": ("span.price", "text"),
        "pack": ("div.product-attribute.product-attribute-m29 > div > span", "text"),
        "abv_box": ("div[class*=product-attribute-logistikdetails]", "text"),
    }},
    "kaufland": {"fields": {
        "title": ("div.above-the-fold__title-container h1", "attr:title"),
        "price": ("span.rd-price-information__price", "own"),
    }},
    "netto": {"fields": {
        "title": ("h1", "own"),
        "price_int": (".product-property__base-price .product-property__value", "own"),
        "price_dec": ("span.product__current-price--digits-after-comma", "own"),
        "abv": ("div.food-labeling__text p", "own"),
    }},
    "lidl": {"fields": {
        "title": ("h1.keyfacts__title", "text"),
        "price": ("div.m-price__price", "text"),
        "size": ("li.wine.bottlesize span", "text"),
        "abv": ("li.wine.alcoholiccontent span", "text"),
    }},
    "metro": {"fields": {
        "title": ("h2", "text"),
        "price": (".mfcss_article-detail--price-breakdown", "nth:1"),
        "rows": (".table.table-responsive.table-striped tr", "texts"),
        "store": (".brandbar-popover-store-address", "text"),
    }},
    "rewe": {"fields": {
        "breadcrumb": (".lr-breadcrumbs", "text"),
        "title": ("h1.pdpr-Title", "text"),
        "price": (".pdpr-Price__Price.rs-qa-price", "text"),
        "pack": (".rs-qa-price-base.pdsr-Grammage", "text"),
        "attrs": (".pdpr-Attribute", "texts"),
    }},
    "flink": {"items": ".product-card-grid-item", "item_fields": {
        "title": ("[data-testid=product-title]", "text"),
        "price_text": (".price-tag", "text"),
    }},
    "flaschenpost": {"items": ".product", "item_fields": {
        "name": ("h1, h2, h3, h4, h5, h6", "text"),
    }, "subitems": "[data-testid=KkvSok_oKKBlcW0k_i_c3]", "sub_fields": {
        "amount_text": (".amount_description", "text"),
        "price_text": ("[data-testid=1720R6AKvkZb8WVvy4iDi]", "text"),
    }},
}

# Where sites print the alcohol content as labelled text: the blocks to search and how to pick the value.
LABEL_RULES = {
    "edeka24": LabelRule("p", "after", ("Alkoholgehalt:",)),
    "hoffmann": LabelRule("div[class*=product-attribute-logistikdetails]", "after", ("Alkoholgehalt:",)),
    "rewe": LabelRule(".pdpr-Attribute", "fallback", ("Alkoholgehalt", "Eigenschaften")),
    "metro": LabelRule(".table.table-responsive.table-striped tr", "last", ("Volumenprozente", "Alkoholfrei"),
                       skip_first=1),
}

OFFER_COLUMNS = ["page_id", "pos", "name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode",
                 "alcohol_content", "url"]


def _f(name: str) -> Column:
    return F.col("f").getItem(name)


def _num(c: Column, dtype=MONEY) -> Column:
    """Text number with ',' or '.' as decimal point to a decimal; NULL if not a number."""
    t = F.replace(c, F.lit(","), F.lit("."))
    return F.when(t.rlike(X.PLAIN_NUMBER), t.try_cast(dtype))


def _first(c: Column, pattern: str, group: int = 1) -> Column:
    """The first match's group, white space and letters in the Unicode sense; NULL if there is none."""
    return F.nullif(F.regexp_extract(c, f"(?U){pattern}", group), F.lit(""))


# ------------------------------------------------------------------ scans

def scan_pages(pages: DataFrame) -> DataFrame:
    """Pages tagged with host, fetch day and size; the per-page facts site jobs filter on."""
    return pages.select(
        "page_id", "site", "kind", "url", "zipcode",
        X.url_host("url").alias("host"),
        F.to_date("fetched_at").alias("fetch_date"),
        F.char_length("html").cast("int").alias("html_chars"),
        (F.col("html").isNotNull() & (F.col("html") != "")).alias("has_html"))


def store_zipcodes(pages: DataFrame) -> DataFrame:
    """Store postcode of wholesale product pages: first five-digit run of the store address."""
    metro = pages.where((F.col("site") == "metro") & (F.col("kind") == "product")).select("page_id", "site", "html")
    raw = extract_raw(metro, {"metro": {"fields": {"store": (".brandbar-popover-store-address", "text")}}})
    found = raw.select("page_id", _first(_f("store"), r"([0-9]{5})").alias("store_zipcode"))
    return metro.select("page_id").join(found, "page_id", "left")


def filter_category(pages: DataFrame, site: str = "rewe", keyword: str = "Bier") -> DataFrame:
    """Product pages whose first breadcrumb text contains ``keyword`` (case-sensitive)."""
    src = pages.where((F.col("site") == site) & (F.col("kind") == "product")).select("page_id", "site", "html")
    raw = extract_raw(src, {site: {"fields": {"crumb": (".lr-breadcrumbs", "text")}}})
    return raw.where(F.coalesce(_f("crumb").contains(keyword), F.lit(False))).select("page_id")


def stamp_offers(pages: DataFrame) -> DataFrame:
    """Offer date (fetch day, never the run time), reseller, postcode and url of each product page."""
    prod = pages.where(F.col("kind") == "product")
    reseller = F.create_map(*[F.lit(x) for kv in SITE_RESELLER.items() for x in kv])[F.col("site")]
    fixed = F.create_map(*[F.lit(x) for kv in SITE_ZIPCODE.items() if kv[1] is not None for x in kv])[F.col("site")]
    stores = store_zipcodes(pages)
    rows = prod.select("page_id", "site", "fetched_at", "zipcode", "url").join(stores, "page_id", "left")
    zipcode = (F.when(F.col("site") == "metro", F.col("store_zipcode"))
               .when(F.col("site").isin("rewe", "flaschenpost"), F.col("zipcode")).otherwise(fixed))
    return rows.select("page_id", "site", F.to_date("fetched_at").alias("date"), reseller.alias("reseller"),
                       zipcode.alias("zipcode"), "url")


# ------------------------------------------------------------------ links

def listing_links(pages: DataFrame) -> DataFrame:
    listings = pages.where((F.col("kind") == "listing") & F.col("html").isNotNull())
    return extract_links(listings, "a")


def product_links(pages: DataFrame, marker: str = "/p/") -> DataFrame:
    """Distinct product links per site: path contains ``marker``, host on the listing's own domain."""
    links = listing_links(pages)
    meta = pages.select("page_id", "site", X.url_host("url").alias("page_host"))
    rows = links.join(meta, "page_id", "inner")
    host = X.url_host("url")
    path = X.url_path("url")
    same_domain = (host == F.col("page_host")) | host.endswith(F.concat(F.lit("."), F.col("page_host")))
    keep = F.coalesce(path.contains(marker) & same_domain, F.lit(False))
    return rows.where(keep).select("site", "url").distinct()


NEXT_LABEL = "Nächste Seite"


def next_pages(pages: DataFrame, caps: dict[str, int] | None = None) -> DataFrame:
    """The next listing page of each stored listing page, unless the page says it is the last."""
    caps = caps if caps is not None else {"kaufland": 10}
    src = pages.where((F.col("kind") == "listing") & F.col("html").isNotNull()).select("page_id", "site", "url", "html")
    profile = {"fields": {"empty": (".message.empty", "exists"),
                          "next": (f'a[title="{NEXT_LABEL}"]', "attr:href")}}
    sites = [r for r in SITE_RESELLER]
    raw = extract_raw(src, {s: profile for s in sites}, keep=["site", "url"])
    rows = raw.where((_f("empty") == "false") & _f("next").isNotNull())
    rows = rows.select("page_id", "site", "url", _f("next").alias("href"))
    resolved = _resolve(rows, "url", "href").where(F.col("next_url").isNotNull())
    page_no = X.url_parameter("next_url", "p").try_cast("int")
    out = resolved.select("page_id", "site", "next_url", page_no.alias("page_no"))
    cap = F.create_map(*[F.lit(x) for kv in caps.items() for x in kv])[F.col("site")] if caps else F.lit(None)
    return out.where(cap.isNull() | F.col("page_no").isNull() | (F.col("page_no") <= cap))


@F.pandas_udf(T.StringType())
def _urljoin(base, ref):
    import pandas as pd
    from urllib.parse import urljoin

    def join(b, r):
        try:
            return None if b is None or r is None else urljoin(b, r)
        except ValueError:  # a host that can't be read, such as an open bracket
            return None

    return pd.Series(list(map(join, base, ref)), dtype=object)


def _resolve(df: DataFrame, base: str, ref: str) -> DataFrame:
    """Resolve a relative reference (one Arrow-batched call per batch of rows)."""
    return df.withColumn("next_url", _urljoin(F.col(base), F.col(ref)))


def serviceable_zipcodes(pages: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Listed postcodes whose latest delivery check page shows that the shop delivers."""
    checks = pages.where((F.col("kind") == "zip_check") & F.col("zipcode").isNotNull())
    src = checks.where(F.col("html").isNotNull()).select("page_id", "site", "html")
    raw = extract_raw(src, {s: {"fields": {"red": (".infotext.red", "exists")}} for s in SITE_RESELLER})
    flags = checks.select("page_id", "zipcode", "fetched_at", "html").join(raw, "page_id", "left")
    served = (F.col("html").isNotNull() & (F.col("html") != "") & (F.coalesce(_f("red"), F.lit("false")) == "false"))
    latest = flags.groupBy("zipcode").agg(
        F.max_by(served, F.struct("fetched_at", "page_id")).alias("served"))
    ok = latest.where(F.col("served")).select("zipcode")
    return postcodes.join(ok, "zipcode", "left_semi")


def coverage_grid(pages: DataFrame, postcode_rows: DataFrame, limit: int = 22) -> DataFrame:
    """Every category link for each of the first ``limit`` listed postcodes.

    The postcodes are a top-``limit`` list (bounded by the parameter), carried
    as one array-valued scalar; each category row fans out over it with a
    narrow ``explode``, so no join pairs the two inputs.
    """
    z = X.strip_ws("zipcode")
    first = (postcode_rows.select(z.alias("zipcode"), "row_no").where(F.col("zipcode").isNotNull() & (F.col("zipcode") != ""))
             .groupBy("zipcode").agg(F.min("row_no").alias("row_no")))
    top = first.orderBy("row_no", "zipcode").limit(limit)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct("row_no", "zipcode"))).alias("z")).select("z").scalar()
    checks = pages.where((F.col("kind") == "zip_check") & F.col("html").isNotNull())
    cats = extract_links(checks, ".subCategory a").select(F.col("url").alias("category_url")).where(
        F.col("category_url").isNotNull()).distinct()
    grid = cats.select("category_url", F.posexplode(ranked).alias("i", "p"))
    return grid.select((F.col("i") + 1).cast("int").alias("pos"), F.col("p.zipcode").alias("zipcode"), "category_url")


# ------------------------------------------------------------------ cards and variants

def explode_cards(pages: DataFrame) -> DataFrame:
    src = pages.where(F.col("site") == "flink")
    raw = extract_raw(src, {"flink": PROFILES["flink"]})
    return raw.select("page_id", F.col("item_pos").alias("pos"), _f("title").alias("title"),
                      _f("price_text").alias("price_text"))


def explode_variants(pages: DataFrame) -> DataFrame:
    src = pages.where(F.col("site") == "flaschenpost")
    return extract_raw(src, {"flaschenpost": PROFILES["flaschenpost"]}, keep=["zipcode"]).select(
        "page_id", F.col("item_pos").alias("card_pos"), F.col("sub_pos").alias("variant_pos"), "zipcode",
        _f("name").alias("name"), _f("amount_text").alias("amount_text"), _f("price_text").alias("price_text"))


def split_titles(cards: DataFrame) -> DataFrame:
    name, qty, unit = X.title_split(X.repair_encoding("title"))
    return cards.select("page_id", "pos", name.alias("name"), qty.alias("quantity"), unit.alias("unit"))


def _rules_flink() -> dict[str, Column]:
    name, qty, unit = X.title_split(X.repair_encoding(_f("title")))
    amount, currency = X.split_price_text(_f("price_text"))
    return {"name": name, "price": amount, "currency": currency, "quantity": qty, "unit": unit,
            "alcohol_content": F.lit(None).cast(ABV), "_keep": F.lit(True)}


def _rules_flaschenpost() -> dict[str, Column]:
    """A variant without a visible price is out of stock."""
    pat = r"(?U)(\d+\s*x\s*)?(\d+(?:,\d+)?)(\s*[a-zA-Z]+)"
    amount_t = _f("amount_text")
    matched = amount_t.rlike(pat)
    count = F.coalesce(_first(amount_t, pat, 1), F.lit("1"))
    count_n = F.regexp_extract(count, r"(\d+)", 1).try_cast("decimal(20,6)")
    size = F.replace(F.regexp_extract(amount_t, pat, 2), F.lit(","), F.lit(".")).try_cast("decimal(20,6)")
    price, currency = X.split_price_text(_f("price_text"))
    in_stock = _f("price_text").isNotNull()
    return {"name": _f("name"), "price": F.when(in_stock, price),
            "currency": F.when(in_stock, currency).otherwise(F.lit("")),
            "quantity": F.when(matched, (count_n * size).try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY)),
            "unit": F.when(matched, F.regexp_extract(amount_t, pat, 3)).otherwise(F.lit("")),
            "alcohol_content": F.lit(None).cast(ABV), "_keep": F.lit(True)}


# ------------------------------------------------------------------ product-page sites

def _rules_banach() -> dict[str, Column]:
    lines = F.filter(F.transform(F.split(_f("title"), "\n"), lambda s: X.strip_ws(s)), lambda s: s != "")
    shares = F.filter(F.split(_f("abv"), SEP), lambda s: s.rlike(r"\d.*%"))
    abv = _num(_first(F.get(shares, 0), r"(\d.*)%"), ABV)
    # The last line of the title is the name; badges such as "Neu" stand on lines before it.
    return {
        "name": X.name_prefix(F.try_element_at(lines, F.lit(-1))),
        "price": _num(_f("price")),
        "currency": F.substring(F.get(F.split(X.strip_ws(_f("price_box")), f"{X.WS}+"), 1), 1, 1),
        "quantity": _first(_f("pack_outer"), r"(\d+)").try_cast(MONEY),
        "unit": _first(_f("pack_text"), r"\d+ (\w+)"),
        "alcohol_content": F.when(abv != 0, abv),
        "_keep": X.name_prefix(F.try_element_at(lines, F.lit(-1))).isNotNull() & abv.isNotNull(),
    }


def _rules_biertaxi() -> dict[str, Column]:
    token = F.get(F.split(X.strip_ws(_f("price")), f"{X.WS}+"), 0)
    parts = F.split(_f("pack"), "x")
    last = F.try_element_at(parts, F.lit(-1))
    first_n = _first(F.get(parts, 0), r"(\d+(?:\.\d+)?)").try_cast("decimal(20,6)")
    last_n = _first(F.regexp_extract(last, r"^([^l]*)", 1), r"(\d+(?:\.\d+)?)").try_cast("decimal(20,6)")
    qty = F.when(F.size(parts) > 1, first_n * last_n).otherwise(last_n)
    abv = _num(_first(_f("abv_table"), r"(\d*\.\d*)%"), ABV)
    name = X.name_prefix(X.strip_ws(_f("title")))
    return {
        "name": name,
        "price": _num(F.regexp_replace(token, ".$", "")),
        "currency": F.substring(token, -1, 1),
        "quantity": qty.try_cast(MONEY),
        "unit": F.substring(F.get(F.split(X.strip_ws(last), " "), 0), -1, 1),
        "alcohol_content": abv,
        "_keep": name.isNotNull() & abv.isNotNull(),
    }


def _rules_durstquelle() -> dict[str, Column]:
    name, qty, unit = X.title_split(_f("title"))
    amount, currency = X.split_price_text(_f("price"))
    # Titles without a pack keep quantity 0 and an empty unit on this site.
    unit = F.when(unit == "k.A.", F.lit("")).otherwise(unit)
    return {"name": name, "price": amount, "currency": currency, "quantity": qty, "unit": unit,
            "alcohol_content": F.lit(None).cast(ABV), "_keep": F.lit(True)}


def _rules_edeka() -> dict[str, Column]:
    title = X.strip_ws(_f("title"))
    price = _num(_f("price"))
    return {"name": F.coalesce(X.name_prefix(title), title), "price": price, "currency": F.lit("€"),
            "quantity": F.lit(1).cast(MONEY), "unit": F.lit("L"),
            "alcohol_content": _num(_first(_f("abv"), r"\b(\d+\.\d+)%"), ABV), "_keep": price.isNotNull()}


def _rules_hoffmann() -> dict[str, Column]:
    amount, currency = X.split_price_text(_f("price"))
    pack = _first(_f("pack"), r"(\d+\w\d+\.\d+)")
    parts = F.split(pack, "x")
    # A size without a count, such as "500.0 ml", is no pack.
    qty = (F.get(parts, 0).try_cast("decimal(20,6)") * F.get(parts, 1).try_cast("decimal(20,6)")).try_cast(MONEY)
    name = X.name_prefix(X.strip_ws(_f("title")))
    return {"name": name, "price": amount, "currency": currency, "quantity": qty,
            "unit": F.when(pack.isNotNull(), F.substring(X.strip_ws(_f("pack")), -1, 1)),
            "alcohol_content": _num(_first(_f("abv_box"), r"Alkoholgehalt:\s*(\d+\.\d+).*%"), ABV),
            "_keep": name.isNotNull() & qty.isNotNull()}


def _rules_kaufland() -> dict[str, Column]:
    return {"name": F.coalesce(X.name_prefix(X.strip_ws(_f("title"))), F.lit("Unknown")),
            "price": _num(_first(_f("price"), r"(\d+.\d+)")), "currency": F.lit("€"),
            "quantity": F.lit(1).cast(MONEY), "unit": F.lit("L"), "alcohol_content": F.lit(None).cast(ABV),
            "_keep": F.lit(True)}


def _rules_netto() -> dict[str, Column]:
    title = X.strip_ws(_f("title"))
    joined = F.concat(*(F.coalesce(X.strip_ws(_f(part)), F.lit("")) for part in ("price_int", "price_dec")))
    price = _num(_first(joined, r"(\d+\.\d+)"))
    return {"name": F.coalesce(X.name_prefix(title), title), "price": price, "currency": F.lit("€"),
            "quantity": F.lit(1).cast(MONEY), "unit": F.lit("L"),
            "alcohol_content": _num(_first(_f("abv"), r"Alkoholgehalt:\s(\d+,\d+)\s%"), ABV),
            "_keep": price.isNotNull()}


def _rules_lidl() -> dict[str, Column]:
    price = _num(_first(X.strip_ws(_f("price")), r"^(\d+(?:,\d+)?)"))
    count = F.coalesce(_first(_f("title"), r"(\d+)\s*(?:x|×)\s*"), F.lit("1")).try_cast("decimal(20,6)")
    size = _first(_f("size"), r"(\d+)\-([a-zA-Z]+)").try_cast("decimal(20,6)")
    return {"name": X.name_keg(_f("title")), "price": price, "currency": F.when(price.isNotNull(), F.lit("€")),
            "quantity": (count * size).try_cast(MONEY), "unit": _first(_f("size"), r"(\d+)\-([a-zA-Z]+)", 2),
            "alcohol_content": _num(_first(_f("abv"), r"(\d+(?:,\d+)?)"), ABV), "_keep": F.lit(True)}


def _rules_metro() -> dict[str, Column]:
    price_pat = r"(\d+(?:[.,]\d+)?)\s*([€$£])"
    # Count and size are looked for on their own: of "4x6x0,33l" the site counts 4 times 0.33.
    size_pat = r"(\d+(?:[.,]\d+)?)\s*(ml|l)\b"
    count = F.coalesce(_first(_f("title"), r"(\d+)\s*(?:x|×)\s*"), F.lit("1")).try_cast("decimal(20,6)")
    size = _num(_first(_f("title"), size_pat, 1), "decimal(20,6)")
    rows = F.filter(F.split(_f("rows"), SEP), lambda row, place: place > 0)
    hits = F.filter(rows, lambda r: r.contains("Volumenprozente") | r.contains("Alkoholfrei"))
    last = F.try_element_at(hits, F.lit(-1))
    abv = F.when(last.contains("Volumenprozente"), _num(_first(last, r"Volumenprozente\s*(\d+(?:\.\d+)?)(?![\d,.])"), ABV)).when(
        last.contains("Alkoholfrei"), F.lit(0).cast(ABV))
    return {"name": X.name_cut(_f("title")), "price": _num(_first(_f("price"), price_pat, 1)),
            "currency": _first(_f("price"), price_pat, 2), "quantity": (count * size).try_cast(MONEY),
            "unit": _first(_f("title"), size_pat, 2), "alcohol_content": abv, "_keep": F.lit(True)}


def _rules_rewe() -> dict[str, Column]:
    price_pat = r"^(\d+(?:,\d+)?)\s*([€$£])"
    size_pat = r"(\d+(?:,\d+)?)\s*(ml|l)\b"
    price_t = X.strip_ws(_f("price"))
    count = F.coalesce(_first(_f("pack"), r"(\d+)\s*x\s*"), F.lit("1")).try_cast("decimal(20,6)")
    size = _num(_first(_f("pack"), size_pat, 1), "decimal(20,6)")
    attrs = F.split(_f("attrs"), SEP)
    attr = F.coalesce(F.try_element_at(F.filter(attrs, lambda a: a.contains("Alkoholgehalt")), F.lit(1)),
                      F.try_element_at(F.filter(attrs, lambda a: a.contains("Eigenschaften")), F.lit(1)))
    abv = F.when(attr.rlike(r"(?iU)alkohol\s*frei"), F.lit(0).cast(ABV)).otherwise(_num(_first(attr, r"(\d+(?:,\d+)?)"), ABV))
    return {"name": X.name_cut(_f("title")), "price": _num(_first(price_t, price_pat, 1)),
            "currency": _first(price_t, price_pat, 2), "quantity": (count * size).try_cast(MONEY),
            "unit": _first(_f("pack"), size_pat, 2), "alcohol_content": abv,
            "_keep": F.coalesce(_f("breadcrumb").contains("Bier"), F.lit(False))}


SITE_RULES: dict[str, Callable[[], dict[str, Column]]] = {
    "banach": _rules_banach, "biertaxi": _rules_biertaxi, "durstquelle": _rules_durstquelle,
    "edeka24": _rules_edeka, "hoffmann": _rules_hoffmann, "kaufland": _rules_kaufland, "netto": _rules_netto,
    "lidl": _rules_lidl, "metro": _rules_metro, "rewe": _rules_rewe,
    "flink": _rules_flink, "flaschenpost": _rules_flaschenpost,
}


def _offer(site: str) -> Column:
    rules = SITE_RULES[site]()
    types = {"name": "string", "quantity": MONEY, "unit": "string", "price": MONEY, "currency": "string",
             "alcohol_content": ABV, "_keep": "boolean"}
    return F.struct(*[rules[k].try_cast(t).alias(k) for k, t in types.items()])


def site_offers(pages: DataFrame, *sites: str) -> DataFrame:
    """Offers of the stored pages of ``sites``: one scan, one parse per page and no join.

    Listing sites give an offer per card or variant of any page, the others one per product page.
    """
    site = F.col("site")
    cards = [s for s in sites if "items" in PROFILES[s]]
    src = pages.where(site.isin(*sites) & (site.isin(*cards) | (F.col("kind") == "product"))).withColumn(
        "date", F.to_date("fetched_at"))
    raw = extract_raw(src, {s: PROFILES[s] for s in sites}, keep=["site", "date", "zipcode", "url"])
    fixed = F.coalesce(*[F.when(site == s, F.lit(z)) for s, z in SITE_ZIPCODE.items() if z is not None])
    zipcode = F.when(site == "metro", _first(_f("store"), r"([0-9]{5})")).when(
        site.isin(*[s for s, z in SITE_ZIPCODE.items() if z is None]), F.col("zipcode")).otherwise(fixed)
    reseller = F.coalesce(*[F.when(site == s, F.lit(name)) for s, name in SITE_RESELLER.items()])
    # Unpacked from an array, an offer's rules run once and not once per column.
    offer = F.inline(F.array(F.coalesce(*[F.when(site == s, _offer(s)) for s in sites])))
    rows = raw.select("page_id", "pos", "site", "date", reseller.alias("reseller"), zipcode.alias("zipcode"), "url", offer)
    return rows.where(F.col("_keep")).select(*OFFER_COLUMNS, "site")


def extract_offers(pages: DataFrame, sites: list[str] | None = None) -> DataFrame:
    """All sites' offers from one parse per page, with a unique arrival order ``seq``.

    ``seq = page_id * 1,000,000 + pos`` keeps offers of one page together in
    page order with no global sort. It is unique while a page yields under a
    million offers; a page with more fails the job instead of colliding, and a
    page id too large for the product fails on overflow (ANSI arithmetic).
    """
    out = site_offers(pages, *(sites or SITE_RESELLER))
    seq = F.when(F.col("pos") < 1_000_000, F.col("page_id") * 1_000_000 + F.col("pos")).otherwise(
        F.raise_error(F.lit("a stored page yields a million offers or more; seq would collide")))
    return out.withColumn("seq", seq.cast("long"))


def offers_as_text(offers: DataFrame) -> DataFrame:
    """Typed offers back to the text record the loader validates (seq plus the ten fields)."""
    return offers.select("seq", "site", *[F.col(c).cast("string").alias(c) for c in
                                          ["name", "quantity", "unit", "price", "currency", "date", "reseller",
                                           "zipcode", "alcohol_content", "url"]])


def clean_names(pages: DataFrame) -> DataFrame:
    """Titles of product pages with the three name rules side by side: prefix, cut and keg."""
    sites = {"hoffmann": ("span.base", "own"), "kaufland": ("div.above-the-fold__title-container h1", "attr:title"),
             "rewe": ("h1.pdpr-Title", "text"), "metro": ("h2", "text"), "lidl": ("h1.keyfacts__title", "text"),
             "banach": ("h1.product--title", "text"), "edeka24": ("h1", "own"), "netto": ("h1", "own"),
             "biertaxi": ("div[class*=article-wrapper] > h1", "own")}
    prod = pages.where(F.col("kind") == "product")
    raw = extract_raw(prod, {s: {"fields": {"title": sel}} for s, sel in sites.items()}, keep=["site"])
    t = X.strip_ws(_f("title"))
    return raw.select(
        "page_id", "site", t.alias("title"), X.name_prefix(t).alias("prefix_name"),
        X.name_cut(t).alias("cut_name"), X.name_keg(t).alias("keg_name"))


# ------------------------------------------------------------------ generic field passes

def page_fields(pages: DataFrame) -> DataFrame:
    """The raw text of every profile field of every product page, one column per field."""
    return extract_fields(pages.where(F.col("kind") == "product"), PROFILES)


def labelled_values(pages: DataFrame) -> DataFrame:
    """The alcohol-content text of product pages found by its printed label, per site rule."""
    prod = pages.where(F.col("kind") == "product")
    blocks = text_blocks(prod, {site: rule.selector for site, rule in LABEL_RULES.items()})
    return lookup_labelled(blocks, LABEL_RULES)


def page_attributes(pages: DataFrame) -> DataFrame:
    """The attribute list of the product pages of the two shops that show one, as a label-to-value map.

    The first label belongs to the first value, and so on; what is left over on either side is dropped.
    Of a repeated label the last pair wins. The map is NULL for pages without markup.
    """
    box = "div.product-info-attribute-container"
    profile = {"fields": {"labels": (f"{box} div.type", "written"),
                          "values": (f"{box} div.product-attribute-value span", "written")}}
    prod = pages.where(F.col("site").isin("banach", "hoffmann") & (F.col("kind") == "product")).select("page_id", "site", "html")
    has_html = F.coalesce(F.col("html") != "", F.lit(False))
    raw = extract_raw(prod.where(has_html), {"banach": profile, "hoffmann": profile})
    labels, values = (F.coalesce(F.split(F.nullif(_f(k), F.lit("")), SEP), F.array().cast("array<string>")) for k in ("labels", "values"))
    pairs = F.arrays_zip(labels.alias("label"), values.alias("value"))
    found = raw.select("page_id", pairs.alias("attrs")).select("page_id", attribute_map_expr("attrs").alias("attributes"))
    return found.unionByName(prod.where(~has_html).select("page_id", F.lit(None).cast("map<string,string>").alias("attributes")))
