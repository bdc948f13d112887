"""Column expressions for German shop text: prices, packs, ABV, names and encodings.

Everything here builds native Spark expressions (regex, translate, decimal
casts, higher-order array functions), so plans stay inside whole-stage codegen
and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pintscope.schemas import ABV, MONEY

# White space as shop pages write it: ASCII, no-break and narrow no-break spaces.
WS = r"[\s   ]"

# A plain number in the catalogue's numeric syntax: optional sign, digits, optional '.' decimals.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Mis-decoded characters seen on quick-commerce pages and the letters they stand for.
MISDECODED = "ˆﬂ‰¸"
REPAIRED = "ößäü"


# Host, path and one query parameter of a URL, also where it holds characters that URLs may not have.
URL_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
URL_PATH = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"


def url_host(url) -> Column:
    return F.nullif(F.lower(F.regexp_extract(col(url), URL_HOST, 1)), F.lit(""))


def url_path(url) -> Column:
    return F.regexp_extract(col(url), URL_PATH, 1)


def url_parameter(url, name: str) -> Column:
    """The first value of a query parameter; NULL without one."""
    return F.nullif(F.regexp_extract(col(url), rf"\?(?:[^#&]*&)*?{name}=([^&#]*)", 1), F.lit(""))


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim white space, NBSP included, from both ends."""
    return F.regexp_replace(col(c), rf"^{WS}+|{WS}+$", "")


def blank_to_null(c) -> Column:
    return F.when(col(c) != "", col(c))


def plain_decimal(c, dtype=MONEY) -> Column:
    """Text in plain numeric syntax to a decimal, rounded half away from zero; NULL otherwise or on overflow."""
    c = col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast(dtype))


def repair_encoding(c) -> Column:
    """Replace the four mis-decoded characters by ö ß ä ü; nothing else changes."""
    return F.translate(col(c), MISDECODED, REPAIRED)


def german_amount(text) -> Column:
    """Amount from price text with currency and spaces already removed.

    Accepts digits; digits with one '.' or ',' and one or two decimals; or
    German thousands groups ('1.234,50'). Anything else is NULL.
    """
    t = col(text)
    simple = t.rlike(r"^[0-9]+([.,][0-9]{1,2})?$")
    grouped = t.rlike(r"^[0-9]{1,3}(\.[0-9]{3})+(,[0-9]{1,2})?$")
    as_plain = F.when(simple, F.replace(t, F.lit(","), F.lit("."))).when(
        grouped, F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")))
    return as_plain.try_cast(MONEY)


def generic_price(price, currency) -> tuple[Column, Column]:
    """(amount, currency) by the generic rule: a leading or trailing currency sign
    is split off; otherwise the currency column is used, '' counting as NULL."""
    squeezed = F.regexp_replace(col(price), f"{WS}+", "")
    sign = F.coalesce(F.nullif(F.regexp_extract(squeezed, r"^([€$£])", 1), F.lit("")),
                      F.nullif(F.regexp_extract(squeezed, r"([€$£])$", 1), F.lit("")))
    rest = F.regexp_replace(F.regexp_replace(squeezed, r"^[€$£]", ""), r"[€$£]$", "")
    amount = german_amount(rest)
    cur = F.coalesce(sign, blank_to_null(col(currency)))
    return amount, cur


def number_product(text, only_if_shape: bool = False) -> tuple[Column, Column]:
    """(product of all numbers, product of all but the last) in pack text like '4 x 6 x 0,33'.

    Numbers take ',' or '.' as decimal point. With ``only_if_shape`` the text
    must consist of numbers joined by 'x' or '×'; otherwise any numbers count.
    The product is exact in decimals, then rounded half up to decimal(10,2); NULL if a number is too long.
    """
    t = strip_ws(text)
    nums = F.regexp_extract_all(t, F.lit(r"([0-9]+(?:[.,][0-9]+)?)"), 1)
    values = F.transform(nums, lambda x: F.replace(x, F.lit(","), F.lit(".")).try_cast("decimal(20,6)"))
    prod = F.aggregate(values, F.lit(1).cast("decimal(38,12)"),
                       lambda acc, x: F.try_multiply(acc, x).try_cast("decimal(38,12)"))
    lead = F.aggregate(F.slice(values, 1, F.greatest(F.size(values) - 1, F.lit(0))), F.lit(1).cast("decimal(38,12)"),
                       lambda acc, x: F.try_multiply(acc, x).try_cast("decimal(38,12)"))
    ok = F.size(nums) > 0
    if only_if_shape:
        ok = ok & t.rlike(rf"(?i)^[0-9]+([.,][0-9]+)?({WS}*[x×]{WS}*[0-9]+([.,][0-9]+)?)*$")
    quantity = F.when(ok, prod.try_cast(MONEY))
    pack = F.when(quantity.isNotNull(), lead.try_cast("int"))
    return quantity, pack


def abv_number(text) -> Column:
    """Alcohol content: alcohol-free wording is 0, else the first number (comma allowed), below 1000."""
    t = col(text)
    free = t.rlike(rf"(?i)alkohol{WS}*frei")
    first = F.nullif(F.regexp_extract(t, r"([0-9]+(?:[.,][0-9]+)?)", 1), F.lit(""))
    value = F.replace(first, F.lit(","), F.lit(".")).try_cast(ABV)
    return F.when(free, F.lit(0).cast(ABV)).otherwise(F.when(value < 1000, value))


def title_split(title) -> tuple[Column, Column, Column]:
    """(name, quantity, unit) from a product title by the title rule.

    A number at the end or before 'MW' gets an 'l'; then
    ``^(.*?)(\\d+x)?(\\d+(?:,\\d+)?)([a-zA-Z]+)`` gives name, count, size and unit.
    Without a match the whole title is the name, quantity 0 and unit 'k.A.'.
    """
    fixed = F.regexp_replace(col(title), r"(?U)(\d+(?:,\d+)?)(\s*MW|\s*$)", "$1l$2")
    pat = r"(?U)^(.*?)(\d+x)?(\d+(?:,\d+)?)([a-zA-Z]+)"
    matched = fixed.rlike(pat)
    name = strip_ws(F.regexp_extract(fixed, pat, 1))
    count = F.coalesce(F.nullif(F.regexp_extract(fixed, pat, 2), F.lit("")), F.lit("1x"))
    count_n = F.regexp_replace(count, "x", "").try_cast("decimal(20,6)")
    size = F.replace(F.regexp_extract(fixed, pat, 3), F.lit(","), F.lit(".")).try_cast("decimal(20,6)")
    qty = F.try_multiply(count_n, size).try_cast(MONEY)
    unit = F.regexp_extract(fixed, pat, 4)
    t = col(title)
    return (
        F.when(t.isNotNull(), F.when(matched, name).otherwise(strip_ws(t))),
        F.when(t.isNotNull(), F.when(matched, qty).otherwise(F.lit(0).cast(MONEY))),
        F.when(t.isNotNull(), F.when(matched, unit).otherwise(F.lit("k.A."))),
    )


def split_price_text(text) -> tuple[Column, Column]:
    """Price text split on white space: token 0 is the amount (comma as point), token 1 the currency."""
    toks = F.split(strip_ws(text), f"{WS}+")
    amount = F.replace(F.get(toks, 0), F.lit(","), F.lit("."))
    amount = F.when(amount.rlike(PLAIN_NUMBER), amount.try_cast(MONEY))
    return amount, F.get(toks, 1)


# Site name rules for cleaning product titles into beer names. White space includes no-break spaces.
PREFIX = r"(?U)^[^\d\s]+(?:\s[^\d\s]+)*"
CUT = r"(?iU)\d+(?:[.,]\d+)?\s*(ml|l)|(\d+\s*x\s*\d+(?:[.,]\d+)?\s*(ml|l)).*$"
KEG_STEPS = [r"(?iU)^\d+.*?(Bierfass|Bierfässer)\s*", r"(?iU)\s+\d+\s*L.*$", r"(?iU),\sBierfass.*$", r"(?iU)\smit\sZapfhahn.*$"]


def name_prefix(text) -> Column:
    """Digit-free prefix of a title; NULL when the title starts with a digit or space."""
    return F.nullif(F.regexp_extract(col(text), PREFIX, 0), F.lit(""))


def name_cut(text) -> Column:
    """Text before the first pack-size match, stripped of '-' and spaces."""
    t = col(text)
    pos = F.regexp_instr(t, F.lit(CUT))
    before = F.when(pos > 0, F.substring(t, F.lit(1), pos - 1)).otherwise(t)
    return F.regexp_replace(before, r"(?U)^[-\s]+|[-\s]+$", "")


def name_keg(text) -> Column:
    """Keg wording removed step by step, then stripped."""
    c = col(text)
    for step in KEG_STEPS:
        c = F.regexp_replace(c, step, "")
    return strip_ws(c)
