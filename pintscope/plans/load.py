"""Loading offers into the catalogue: validate, get-or-insert dimensions, append prices.

Row-at-a-time get-or-insert becomes set operations over a whole batch: one
partially aggregated ``groupBy`` per dimension key finds each key's first
offer, an anti join against the existing rows keeps the new keys, and new ids
are derived from arrival order so a rerun gives the same ids.

An offer feeds every table before its reject stage: a price that fails still
leaves its beer, format and reseller behind.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pintscope import schemas
from pintscope.functions import text

STAGES = ["beer", "format", "reseller", "price"]
STAGE_FIELDS = {
    "beer": ["name", "alcohol_content"],
    "format": ["quantity", "unit"],
    "reseller": ["reseller", "zipcode"],
    "price": ["price", "currency", "date", "url"],
}
NUMERIC = {"quantity": schemas.MONEY, "price": schemas.MONEY, "alcohol_content": schemas.ABV}


def _date_value(c: Column) -> Column:
    """A day from text that begins yyyy-MM-dd, optionally followed by a time."""
    head = F.regexp_extract(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9:.+\-Z ]*)?$", 1)
    return F.try_to_date(F.nullif(head, F.lit("")), "yyyy-MM-dd")


def validate_offers(offers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Coerce text offers to the catalogue types; mark the first failing table and why.

    Input: ``seq`` and the ten text fields. Output: typed fields (NULL where
    coercion failed), ``reject_stage`` and ``reject_reason``, then the columns
    named in ``keep`` as they are.
    """
    typed: dict[str, Column] = {}
    problems: dict[str, Column] = {}
    for f in schemas.OFFER_FIELDS:
        raw = F.col(f)
        if f in NUMERIC:
            value = text.plain_decimal(raw, NUMERIC[f])
            bad_value = raw.isNotNull() & value.isNull()
            why = F.lit(f"{f}: not a number or out of range")
        elif f == "date":
            value = _date_value(raw)
            bad_value = raw.isNotNull() & value.isNull()
            why = F.lit("date: not a yyyy-MM-dd day")
        else:
            limit = schemas.LENGTH_LIMITS[f]
            value = F.when(F.char_length(raw) <= limit, raw)
            bad_value = raw.isNotNull() & (F.char_length(raw) > limit)
            why = F.lit(f"{f}: longer than {limit} characters")
        missing = raw.isNull() if f in schemas.REQUIRED else F.lit(False)
        typed[f] = value
        problems[f] = F.when(missing, F.lit(f"{f}: missing")).when(bad_value, why)

    stage_reason = []
    for stage in STAGES:
        reasons = [problems[f] for f in STAGE_FIELDS[stage]]
        stage_reason.append((stage, F.coalesce(*reasons)))
    reject_stage = F.lit(None).cast("string")
    reject_reason = F.lit(None).cast("string")
    for stage, reason in reversed(stage_reason):
        reject_stage = F.when(reason.isNotNull(), F.lit(stage)).otherwise(reject_stage)
        reject_reason = F.when(reason.isNotNull(), reason).otherwise(reject_reason)
    return offers.select(
        F.col("seq").cast("long").alias("seq"),
        *[typed[f].alias(f) for f in schemas.OFFER_FIELDS],
        reject_stage.alias("reject_stage"), reject_reason.alias("reject_reason"), *keep,
    )


def reaches(stage: str) -> Column:
    """The offer counts for ``stage``: it is valid or was rejected at a later stage."""
    later = STAGES[STAGES.index(stage) + 1:]
    return F.col("reject_stage").isNull() | F.col("reject_stage").isin(*later) if later else F.col("reject_stage").isNull()


def id_bounds(existing: DataFrame | None, id_col: str, rows: DataFrame, order: str) -> tuple[int, int | None]:
    """(largest existing id or 0, smallest ``order`` value of ``rows``), fetched in one job.

    The two one-row aggregates are unioned and collected together, so a load
    pays one round trip per id column rather than two.
    """
    both = rows.agg(F.lit("low").alias("k"), F.min(order).cast("long").alias("v"))
    if existing is not None:
        both = both.unionByName(
            existing.agg(F.lit("base").alias("k"), F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("v")))
    got = {r["k"]: r["v"] for r in both.collect()}
    return got.get("base") or 0, got.get("low")


def assign_ids(new_keys: DataFrame, existing: DataFrame | None, id_col: str, order: str = "first_seq") -> DataFrame:
    """New ids above the existing maximum that increase strictly with arrival order.

    ``id = max_existing + order - min(order) + 1``: distinct because arrival
    orders are unique, stable across reruns of the same input, and computed
    without a global sort or a single-partition window. Gaps are allowed.
    With no existing table the ids start at 1.
    """
    base, low = id_bounds(existing, id_col, new_keys, order)
    return new_keys.withColumn(id_col, (F.lit(base).cast("long") + F.col(order) - F.lit(low).cast("long") + 1).cast("long"))


def _and(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def _new_keys(offers: DataFrame, existing: DataFrame, keys: list[str], existing_keys: list[str]) -> DataFrame:
    """Offer keys (with their first seq) that match no existing row, NULL equal to NULL."""
    firsts = offers.groupBy(*keys).agg(F.min("seq").alias("first_seq"))
    ex = existing.select(*[F.col(e).alias(k) for k, e in zip(keys, existing_keys)]).distinct()
    cond = _and([firsts[k].eqNullSafe(ex[k]) for k in keys])
    return firsts.join(ex, cond, "left_anti")


def lookup(table: DataFrame, keys: list[str], id_col: str, as_keys: list[str] | None = None) -> DataFrame:
    """One row per key with its smallest id, for joining offers to a dimension."""
    as_keys = as_keys or keys
    return table.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(
        *[F.col(k).alias(a) for k, a in zip(keys, as_keys)], id_col)


def first_offers(existing: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per offer name that no existing beer has, with the number and the ABV (even NULL) of its earliest offer."""
    offers = typed.where(reaches("beer") & F.col("name").isNotNull())
    firsts = offers.groupBy("name").agg(
        F.min("seq").alias("first_seq"),
        F.min_by(F.col("alcohol_content"), F.col("seq")).cast(schemas.ABV).alias("alcohol_percentage"))
    return firsts.join(existing.select("name").distinct(), "name", "left_anti")


def new_beers(existing: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per offer name that no existing beer has; the name's earliest offer gives the ABV, even NULL."""
    new = assign_ids(first_offers(existing, typed), existing, "beer_id")
    return new.select("beer_id", "name", F.col("alcohol_percentage").cast(schemas.ABV))


def upsert_beers(existing: DataFrame, typed: DataFrame) -> DataFrame:
    """Existing beers plus one row per new exact name."""
    return existing.select("beer_id", "name", "alcohol_percentage").unionByName(new_beers(existing, typed))


def with_beer_ids(typed: DataFrame, beers: DataFrame) -> DataFrame:
    return typed.join(lookup(beers, ["name"], "beer_id"), "name", "left")


def new_formats(existing: DataFrame, typed_with_beer: DataFrame) -> DataFrame:
    """One row per offer (beer_id, quantity, unit) that matches no existing format, NULL-safely."""
    offers = typed_with_beer.where(reaches("format"))
    new = _new_keys(offers, existing, ["beer_id", "quantity", "unit"], ["beer_id", "quantity", "unit"])
    return assign_ids(new, existing, "format_id").select("format_id", "beer_id", "quantity", "unit")


def upsert_formats(existing: DataFrame, typed_with_beer: DataFrame) -> DataFrame:
    """Existing formats plus one row per new (beer_id, quantity, unit)."""
    return existing.select("format_id", "beer_id", "quantity", "unit").unionByName(
        new_formats(existing, typed_with_beer))


def new_resellers(existing: DataFrame, typed: DataFrame) -> DataFrame:
    """One row per offer (reseller, zipcode) that matches no existing reseller; '' differs from NULL."""
    offers = typed.where(reaches("reseller"))
    new = _new_keys(offers, existing, ["reseller", "zipcode"], ["reseller_name", "zipcode"])
    return assign_ids(new, existing, "reseller_id").select(
        "reseller_id", F.col("reseller").alias("reseller_name"), "zipcode")


def upsert_resellers(existing: DataFrame, typed: DataFrame) -> DataFrame:
    """Existing resellers plus one row per new (reseller, zipcode)."""
    return existing.select("reseller_id", "reseller_name", "zipcode").unionByName(new_resellers(existing, typed))


def _with_dimension_ids(typed: DataFrame, beers: DataFrame, formats: DataFrame, resellers: DataFrame) -> DataFrame:
    rows = with_beer_ids(typed, beers)
    fmt = lookup(formats, ["beer_id", "quantity", "unit"], "format_id", ["_fb", "_fq", "_fu"])
    rows = rows.join(fmt, rows.beer_id.eqNullSafe(fmt._fb) & rows.quantity.eqNullSafe(fmt._fq)
                     & rows.unit.eqNullSafe(fmt._fu), "left").drop("_fb", "_fq", "_fu")
    res = lookup(resellers, ["reseller_name", "zipcode"], "reseller_id", ["_rn", "_rz"])
    rows = rows.join(res, rows.reseller.eqNullSafe(res._rn) & rows.zipcode.eqNullSafe(res._rz), "left").drop("_rn", "_rz")
    return rows


def with_price_ids(existing: DataFrame, rows_with_ids: DataFrame) -> DataFrame:
    """Every offer row, with a new ``price_id`` on each valid one (repeats included), increasing with seq.

    The id is a row-local formula over two fetched scalars, so the per-offer ids
    and the appended prices come from one pass with no join back on ``seq``.
    """
    valid = F.col("reject_stage").isNull()
    base, low = id_bounds(existing, "price_id", rows_with_ids.where(valid), "seq")
    price_id = F.lit(base).cast("long") + F.col("seq") - F.lit(low).cast("long") + 1
    return rows_with_ids.withColumn("price_id", F.when(valid, price_id.cast("long")))


@dataclass
class LoadResult:
    """The four resulting tables, the rows this load added to each, per-offer ids and rejected offers."""
    beers: DataFrame
    formats: DataFrame
    resellers: DataFrame
    prices: DataFrame
    ids: DataFrame
    rejects: DataFrame
    added: dict[str, DataFrame]


def load_offers(catalog: Mapping[str, DataFrame], offers: DataFrame, stage=None) -> LoadResult:
    """Load a batch of text offers; returns the four resulting tables, per-offer ids and rejects.

    ``stage`` (for example a checkpoint) is applied to the validated batch and to
    the rows added to each dimension, since each is read by several later steps.
    Only added rows are staged: the existing tables are never rewritten.
    """
    stage = stage or (lambda df: df)
    typed = stage(validate_offers(offers))

    def merged(name: str, added: DataFrame) -> DataFrame:
        return catalog[name].select(*[f.name for f in schemas.CATALOG[name].fields]).unionByName(added)

    added_beers = stage(new_beers(catalog["beers"], typed))
    beers = merged("beers", added_beers)
    added_formats = stage(new_formats(catalog["formats"], with_beer_ids(typed, beers)))
    formats = merged("formats", added_formats)
    added_resellers = stage(new_resellers(catalog["resellers"], typed))
    resellers = merged("resellers", added_resellers)
    # Read by the appended prices and by the per-offer ids: staged once.
    rows = stage(with_price_ids(catalog["prices"], _with_dimension_ids(typed, beers, formats, resellers)))
    stage_at = F.col("reject_stage")
    added = rows.where(stage_at.isNull()).select(*[f.name for f in schemas.PRICES.fields])
    prices = catalog["prices"].select(*[f.name for f in schemas.PRICES.fields]).unionByName(added)
    ids = rows.select(
        "seq",
        F.when(reaches("beer"), F.col("beer_id")).cast("long").alias("beer_id"),
        F.when(reaches("format"), F.col("format_id")).cast("long").alias("format_id"),
        F.when(reaches("reseller"), F.col("reseller_id")).cast("long").alias("reseller_id"),
        F.when(stage_at.isNull(), F.col("price_id")).cast("long").alias("price_id"),
    )
    rejects = typed.where(stage_at.isNotNull())
    return LoadResult(beers, formats, resellers, prices, ids, rejects,
                      {"beers": added_beers, "formats": added_formats, "resellers": added_resellers, "prices": added})


def check_integrity(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated primary keys and non-NULL foreign keys without a parent row."""
    checks = []
    for table, pk in [("beers", "beer_id"), ("formats", "format_id"), ("resellers", "reseller_id"), ("prices", "price_id")]:
        dup = (catalog[table].groupBy(pk).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
               .select(F.lit(table).alias("table_name"), F.lit(pk).alias("column_name"),
                       F.col(pk).cast("long").alias("value"), F.lit("duplicate_key").alias("problem"), "n"))
        checks.append(dup)
    for table, fk, parent, pk in [("formats", "beer_id", "beers", "beer_id"), ("prices", "beer_id", "beers", "beer_id"),
                                  ("prices", "format_id", "formats", "format_id"),
                                  ("prices", "reseller_id", "resellers", "reseller_id")]:
        child = catalog[table].where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
        parents = catalog[parent].select(F.col(pk).alias(fk)).distinct()
        orphan = child.join(parents, fk, "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(fk).alias("column_name"), F.col(fk).cast("long").alias("value"),
            F.lit("missing_parent").alias("problem"), "n")
        checks.append(orphan)
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("n", F.col("n").cast("long"))


def upsert_latest(existing: DataFrame, offers: DataFrame) -> DataFrame:
    """Update-or-insert beers by name: the latest offer's ABV wins, NULL included; ids stay.

    The winner per name is ``max_by`` over seq, an ordinary partial aggregate;
    the merge is a full outer join on name that chooses by a presence flag, so
    an update to NULL really sets NULL.
    """
    latest = (offers.where(F.col("name").isNotNull()).groupBy("name")
              .agg(F.max_by(F.struct(text.plain_decimal(F.col("alcohol_content"), schemas.ABV).alias("abv")),
                            F.col("seq")).alias("w"), F.min("seq").alias("first_seq"))
              .select("name", F.col("w.abv").alias("abv"), "first_seq", F.lit(True).alias("_upd")))
    cur = existing.select("beer_id", "name", "alcohol_percentage")
    merged = cur.join(latest, "name", "full_outer")
    kept = merged.where(F.col("beer_id").isNotNull()).select(
        "beer_id", "name",
        F.when(F.col("_upd"), F.col("abv")).otherwise(F.col("alcohol_percentage")).cast(schemas.ABV).alias("alcohol_percentage"))
    added = merged.where(F.col("beer_id").isNull()).select("name", "abv", "first_seq")
    added = assign_ids(added, existing, "beer_id").select(
        "beer_id", "name", F.col("abv").cast(schemas.ABV).alias("alcohol_percentage"))
    return kept.unionByName(added)
