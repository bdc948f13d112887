"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

These are the entry points a scheduler calls; each reads what it needs with
declared schemas and returns a lazy DataFrame (sinks write first and return
what they read back).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pintscope.plans import analysis as A
from pintscope.plans import crawl as C
from pintscope.plans import load as L
from pintscope.plans import offers as O
from pintscope.plans import prices as P
from pintscope.plans import products as B
from pintscope.plans import sketches as Q
from pintscope.session import materialize, new_work_dir
from pintscope.sources import exports as E
from pintscope.sources import sinks as W
from pintscope.sources.tables import read_catalog, read_table


# ------------------------------------------------------------- analysis chain

def _ppl_rows(spark: SparkSession, location: str) -> DataFrame:
    # Read three times by the trim (value counts, sketch, filter): materialised once.
    return materialize(price_per_litre(spark, location))


def _deduped(spark: SparkSession, location: str) -> DataFrame:
    # Read twice by the snapshot (best-day count, then the day's rows): materialised once.
    return materialize(dedup_offers(spark, location))


def _priced(spark: SparkSession, location: str) -> DataFrame:
    # Statistics need no urls or ids, so only the columns that tell offers apart are materialised.
    return materialize(price_per_litre(spark, location).select(*A.DEDUP_KEY, "ppl"))


def _clean(spark: SparkSession, location: str) -> DataFrame:
    # The one-day snapshot is small and feeds several statistics: materialised once.
    offers = materialize(A.distinct_offers(A.trim_percentiles(_priced(spark, location))))
    return materialize(A.drop_small_groups(A.snapshot(offers)))


def wide_offers(spark: SparkSession, location: str) -> DataFrame:
    return A.wide_offers(read_catalog(spark, location))


def drop_invalid(spark: SparkSession, location: str) -> DataFrame:
    return A.drop_invalid(A.wide_offers(read_catalog(spark, location)))


def price_per_litre(spark: SparkSession, location: str) -> DataFrame:
    return A.price_per_litre(drop_invalid(spark, location))


def trim_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return A.trim_percentiles(_ppl_rows(spark, location))


def trim_percentiles_approx(spark: SparkSession, location: str) -> DataFrame:
    return A.trim_percentiles_approx(_ppl_rows(spark, location))


def trim_new_days(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """The percentile trim of days that are new since the last run with the same ``work`` folder, in shared storage."""
    return Q.trim_new_days(read_catalog(spark, location), f"{work or new_work_dir(spark, 'trim_new_days')}/sketches")


def dedup_offers(spark: SparkSession, location: str) -> DataFrame:
    return A.dedup_offers(trim_percentiles(spark, location))


def count_per_date(spark: SparkSession, location: str) -> DataFrame:
    return A.count_per_date(A.distinct_offers(A.trim_percentiles(_priced(spark, location))))


def snapshot(spark: SparkSession, location: str, date=None) -> DataFrame:
    return A.snapshot(_deduped(spark, location), date)


def drop_small_groups(spark: SparkSession, location: str) -> DataFrame:
    return A.drop_small_groups(A.snapshot(_deduped(spark, location)))


def clean_ppl_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return _clean(spark, location)


def count_per_reseller(spark: SparkSession, location: str) -> DataFrame:
    return A.count_per_reseller(A.snapshot(_deduped(spark, location)))


def describe_ppl(spark: SparkSession, location: str) -> DataFrame:
    rows = materialize(price_per_litre(spark, location).select("ppl"))
    return A.describe_ppl(rows, A.trim_percentiles(rows))


def reseller_summary(spark: SparkSession, location: str) -> DataFrame:
    return A.reseller_summary(_clean(spark, location))


def mean_pivot(spark: SparkSession, location: str) -> DataFrame:
    return A.mean_pivot(_clean(spark, location))


def box_stats(spark: SparkSession, location: str) -> DataFrame:
    return A.box_stats(_clean(spark, location))


def density(spark: SparkSession, location: str) -> DataFrame:
    return A.density(_clean(spark, location))


def anova(spark: SparkSession, location: str) -> DataFrame:
    return A.anova(_clean(spark, location))


def tukey_hsd(spark: SparkSession, location: str) -> DataFrame:
    return A.tukey_hsd(_clean(spark, location))


def simultaneous_intervals(spark: SparkSession, location: str) -> DataFrame:
    return A.simultaneous_intervals(_clean(spark, location))


def reseller_price_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Summary, ANOVA verdict and Tukey comparison in one table, one row per reseller pair.

    The clean snapshot is checkpointed once into the shared checkpoint folder so
    the three statistics read it rather than re-running the cleaning plan; the
    one-row ANOVA verdict is fetched once and attached to every pair.
    """
    from pyspark.sql import functions as F

    clean = _clean(spark, location)
    summary = A.reseller_summary(clean)
    verdict = A.anova(clean).first()
    pairs = A.tukey_hsd(clean)
    s1 = summary.select(*[F.col(c).alias(f"{c}_1") for c in ("reseller_name", "n", "mean", "median")])
    s2 = summary.select(*[F.col(c).alias(f"{c}_2") for c in ("reseller_name", "n", "mean", "median")])
    out = (pairs.join(s1, pairs.group1 == s1.reseller_name_1, "left")
                .join(s2, pairs.group2 == s2.reseller_name_2, "left"))
    return out.select(
        "group1", "group2", F.col("n_1").alias("n1"), F.col("n_2").alias("n2"),
        F.col("mean_1").alias("mean1"), F.col("mean_2").alias("mean2"),
        F.col("median_1").alias("median1"), F.col("median_2").alias("median2"),
        "meandiff", "p_adj", "lower", "upper", "reject",
        F.lit(verdict["f_stat"]).cast("double").alias("anova_f"),
        F.lit(verdict["p_value"]).cast("double").alias("anova_p"),
        F.lit(verdict["significant"]).cast("boolean").alias("anova_significant"),
    ).orderBy("group1", "group2")


def rank_test(spark: SparkSession, location: str) -> DataFrame:
    """Kruskal-Wallis test of price per litre across the resellers of the clean snapshot."""
    return A.rank_test(_clean(spark, location))


# ------------------------------------------------------------- prices and products

def price_history(spark: SparkSession, location: str) -> DataFrame:
    """Periods of equal price per offer, so that every price change shows once."""
    return P.price_history(read_table(spark, location, "prices"))


def last_known_prices(spark: SparkSession, location: str, day: dt.date = dt.date(2024, 9, 21), max_age: int = 7) -> DataFrame:
    """The price list of one day; shops not crawled that day keep their last price for ``max_age`` days."""
    return P.last_known_prices(read_catalog(spark, location), day, max_age)


def regional_prices(spark: SparkSession, location: str) -> DataFrame:
    """Prices of one reseller for the same beer and pack on the same day in different postcodes."""
    return P.regional_prices(read_table(spark, location, "prices"), read_table(spark, location, "resellers"))


def cheapest_offers(spark: SparkSession, location: str) -> DataFrame:
    """The cheapest reseller of every beer on the best-covered day, and what the next one asks."""
    return P.cheapest_offers(A.snapshot(_deduped(spark, location)))


def match_brands(spark: SparkSession, location: str) -> DataFrame:
    """The brand that each beer's name begins with."""
    return B.match_brands(read_table(spark, location, "beers"), read_table(spark, location, "beerbrands"))


def link_products(spark: SparkSession, location: str) -> DataFrame:
    """Beers that shops spell differently under one product id."""
    return B.link_products(read_table(spark, location, "beers"))


def consolidate_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Merges beers, formats and resellers that are stored twice; writes all four tables and returns the prices."""
    out = new_work_dir(spark, "consolidate_catalog")
    W.write_catalog(B.consolidate_catalog(read_catalog(spark, location)), out)
    return W.read_written_table(spark, out, "prices")


def read_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    """Row and column counts of the six catalogue tables read with their declared schemas.

    ``n_values`` counts what isn't NULL, so every column is read and converted to its declared type.
    """
    from pyspark.sql import functions as F

    frames = []
    for name, df in read_catalog(spark, location).items():
        filled = sum((F.count(c) for c in df.columns[1:]), F.count(df.columns[0]))
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows"), filled.alias("n_values")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_values",
            F.lit(len(df.columns)).alias("n_columns"), F.lit(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)).alias("columns")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out



# ------------------------------------------------------------- offer records

def _offer_rows(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "offer_rows")


def validate_offers(spark: SparkSession, location: str) -> DataFrame:
    return L.validate_offers(_offer_rows(spark, location))


def normalize_prices(spark: SparkSession, location: str) -> DataFrame:
    return O.normalize_prices(_offer_rows(spark, location))


def normalize_abv(spark: SparkSession, location: str) -> DataFrame:
    return O.normalize_abv(_offer_rows(spark, location))


def flag_stock(spark: SparkSession, location: str) -> DataFrame:
    return O.flag_stock(_offer_rows(spark, location))


def attribute_map(spark: SparkSession, location: str) -> DataFrame:
    return O.attribute_map(_offer_rows(spark, location))


def _typed(spark: SparkSession, location: str) -> DataFrame:
    # Validated offers feed three upserts and the price append: materialised once.
    return materialize(L.validate_offers(_offer_rows(spark, location)))


def upsert_beers(spark: SparkSession, location: str) -> DataFrame:
    return L.upsert_beers(read_table(spark, location, "beers"), _typed(spark, location))


def upsert_formats(spark: SparkSession, location: str) -> DataFrame:
    typed = _typed(spark, location)
    beers = L.upsert_beers(read_table(spark, location, "beers"), typed)
    return L.upsert_formats(read_table(spark, location, "formats"), L.with_beer_ids(typed, beers))


def upsert_resellers(spark: SparkSession, location: str) -> DataFrame:
    return L.upsert_resellers(read_table(spark, location, "resellers"), _typed(spark, location))


def _load(spark: SparkSession, location: str) -> L.LoadResult:
    catalog = read_catalog(spark, location)
    return L.load_offers(catalog, _offer_rows(spark, location), stage=materialize)


def append_prices(spark: SparkSession, location: str) -> DataFrame:
    return _load(spark, location).prices


def load_offers(spark: SparkSession, location: str) -> DataFrame:
    """Load every offer record on top of the catalogue; returns the per-offer ids.

    The rows that the load adds to each of the four tables and the rejected
    offers are written under a fresh folder in the shared checkpoint location,
    and the ids are read back from what was written. Existing rows stay where
    they are.
    """
    out = new_work_dir(spark, "load_offers")
    result = _load(spark, location)
    W.write_catalog(result.added, out)
    result.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    result.ids.write.mode("overwrite").parquet(f"{out}/offer_ids")
    return spark.read.parquet(f"{out}/offer_ids")


def assign_ids(spark: SparkSession, location: str) -> DataFrame:
    from pyspark.sql import functions as F

    offers = _offer_rows(spark, location).where(F.col("name").isNotNull())
    beers = read_table(spark, location, "beers")
    firsts = offers.groupBy("name").agg(F.min("seq").alias("first_seq"))
    new = firsts.join(beers.select("name").distinct(), "name", "left_anti")
    return L.assign_ids(new, beers, "beer_id").select("name", "first_seq", "beer_id")


def check_integrity(spark: SparkSession, location: str) -> DataFrame:
    return L.check_integrity(read_catalog(spark, location))


def upsert_latest(spark: SparkSession, location: str) -> DataFrame:
    """Latest-wins beer upsert, written as a new table version and read back."""
    out = new_work_dir(spark, "upsert_latest")
    result = L.upsert_latest(read_table(spark, location, "beers"), _offer_rows(spark, location))
    result.write.mode("errorifexists").parquet(f"{out}/beers/version=1")
    return spark.read.parquet(f"{out}/beers/version=1")


# ------------------------------------------------------------- CSV exports

def _exports(spark: SparkSession, location: str) -> DataFrame:
    return E.read_offer_exports(read_table(spark, location, "export_lines"))


def read_offer_exports(spark: SparkSession, location: str) -> DataFrame:
    return _exports(spark, location)


def normalize_packs(spark: SparkSession, location: str) -> DataFrame:
    return O.normalize_packs(_exports(spark, location))


def repair_encoding(spark: SparkSession, location: str) -> DataFrame:
    return O.repair_encoding(_exports(spark, location))


def exports_to_offers(spark: SparkSession, location: str) -> DataFrame:
    return O.exports_to_offers(_exports(spark, location))


def union_offers(spark: SparkSession, location: str) -> DataFrame:
    return O.union_offers(_offer_rows(spark, location), _exports(spark, location))


def read_zipcodes(spark: SparkSession, location: str) -> DataFrame:
    return E.read_zipcodes(read_table(spark, location, "postcode_rows"))


# ------------------------------------------------------------- sinks

def write_offers_csv(spark: SparkSession, location: str) -> DataFrame:
    out = new_work_dir(spark, "offers_csv")
    W.write_offers_csv(_offer_rows(spark, location), out)
    return W.read_offers_csv(spark, out)


def write_snapshots(spark: SparkSession, location: str) -> DataFrame:
    out = new_work_dir(spark, "snapshots")
    W.write_snapshots(_offer_rows(spark, location), out)
    return W.read_snapshots(spark, out)


def write_offers_json(spark: SparkSession, location: str) -> DataFrame:
    from pyspark.sql import functions as F

    out = new_work_dir(spark, "offers_json")
    offers = _offer_rows(spark, location)
    W.write_offers_json(offers.withColumn("attributes", O.attribute_map_expr()), out)
    return W.read_offers_json(spark, out)


def write_catalog(spark: SparkSession, location: str) -> DataFrame:
    out = new_work_dir(spark, "catalog")
    W.write_catalog(read_catalog(spark, location), out)
    return W.read_written_table(spark, out, "prices")


# ------------------------------------------------------------- stored pages

#: Session setting: into how many parts stored pages are dealt before they are parsed. Unset, every task parses
#: the pages of its own file split, and nothing is moved. Set it where few large row groups leave cores idle.
PAGE_PARTS = "spark.pintscope.pageParts"


def _pages(spark: SparkSession, location: str) -> DataFrame:
    pages = read_table(spark, location, "shop_pages")
    parts = spark.conf.get(PAGE_PARTS, None)
    return pages.repartition(int(parts), "page_id") if parts else pages


def scan_pages(spark: SparkSession, location: str) -> DataFrame:
    return C.scan_pages(_pages(spark, location))


def stamp_offers(spark: SparkSession, location: str) -> DataFrame:
    return C.stamp_offers(_pages(spark, location))


def store_zipcodes(spark: SparkSession, location: str) -> DataFrame:
    return C.store_zipcodes(_pages(spark, location))


def filter_category(spark: SparkSession, location: str) -> DataFrame:
    return C.filter_category(_pages(spark, location))


def extract_links(spark: SparkSession, location: str) -> DataFrame:
    return C.listing_links(_pages(spark, location))


def product_links(spark: SparkSession, location: str) -> DataFrame:
    return C.product_links(_pages(spark, location))


def next_pages(spark: SparkSession, location: str) -> DataFrame:
    return C.next_pages(_pages(spark, location))


def serviceable_zipcodes(spark: SparkSession, location: str) -> DataFrame:
    postcodes = E.read_zipcodes(read_table(spark, location, "postcode_rows"))
    return C.serviceable_zipcodes(_pages(spark, location), postcodes)


def coverage_grid(spark: SparkSession, location: str) -> DataFrame:
    return C.coverage_grid(_pages(spark, location), read_table(spark, location, "postcode_rows"))


def explode_cards(spark: SparkSession, location: str) -> DataFrame:
    return C.explode_cards(_pages(spark, location))


def explode_variants(spark: SparkSession, location: str) -> DataFrame:
    return C.explode_variants(_pages(spark, location))


def split_titles(spark: SparkSession, location: str) -> DataFrame:
    return C.split_titles(C.explode_cards(_pages(spark, location)))


def clean_names(spark: SparkSession, location: str) -> DataFrame:
    return C.clean_names(_pages(spark, location))


def extract_offers(spark: SparkSession, location: str) -> DataFrame:
    return C.extract_offers(_pages(spark, location))


def _site_job(site: str):
    def run(spark: SparkSession, location: str) -> DataFrame:
        return C.site_offers(_pages(spark, location), site).drop("site")
    run.__name__ = f"offers_{site}"
    run.__doc__ = f"Offers of the {C.SITE_RESELLER[site]} site from its stored pages."
    return run


offers_banach = _site_job("banach")
offers_biertaxi = _site_job("biertaxi")
offers_durstquelle = _site_job("durstquelle")
offers_edeka = _site_job("edeka24")
offers_hoffmann = _site_job("hoffmann")
offers_kaufland = _site_job("kaufland")
offers_netto = _site_job("netto")
offers_lidl = _site_job("lidl")
offers_metro = _site_job("metro")
offers_rewe = _site_job("rewe")
offers_flink = _site_job("flink")
offers_flaschenpost = _site_job("flaschenpost")


def crawl_to_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Stored pages of all sites to offers, validated and loaded on top of the catalogue.

    Writes the rows that this adds to each table; returns the per-offer ids read back.
    """
    offers = materialize(C.offers_as_text(C.extract_offers(_pages(spark, location))))
    out = new_work_dir(spark, "crawl_to_catalog")
    result = L.load_offers(read_catalog(spark, location), offers, stage=materialize)
    W.write_catalog(result.added, out)
    result.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    result.ids.write.mode("overwrite").parquet(f"{out}/offer_ids")
    return spark.read.parquet(f"{out}/offer_ids")


def extract_fields(spark: SparkSession, location: str) -> DataFrame:
    """Every profile field of every stored product page as raw text, one column per field."""
    return C.page_fields(_pages(spark, location))


def page_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Brand, container, deposit and the like from the attribute lists of stored product pages."""
    return C.page_attributes(_pages(spark, location))


def lookup_labelled(spark: SparkSession, location: str) -> DataFrame:
    """Alcohol-content text found by its label on the product pages of the labelled sites."""
    return C.labelled_values(_pages(spark, location))


# ------------------------------------------------------------- alternative and incremental loads

def load_snowflake(spark: SparkSession, location: str, previous: str | None = None) -> DataFrame:
    """Every offer record loaded into the snowflake tables; returns the price facts read back.

    The load time is taken once on the driver when the job starts and stamped
    on every fact row. All eight tables are written under a fresh folder in the
    shared checkpoint location. ``previous`` is the folder of an earlier load
    whose dimensions this one updates and adds to.
    """
    from pintscope.plans import snowflake as S

    out = new_work_dir(spark, "load_snowflake")
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    existing = {name: spark.read.parquet(f"{previous}/{name}") for name in S.DIMENSIONS} if previous else None
    result = S.load_snowflake(_offer_rows(spark, location), loaded_at, stage=materialize, existing=existing)
    for name, df in result.tables().items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/beer_data")


def ingest_incremental(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """The offer records read as a file stream and loaded batch by batch into a copy of the catalogue.

    Runs until the files present are loaded, then returns the per-offer ids
    from the written tables. ``work`` is the folder of the load, in shared storage:
    a run with the folder of an earlier one goes on where that stopped and loads
    only files that arrived since. Without it the load starts in a fresh folder.
    """
    from pintscope.streaming import ingest as I
    from pintscope.sources.tables import table_pattern

    work = work or new_work_dir(spark, "ingest_incremental")
    query = I.start_ingest(spark, table_pattern(location, "offer_rows"), read_catalog(spark, location),
                           f"{work}/catalog", f"{work}/checkpoint")
    query.awaitTermination()
    return I.read_loaded(spark, f"{work}/catalog", "offer_ids")


def changed_pages(spark: SparkSession, location: str, work: str | None = None) -> DataFrame:
    """The stored pages read as a file stream; returns those whose offers are new or changed.

    ``work`` is the folder of the intake, in shared storage: a run with the folder of an earlier one takes in
    only files that arrived since. Without it the intake starts in a fresh folder.
    """
    from pintscope.sources.tables import table_pattern
    from pintscope.streaming import pages as I

    work = work or new_work_dir(spark, "changed_pages")
    I.start_page_intake(spark, table_pattern(location, "shop_pages"), f"{work}/pages", f"{work}/checkpoint").awaitTermination()
    return I.read_changed_pages(spark, f"{work}/pages")
