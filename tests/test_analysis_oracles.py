"""The analysis chain, the load chain, audits and offer normalisers against plain SQL over the same stored tables."""

from __future__ import annotations

import os

import pytest

from pintscope import jobs
from pintscope.plans import analysis_sql, crawl_sql, load_sql, offers_sql, prices_sql, products_sql
from pintscope.sources import sinks_sql

from frames import assert_same_rows, spark_rows, sql_rows

CASES = {
    "wide_offers": (jobs.wide_offers, analysis_sql.WIDE_OFFERS_SQL),
    "drop_invalid": (jobs.drop_invalid, analysis_sql.DROP_INVALID_SQL),
    "price_per_litre": (jobs.price_per_litre, analysis_sql.PRICE_PER_LITRE_SQL),
    "trim_percentiles": (jobs.trim_percentiles, analysis_sql.TRIM_PERCENTILES_SQL),
    "dedup_offers": (jobs.dedup_offers, analysis_sql.DEDUP_OFFERS_SQL),
    "count_per_date": (jobs.count_per_date, analysis_sql.COUNT_PER_DATE_SQL),
    "snapshot": (jobs.snapshot, analysis_sql.SNAPSHOT_SQL),
    "drop_small_groups": (jobs.drop_small_groups, analysis_sql.DROP_SMALL_GROUPS_SQL),
    "clean_ppl_snapshot": (jobs.clean_ppl_snapshot, analysis_sql.CLEAN_PPL_SNAPSHOT_SQL),
    "describe_ppl": (jobs.describe_ppl, analysis_sql.DESCRIBE_PPL_SQL),
    "count_per_reseller": (jobs.count_per_reseller, analysis_sql.COUNT_PER_RESELLER_SQL),
    "reseller_summary": (jobs.reseller_summary, analysis_sql.RESELLER_SUMMARY_SQL),
    "mean_pivot": (jobs.mean_pivot, analysis_sql.MEAN_PIVOT_SQL),
    "box_stats": (jobs.box_stats, analysis_sql.BOX_STATS_SQL),
    "density": (jobs.density, analysis_sql.DENSITY_SQL),
    "price_history": (jobs.price_history, prices_sql.PRICE_HISTORY_SQL),
    "last_known_prices": (jobs.last_known_prices, prices_sql.LAST_KNOWN_PRICES_SQL),
    "regional_prices": (jobs.regional_prices, prices_sql.REGIONAL_PRICES_SQL),
    "cheapest_offers": (jobs.cheapest_offers, prices_sql.CHEAPEST_OFFERS_SQL),
    "match_brands": (jobs.match_brands, products_sql.MATCH_BRANDS_SQL),
    "consolidate_catalog": (jobs.consolidate_catalog, products_sql.CONSOLIDATE_CATALOG_SQL),
    "check_integrity": (jobs.check_integrity, load_sql.CHECK_INTEGRITY_SQL),
    "validate_offers": (jobs.validate_offers, load_sql.VALIDATE_OFFERS_SQL),
    "upsert_beers": (jobs.upsert_beers, load_sql.UPSERT_BEERS_SQL),
    "upsert_formats": (jobs.upsert_formats, load_sql.UPSERT_FORMATS_SQL),
    "upsert_resellers": (jobs.upsert_resellers, load_sql.UPSERT_RESELLERS_SQL),
    "append_prices": (jobs.append_prices, load_sql.APPEND_PRICES_SQL),
    "load_offers": (jobs.load_offers, load_sql.LOAD_OFFERS_SQL),
    "assign_ids": (jobs.assign_ids, load_sql.ASSIGN_IDS_SQL),
    "upsert_latest": (jobs.upsert_latest, load_sql.UPSERT_LATEST_SQL),
    "flag_stock": (jobs.flag_stock, offers_sql.FLAG_STOCK_SQL),
    "read_zipcodes": (jobs.read_zipcodes, offers_sql.READ_ZIPCODES_SQL),
    "normalize_abv": (jobs.normalize_abv, offers_sql.NORMALIZE_ABV_SQL),
    "normalize_prices": (jobs.normalize_prices, offers_sql.NORMALIZE_PRICES_SQL),
    "read_offer_exports": (jobs.read_offer_exports, offers_sql.READ_OFFER_EXPORTS_SQL),
    "repair_encoding": (jobs.repair_encoding, offers_sql.REPAIR_ENCODING_SQL),
    "normalize_packs": (jobs.normalize_packs, offers_sql.NORMALIZE_PACKS_SQL),
    "union_offers": (jobs.union_offers, offers_sql.UNION_OFFERS_SQL),
    "exports_to_offers": (jobs.exports_to_offers, offers_sql.EXPORTS_TO_OFFERS_SQL),
    "scan_pages": (jobs.scan_pages, crawl_sql.SCAN_PAGES_SQL),
    "attribute_map": (jobs.attribute_map, offers_sql.ATTRIBUTE_MAP_SQL),
    "write_catalog": (jobs.write_catalog, sinks_sql.WRITE_CATALOG_SQL),
    "write_offers_csv": (jobs.write_offers_csv, sinks_sql.WRITE_OFFERS_CSV_SQL),
    "write_snapshots": (jobs.write_snapshots, sinks_sql.WRITE_SNAPSHOTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    location = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, location)), sql_rows(location, sql), rel=1e-7)


def test_approximate_trim_bounds_within_rank_error(spark, data_root):
    import bisect

    from pyspark.sql import functions as F

    from pintscope.operators.quantiles import approx_quantiles

    rows = jobs.price_per_litre(spark, os.path.join(data_root, "sf0.01"))
    values = sorted(r[0] for r in rows.where(F.col("ppl").isNotNull()).select("ppl").collect())
    n = len(values)
    bounds = approx_quantiles(rows, "ppl", [0.05, 0.95], names=["lo", "hi"]).first()
    for p, b in ((0.05, bounds["lo"]), (0.95, bounds["hi"])):
        first, last = bisect.bisect_left(values, b) + 1, bisect.bisect_right(values, b)
        assert first <= last, "a bound must be one of the input values"
        assert min(abs(r - p * n) for r in (first, last, max(first, min(last, round(p * n))))) <= 0.001 * n
    kept = jobs.trim_percentiles_approx(spark, os.path.join(data_root, "sf0.01"))
    assert kept.count() == sum(1 for v in values if bounds["lo"] <= v <= bounds["hi"])
