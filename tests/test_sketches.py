"""The trim by stored day sketches against exact ranks, day after day."""

from __future__ import annotations

import bisect
import tempfile

from pyspark.sql import functions as F

from pintscope import jobs
from pintscope.plans.sketches import merged_quantiles, read_sketches, store_sketches, trim_new_days
from pintscope.sources.tables import read_catalog


def assert_near_rank(values, bound, share):
    first, last = bisect.bisect_left(values, bound) + 1, bisect.bisect_right(values, bound)
    target = share * len(values)
    assert first <= last and first - 0.001 * len(values) - 1 <= target <= last + 0.001 * len(values) + 1


def test_merged_sketches_keep_the_rank_error(spark):
    rows = spark.range(300_000).select((F.rand(5) * F.rand(6)).alias("ppl"), F.date_add(F.lit("2024-09-01").cast("date"), (F.col("id") % 40).cast("int")).alias("date"))
    store = tempfile.mkdtemp(prefix="sketches-") + "/days"
    assert read_sketches(spark, store).count() == 0
    store_sketches(rows.where("date < '2024-09-20'"), store)
    store_sketches(rows.where("date >= '2024-09-15'"), store)
    values = sorted(r[0] for r in rows.select("ppl").collect())
    for share, bound in zip((0.05, 0.5, 0.95), merged_quantiles(read_sketches(spark, store), [0.05, 0.5, 0.95])):
        assert_near_rank(values, bound, share)


def test_only_new_days_are_trimmed(spark, data_root):
    catalog = read_catalog(spark, f"{data_root}/sf0.01")
    early = {**catalog, "prices": catalog["prices"].where("date < '2024-09-10'")}
    store = tempfile.mkdtemp(prefix="sketches-") + "/days"
    first, second, third = trim_new_days(early, store), trim_new_days(catalog, store), trim_new_days(catalog, store)
    assert first.agg(F.max("date")).first()[0].isoformat() < "2024-09-10"
    assert second.where("date < '2024-09-10'").count() == 0 and second.where("date >= '2024-09-10'").count() > 0
    assert third.where("date IS NOT NULL").count() == 0
    assert trim_new_days({**catalog, "prices": catalog["prices"].limit(0)}, tempfile.mkdtemp() + "/none").count() == 0


def test_a_first_run_trims_like_the_approximate_trim(spark, data_root):
    location = f"{data_root}/sf0.01"
    kept = jobs.trim_new_days(spark, location)
    n = jobs.price_per_litre(spark, location).count()
    assert abs(kept.count() - jobs.trim_percentiles(spark, location).count()) <= 0.004 * n + 2
