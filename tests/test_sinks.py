"""Writers read back exactly what they were given."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pintscope.plans.offers import attribute_map_expr
from pintscope.sources import sinks as W
from pintscope.sources.tables import read_catalog, read_table

from frames import assert_same_rows, spark_rows


def _offers(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "offer_rows")


def test_csv_round_trip(spark, data_root):
    offers = _offers(spark, data_root)
    # Made-up awkward values: separators, quotes and line breaks inside fields.
    extra = spark.createDataFrame(
        [('Pils, "extra" herb', "0.5", "l", "1,29", "€", "2024-09-21", "Reseller\nzwei", "", None)],
        ", ".join(f"{c} string" for c in W.CSV_COLUMNS))
    rows = offers.select(*W.CSV_COLUMNS).unionByName(extra)
    out = tempfile.mkdtemp(prefix="csv-") + "/offers"
    W.write_offers_csv(rows, out)
    want = rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in W.CSV_COLUMNS])
    assert_same_rows(spark_rows(W.read_offers_csv(spark, out)), spark_rows(want))
    first_file = sorted(f for f in os.listdir(out) if f.endswith(".csv"))[0]
    with open(os.path.join(out, first_file), "rb") as fh:
        head = fh.readline()
    assert head == (",".join(W.CSV_COLUMNS) + "\n").encode()


def test_json_round_trip(spark, data_root):
    offers = _offers(spark, data_root).withColumn("attributes", attribute_map_expr())
    out = tempfile.mkdtemp(prefix="json-") + "/offers"
    W.write_offers_json(offers, out)
    cols = [f.name for f in W.JSON_SCHEMA.fields]
    flat = [c for c in cols if c != "attributes"]

    def comparable(df):
        return df.select(*flat, F.to_json(F.map_entries("attributes")).alias("attributes"))

    assert_same_rows(spark_rows(comparable(W.read_offers_json(spark, out))), spark_rows(comparable(offers)))


def test_snapshots_round_trip_and_partial_overwrite(spark, data_root):
    offers = _offers(spark, data_root)
    out = tempfile.mkdtemp(prefix="snap-") + "/snapshots"
    W.write_snapshots(offers, out)
    want = offers.select("seq", "site", F.nullif(F.col("zipcode"), F.lit("")).alias("zipcode"),
                         F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd").alias("day"),
                         *W.SNAPSHOT_TEXT)
    got = W.read_snapshots(spark, out).select(*want.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))
    # Rewriting a few rows replaces only the site, postcode and day folders they fall in.
    one = offers.where(F.col("site") == "flink").orderBy("seq").limit(3)
    W.write_snapshots(one, out)
    parts = ["site", "zipcode", "day"]
    touched = want.join(one.select("seq"), "seq", "left_semi").select(*parts).distinct()
    kept = want.join(touched, [want[c].eqNullSafe(touched[c]) for c in parts], "left_anti")
    assert W.read_snapshots(spark, out).count() == kept.count() + 3


def test_catalog_round_trip_keeps_repeats_and_null_dates(spark, data_root):
    catalog = read_catalog(spark, os.path.join(data_root, "odd"))
    prices = catalog["prices"].unionByName(catalog["prices"].limit(5))
    out = tempfile.mkdtemp(prefix="cat-")
    W.write_catalog({**catalog, "prices": prices}, out)
    assert_same_rows(spark_rows(W.read_written_table(spark, out, "prices")), spark_rows(prices))
    W.write_catalog({**catalog, "prices": prices}, out)
    assert W.read_written_table(spark, out, "prices").count() == prices.count()
