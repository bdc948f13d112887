"""The streaming load equals the batch load, across stops, restarts and a replayed batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pintscope.plans import load as L
from pintscope.sources.tables import read_catalog, read_table
from pintscope.streaming import ingest as I


def _canonical(beers, formats, resellers, prices, ids):
    """Rows with every id replaced by its row's key, so two loads compare up to id values."""
    beer_key = {r["beer_id"]: (r["name"], r["alcohol_percentage"]) for r in beers}
    fmt_key = {r["format_id"]: (beer_key.get(r["beer_id"]), r["quantity"], r["unit"]) for r in formats}
    res_key = {r["reseller_id"]: (r["reseller_name"], r["zipcode"]) for r in resellers}
    price_key = {r["price_id"]: (beer_key.get(r["beer_id"]), fmt_key.get(r["format_id"]),
                                 res_key.get(r["reseller_id"]), r["price"], r["currency"], r["date"], r["url"])
                 for r in prices}
    per_offer = sorted(repr((r["seq"], beer_key.get(r["beer_id"]), fmt_key.get(r["format_id"]),
                             res_key.get(r["reseller_id"]), price_key.get(r["price_id"]))) for r in ids)
    return ([sorted(map(repr, d.values())) for d in (beer_key, fmt_key, res_key, price_key)], per_offer,
            len(prices))


def _collected(tables):
    return [t.collect() for t in tables]


def test_stream_equals_batch_after_restarts(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    offers = read_table(spark, location, "offer_rows")
    base = read_catalog(spark, location)
    work = tempfile.mkdtemp(prefix="ingest-test-")
    source, out, ckpt = f"{work}/incoming", f"{work}/catalog", f"{work}/checkpoint"

    # Four arrival files in seq order; the stream first sees two, stops, then sees the rest.
    bounds = offers.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // 4 + 1
    for i in range(4):
        part = offers.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{source}/part={i}")
        if i == 1:
            I.start_ingest(spark, f"{source}/*", base, out, ckpt).awaitTermination()
    I.start_ingest(spark, f"{source}/*", base, out, ckpt).awaitTermination()

    def streamed():
        tables = [base[n].unionByName(I.read_loaded(spark, out, n)) for n in ("beers", "formats", "resellers", "prices")]
        return _canonical(*_collected(tables), I.read_loaded(spark, out, "offer_ids").collect())

    batch = L.load_offers(base, offers)
    want = _canonical(*_collected([batch.beers, batch.formats, batch.resellers, batch.prices]), batch.ids.collect())
    got = streamed()
    assert got == want
    assert got[2] == base["prices"].count() + offers.join(
        L.validate_offers(offers).where(F.col("reject_stage").isNull()).select("seq"), "seq", "left_semi").count()

    # Lose the record of the last finished batch: the restart replays it and must not add rows twice.
    commits = sorted(os.listdir(f"{ckpt}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    I.start_ingest(spark, f"{source}/*", base, out, ckpt).awaitTermination()
    assert streamed() == want


def test_prices_land_in_date_partitions(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="ingest-test-")
    offers = read_table(spark, location, "offer_rows")
    offers.coalesce(1).write.parquet(f"{work}/incoming/part=0")
    I.start_ingest(spark, f"{work}/incoming/*", read_catalog(spark, location), f"{work}/catalog",
                   f"{work}/checkpoint").awaitTermination()
    folders = os.listdir(f"{work}/catalog/prices/batch_id=0")
    days = {f.split("=", 1)[1] for f in folders if f.startswith("date=")}
    loaded = I.read_loaded(spark, f"{work}/catalog", "prices")
    want = {str(r["date"]) if r["date"] is not None else "__HIVE_DEFAULT_PARTITION__"
            for r in loaded.select("date").distinct().collect()}
    assert days == want


def test_batches_in_reverse_order_give_the_same_catalogue(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    # Made up for the test: a new beer whose later offer, with another alcohol content, arrives first.
    first, *_ = read_table(spark, location, "offer_rows").where("name IS NOT NULL AND price IS NOT NULL").orderBy("seq").limit(1).collect()
    row = lambda seq, abv: first.asDict() | {"seq": seq, "name": "Talbräu Neuheit", "alcohol_content": abv}
    offers = spark.createDataFrame([row(1, "4.8"), row(100, "5.2"), row(200, None)], read_table(spark, location, "offer_rows").schema)
    base = read_catalog(spark, location)
    work = tempfile.mkdtemp(prefix="ingest-test-")
    for seq in (200, 100, 1):
        offers.where(F.col("seq") == seq).coalesce(1).write.parquet(f"{work}/incoming/part={seq}")
        I.start_ingest(spark, f"{work}/incoming/*", base, f"{work}/catalog", f"{work}/checkpoint").awaitTermination()
    beers = I.read_loaded(spark, f"{work}/catalog", "beers").collect()
    assert [(r["name"], float(r["alcohol_percentage"])) for r in beers] == [("Talbräu Neuheit", 4.8)]
