"""Intake of stored pages: pass on a refetched page only if its offers changed.

A file ``readStream`` feeds ``foreachBatch``. Every batch notes its fetches (page, time, digest of the
offers) and decides which of them pass. It looks only at earlier fetches of the same pages that lie within
the age limit of its own, so what is older is never read again and its day folders may be removed. A page
that is stored late takes its place by fetch time, and the fetch after it is decided anew; readers take the
latest decision on each page. All output of a batch lies in ``batch_id`` partitions that a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pintscope import schemas
from pintscope.plans.crawl import extract_offers
from pintscope.session import materialize
from pintscope.streaming.ingest import write_batch, written_before

PAGE = ["site", "url", "zipcode"]
COMPARED = ["name", "quantity", "unit", "price", "currency", "alcohol_content"]
FETCHES = T.StructType([f for f in schemas.SHOP_PAGES.fields if f.name in ("page_id", *PAGE, "fetched_at")] + [
    T.StructField("n_offers", T.LongType()), T.StructField("offers", T.StringType()), T.StructField("day", T.DateType())])
DECISIONS = T.StructType([f for f in FETCHES.fields if f.name not in ("offers", "day")] + [
    T.StructField("previous_page_id", T.LongType()), T.StructField("passes", T.BooleanType())])


def page_fetches(pages: DataFrame) -> DataFrame:
    """One row per stored page with offers: what was fetched when, and a digest of the offers in page order."""
    offers = extract_offers(pages).groupBy("page_id").agg(
        F.count("*").alias("n_offers"), F.array_sort(F.collect_list(F.struct("pos", F.struct(*COMPARED).alias("offer")))).alias("offers"))
    digest = F.sha2(F.to_json(F.transform("offers", lambda o: o["offer"])), 256)
    fetched = pages.select("page_id", *PAGE, "fetched_at", F.to_date("fetched_at").alias("day"))
    return fetched.join(offers.select("page_id", "n_offers", digest.alias("offers")), "page_id").select(*FETCHES.names)


def intake_batch(spark: SparkSession, pages: DataFrame, out: str, batch_id: int, max_age: int = 30) -> None:
    """Notes the batch's fetches and decides on them and on the fetches that follow them."""
    own = materialize(page_fetches(pages).dropDuplicates(["page_id"]))
    first, last = own.agg(F.date_sub(F.min("day"), max_age), F.date_add(F.max("day"), max_age)).first()
    if first is None:
        return
    earlier = written_before(spark, out, "fetches", FETCHES, batch_id).where(F.col("day").between(first, last))
    touched = own.select(*[F.col(c).alias(f"_{c}") for c in PAGE]).distinct()
    earlier = earlier.join(touched, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PAGE], "left_semi")
    earlier = earlier.join(own.select("page_id"), "page_id", "left_anti")
    rows = own.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))

    in_order = Window.partitionBy(*PAGE).orderBy("fetched_at", "page_id")
    rows = rows.withColumn("before", F.lag(F.struct("page_id", "fetched_at", "offers", "new")).over(in_order))
    recent = F.coalesce(F.col("before.fetched_at") >= F.col("fetched_at") - F.make_dt_interval(F.lit(max_age)), F.lit(False))
    decided = rows.where(F.col("new") | F.col("before.new")).withColumns({
        "previous_page_id": F.when(recent, F.col("before.page_id")), "passes": ~recent | (F.col("before.offers") != F.col("offers"))})
    write_batch(decided.select(*DECISIONS.names), f"{out}/decisions", batch_id)
    write_batch(own, f"{out}/fetches", batch_id, ("day",))


def start_page_intake(spark: SparkSession, source: str, out: str, checkpoint: str, max_age: int = 30,
                      bytes_per_batch: int = 1 << 30, available_now: bool = True):
    """Start taking in the page files under ``source`` (a folder or glob); returns the streaming query.

    ``available_now`` processes what is there in batches of about ``bytes_per_batch`` and stops. With the
    folders of an earlier run it goes on where that stopped.
    """
    stream = spark.readStream.schema(schemas.SHOP_PAGES).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: intake_batch(spark, batch, out, batch_id, max_age))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_changed_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages that passed, by the latest decision on each: new ones, changed ones and those not seen for long."""
    decisions = spark.read.schema(T.StructType([*DECISIONS.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{out}/decisions")
    latest = decisions.groupBy("page_id").agg(F.max_by(F.struct(*DECISIONS.names), "batch_id").alias("row")).select("row.*")
    return latest.where("passes").select("page_id", *PAGE, "fetched_at", "previous_page_id", "n_offers")
