"""Incremental load: offer records arriving as files are loaded batch by batch into the catalogue.

A file ``readStream`` feeds ``foreachBatch``; each micro-batch runs the same
set-based load as the batch job (validate, get-or-insert beers, formats and
resellers, append prices) against the catalogue as it stood before that
batch: the base tables plus every earlier batch's written rows.

Exactly-once comes from two pieces. The stream's checkpoint records which
files each batch took, so a restart resumes after the last committed batch
and replays an unfinished one with the same files and the same batch id. All
output of batch ``b`` lives in ``batch_id=b`` partitions written with dynamic
partition overwrite, and "earlier batches" means ``batch_id < b``, so a replay
replaces its own partial output instead of adding to it. Prices are further
partitioned by date: a late record lands in its own day's folder.

A beer's alcohol content is that of its earliest offer, which may arrive in a
later batch than the beer. So each batch also writes what its own earliest offer
of every new name says, and reading the beers takes the earliest of all batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pintscope import schemas
from pintscope.plans import load as L
from pintscope.session import materialize

DIMENSIONS = {"beers": "beer_id", "formats": "format_id", "resellers": "reseller_id", "prices": "price_id"}
IDS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                           ("seq", "beer_id", "format_id", "reseller_id", "price_id")])
FIRSTS_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("first_seq", T.LongType()),
                              T.StructField("alcohol_percentage", schemas.ABV)])


def written_before(spark: SparkSession, out: str, name: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows of table ``name`` written by batches before ``before`` (empty when none yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    path = f"{out}/{name}"
    try:
        df = spark.read.schema(full).option("basePath", path).parquet(path)
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], full)
    return df.where(F.col("batch_id") < before).drop("batch_id")


def write_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *by).parquet(path))


def load_batch(spark: SparkSession, base: Mapping[str, DataFrame], offers: DataFrame, out: str, batch_id: int) -> None:
    """Load one batch of text offers on top of the base catalogue and all earlier batches."""
    current = {}
    for name in DIMENSIONS:
        schema = schemas.CATALOG[name]
        cols = [f.name for f in schema.fields]
        current[name] = base[name].select(*cols).unionByName(written_before(spark, out, name, schema, batch_id))
    result = L.load_offers(current, offers, stage=materialize)
    # Only this batch's own rows are written: the load returns them, so the existing
    # tables (prices above all) are never compared against or rewritten.
    for name in DIMENSIONS:
        write_batch(result.added[name], f"{out}/{name}", batch_id, ("date",) if name == "prices" else ())
    write_batch(L.first_offers(base["beers"], L.validate_offers(offers)), f"{out}/first_offers", batch_id)
    write_batch(result.ids, f"{out}/offer_ids", batch_id)
    write_batch(result.rejects, f"{out}/rejects", batch_id)


def start_ingest(spark: SparkSession, source: str, base: Mapping[str, DataFrame], out: str, checkpoint: str,
                 bytes_per_batch: int = 1 << 30, available_now: bool = True):
    """Start loading the offer files under ``source`` (a folder or glob); returns the streaming query.

    ``available_now`` processes what is there in batches of about
    ``bytes_per_batch`` (one file at least) and stops; otherwise the query keeps watching for new files.
    """
    stream = (spark.readStream.schema(schemas.OFFER_ROWS).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(source))

    def run(batch: DataFrame, batch_id: int) -> None:
        load_batch(spark, base, batch, out, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_loaded(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table written by the incremental load, all batches."""
    own = {"offer_ids": IDS_SCHEMA, "first_offers": FIRSTS_SCHEMA}
    schema = own[name] if name in own else schemas.CATALOG[name]
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    path = f"{out}/{name}"
    rows = spark.read.schema(full).option("basePath", path).parquet(path).drop("batch_id")
    if name != "beers":
        return rows
    firsts = read_loaded(spark, out, "first_offers").groupBy("name").agg(
        F.min_by("alcohol_percentage", "first_seq").alias("alcohol_percentage"))
    return rows.drop("alcohol_percentage").join(firsts, "name", "left").select(*schema.names)
