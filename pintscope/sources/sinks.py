"""Writers for offers and the catalogue. Each writes to a path it is given and can read it back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pintscope import schemas

CSV_COLUMNS = ["name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode", "alcohol_content"]
# Plain UTF-8 CSV: '"' quotes fields holding a comma, quote or line break, and doubles inner quotes.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
               "quoteAll": "false", "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
                    "nullValue": "\u0000", "emptyValue": "",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_offers_csv(offers: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite") -> None:
    columns = columns or CSV_COLUMNS
    offers.select(*[F.col(c).cast("string") for c in columns]).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_offers_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    columns = columns or CSV_COLUMNS
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


SNAPSHOT_TEXT = ["name", "quantity", "unit", "price", "currency", "reseller", "alcohol_content", "url"]


def write_snapshots(offers: DataFrame, path: str, by: tuple[str, ...] = ("site", "zipcode", "day")) -> None:
    """Partitioned snapshot files, one folder per site, postcode and day.

    Dynamic partition overwrite: rewriting replaces only the partitions present
    in the new data. '' and NULL postcodes share the NULL partition.
    """
    rows = offers.select(
        "seq", *SNAPSHOT_TEXT, "site",
        F.nullif(F.col("zipcode"), F.lit("")).alias("zipcode"),
        F.try_to_date(F.substring("date", 1, 10), "yyyy-MM-dd").alias("day"))
    # Rebalance on the partition columns: AQE merges small folders into one task
    # and splits a hot site/postcode/day across several, so file counts stay sane.
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in SNAPSHOT_TEXT]
                          + [T.StructField("site", T.StringType()), T.StructField("zipcode", T.StringType()),
                             T.StructField("day", T.DateType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select("seq", "site", "zipcode", "day", "name", "quantity", "unit", "price", "currency", "reseller",
                     "alcohol_content", "url")


JSON_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("site", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in schemas.OFFER_FIELDS]
    + [T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))])


def write_offers_json(offers: DataFrame, path: str) -> None:
    """UTF-8 JSON Lines, non-ASCII kept as is; NULL fields are written as null."""
    (offers.select(*[f.name for f in JSON_SCHEMA.fields]).write.mode("overwrite")
           .option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path))


def read_offers_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JSON_SCHEMA).option("encoding", "UTF-8").json(path)


def write_catalog(catalog: Mapping[str, DataFrame], location: str, batch_id: int = 0) -> None:
    """Append the dimension tables and the date-partitioned prices under ``location``.

    Every table carries the batch id as a partition; replaying a batch
    overwrites only its own partitions (dynamic overwrite), so a retried load
    never duplicates rows.
    """
    for name in ("beers", "formats", "resellers"):
        (catalog[name].withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{location}/{name}"))
    (catalog["prices"].withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "date").parquet(f"{location}/prices"))


def read_written_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    schema = schemas.CATALOG[name]
    extra = [T.StructField("batch_id", T.IntegerType())]
    df = spark.read.schema(T.StructType(schema.fields + extra)).option("basePath", f"{location}/{name}").parquet(f"{location}/{name}")
    return df.select(*[f.name for f in schema.fields])
