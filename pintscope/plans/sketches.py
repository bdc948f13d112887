"""The percentile trim for a catalogue that grows by days, from one stored quantile sketch per day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.plans.analysis import drop_invalid, price_per_litre, wide_offers
from pintscope.session import materialize

#: Sketch size. The rank error of merged sketches stays under 0.1 % of the rows, whatever the number of days.
SIZE = 8000
SKETCHES = "n bigint, sketch binary, date date"


def read_sketches(spark: SparkSession, store: str) -> DataFrame:
    """``n, sketch, date`` of every stored day; no rows before the first."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    if not hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], SKETCHES)
    return spark.read.schema(SKETCHES).parquet(store)


def store_sketches(rows: DataFrame, store: str, value: str = "ppl") -> None:
    """Writes one sketch of ``value`` per day of ``rows``; days that are stored already are replaced."""
    days = rows.groupBy("date").agg(F.count(value).alias("n"), F.kll_sketch_agg_double(value, SIZE).alias("sketch"))
    days.where("n > 0").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(store)


def merged_quantiles(sketches: DataFrame, probs: list[float]) -> list[float] | None:
    """Quantiles over all days together; None without any value."""
    merged = sketches.agg(F.kll_merge_agg_double("sketch", SIZE).alias("all")).where("all IS NOT NULL")
    found = merged.select(*[F.kll_sketch_get_quantile_double("all", F.lit(p)).alias(f"q{i}") for i, p in enumerate(probs)]) if sketches.count() else None
    return list(found.first()) if found is not None else None


def trim_new_days(catalog: Mapping[str, DataFrame], store: str, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Price-per-litre rows of the days that ``store`` doesn't know yet, without those outside the band.

    Only the prices of new days are read; their sketches join those of earlier days, and the band's bounds
    come from all of them, each within 0.1 % of the exact rank. Prices without a date are read every time. Rows
    of earlier days, trimmed when they were new, aren't looked at again.
    """
    spark = catalog["prices"].sparkSession
    known = [r["date"] for r in read_sketches(spark, store).select("date").distinct().collect() if r["date"]]
    new = catalog["prices"].where(F.col("date").isNull() | ~F.col("date").isin(known)) if known else catalog["prices"]
    priced = wide_offers({**catalog, "prices": new}).where(F.col("price_id").isNotNull())
    rows = materialize(price_per_litre(drop_invalid(priced)))
    store_sketches(rows, store)
    band = merged_quantiles(read_sketches(spark, store), [lo, hi])
    return rows.where(F.col("ppl").between(*band)) if band else rows.limit(0)
