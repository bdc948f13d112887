"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def table_pattern(location: str, name: str) -> str:
    """A path pattern matching exactly the stored table, for readers that take folders or patterns.

    The file stream source lists a folder or a glob; a table kept as one file
    is named through a one-character class so it matches itself only.
    """
    return f"{location.rstrip('/')}/{name}.parq[u]et"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one stored table, casting each declared column to its declared type.

    Parquet keeps the scan columnar: later projections and filters reach the
    reader as ``ReadSchema`` and ``PushedFilters``.
    """
    schema = schemas.CATALOG.get(name) or schemas.SOURCES.get(name)
    df = spark.read.parquet(table_path(location, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The six catalogue tables under their declared names and types."""
    return {name: read_table(spark, location, name) for name in schemas.CATALOG}
