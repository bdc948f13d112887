"""Reading tables, staging intermediate tables and walking Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.session import new_work_dir, ship_package

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Sorts after every real document id, so that a NULL id never wins over one.
NO_ID = 2**63 - 1


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint, but later readers still prune columns.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, about: int, *key: str) -> DataFrame:
    """About ``about`` rows of ``df``, twice as many at most: those whose hash falls into the first part of its range.

    Unlike the rows with the smallest hashes, they don't have to meet in one place to be found.
    """
    count = df.count()
    if count <= about:
        return df
    return df.where(F.xxhash64(*key) < int(about / count * 2**64) - 2**63).limit(2 * about)


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, lower))


def packed(docs: DataFrame) -> Column:
    """A whole row as one struct, so that its columns can't clash with those that an operator adds."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns))


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *names: str) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` only, all with the values that the step left in them.

    Columns called ``names``, which the step writes itself, go by other names meanwhile.
    """
    aside = {name: f"{name} of the documents" for name in names if name in docs.columns}
    back = [F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns]
    return step(docs.withColumnsRenamed(aside)).select(*back)


def text_hash(text: Column) -> Column:
    """Tells apart rows that share a ``doc_id``; NULL and empty texts count as the same."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``function`` over every Arrow batch of ``df``, its output batches as rows of ``schema``.

    Python workers outlive their tasks, so each task gives the memory of its batches back to the system.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)
        batch = None
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices whose ``column`` holds about ``limit`` bytes at most (one row at least)."""
    start, held = 0, 0
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    yield batch.slice(start)
