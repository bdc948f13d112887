"""Embedding tables as unit vectors, and sorted runs of rows that share a cell."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL, not zero, and nothing in it NULL or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usual_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the smaller of several; 0 without any."""
    lengths = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return lengths["n"] if lengths else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Rows of an Arrow list column as doubles of unit length."""
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(-1, length)
    # Scaled first, so that very large and very small components neither overflow nor vanish.
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def segments(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Batches that are sorted by ``key``, cut wherever it changes, each part with its key."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts, cuts[1:]):
            yield keys[begin], batch.slice(begin, end - begin)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """All rows of each value of ``key`` together, from batches that are sorted by it."""
    for _, parts in groupby(segments(batches, key), lambda part: part[0]):
        yield pa.Table.from_batches([part for _, part in parts]).combine_chunks()
