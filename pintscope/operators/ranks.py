"""Positions in a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pintscope.session import materialize


def with_total_before(df: DataFrame, order: Sequence[Column | str], weight: str, name: str) -> DataFrame:
    """``df`` with a column ``name``: the sum of ``weight`` over all rows that sort before this one.

    Rows are dealt into ranges of ``order`` and summed within each range; what all earlier ranges hold
    comes on top, as one number per range. Rows that are equal in ``order`` get any order among themselves.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
    totals = dict(dealt.groupBy("_range").agg(F.sum(weight)).collect())
    numbers = range(max(totals, default=0) + 1)
    before = [0, *accumulate(int(totals.get(i) or 0) for i in numbers)]
    earlier = F.get(F.array(*[F.lit(b).cast("long") for b in before]), F.col("_range"))
    rows = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn(name, earlier + F.coalesce(F.sum(weight).over(rows), F.lit(0))).drop("_range")
