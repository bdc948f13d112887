"""Exact, linearly interpolated quantiles that never gather a group into one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
buffer in one task. Here equal values are counted first (a partial aggregate),
and the different ones get their place in one global order of group and value,
which is sorted range by range. A value's rank in its group is its place less
that of the group's first value. The input is read once, one path serves groups
of any size, and a hot group or one value repeated in a third of all rows costs no
more than others.

Definition (pandas ``linear``, DuckDB ``quantile_cont``): sort the n values,
position p*(n-1) counted from 0, result lo + (hi - lo) * frac between the two
neighbouring values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pintscope.operators.ranks import with_total_before

DEFAULT_ACCURACY = 10000


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from the mergeable sketch only: each result is an input value whose
    rank is within n/accuracy of the exact position."""
    names = list(names or [f"q{i}" for i in range(len(probs))])
    arr = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), arr.alias("_qa"))
    return out.select(*by, "n", *[F.col("_qa")[i].alias(nm) for i, nm in enumerate(names)])


def _value_at(rank: Column) -> Column:
    """The value whose repeats take up ``rank`` in its group."""
    first = F.col("_before") - F.col("_start")
    return F.max(F.when((first <= rank) & (rank < first + F.col("_c")), F.col("_v")))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    Returns one row per group with ``n`` (count of non-NULL values) and one
    double column per probability. A group without values gives no row, nor does
    a NULL group; without ``by`` there is always one row. NaN is a value above all others.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    vals = df.select(*by, F.col(value).cast("double").alias("_v"))
    for c in vals.columns:  # dropna() would drop NaN as well
        vals = vals.where(F.col(c).isNotNull())
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = with_total_before(counted, [*by, "_v"], "_c", "_before")
    if by:
        groups = placed.groupBy(*by).agg(F.min("_before").alias("_start"), F.sum("_c").alias("_n"))
        placed = placed.join(groups, by)
    else:
        total = placed.agg(F.sum("_c")).first()[0] or 0
        placed = placed.withColumns({"_start": F.lit(0), "_n": F.lit(total).cast("long")})

    picked = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        low = F.floor(F.lit(float(p)) * (F.col("_n") - 1))
        picked += [_value_at(low).alias(f"_lo{i}"), _value_at(F.least(low + 1, F.col("_n") - 1)).alias(f"_hi{i}")]
    found = placed.groupBy(*by).agg(*picked)
    between = []
    for i, (p, name) in enumerate(zip(probs, names)):
        place, lo, hi = F.lit(float(p)) * (F.col("n") - 1), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        frac = place - F.floor(place)
        between.append(F.when((frac == 0) | (lo == hi), lo).otherwise(lo + (hi - lo) * frac).alias(name))
    found = found.select(*by, F.coalesce("n", F.lit(0)).cast("long").alias("n"), *between)
    if by:
        return found
    # One global result: a handful of numbers, computed once and returned as literals so
    # plans that filter on them do not re-run the ranking inside a subquery.
    row = found.first()
    return df.sparkSession.range(1).select(*[F.lit(row[c]).cast(found.schema[c].dataType).alias(c) for c in found.columns])
