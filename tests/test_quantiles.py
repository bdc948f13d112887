"""Exact quantiles against numpy, with all values in one range and dealt over many."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pintscope.operators.quantiles import exact_quantiles

PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]


def _values(rng, n):
    # A third of the rows share one value, the rest spread with ties.
    hot = np.full(n // 3, 1.99)
    rest = np.round(rng.gamma(2.0, 1.5, n - n // 3), 2)
    return np.concatenate([hot, rest])


@pytest.fixture(params=[1, 8, 50])
def ranges(spark, request):
    """The number of ranges that the different values are dealt into."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_global_quantiles_match_numpy(spark, ranges):
    rng = np.random.default_rng(7)
    vals = _values(rng, 3000)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = exact_quantiles(df, "v", PROBS).first()
    assert got["n"] == len(vals)
    want = np.quantile(vals, PROBS, method="linear")
    assert [got[f"q{i}"] for i in range(len(PROBS))] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_grouped_quantiles_match_numpy(spark, ranges):
    rng = np.random.default_rng(11)
    groups = {"big": _values(rng, 2400), "small": _values(rng, 90), "one": np.array([4.2])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs] + [("empty", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, by=["g"]).collect()}
    assert sorted(got) == sorted(groups)
    for g, vs in groups.items():
        want = np.quantile(vs, PROBS, method="linear")
        assert got[g]["n"] == len(vs)
        assert [got[g][f"q{i}"] for i in range(len(PROBS))] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_quantiles_of_nothing(spark):
    empty = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(empty, "v", [0.5]).collect() == [(0, None)]
    assert exact_quantiles(empty, "v", [0.5], by=["g"]).collect() == []


def test_nan_is_the_largest_value(spark):
    df = spark.createDataFrame([(float("nan"),), (2.0,), (1.0,)], "v double")
    got = exact_quantiles(df, "v", [0.0, 0.5, 1.0]).first()
    assert got[:3] == (3, 1.0, 2.0) and math.isnan(got["q2"])
