"""ANOVA, Tukey-Kramer, comparison intervals, box and density numbers against plain numpy."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from pintscope.functions import distributions as D
from pintscope.plans import analysis as A

# Made-up price-per-litre samples of four sellers with unequal sizes and one repeated value.
SAMPLES = {
    "Alpha": [2.10, 2.35, 2.20, 2.50, 2.45, 2.10, 2.30],
    "Beta": [2.90, 3.10, 2.80, 3.00, 2.95],
    "Gamma": [2.20, 2.25, 2.40, 2.15, 2.30, 2.35, 2.28, 2.31, 9.00],
    "Delta": [2.60, 2.70, 2.65],
}


@pytest.fixture(scope="module")
def rows(spark):
    data = [(g, float(v)) for g, vs in SAMPLES.items() for v in vs]
    return spark.createDataFrame(data, "reseller_name string, ppl double")


def _moments():
    k = len(SAMPLES)
    n = sum(len(v) for v in SAMPLES.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in SAMPLES.values())
    return k, n, ssw / (n - k)


def test_f_tail_closed_form():
    # With two numerator degrees of freedom the upper tail is (1 + 2F/d2)^(-d2/2).
    for f, d2 in [(0.5, 7.0), (3.2, 20.0), (10.0, 3.0)]:
        assert math.isclose(D.f_sf(f, 2.0, d2), (1 + 2 * f / d2) ** (-d2 / 2), rel_tol=1e-7)


@pytest.mark.parametrize("k,df,q", [(3, 10, 3.877), (4, 20, 3.958), (5, 60, 3.977), (2, 1e6, 2.772)])
def test_studentized_range_table_values(k, df, q):
    # Upper 5% points of the studentized range, as printed in standard tables.
    assert abs(D.studentized_range_ppf(0.95, k, df) - q) < 2e-3
    assert abs(D.studentized_range_sf(q, k, df) - 0.05) < 1e-3


def test_anova_matches_numpy(rows):
    got = A.anova(rows).first()
    k, n, msw = _moments()
    grand = np.mean([x for v in SAMPLES.values() for x in v])
    ssb = sum(len(v) * (np.mean(v) - grand) ** 2 for v in SAMPLES.values())
    f = (ssb / (k - 1)) / msw
    assert (got["k"], got["n"], got["df_between"], got["df_within"]) == (k, n, k - 1, n - k)
    assert math.isclose(got["f_stat"], f, rel_tol=1e-9)
    assert math.isclose(got["p_value"], D.f_sf(f, k - 1, n - k), rel_tol=1e-6)
    assert got["significant"] == (got["p_value"] < 0.05)


def test_tukey_pairs_match_numpy(rows):
    k, n, msw = _moments()
    q = D.studentized_range_ppf(0.95, k, n - k)
    got = {(r["group1"], r["group2"]): r for r in A.tukey_hsd(rows).collect()}
    assert len(got) == k * (k - 1) // 2
    for a, b in itertools.combinations(sorted(SAMPLES), 2):
        r = got[(a, b)]
        diff = np.mean(SAMPLES[b]) - np.mean(SAMPLES[a])
        se = math.sqrt(msw / 2 * (1 / len(SAMPLES[a]) + 1 / len(SAMPLES[b])))
        assert math.isclose(r["meandiff"], diff, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["lower"], diff - q * se, rel_tol=1e-6)
        assert math.isclose(r["upper"], diff + q * se, rel_tol=1e-6)
        assert r["reject"] == (abs(diff) / se > q)
        assert math.isclose(r["p_adj"], D.studentized_range_sf(abs(diff) / se, k, n - k), rel_tol=1e-4, abs_tol=1e-6)


def test_simultaneous_intervals_match_formula(rows):
    k, n, msw = _moments()
    q = D.studentized_range_ppf(0.95, k, n - k)
    names = sorted(SAMPLES)
    d = {(a, b): math.sqrt(msw / len(SAMPLES[a]) + msw / len(SAMPLES[b])) for a in names for b in names if a != b}
    total = sum(d[(a, b)] for a, b in itertools.combinations(names, 2))
    got = {r["reseller_name"]: r for r in A.simultaneous_intervals(rows).collect()}
    for g in names:
        w = ((k - 1) * sum(d[(g, o)] for o in names if o != g) - total) / ((k - 1) * (k - 2))
        half = q / math.sqrt(2) * w
        assert math.isclose(got[g]["halfwidth"], half, rel_tol=1e-6)
        assert math.isclose(got[g]["mean"], np.mean(SAMPLES[g]), rel_tol=1e-9)


def test_box_numbers_match_numpy(rows):
    got = {r["reseller_name"]: r for r in A.box_stats(rows).collect()}
    for g, v in SAMPLES.items():
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        r = got[g]
        assert np.allclose([r["q1"], r["median"], r["q3"]], [q1, med, q3])
        assert math.isclose(r["whisker_low"], min(x for x in v if x >= lo))
        assert math.isclose(r["whisker_high"], max(x for x in v if x <= hi))
        assert r["n_outliers"] == sum(1 for x in v if x < lo or x > hi)


def test_density_integrates_to_one(rows):
    got = A.density(rows).orderBy("reseller_name", "grid_index").collect()
    for g in SAMPLES:
        pts = [(r["value"], r["dens"]) for r in got if r["reseller_name"] == g]
        assert len(pts) == 100
        xs, ys = np.array(pts).T
        v = np.array(SAMPLES[g])
        h = v.std(ddof=1) * len(v) ** -0.2
        want = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert np.allclose(ys, want, rtol=1e-9)
        assert abs(np.trapezoid(ys, xs) - 1) < 0.02


def test_comparison_agrees_with_its_parts(spark, data_root):
    import os

    from pintscope import jobs

    location = os.path.join(data_root, "sf0.01")
    rows = jobs.reseller_price_comparison(spark, location).collect()
    summary = {r["reseller_name"]: r for r in jobs.reseller_summary(spark, location).collect()}
    pairs = {(r["group1"], r["group2"]): r for r in jobs.tukey_hsd(spark, location).collect()}
    verdict = jobs.anova(spark, location).first()
    k = len(summary)
    assert k >= 2
    assert len(rows) == len(pairs) == k * (k - 1) // 2
    for r in rows:
        a, b = summary[r["group1"]], summary[r["group2"]]
        assert (r["n1"], r["n2"]) == (a["n"], b["n"])
        assert (r["mean1"], r["mean2"], r["median1"], r["median2"]) == pytest.approx(
            (a["mean"], b["mean"], a["median"], b["median"]), rel=1e-12)
        p = pairs[(r["group1"], r["group2"])]
        assert (r["meandiff"], r["p_adj"], r["lower"], r["upper"]) == pytest.approx(
            (p["meandiff"], p["p_adj"], p["lower"], p["upper"]), rel=1e-9)
        assert r["reject"] == p["reject"]
        assert r["anova_f"] == pytest.approx(verdict["f_stat"], rel=1e-12)
        assert r["anova_p"] == pytest.approx(verdict["p_value"], rel=1e-9)
        assert r["anova_significant"] == verdict["significant"]


def test_drop_small_groups_leaves_out_excluded_groups(spark):
    rows = spark.createDataFrame([("a", 1.0)] * 30 + [("b", 2.0)] * 25 + [("c", 3.0)] * 5, "reseller_name string, ppl double")
    assert A.drop_small_groups(rows).count() == 55
    assert {r[0] for r in A.drop_small_groups(rows, exclude=["b"]).collect()} == {"a"}
