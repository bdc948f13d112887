"""Price periods, runner-up prices and rank tests on made-up rows, with ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from pintscope import jobs, schemas
from pintscope.operators.ranks import with_total_before
from pintscope.plans import analysis as A
from pintscope.plans import prices as P

DAY = dt.date(2024, 9, 1)


def observations(spark, count=600, seed=1):
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 1, 2, None]), 7, rng.choice([3, 4]), Decimal(rng.choice(["0.99", "1.09"])), rng.choice("€$"),
             rng.choice([DAY + dt.timedelta(rng.randrange(25)), None]), f"u{i}") for i in range(count)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, schemas.PRICES)


def test_price_periods_equal_a_plain_walk_through_the_days(spark):
    rows, prices = observations(spark)
    days = defaultdict(dict)
    for r in sorted(rows):
        if r[1] is not None and r[6] is not None:
            days[r[1], r[2], r[3], r[5]][r[6]] = r[4]
    want = set()
    for offer, seen in days.items():
        periods = []
        for day in sorted(seen):
            if periods and periods[-1][1] == seen[day]:
                periods[-1][2] += 1
            else:
                periods.append([day, seen[day], 1])
        for place, (day, price, n) in enumerate(periods):
            until = periods[place + 1][0] - dt.timedelta(1) if place + 1 < len(periods) else None
            want.add((*offer, day, until, price, n, price - periods[place - 1][1] if place else None))
    got = P.price_history(prices)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert P.price_history(prices.limit(0)).count() == 0


def test_a_larger_age_limit_only_adds_prices(spark):
    _, prices = observations(spark, 60)
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.CATALOG.items()}
    few, many = ({tuple(r) for r in P.last_known_prices({**empty, "prices": prices}, DAY + dt.timedelta(20), age).collect()} for age in (0, 9))
    assert few < many and all(r[11] <= 9 and r[4] is None for r in many)


def test_cheapest_reseller_and_runner_up_with_ties(spark):
    rows = [("Hell", "b", 2.0, 5), ("Hell", "a", 2.0, 9), ("Hell", "a", 2.0, 8), ("Hell", "c", 1.9999, 1), ("Hell", None, 0.1, 2), ("Pils", "a", 3.0, 3), ("Pils", "a", 4.0, 4)]
    full = [(name, seller, ppl, i, Decimal(i), "€", Decimal(1), "l", f"u{i}") for name, seller, ppl, i in rows]
    columns = "name string, reseller_name string, ppl double, price_id bigint, price decimal(10,2), currency string, quantity decimal(10,2), unit string, url string"
    pick = lambda some: {r["name"]: (r["reseller_name"], r["ppl"], r["url"], r["n_resellers"], r["next_ppl"]) for r in P.cheapest_offers(spark.createDataFrame(some, columns)).collect()}
    assert pick(full + full) == {"Hell": ("c", 1.9999, "u1", 3, 2.0), "Pils": ("a", 3.0, "u3", 1, None)}
    assert pick([r for r in full if r[1] != "c"])["Hell"] == ("a", 2.0, "u8", 2, 2.0)


def test_totals_before_each_row(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(1, 9)) for i in rng.sample(range(5000), 700)]
    got = {r["place"]: r["before"] for r in with_total_before(spark.createDataFrame(rows, "place bigint, n bigint"), ["place"], "n", "before").collect()}
    total = 0
    for place, n in sorted(rows):
        assert got[place] == total
        total += n


@pytest.mark.parametrize("stretch", [lambda x: x, lambda x: x**3 + 5])
def test_rank_test_equals_a_plain_calculation(spark, stretch):
    rng = random.Random(4)
    rows = [(g, float(rng.randrange(20) + shift)) for g, shift, n in (("a", 0, 60), ("b", 1, 45), ("c", 4, 25)) for _ in range(n)]
    values = sorted(v for _, v in rows)
    rank = {v: (2 * values.index(v) + values.count(v) + 1) / 2 for v in set(values)}
    n, sums, sizes = len(rows), defaultdict(float), defaultdict(int)
    for g, v in rows:
        sums[g], sizes[g] = sums[g] + rank[v], sizes[g] + 1
    h = 12 / (n * (n + 1)) * sum(sums[g] ** 2 / sizes[g] for g in sums) - 3 * (n + 1)
    h /= 1 - sum(values.count(v) ** 3 - values.count(v) for v in set(values)) / (n**3 - n)
    got = A.rank_test(spark.createDataFrame([(g, stretch(v)) for g, v in rows], "reseller_name string, ppl double")).collect()
    assert [(r["reseller_name"], r["n"]) for r in got] == [("a", 60), ("b", 45), ("c", 25)]
    for r in got:
        assert math.isclose(r["mean_rank"], sums[r["reseller_name"]] / r["n"]) and math.isclose(r["h_stat"], h)
        # With two degrees of freedom the upper tail is exp(-h/2).
        assert r["df"] == 2 and math.isclose(r["p_value"], math.exp(-h / 2)) and r["significant"] == (r["p_value"] < 0.05)


def test_rank_test_without_a_comparison(spark):
    for rows in ([("a", 1.0), ("a", 2.0)], [("a", 1.0), ("b", 1.0)]):
        got = A.rank_test(spark.createDataFrame(rows, "reseller_name string, ppl double")).collect()
        assert got and all(r["h_stat"] is None and r["p_value"] is None and r["significant"] is None for r in got)
    assert A.rank_test(spark.createDataFrame([], "reseller_name string, ppl double")).count() == 0


def test_chi_square_tail_table_values():
    from pintscope.functions.distributions import chi_square_sf

    # Upper 5% points as printed in standard tables.
    for df, x in ((1, 3.841), (3, 7.815), (4, 9.488), (11, 19.675)):
        assert abs(chi_square_sf(x, df) - 0.05) < 1e-4
    assert chi_square_sf(0.0, 3) == 1.0 and chi_square_sf(5000.0, 7) < 1e-300


def test_rank_test_on_stored_rows(spark, data_root):
    clean = {r["reseller_name"]: r["n"] for r in jobs.reseller_summary(spark, f"{data_root}/sf0.01").collect()}
    assert {r["reseller_name"]: r["n"] for r in jobs.rank_test(spark, f"{data_root}/sf0.01").collect()} == clean
