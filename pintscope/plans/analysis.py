"""Price-per-litre analysis: catalogue to a clean one-day snapshot, then statistics.

The cleaning order is part of the meaning: the wide join, invalid-row filter,
price per litre, percentile trim (over every date, before deduplication),
deduplication, one-day snapshot and the small-group filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pintscope.functions.distributions import chi_square_sf
from pintscope.operators.quantiles import approx_quantiles, exact_quantiles
from pintscope.operators.ranks import with_total_before
from pintscope.session import materialize, ship_package, small_side

WIDE_COLUMNS = [
    "price_id", "beer_id", "name", "alcohol_percentage", "price", "currency", "date", "url",
    "quantity", "unit", "reseller_name", "zipcode", "brand",
]
DEDUP_KEY = ["beer_id", "name", "alcohol_percentage", "price", "currency", "date", "quantity", "unit",
             "reseller_name", "brand"]


def wide_offers(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Every beer with its prices, formats, resellers and brands (left joins from beers).

    ``beers LEFT JOIN prices`` is planned as ``prices JOIN beers`` plus the beers
    that have no price. The inner form lets Spark broadcast the beers side when
    its measured size allows, and lets adaptive execution split a skewed beer_id
    on the price side; a left join would pin the big side as the build side.
    """
    beers = catalog["beers"].select("beer_id", "name", "alcohol_percentage")
    prices = catalog["prices"].select("price_id", "beer_id", "format_id", "reseller_id", "price", "currency", "date", "url")
    formats = catalog["formats"].select("format_id", "quantity", "unit")
    resellers = catalog["resellers"].select("reseller_id", "reseller_name", "zipcode")
    bridge = catalog["beer_brand_match"].select("beer_id", "brand_id")
    brands = catalog["beerbrands"].select("brand_id", "brand")

    priced = prices.where(F.col("beer_id").isNotNull()).join(beers, "beer_id", "inner")
    price_beer_ids = prices.where(F.col("beer_id").isNotNull()).select("beer_id").distinct()
    unpriced = beers.join(price_beer_ids, "beer_id", "left_anti")
    rows = priced.unionByName(unpriced, allowMissingColumns=True)
    rows = (rows.join(formats, "format_id", "left")
                .join(resellers, "reseller_id", "left")
                .join(bridge, "beer_id", "left")
                .join(brands, "brand_id", "left"))
    return rows.select(*WIDE_COLUMNS)


def drop_invalid(wide: DataFrame) -> DataFrame:
    """Keep rows with a usable name, ABV, price, quantity and unit (exact sentinel text)."""
    keep = (
        F.col("name").isNotNull() & (F.col("name") != "Unknown")
        & F.col("alcohol_percentage").isNotNull() & (F.col("alcohol_percentage") != 0)
        & F.col("price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("unit").isNotNull() & ~F.col("unit").isin("", "Unknown", " x")
    )
    return wide.where(keep)


def ppl_expr(price: str = "price", quantity: str = "quantity", unit: str = "unit") -> F.Column:
    """Price per litre as one correctly rounded double quotient of exact integers.

    ``ml`` (exactly) means millilitres; every other unit counts as litres.
    Quantity 0 gives NULL.
    """
    cents = (F.col(price) * 100).cast("double")
    cents = F.when(F.col(unit) == "ml", cents * 1000.0).otherwise(cents)
    hundredths = (F.col(quantity) * 100).cast("double")
    return F.when(hundredths != 0, cents / hundredths)


def price_per_litre(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ppl", ppl_expr())


def _trim_with(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Keep rows within the band; the two bounds are fetched once and filter as literals."""
    band = bounds.select("lo", "hi").first()
    if band is None or band["lo"] is None or band["hi"] is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("ppl").isNotNull() & (F.col("ppl") >= F.lit(band["lo"])) & (F.col("ppl") <= F.lit(band["hi"])))


def percentile_bounds(rows: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """One row with the exact interpolated lower and upper ppl bounds."""
    return exact_quantiles(rows, "ppl", [lo, hi], names=["lo", "hi"])


def trim_percentiles(rows: DataFrame, lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Keep rows whose ppl lies within the global [lo, hi] percentile band, both ends inclusive."""
    return _trim_with(rows, percentile_bounds(rows, lo, hi))


def trim_percentiles_approx(rows: DataFrame, lo: float = 0.05, hi: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """As ``trim_percentiles`` with sketch bounds: rank error at most n/accuracy, one pass."""
    return _trim_with(rows, approx_quantiles(rows, "ppl", [lo, hi], names=["lo", "hi"], accuracy=accuracy))


def dedup_offers(rows: DataFrame, key: list[str] | None = None, order: str = "price_id") -> DataFrame:
    """Keep the row with the smallest ``order`` value per duplicate set (NULL equals NULL).

    ``min`` of a struct led by the order column is an ordinary aggregate, so it is
    combined map-side: a duplicate set holding a third of all rows never lands
    whole in one task, unlike a ``row_number`` window over the same key.
    """
    key = key or DEDUP_KEY
    cols = rows.columns
    others = [c for c in cols if c not in key and c != order]
    first = rows.groupBy(*key).agg(F.min(F.struct(order, *others)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c not in key else F.col(c) for c in cols])


def distinct_offers(rows: DataFrame) -> DataFrame:
    """The deduplicated offers as key and ``ppl`` only, which is all that statistics need.

    Price, quantity and unit belong to the key, so every duplicate has the same ``ppl`` and no row has to be
    picked: narrow rows and an aggregate that needs no sorting.
    """
    return rows.groupBy(*DEDUP_KEY).agg(F.min("ppl").alias("ppl"))


def date_counts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n"))


def count_per_date(rows: DataFrame) -> DataFrame:
    return date_counts(rows).orderBy("date")


def snapshot(rows: DataFrame, date=None) -> DataFrame:
    """Keep one day: the given date, else the day with most rows (earliest on ties)."""
    if date is not None:
        return rows.where(F.col("date") == F.lit(date).cast("date"))
    # The best day is one value: found once (a grouped count and a top-1), then a literal filter.
    best = date_counts(rows).orderBy(F.desc("n"), F.asc("date")).limit(1).select("date").first()
    if best is None:
        return rows.where(F.lit(False))
    return rows.where(F.col("date") == F.lit(best["date"]))


def drop_small_groups(rows: DataFrame, min_count: int = 20, group: str = "reseller_name", value: str = "ppl",
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Project (group, value) and keep groups with at least ``min_count`` rows that ``exclude`` doesn't name."""
    pairs = rows.select(group, value).where(F.col(group).isNotNull() & ~F.col(group).isin(*exclude))
    big = pairs.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count).select(group)
    return pairs.join(small_side(big), group, "left_semi")


def clean_ppl_snapshot(catalog: Mapping[str, DataFrame], date=None, lo: float = 0.05, hi: float = 0.95,
                       min_count: int = 20) -> DataFrame:
    rows = price_per_litre(drop_invalid(wide_offers(catalog)))
    rows = dedup_offers(trim_percentiles(rows, lo, hi))
    return drop_small_groups(snapshot(rows, date), min_count)


# ---------------------------------------------------------------- statistics

def describe_ppl(before: DataFrame, after: DataFrame, value: str = "ppl") -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max, before and after the trim."""
    staged = (before.select(F.lit("before_trim").alias("stage"), F.col(value).alias("v"))
              .unionByName(after.select(F.lit("after_trim").alias("stage"), F.col(value).alias("v"))))
    stages = before.sparkSession.createDataFrame([("before_trim",), ("after_trim",)], "stage string")
    moments = staged.groupBy("stage").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    # One global ranking per stage: a join on the stage would shuffle all rows on two values.
    quart = None
    for stage, rows in (("before_trim", before), ("after_trim", after)):
        own = exact_quantiles(rows, value, [0.25, 0.5, 0.75], names=["q25", "q50", "q75"]).withColumn("stage", F.lit(stage)).drop("n")
        quart = own if quart is None else quart.unionByName(own)
    out = stages.join(moments, "stage", "left").join(quart, "stage", "left")
    return out.select(
        "stage", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max")


def count_per_reseller(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("reseller_name").isNotNull()).groupBy("reseller_name")
            .agg(F.count("ppl").alias("n"),
                 F.count_if(F.col("alcohol_percentage").isNull()).cast("long").alias("n_no_abv"))
            .orderBy("reseller_name"))


def group_moments(rows: DataFrame, group: str = "reseller_name", value: str = "ppl") -> DataFrame:
    """Per-group size, mean and sample variance: the one partial aggregate behind A4-A7."""
    return rows.groupBy(group).agg(
        F.count(F.col(value)).alias("n_i"), F.avg(value).alias("m_i"),
        F.coalesce(F.var_samp(value), F.lit(0.0)).alias("v_i"), F.sum(value).alias("s_i"))


def reseller_summary(rows: DataFrame, group: str = "reseller_name", value: str = "ppl") -> DataFrame:
    stats = rows.groupBy(group).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.sum(value).alias("total"))
    med = exact_quantiles(rows, value, [0.5], by=[group], names=["median"]).drop("n")
    return (stats.join(med, group, "left")
            .select(group, "n", "mean", "std", "min", "max", "median", "total").orderBy(group))


def mean_pivot(rows: DataFrame, group: str = "reseller_name", value: str = "ppl") -> DataFrame:
    return rows.groupBy(group).agg(F.avg(value).alias("mean_ppl")).orderBy(group)


def box_stats(rows: DataFrame, group: str = "reseller_name", value: str = "ppl") -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group."""
    q = exact_quantiles(rows, value, [0.25, 0.5, 0.75], by=[group], names=["q1", "median", "q3"]).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fence_lo = F.col("q1") - 1.5 * F.col("iqr")
    fence_hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    counted = rows.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    joined = counted.join(q, group, "inner")
    agg = joined.groupBy(group).agg(
        F.min(F.when(v >= fence_lo, v)).alias("whisker_low"),
        F.max(F.when(v <= fence_hi, v)).alias("whisker_high"),
        F.sum(F.when((v < fence_lo) | (v > fence_hi), F.col("_c")).otherwise(0)).alias("n_outliers"))
    return (q.join(agg, group, "inner")
            .select(group, "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "n_outliers").orderBy(group))


def density(rows: DataFrame, group: str = "reseller_name", value: str = "ppl", grid: int = 100) -> DataFrame:
    """Gaussian kernel density (Scott bandwidth) of each group on a ``grid``-point grid.

    Equal values are counted first. Each different one contributes to every grid
    point of its group through a narrow ``explode``; the sum is partially aggregated,
    so the shuffle carries at most groups x grid x partitions rows whatever the input size.
    """
    v = F.col(value)
    stats = rows.where(v.isNotNull()).groupBy(group).agg(
        F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2))
    stats = stats.withColumn("_g0", F.col("_lo") - 2 * F.col("_h")).withColumn(
        "_step", (F.col("_hi") + 2 * F.col("_h") - F.col("_g0")) / (grid - 1))
    counted = rows.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    joined = counted.join(stats, group, "inner")
    joined = joined.select(group, v.alias("_x"), "_c", "_n", "_h", "_g0", "_step",
                           F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index"))
    gval = F.col("_g0") + F.col("grid_index") * F.col("_step")
    z = (gval - F.col("_x")) / F.col("_h")
    kern = F.exp(-0.5 * z * z)
    dens = joined.groupBy(group, "grid_index").agg(
        F.sum(kern * F.col("_c")).alias("_k"), F.first("_n").alias("_n"), F.first("_h").alias("_h"),
        F.first("_g0").alias("_g0"), F.first("_step").alias("_step"))
    norm = 1.0 / (2.5066282746310002)  # 1 / sqrt(2 pi)
    return dens.select(
        group, F.col("grid_index").cast("int").alias("grid_index"),
        (F.col("_g0") + F.col("grid_index") * F.col("_step")).alias("value"),
        (F.col("_k") * norm / (F.col("_n") * F.col("_h"))).alias("dens"),
    ).orderBy(group, "grid_index")


# ANOVA and Tukey: all groups present take part.

def _pooled(moments: DataFrame) -> DataFrame:
    """One row: k groups, n rows, grand mean, between and within sums of squares."""
    tot = moments.agg(F.count(F.lit(1)).alias("k"), F.sum("n_i").alias("n"), F.sum("s_i").alias("_s"))
    grand = tot.select((F.col("_s") / F.col("n")).alias("m")).scalar()
    ss = moments.agg(F.sum(F.col("n_i") * (F.col("m_i") - grand) * (F.col("m_i") - grand)).alias("ssb"),
                     F.sum((F.col("n_i") - 1) * F.col("v_i")).alias("ssw"))
    return tot.select("k", "n", *[ss.select(c).scalar().alias(c) for c in ("ssb", "ssw")])


@F.pandas_udf(T.DoubleType())
def _f_sf_udf(f, d1, d2):
    import pandas as pd

    from pintscope.functions.distributions import f_sf
    return pd.Series([None if (x is None or pd.isna(x)) else f_sf(float(x), float(a), float(b))
                      for x, a, b in zip(f, d1, d2)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _q_ppf_udf(prob, k, df):
    import pandas as pd

    from pintscope.functions.distributions import studentized_range_ppf
    return pd.Series([None if (pd.isna(a) or pd.isna(b) or b <= 0) else studentized_range_ppf(float(p), int(a), float(b))
                      for p, a, b in zip(prob, k, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _q_sf_udf(q, k, df):
    import pandas as pd

    from pintscope.functions.distributions import studentized_range_sf
    return pd.Series([None if (pd.isna(x) or pd.isna(a) or pd.isna(b) or b <= 0) else studentized_range_sf(float(x), int(a), float(b))
                      for x, a, b in zip(q, k, df)], dtype="float64")


def anova(rows: DataFrame, group: str = "reseller_name", value: str = "ppl", alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA over every group present: F statistic, upper-tail p and verdict."""
    ship_package(rows.sparkSession)
    pooled = _pooled(group_moments(rows.where(F.col(value).isNotNull()), group, value))
    k, n = F.col("k"), F.col("n")
    ok = (k >= 2) & (n > k) & (F.col("ssw") > 0)
    f_stat = F.when(ok, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    out = pooled.select(k.cast("long").alias("k"), F.coalesce(n, F.lit(0)).cast("long").alias("n"),
                        (k - 1).cast("long").alias("df_between"), (F.coalesce(n, F.lit(0)) - k).cast("long").alias("df_within"),
                        f_stat.alias("f_stat"))
    out = out.withColumn("p_value", F.when(F.col("f_stat").isNotNull(),
                                           _f_sf_udf("f_stat", F.col("df_between").cast("double"), F.col("df_within").cast("double"))))
    return out.withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))


def _tukey_inputs(rows: DataFrame, group: str, value: str, alpha: float):
    ship_package(rows.sparkSession)
    moments = group_moments(rows.where(F.col(value).isNotNull()), group, value)
    pooled = _pooled(moments)
    k = pooled.select("k").scalar()
    n = pooled.select("n").scalar()
    msw = pooled.select(F.when((F.col("n") > F.col("k")) & (F.col("ssw") > 0),
                               F.col("ssw") / (F.col("n") - F.col("k"))).alias("msw")).scalar()
    return moments, k, n, msw


def _with_qcrit(df: DataFrame, k, n, alpha: float) -> DataFrame:
    # One quantile per (k, n - k): computed on a single-row frame and attached as a scalar.
    one = df.sparkSession.range(1).select(
        _q_ppf_udf(F.lit(1.0 - alpha), k.cast("long"), (n - k).cast("double")).alias("q_crit"))
    return df.withColumn("q_crit", F.when(F.col("msw").isNotNull(), one.select("q_crit").scalar()))


def tukey_hsd(rows: DataFrame, group: str = "reseller_name", value: str = "ppl", alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparison of every pair of group means (group1 < group2 in binary order).

    The pairs are formed from the per-group moments (one row per group), so
    the non-equi join sees k rows a side, not input rows.
    """
    moments, k, n, msw = _tukey_inputs(rows, group, value, alpha)
    a = moments.select(F.col(group).alias("group1"), F.col("n_i").alias("n1"), F.col("m_i").alias("m1"))
    b = moments.select(F.col(group).alias("group2"), F.col("n_i").alias("n2"), F.col("m_i").alias("m2"))
    pairs = a.join(b, F.col("group1") < F.col("group2"), "inner")
    pairs = pairs.withColumn("msw", msw).withColumn("_k", k).withColumn("_n", n)
    pairs = _with_qcrit(pairs, k, n, alpha)
    se = F.sqrt(F.col("msw") / 2 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    pairs = pairs.withColumn("meandiff", F.col("m2") - F.col("m1")).withColumn("_se", se)
    qstat = F.abs(F.col("meandiff")) / F.col("_se")
    pairs = pairs.withColumn("_q", F.when(F.col("msw").isNotNull(), qstat))
    pairs = pairs.withColumn("p_adj", F.when(F.col("_q").isNotNull(),
                                             _q_sf_udf("_q", F.col("_k").cast("long"), (F.col("_n") - F.col("_k")).cast("double"))))
    return pairs.select(
        "group1", "group2", "meandiff", "p_adj",
        (F.col("meandiff") - F.col("q_crit") * F.col("_se")).alias("lower"),
        (F.col("meandiff") + F.col("q_crit") * F.col("_se")).alias("upper"),
        F.when(F.col("_q").isNotNull() & F.col("q_crit").isNotNull(), F.col("_q") > F.col("q_crit")).alias("reject"),
    ).orderBy("group1", "group2")


def simultaneous_intervals(rows: DataFrame, group: str = "reseller_name", value: str = "ppl",
                           alpha: float = 0.05) -> DataFrame:
    """One comparison interval per group mean (Hochberg and Tamhane, 1987)."""
    moments, k, n, msw = _tukey_inputs(rows, group, value, alpha)
    a = moments.select(F.col(group).alias("gi"), F.col("n_i").alias("ni"))
    b = moments.select(F.col(group).alias("gj"), F.col("n_i").alias("nj"))
    d = F.sqrt(msw / F.col("ni") + msw / F.col("nj"))
    pairs = a.join(b, F.col("gi") != F.col("gj"), "inner").select("gi", "gj", d.alias("d"))
    per = pairs.groupBy("gi").agg(F.sum("d").alias("_sum_i"))
    total = pairs.where(F.col("gi") < F.col("gj")).agg(F.sum("d").alias("t")).select("t").scalar()
    out = moments.select(F.col(group), F.col("m_i").alias("mean")).join(
        per.withColumnRenamed("gi", group), group, "left")
    out = out.withColumn("msw", msw).withColumn("_k", k).withColumn("_n", n)
    kk = F.col("_k").cast("double")
    w = F.when(F.col("_k") == 2, F.col("_sum_i") / 2).otherwise(
        ((kk - 1) * F.col("_sum_i") - total) / ((kk - 1) * (kk - 2)))
    out = _with_qcrit(out, k, n, alpha)
    half = F.when(F.col("_k") >= 2, F.col("q_crit") / F.sqrt(F.lit(2.0)) * w)
    out = out.withColumn("halfwidth", half)
    return out.where(F.col("_k") >= 2).select(
        group, "mean", "halfwidth", (F.col("mean") - F.col("halfwidth")).alias("lower"),
        (F.col("mean") + F.col("halfwidth")).alias("upper")).orderBy(group)


def rank_test(rows: DataFrame, group: str = "reseller_name", value: str = "ppl", alpha: float = 0.05) -> DataFrame:
    """Kruskal-Wallis test: does any group tend to higher values, whatever their distribution?

    Equal values are counted before they are ranked and share their mean rank. One row per group with its
    size and mean rank; the test's numbers are the same in all rows, and NULL for a single group or when
    all values are equal.
    """
    counted = materialize(rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n")))
    ranked = with_total_before(counted.groupBy(value).agg(F.sum("_n").alias("_ties")), [value], "_ties", "_before")
    ranked = materialize(ranked)
    # Twice the rank, which is a whole number, so the sums are exact.
    twice = F.col("_n").cast("decimal(19,0)") * (2 * F.col("_before") + F.col("_ties") + 1)
    groups = materialize(counted.join(ranked, value).groupBy(group).agg(F.sum("_n").alias("n"), (F.sum(twice).cast("double") / 2).alias("_ranks")))
    k, n, squares = groups.agg(F.count("*"), F.sum("n"), F.sum(F.col("_ranks") * F.col("_ranks") / F.col("n"))).first()
    ties = F.col("_ties").cast("double")
    ties = ranked.agg(F.sum(ties * ties * ties - ties)).first()[0]
    h_stat = p_value = None
    if k >= 2 and ties < float(n) ** 3 - n:
        h_stat = (12 / (n * (n + 1)) * squares - 3 * (n + 1)) / (1 - ties / (float(n) ** 3 - n))
        p_value = chi_square_sf(h_stat, k - 1)
    return groups.select(
        group, "n", (F.col("_ranks") / F.col("n")).alias("mean_rank"), F.lit(h_stat).cast("double").alias("h_stat"),
        F.lit(k - 1).cast("long").alias("df"), F.lit(p_value).cast("double").alias("p_value"),
        F.lit(None if p_value is None else p_value < alpha).cast("boolean").alias("significant")).orderBy(group)
