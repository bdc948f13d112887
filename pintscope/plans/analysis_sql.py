"""Reference SQL for the analysis jobs, written for DuckDB over the catalogue tables.

Each constant states in plain SQL what the matching DataFrame plan in
``analysis.py`` returns; tests run both and compare.
"""

WIDE_OFFERS_SQL = """
SELECT p.price_id, b.beer_id, b.name, b.alcohol_percentage, p.price, p.currency, p.date, p.url,
       f.quantity, f.unit, r.reseller_name, r.zipcode, bb.brand
FROM beers b
LEFT JOIN prices p ON p.beer_id = b.beer_id
LEFT JOIN formats f ON f.format_id = p.format_id
LEFT JOIN resellers r ON r.reseller_id = p.reseller_id
LEFT JOIN beer_brand_match m ON m.beer_id = b.beer_id
LEFT JOIN beerbrands bb ON bb.brand_id = m.brand_id
"""

DROP_INVALID_SQL = f"""
SELECT * FROM ({WIDE_OFFERS_SQL}) w
WHERE name IS NOT NULL AND name <> 'Unknown'
  AND alcohol_percentage IS NOT NULL AND alcohol_percentage <> 0
  AND price IS NOT NULL AND quantity IS NOT NULL
  AND unit IS NOT NULL AND unit NOT IN ('', 'Unknown', ' x')
"""

PRICE_PER_LITRE_SQL = f"""
SELECT *,
  CASE WHEN quantity = 0 THEN NULL
       WHEN unit = 'ml' THEN CAST(price * 100 AS DOUBLE) * 1000 / CAST(quantity * 100 AS DOUBLE)
       ELSE CAST(price * 100 AS DOUBLE) / CAST(quantity * 100 AS DOUBLE) END AS ppl
FROM ({DROP_INVALID_SQL}) v
"""

TRIM_PERCENTILES_SQL = f"""
WITH r AS ({PRICE_PER_LITRE_SQL}),
     b AS (SELECT quantile_cont(ppl, 0.05) AS lo, quantile_cont(ppl, 0.95) AS hi FROM r WHERE ppl IS NOT NULL)
SELECT r.* FROM r, b WHERE r.ppl IS NOT NULL AND r.ppl >= b.lo AND r.ppl <= b.hi
"""

DEDUP_OFFERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY beer_id, name, alcohol_percentage, price, currency, date, quantity, unit, reseller_name, brand
    ORDER BY price_id) AS rn
  FROM ({TRIM_PERCENTILES_SQL}) t) d
WHERE rn = 1
"""

COUNT_PER_DATE_SQL = f"""
SELECT date, CAST(count(*) AS BIGINT) AS n FROM ({DEDUP_OFFERS_SQL}) d
WHERE date IS NOT NULL GROUP BY date ORDER BY date
"""

SNAPSHOT_SQL = f"""
WITH d AS ({DEDUP_OFFERS_SQL}),
     best AS (SELECT date FROM d WHERE date IS NOT NULL GROUP BY date ORDER BY count(*) DESC, date LIMIT 1)
SELECT d.* FROM d WHERE d.date = (SELECT date FROM best)
"""

DROP_SMALL_GROUPS_SQL = f"""
WITH s AS (SELECT reseller_name, ppl FROM ({SNAPSHOT_SQL}) x WHERE reseller_name IS NOT NULL),
     big AS (SELECT reseller_name FROM s GROUP BY reseller_name HAVING count(*) >= 20)
SELECT s.reseller_name, s.ppl FROM s WHERE s.reseller_name IN (SELECT reseller_name FROM big)
"""

CLEAN_PPL_SNAPSHOT_SQL = DROP_SMALL_GROUPS_SQL

COUNT_PER_RESELLER_SQL = f"""
SELECT reseller_name, CAST(count(ppl) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE alcohol_percentage IS NULL) AS BIGINT) AS n_no_abv
FROM ({SNAPSHOT_SQL}) s WHERE reseller_name IS NOT NULL
GROUP BY reseller_name ORDER BY reseller_name
"""

DESCRIBE_PPL_SQL = f"""
WITH b AS (SELECT ppl FROM ({PRICE_PER_LITRE_SQL}) p WHERE ppl IS NOT NULL),
     a AS (SELECT ppl FROM ({TRIM_PERCENTILES_SQL}) t WHERE ppl IS NOT NULL),
     s AS (SELECT 'before_trim' AS stage, ppl FROM b UNION ALL SELECT 'after_trim' AS stage, ppl FROM a),
     stages AS (SELECT 'before_trim' AS stage UNION ALL SELECT 'after_trim'),
     agg AS (SELECT stage, count(ppl) AS n, avg(ppl) AS mean, stddev_samp(ppl) AS std, min(ppl) AS min,
                    quantile_cont(ppl, 0.25) AS q25, quantile_cont(ppl, 0.5) AS q50,
                    quantile_cont(ppl, 0.75) AS q75, max(ppl) AS max FROM s GROUP BY stage)
SELECT stages.stage, CAST(coalesce(n, 0) AS BIGINT) AS n, mean, std, min, q25, q50, q75, max
FROM stages LEFT JOIN agg USING (stage)
"""

RESELLER_SUMMARY_SQL = f"""
SELECT reseller_name, CAST(count(ppl) AS BIGINT) AS n, avg(ppl) AS mean, stddev_samp(ppl) AS std,
       min(ppl) AS min, max(ppl) AS max, quantile_cont(ppl, 0.5) AS median, sum(ppl) AS total
FROM ({DROP_SMALL_GROUPS_SQL}) g GROUP BY reseller_name ORDER BY reseller_name
"""

MEAN_PIVOT_SQL = f"""
SELECT reseller_name, avg(ppl) AS mean_ppl FROM ({DROP_SMALL_GROUPS_SQL}) g
GROUP BY reseller_name ORDER BY reseller_name
"""

BOX_STATS_SQL = f"""
WITH g AS ({DROP_SMALL_GROUPS_SQL}),
     q AS (SELECT reseller_name, quantile_cont(ppl, 0.25) AS q1, quantile_cont(ppl, 0.5) AS median,
                  quantile_cont(ppl, 0.75) AS q3 FROM g GROUP BY reseller_name)
SELECT q.reseller_name, q1, median, q3, q3 - q1 AS iqr,
       min(ppl) FILTER (WHERE ppl >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(ppl) FILTER (WHERE ppl <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST(count(*) FILTER (WHERE ppl < q1 - 1.5 * (q3 - q1) OR ppl > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM g JOIN q USING (reseller_name)
GROUP BY q.reseller_name, q1, median, q3 ORDER BY q.reseller_name
"""

DENSITY_SQL = f"""
WITH g AS ({DROP_SMALL_GROUPS_SQL}),
     s AS (SELECT reseller_name, count(*) AS n, stddev_samp(ppl) AS sd, min(ppl) AS lo, max(ppl) AS hi
           FROM g GROUP BY reseller_name HAVING count(*) >= 2 AND stddev_samp(ppl) > 0),
     h AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS bw FROM s),
     grid AS (SELECT h.*, CAST(i AS INTEGER) AS grid_index,
                     (lo - 2 * bw) + i * ((hi + 2 * bw) - (lo - 2 * bw)) / 99 AS value
              FROM h, range(100) t(i))
SELECT grid.reseller_name, grid.grid_index, grid.value,
       sum(exp(-0.5 * ((grid.value - g.ppl) / grid.bw) * ((grid.value - g.ppl) / grid.bw)))
         / sqrt(2 * pi()) / (grid.n * grid.bw) AS dens
FROM grid JOIN g USING (reseller_name)
GROUP BY grid.reseller_name, grid.grid_index, grid.value, grid.n, grid.bw
ORDER BY 1, 2
"""
