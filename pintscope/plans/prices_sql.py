"""Reference SQL for the price jobs, written for DuckDB over the catalogue tables."""

from pintscope.plans.analysis_sql import SNAPSHOT_SQL

PRICE_HISTORY_SQL = """
WITH days AS (
       SELECT beer_id, format_id, reseller_id, currency, date, arg_max(price, price_id) AS price FROM prices
       WHERE beer_id IS NOT NULL AND format_id IS NOT NULL AND reseller_id IS NOT NULL AND date IS NOT NULL
       GROUP BY ALL),
     marked AS (
       SELECT *, coalesce(price <> lag(price) OVER o, true) AS starts FROM days
       WINDOW o AS (PARTITION BY beer_id, format_id, reseller_id, currency ORDER BY date)),
     runs AS (
       SELECT *, sum(starts::INT) OVER (PARTITION BY beer_id, format_id, reseller_id, currency ORDER BY date) AS run FROM marked),
     periods AS (
       SELECT beer_id, format_id, reseller_id, currency, run, min(date) AS valid_from, any_value(price) AS price, count(*) AS n_days
       FROM runs GROUP BY ALL)
SELECT beer_id, format_id, reseller_id, currency, valid_from, CAST(lead(valid_from) OVER p - 1 AS DATE) AS valid_to, price,
       n_days, price - lag(price) OVER p AS change
FROM periods WINDOW p AS (PARTITION BY beer_id, format_id, reseller_id, currency ORDER BY valid_from)
"""

LAST_KNOWN_PRICES_SQL = """
WITH seen AS (
       SELECT *, row_number() OVER (PARTITION BY beer_id, format_id, reseller_id, currency ORDER BY date DESC, price_id DESC) AS place
       FROM prices
       WHERE beer_id IS NOT NULL AND format_id IS NOT NULL AND reseller_id IS NOT NULL
         AND date BETWEEN DATE '2024-09-21' - 7 AND DATE '2024-09-21')
SELECT s.beer_id, s.format_id, s.reseller_id, s.currency, b.name, f.quantity, f.unit, r.reseller_name, r.zipcode, s.price, s.date,
       date_diff('day', s.date, DATE '2024-09-21') AS age_days, s.url
FROM seen s
LEFT JOIN beers b ON b.beer_id = s.beer_id
LEFT JOIN formats f ON f.format_id = s.format_id
LEFT JOIN resellers r ON r.reseller_id = s.reseller_id
WHERE s.place = 1
"""

REGIONAL_PRICES_SQL = """
WITH asked AS (
       SELECT r.reseller_name, r.zipcode, p.beer_id, p.format_id, p.currency, p.date, arg_max(p.price, p.price_id) AS price
       FROM prices p JOIN resellers r ON r.reseller_id = p.reseller_id
       WHERE p.beer_id IS NOT NULL AND p.format_id IS NOT NULL AND p.date IS NOT NULL AND r.zipcode <> ''
       GROUP BY ALL)
SELECT reseller_name, beer_id, format_id, currency, date, count(*) AS n_zipcodes, min(price) AS low, max(price) AS high,
       first(zipcode ORDER BY price, zipcode) AS cheapest_zipcode, max(price) - min(price) AS spread
FROM asked GROUP BY reseller_name, beer_id, format_id, currency, date HAVING count(*) >= 2
"""

CHEAPEST_OFFERS_SQL = f"""
WITH best AS (
       SELECT DISTINCT ON (name, reseller_name) name, reseller_name, ppl, price, currency, quantity, unit, url
       FROM ({SNAPSHOT_SQL}) s WHERE reseller_name IS NOT NULL ORDER BY name, reseller_name, ppl, price_id),
     placed AS (
       SELECT *, row_number() OVER o AS place, lead(ppl) OVER o AS next_ppl, count(*) OVER (PARTITION BY name) AS n_resellers
       FROM best WINDOW o AS (PARTITION BY name ORDER BY ppl, reseller_name))
SELECT name, reseller_name, ppl, price, currency, quantity, unit, url, n_resellers, next_ppl FROM placed WHERE place = 1
"""
