"""Reference SQL for the catalogue audit, written for DuckDB over the stored tables.

Each constant states in plain SQL what the matching DataFrame job returns;
tests run both and compare.
"""

CHECK_INTEGRITY_SQL = """
SELECT 'beers' AS table_name, 'beer_id' AS column_name, beer_id AS value, 'duplicate_key' AS problem,
       CAST(count(*) AS BIGINT) AS n FROM beers GROUP BY beer_id HAVING count(*) > 1
UNION ALL
SELECT 'formats', 'format_id', format_id, 'duplicate_key', CAST(count(*) AS BIGINT)
FROM formats GROUP BY format_id HAVING count(*) > 1
UNION ALL
SELECT 'resellers', 'reseller_id', reseller_id, 'duplicate_key', CAST(count(*) AS BIGINT)
FROM resellers GROUP BY reseller_id HAVING count(*) > 1
UNION ALL
SELECT 'prices', 'price_id', price_id, 'duplicate_key', CAST(count(*) AS BIGINT)
FROM prices GROUP BY price_id HAVING count(*) > 1
UNION ALL
SELECT 'formats', 'beer_id', f.beer_id, 'missing_parent', CAST(count(*) AS BIGINT)
FROM formats f WHERE f.beer_id IS NOT NULL AND f.beer_id NOT IN (SELECT beer_id FROM beers)
GROUP BY f.beer_id
UNION ALL
SELECT 'prices', 'beer_id', p.beer_id, 'missing_parent', CAST(count(*) AS BIGINT)
FROM prices p WHERE p.beer_id IS NOT NULL AND p.beer_id NOT IN (SELECT beer_id FROM beers)
GROUP BY p.beer_id
UNION ALL
SELECT 'prices', 'format_id', p.format_id, 'missing_parent', CAST(count(*) AS BIGINT)
FROM prices p WHERE p.format_id IS NOT NULL AND p.format_id NOT IN (SELECT format_id FROM formats)
GROUP BY p.format_id
UNION ALL
SELECT 'prices', 'reseller_id', p.reseller_id, 'missing_parent', CAST(count(*) AS BIGINT)
FROM prices p WHERE p.reseller_id IS NOT NULL AND p.reseller_id NOT IN (SELECT reseller_id FROM resellers)
GROUP BY p.reseller_id
"""

# Offer validation: typed fields, and per field the first problem found.
_PLAIN = "[+-]?[0-9]+(\\.[0-9]+)?"
_DAY = "^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9:.+\\-Z ]*)?$"

_VALIDATED = f"""
typed AS (
  SELECT seq,
         CASE WHEN length(name) <= 255 THEN name END AS name,
         CASE WHEN regexp_full_match(quantity, '{_PLAIN}') THEN TRY_CAST(quantity AS DECIMAL(10,2)) END AS quantity,
         CASE WHEN length(unit) <= 50 THEN unit END AS unit,
         CASE WHEN regexp_full_match(price, '{_PLAIN}') THEN TRY_CAST(price AS DECIMAL(10,2)) END AS price,
         CASE WHEN length(currency) <= 10 THEN currency END AS currency,
         CAST(try_strptime(nullif(regexp_extract(date, '{_DAY}', 1), ''), '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN length(reseller) <= 255 THEN reseller END AS reseller,
         CASE WHEN length(zipcode) <= 20 THEN zipcode END AS zipcode,
         CASE WHEN regexp_full_match(alcohol_content, '{_PLAIN}') THEN TRY_CAST(alcohol_content AS DECIMAL(5,2)) END
           AS alcohol_content,
         CASE WHEN length(url) <= 2000 THEN url END AS url,
         name AS name_t, quantity AS quantity_t, unit AS unit_t, price AS price_t, currency AS currency_t,
         date AS date_t, reseller AS reseller_t, zipcode AS zipcode_t, alcohol_content AS abv_t, url AS url_t
  FROM offer_rows),
problems AS (
  SELECT *,
    coalesce(CASE WHEN name_t IS NULL THEN 'name: missing'
                  WHEN name IS NULL THEN 'name: longer than 255 characters' END,
             CASE WHEN abv_t IS NOT NULL AND alcohol_content IS NULL
                  THEN 'alcohol_content: not a number or out of range' END) AS beer_problem,
    coalesce(CASE WHEN quantity_t IS NULL THEN 'quantity: missing'
                  WHEN quantity IS NULL THEN 'quantity: not a number or out of range' END,
             CASE WHEN unit_t IS NULL THEN 'unit: missing'
                  WHEN unit IS NULL THEN 'unit: longer than 50 characters' END) AS format_problem,
    coalesce(CASE WHEN reseller_t IS NULL THEN 'reseller: missing'
                  WHEN reseller IS NULL THEN 'reseller: longer than 255 characters' END,
             CASE WHEN zipcode_t IS NOT NULL AND zipcode IS NULL THEN 'zipcode: longer than 20 characters' END)
      AS reseller_problem,
    coalesce(CASE WHEN price_t IS NULL THEN 'price: missing'
                  WHEN price IS NULL THEN 'price: not a number or out of range' END,
             CASE WHEN currency_t IS NULL THEN 'currency: missing'
                  WHEN currency IS NULL THEN 'currency: longer than 10 characters' END,
             CASE WHEN date_t IS NOT NULL AND date IS NULL THEN 'date: not a yyyy-MM-dd day' END,
             CASE WHEN url_t IS NULL THEN 'url: missing'
                  WHEN url IS NULL THEN 'url: longer than 2000 characters' END) AS price_problem
  FROM typed),
validated AS (
  SELECT seq, name, quantity, unit, price, currency, date, reseller, zipcode, alcohol_content, url,
         CASE WHEN beer_problem IS NOT NULL THEN 'beer' WHEN format_problem IS NOT NULL THEN 'format'
              WHEN reseller_problem IS NOT NULL THEN 'reseller' WHEN price_problem IS NOT NULL THEN 'price'
         END AS reject_stage,
         coalesce(beer_problem, format_problem, reseller_problem, price_problem) AS reject_reason
  FROM problems)"""

VALIDATE_OFFERS_SQL = f"WITH {_VALIDATED}\nSELECT * FROM validated"

# New ids: existing maximum + first seq - smallest first seq among the new keys + 1.
_DIMENSIONS = f"""{_VALIDATED},
beer_firsts AS (
  SELECT name, min(seq) AS first_seq, arg_min_null(alcohol_content, seq) AS alcohol_percentage
  FROM validated
  WHERE (reject_stage IS NULL OR reject_stage IN ('format', 'reseller', 'price')) AND name IS NOT NULL
  GROUP BY name),
new_beers AS (
  SELECT * FROM beer_firsts WHERE name NOT IN (SELECT name FROM beers)),
all_beers AS (
  SELECT beer_id, name, alcohol_percentage FROM beers
  UNION ALL
  SELECT (SELECT coalesce(max(beer_id), 0) FROM beers) + first_seq - (SELECT min(first_seq) FROM new_beers) + 1,
         name, CAST(alcohol_percentage AS DECIMAL(5,2))
  FROM new_beers),
beer_lookup AS (SELECT name, min(beer_id) AS beer_id FROM all_beers GROUP BY name),
with_beer AS (
  SELECT v.*, b.beer_id FROM validated v LEFT JOIN beer_lookup b ON v.name = b.name),
format_firsts AS (
  SELECT beer_id, quantity, unit, min(seq) AS first_seq
  FROM with_beer WHERE reject_stage IS NULL OR reject_stage IN ('reseller', 'price')
  GROUP BY beer_id, quantity, unit),
new_formats AS (
  SELECT * FROM format_firsts o WHERE NOT EXISTS (
    SELECT 1 FROM formats f WHERE f.beer_id IS NOT DISTINCT FROM o.beer_id
      AND f.quantity IS NOT DISTINCT FROM o.quantity AND f.unit IS NOT DISTINCT FROM o.unit)),
all_formats AS (
  SELECT format_id, beer_id, quantity, unit FROM formats
  UNION ALL
  SELECT (SELECT coalesce(max(format_id), 0) FROM formats) + first_seq - (SELECT min(first_seq) FROM new_formats) + 1,
         beer_id, quantity, unit
  FROM new_formats),
reseller_firsts AS (
  SELECT reseller, zipcode, min(seq) AS first_seq
  FROM validated WHERE reject_stage IS NULL OR reject_stage = 'price'
  GROUP BY reseller, zipcode),
new_resellers AS (
  SELECT * FROM reseller_firsts o WHERE NOT EXISTS (
    SELECT 1 FROM resellers r WHERE r.reseller_name IS NOT DISTINCT FROM o.reseller
      AND r.zipcode IS NOT DISTINCT FROM o.zipcode)),
all_resellers AS (
  SELECT reseller_id, reseller_name, zipcode FROM resellers
  UNION ALL
  SELECT (SELECT coalesce(max(reseller_id), 0) FROM resellers) + first_seq
           - (SELECT min(first_seq) FROM new_resellers) + 1,
         reseller, zipcode
  FROM new_resellers),
with_ids AS (
  SELECT w.*,
         (SELECT min(f.format_id) FROM all_formats f WHERE f.beer_id IS NOT DISTINCT FROM w.beer_id
            AND f.quantity IS NOT DISTINCT FROM w.quantity AND f.unit IS NOT DISTINCT FROM w.unit) AS format_id,
         (SELECT min(r.reseller_id) FROM all_resellers r WHERE r.reseller_name IS NOT DISTINCT FROM w.reseller
            AND r.zipcode IS NOT DISTINCT FROM w.zipcode) AS reseller_id
  FROM with_beer w),
new_prices AS (
  SELECT (SELECT coalesce(max(price_id), 0) FROM prices) + seq
           - (SELECT min(seq) FROM with_ids WHERE reject_stage IS NULL) + 1 AS price_id,
         beer_id, format_id, reseller_id, price, currency, date, url, seq
  FROM with_ids WHERE reject_stage IS NULL)"""

UPSERT_BEERS_SQL = f"WITH {_DIMENSIONS}\nSELECT beer_id, name, alcohol_percentage FROM all_beers"

UPSERT_FORMATS_SQL = f"WITH {_DIMENSIONS}\nSELECT format_id, beer_id, quantity, unit FROM all_formats"

UPSERT_RESELLERS_SQL = f"WITH {_DIMENSIONS}\nSELECT reseller_id, reseller_name, zipcode FROM all_resellers"

APPEND_PRICES_SQL = f"""WITH {_DIMENSIONS}
SELECT price_id, beer_id, format_id, reseller_id, price, currency, date, url FROM prices
UNION ALL
SELECT price_id, beer_id, format_id, reseller_id, price, currency, date, url FROM new_prices"""

LOAD_OFFERS_SQL = f"""WITH {_DIMENSIONS}
SELECT w.seq,
       CASE WHEN reject_stage IS NULL OR reject_stage IN ('format', 'reseller', 'price') THEN w.beer_id END AS beer_id,
       CASE WHEN reject_stage IS NULL OR reject_stage IN ('reseller', 'price') THEN w.format_id END AS format_id,
       CASE WHEN reject_stage IS NULL OR reject_stage = 'price' THEN w.reseller_id END AS reseller_id,
       p.price_id
FROM with_ids w LEFT JOIN new_prices p ON w.seq = p.seq"""

ASSIGN_IDS_SQL = """
WITH firsts AS (
  SELECT name, min(seq) AS first_seq FROM offer_rows
  WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM beers) GROUP BY name)
SELECT name, first_seq,
       (SELECT coalesce(max(beer_id), 0) FROM beers) + first_seq - (SELECT min(first_seq) FROM firsts) + 1 AS beer_id
FROM firsts
"""

UPSERT_LATEST_SQL = f"""
WITH latest AS (
  SELECT name, arg_max_null(CASE WHEN regexp_full_match(alcohol_content, '{_PLAIN}')
                            THEN TRY_CAST(alcohol_content AS DECIMAL(5,2)) END, seq) AS abv,
         min(seq) AS first_seq
  FROM offer_rows WHERE name IS NOT NULL GROUP BY name),
added AS (SELECT * FROM latest WHERE name NOT IN (SELECT name FROM beers))
SELECT b.beer_id, b.name, CASE WHEN l.name IS NOT NULL THEN l.abv ELSE b.alcohol_percentage END AS alcohol_percentage
FROM beers b LEFT JOIN latest l ON b.name = l.name
UNION ALL
SELECT (SELECT coalesce(max(beer_id), 0) FROM beers) + first_seq - (SELECT min(first_seq) FROM added) + 1,
       name, abv
FROM added
"""
