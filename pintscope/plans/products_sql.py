"""Reference SQL for brand matching and catalogue consolidation, written for DuckDB over the catalogue tables."""

MATCH_BRANDS_SQL = r"""
WITH named AS (SELECT beer_id, trim(regexp_replace(lower(name), '[\s\x{00A0}\x{202F}\x{2007}]+', ' ', 'g')) AS name FROM beers),
     known AS (SELECT brand_id, trim(regexp_replace(lower(brand), '[\s\x{00A0}\x{202F}\x{2007}]+', ' ', 'g')) AS brand FROM beerbrands
               WHERE brand_id IS NOT NULL)
SELECT beer_id, first(brand_id ORDER BY length(brand) DESC, brand_id) AS brand_id
FROM named JOIN known ON brand <> '' AND (name = brand OR starts_with(name, brand || ' '))
GROUP BY beer_id
"""

CONSOLIDATE_CATALOG_SQL = """
WITH b AS (SELECT beer_id, min(beer_id) OVER (PARTITION BY name) AS new_beer FROM beers),
     moved AS (SELECT f.format_id, coalesce(b.new_beer, f.beer_id) AS beer_id, f.quantity, f.unit FROM formats f LEFT JOIN b USING (beer_id)),
     f AS (SELECT format_id, min(format_id) OVER (PARTITION BY beer_id, quantity, unit) AS new_format FROM moved),
     r AS (SELECT reseller_id, min(reseller_id) OVER (PARTITION BY reseller_name, zipcode) AS new_reseller FROM resellers)
SELECT p.price_id, coalesce(new_beer, p.beer_id) AS beer_id, coalesce(new_format, p.format_id) AS format_id,
       coalesce(new_reseller, p.reseller_id) AS reseller_id, p.price, p.currency, p.date, p.url
FROM prices p LEFT JOIN b USING (beer_id) LEFT JOIN f USING (format_id) LEFT JOIN r USING (reseller_id)
"""
