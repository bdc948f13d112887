"""Reference SQL for the writers, written for DuckDB over the stored tables.

Each writer job returns what it wrote, read back; these constants state that
result from the source table directly, so tests check the whole round trip.
"""

# Stored prices come back unchanged, repeats and NULL dates included.
WRITE_CATALOG_SQL = "SELECT price_id, beer_id, format_id, reseller_id, price, currency, date, url FROM prices"

# The nine CSV columns; NULL and '' both read back as ''.
WRITE_OFFERS_CSV_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, '') AS {c}"
    for c in ["name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode", "alcohol_content"]
) + " FROM offer_rows"

# Partitioned by site, postcode ('' and NULL together, read back as NULL) and the day in the first ten characters.
WRITE_SNAPSHOTS_SQL = """
SELECT seq, site, nullif(zipcode, '') AS zipcode,
       CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS day,
       name, quantity, unit, price, currency, reseller, alcohol_content, url
FROM offer_rows
"""
