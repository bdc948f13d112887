"""Reference SQL for the stored-page jobs that need no markup parsing, written for DuckDB.

Each constant states in plain SQL what the matching DataFrame job returns;
tests run both and compare.
"""

SCAN_PAGES_SQL = """
SELECT page_id, site, kind, url, zipcode,
       lower(nullif(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1), '')) AS host,
       CAST(fetched_at AS DATE) AS fetch_date,
       CAST(length(html) AS INTEGER) AS html_chars,
       coalesce(html <> '', false) AS has_html
FROM shop_pages
"""
