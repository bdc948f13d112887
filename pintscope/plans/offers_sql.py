"""Reference SQL for offer-record jobs, written for DuckDB over the stored tables.

Each constant states in plain SQL what the matching DataFrame job returns;
tests run both and compare.
"""

# White space as the jobs trim it: ASCII white space plus the no-break spaces shops print.
_WS = "[\\s   ]"

FLAG_STOCK_SQL = f"""
SELECT seq, in_stock,
       CASE WHEN in_stock THEN price END AS price,
       CASE WHEN in_stock THEN currency END AS currency
FROM (
  SELECT seq, price, currency,
         NOT coalesce(lower(regexp_replace(price, '^{_WS}+|{_WS}+$', '', 'g')) = 'out of stock', false) AS in_stock
  FROM offer_rows) o
"""

READ_ZIPCODES_SQL = f"""
SELECT DISTINCT z AS zipcode FROM (
  SELECT regexp_replace(zipcode, '^{_WS}+|{_WS}+$', '', 'g') AS z FROM postcode_rows) p
WHERE z IS NOT NULL AND z <> ''
"""

NORMALIZE_ABV_SQL = f"""
SELECT seq,
       CASE WHEN regexp_matches(alcohol_content, 'alkohol{_WS}*frei', 'i') THEN CAST(0 AS DECIMAL(5,2))
            WHEN TRY_CAST(replace(nullif(regexp_extract(alcohol_content, '([0-9]+([.,][0-9]+)?)', 1), ''), ',', '.')
                          AS DECIMAL(38,10)) < 999.995
            THEN CAST(replace(regexp_extract(alcohol_content, '([0-9]+([.,][0-9]+)?)', 1), ',', '.') AS DECIMAL(5,2))
       END AS abv
FROM offer_rows
"""

NORMALIZE_PRICES_SQL = f"""
WITH squeezed AS (
  SELECT seq, currency AS currency_column, regexp_replace(price, '{_WS}+', '', 'g') AS t FROM offer_rows),
split AS (
  SELECT seq, currency_column,
         coalesce(nullif(regexp_extract(t, '^([€$£])', 1), ''), nullif(regexp_extract(t, '([€$£])$', 1), '')) AS sign,
         regexp_replace(regexp_replace(t, '^[€$£]', ''), '[€$£]$', '') AS rest
  FROM squeezed),
parsed AS (
  SELECT seq, coalesce(sign, nullif(currency_column, '')) AS currency,
         CASE WHEN regexp_full_match(rest, '[0-9]+([.,][0-9]{{1,2}})?')
              THEN TRY_CAST(replace(rest, ',', '.') AS DECIMAL(10,2))
              WHEN regexp_full_match(rest, '[0-9]{{1,3}}(\\.[0-9]{{3}})+(,[0-9]{{1,2}})?')
              THEN TRY_CAST(replace(replace(rest, '.', ''), ',', '.') AS DECIMAL(10,2))
         END AS amount
  FROM split)
SELECT seq, amount, currency, amount IS NOT NULL AS parsed FROM parsed
"""

# CSV snapshot lines split by a field pattern: a quoted field (doubled quotes inside) or a run
# without commas; the header line is skipped and the file name gives site, postcode, category, day.
_FIELD_NAMES = ["name", "quantity", "unit", "price", "currency", "date", "reseller", "zipcode"]
_UNQUOTED = ", ".join(
    f"CASE WHEN fields[{i + 1}] LIKE '\"%' THEN replace(substr(fields[{i + 1}], 2, length(fields[{i + 1}]) - 2), "
    f"'\"\"', '\"') ELSE fields[{i + 1}] END AS {c}" for i, c in enumerate(_FIELD_NAMES))

_EXPORTS = f"""
lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS body,
         string_split(regexp_replace(regexp_replace(file_name, '^.*/', ''), '\\.csv$', ''), '_') AS parts
  FROM export_lines),
split AS (
  SELECT file_name, line_no, parts, regexp_extract_all(body, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM lines WHERE body <> 'name,quantity,unit,price,currency,date,reseller,zipcode'),
exports AS (
  SELECT file_name, line_no, {_UNQUOTED},
         parts[1] AS file_site,
         CASE WHEN len(parts) = 4 THEN parts[2] END AS file_zipcode,
         CASE WHEN len(parts) = 4 THEN parts[3] WHEN len(parts) = 3 THEN parts[2] END AS file_category,
         CAST(try_strptime(parts[len(parts)], '%Y%m%d') AS DATE) AS file_date
  FROM split)"""

READ_OFFER_EXPORTS_SQL = f"WITH {_EXPORTS}\nSELECT * FROM exports"

REPAIR_ENCODING_SQL = f"WITH {_EXPORTS}\nSELECT file_name, line_no, translate(name, 'ˆﬂ‰¸', 'ößäü') AS name FROM exports"

NORMALIZE_PACKS_SQL = f"""WITH {_EXPORTS},
trimmed AS (
  SELECT file_name, line_no, regexp_replace(quantity, '^{_WS}+|{_WS}+$', '', 'g') AS q,
         nullif(regexp_replace(unit, '^{_WS}+|{_WS}+$', '', 'g'), '') AS unit
  FROM exports),
numbers AS (
  SELECT *, list_transform(regexp_extract_all(q, '([0-9]+(?:[.,][0-9]+)?)', 1),
                           lambda x: CAST(replace(x, ',', '.') AS DECIMAL(20,6))) AS nums,
         regexp_matches(q, '^[0-9]+([.,][0-9]+)?({_WS}*[xX×]{_WS}*[0-9]+([.,][0-9]+)?)*$') AS shaped
  FROM trimmed),
products AS (
  SELECT file_name, line_no, unit, nums,
         CASE WHEN shaped THEN TRY_CAST(list_reduce(nums, lambda a, b: CAST(a * b AS DECIMAL(38,12)),
                                                     CAST(1 AS DECIMAL(38,12))) AS DECIMAL(10,2)) END AS quantity
  FROM numbers)
SELECT file_name, line_no, quantity, unit,
       CASE WHEN quantity IS NOT NULL
            THEN CAST(list_reduce(nums[1:len(nums) - 1], lambda a, b: CAST(a * b AS DECIMAL(38,12)),
                                  CAST(1 AS DECIMAL(38,12))) AS INTEGER) END AS pack_count
FROM products"""

UNION_OFFERS_SQL = f"""WITH {_EXPORTS}
SELECT 'feed' AS source, seq, site, name, quantity, unit, price, currency, date, reseller, zipcode,
       alcohol_content, url
FROM offer_rows
UNION ALL
SELECT 'export', NULL, file_site, name, quantity, unit, price, currency, date, reseller, zipcode, NULL, NULL
FROM exports"""

EXPORTS_TO_OFFERS_SQL = f"""WITH {_EXPORTS},
cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(translate(name, 'ˆﬂ‰¸', 'ößäü'), '^{_WS}+|{_WS}+$', '', 'g') AS name,
         regexp_replace(quantity, '^{_WS}+|{_WS}+$', '', 'g') AS q,
         regexp_replace(unit, '^{_WS}+|{_WS}+$', '', 'g') AS unit,
         regexp_replace(price, '{_WS}+', '', 'g') AS p,
         regexp_replace(price, '^{_WS}+|{_WS}+$', '', 'g') AS price_text,
         nullif(currency, '') AS currency,
         regexp_replace(date, '^{_WS}+|{_WS}+$', '', 'g') AS d,
         reseller,
         coalesce(nullif(file_zipcode, ''), nullif(zipcode, '')) AS zipcode
  FROM exports),
parsed AS (
  SELECT *,
         TRY_CAST(list_reduce(list_transform(regexp_extract_all(q, '([0-9]+(?:[.,][0-9]+)?)', 1),
                                             lambda x: CAST(replace(x, ',', '.') AS DECIMAL(20,6))),
                              lambda a, b: CAST(a * b AS DECIMAL(38,12)), CAST(1 AS DECIMAL(38,12))) AS DECIMAL(10,2))
           AS qty_all,
         len(regexp_extract_all(q, '([0-9]+(?:[.,][0-9]+)?)', 1)) AS n_numbers,
         coalesce(lower(price_text) = 'out of stock' OR price_text = '', true) AS out_of_stock,
         regexp_replace(regexp_replace(p, '^[€$£]', ''), '[€$£]$', '') AS amount_text,
         coalesce(
           CASE WHEN regexp_full_match(d, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(d, '%d/%m/%Y') AS DATE) END,
           CAST(try_strptime(nullif(regexp_extract(d, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), ''), '%Y-%m-%d') AS DATE))
           AS day
  FROM cleaned),
amounts AS (
  SELECT *,
         CASE WHEN n_numbers > 0 THEN qty_all END AS quantity,
         CASE WHEN regexp_full_match(amount_text, '[0-9]+([.,][0-9]{{1,2}})?')
              THEN TRY_CAST(replace(amount_text, ',', '.') AS DECIMAL(10,2))
              WHEN regexp_full_match(amount_text, '[0-9]{{1,3}}(\\.[0-9]{{3}})+(,[0-9]{{1,2}})?')
              THEN TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(10,2))
         END AS amount
  FROM parsed)
SELECT file_name, line_no, name, quantity, unit,
       CASE WHEN NOT out_of_stock THEN amount END AS price, NOT out_of_stock AS in_stock, currency,
       day AS date, reseller, zipcode,
       nullif(concat_ws('; ',
                        CASE WHEN quantity IS NULL THEN 'quantity unparsed' END,
                        CASE WHEN coalesce(unit, '') = '' THEN 'unit missing' END,
                        CASE WHEN day IS NULL THEN 'date unparsed' END,
                        CASE WHEN NOT out_of_stock AND amount IS NULL THEN 'price unparsed' END), '') AS reject_reason
FROM amounts"""

ATTRIBUTE_MAP_SQL = f"""
WITH cleaned AS (
  SELECT seq, attrs,
         list_filter(list_transform(attrs, lambda p: {{'label': regexp_replace(p.label, '^{_WS}+|{_WS}+$', '', 'g'),
                                                      'value': regexp_replace(p.value, '^{_WS}+|{_WS}+$', '', 'g')}}),
                     lambda p: p.label IS NOT NULL AND p.label <> '' AND p.value IS NOT NULL AND p.value <> '') AS kept
  FROM offer_rows)
SELECT seq,
       CASE WHEN attrs IS NOT NULL THEN map_from_entries(list_filter(kept, lambda p, i: NOT coalesce(
         list_contains(list_transform(kept[i + 1:], lambda q: q.label), p.label), false))) END AS attributes
FROM cleaned"""
