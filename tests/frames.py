"""Comparing DataFrames with each other and with DuckDB over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["beers", "prices", "formats", "resellers", "beer_brand_match", "beerbrands", "offer_rows", "shop_pages",
          "export_lines", "postcode_rows"]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``location`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets of rows, doubles compared with a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def sql_rows(location: str, sql: str) -> list[tuple]:
    return rows_of(duck(location).execute(sql).fetchall())
