"""The CSV snapshot reader on made-up snapshot lines."""

from __future__ import annotations


def test_catalogue_columns_are_read(spark, data_root):
    from pintscope import jobs, schemas
    from pintscope.sources.tables import read_catalog

    location = f"{data_root}/odd"
    got = {r["table_name"]: r for r in jobs.read_catalog_job(spark, location).collect()}
    assert got.keys() == schemas.CATALOG.keys()
    for name, df in read_catalog(spark, location).items():
        rows = df.collect()
        assert df.schema == schemas.CATALOG[name] and got[name]["n_rows"] == len(rows)
        assert got[name]["n_values"] == sum(v is not None for r in rows for v in r)
