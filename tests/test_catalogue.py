"""Catalogue conformance against SQL, with products that fit and products that don't."""

import os

import duckdb
import pytest

from cartpulse.plans import quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("products", "catalogue"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    want = sorted(con.execute(quality.CATALOGUE_CONFORMANCE_SQL).fetchall(), key=str)
    got = sorted((tuple(r) for r in quality.catalogue_conformance(spark, data_dir).collect()), key=str)
    assert got == want
    assert {True, False} == {row[-1] for row in got}
