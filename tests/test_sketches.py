"""Approximate profiles stay within their stated error, checked against exact counts."""

import os

import duckdb
import pytest

from dimhistory.plans import receipts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_top_stores_share(spark, folder):
    got = {r.store_id: r.est_rows for r in receipts.approx_top_stores_by_receipts(spark, folder).collect()}
    counts = dict(duckdb.sql(f"SELECT store_id, count(*) FROM '{folder}/store_receipts.parquet' GROUP BY 1").fetchall())
    total = sum(counts.values())
    for store, n in counts.items():
        if n >= 0.011 * total:
            assert store in got and abs(got[store] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert store not in got
