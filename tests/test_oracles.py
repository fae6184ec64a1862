"""Each job with a DuckDB statement of its result must return the same rows."""

from __future__ import annotations

import pytest

from kirana import jobs
from kirana.plans import reference_sql, reference_sql_names
from tests.oracle import assert_same_rows, duck

ORDERED = {"monthly_sales_trend", "category_price_summary"}


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    got = df.collect()
    want = duck(small_dir).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)
