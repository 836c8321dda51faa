"""Each query with reference SQL returns exactly the rows DuckDB computes from the SQL."""

from __future__ import annotations

import pytest

from pantry.plans import jobs
from pantry.reference_sql import reference_sql
from tests.compare import diff, rows_of_duck, rows_of_spark

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, duck, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(duck, reference_sql()[name], cols)
    assert got == want, diff(got, want)
