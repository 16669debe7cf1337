"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest stored term and on the odd term (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest
from compare import as_bag, diff, duckdb_rows

from revisa.plans import jobs, live
from revisa.plans.reference_sql import REFERENCE_SQL


def job_for(name: str):
    return getattr(jobs, name, None) or getattr(live, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("term", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, term, name):
    base = request.getfixturevalue(term)
    columns, expected = duckdb_rows(REFERENCE_SQL[name], base)
    result = job_for(name)(spark, base)
    assert result.columns == columns
    got = result.collect()
    assert as_bag(got) == as_bag(expected), diff(got, expected)
