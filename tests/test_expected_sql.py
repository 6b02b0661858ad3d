"""Every job with expected-result SQL returns the same rows as that SQL, on two table sets."""

from __future__ import annotations

import pytest

from claimgate import jobs
from claimgate.oracle import oracle_queries
from tests.compare import diff

EXPECTED = oracle_queries()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_expected_sql(spark, data_dir, name, table_set):
    folder = f"{data_dir}/{table_set}"
    result = getattr(jobs, name)(spark, folder)
    problem = diff(result, folder, EXPECTED[name])
    assert problem is None, problem
