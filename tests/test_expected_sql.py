"""Jobs against independent DuckDB statements of their results."""

import pytest

from sponsorscope.plans import jobs
from sponsorscope.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same, duck

JOB_OF = {
    "classify_cap_exempt": jobs.classify_cap_exempt_job,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    src = request.getfixturevalue(folder)
    job = JOB_OF.get(name) or getattr(jobs, name)
    assert_same(job(spark, src), duck(src), EXPECTED_SQL[name])
