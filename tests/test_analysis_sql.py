"""Every analysis job equals its reference SQL, run in DuckDB over the same tables."""

import pytest

from citypulse.plans import analysis, analysis_sql
from tests.compare import assert_same_rows

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(analysis_sql, name))
    for name in dir(analysis_sql)
    if name.endswith("_SQL") and hasattr(analysis, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, job, sql, which, request):
    data_dir = request.getfixturevalue(which)
    kwargs = {"show": False} if job in ("level_by_location_type", "report_limit") else {}
    assert_same_rows(getattr(analysis, job)(spark, data_dir, **kwargs), data_dir, sql)
