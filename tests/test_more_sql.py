"""Store, crawl and extraction jobs against their reference SQL in DuckDB."""

import pytest

from citypulse.plans import analysis_sql, store
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_event_upsert_equals_dedup_sql(spark, which, request):
    from citypulse.plans import analysis_sql

    data_dir = request.getfixturevalue(which)
    assert_same_rows(store.event_upsert(spark, data_dir), data_dir, analysis_sql.DEDUP_ACTIVITIES_SQL)
