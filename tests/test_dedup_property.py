"""Deduplication against a plain-Python sort by the preference order, on generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from citypulse.operators import records
from tests.rows import record, records_df

SMALL_TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", "&amp;a", "a ", "上海", "黄浦区"]))
DATE = st.one_of(st.none(), st.sampled_from(["2009-12-23T16:00:00", "2009-12-23T16:00:01", "2009/12/23 16:00:00",
                                             "", "2010-02-30T10:00:00", "2008-01-01T00:00:00"]))
COUNT = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
ROW = st.tuples(st.one_of(st.none(), st.integers(min_value=1, max_value=6)), SMALL_TEXT, SMALL_TEXT, DATE, DATE,
                SMALL_TEXT, COUNT, COUNT)


def _key(row):
    _, title, location, start, end, type_, join, interest = row

    def desc(v):
        return (v is None, -(v or 0))

    def asc(v):
        return (v is None, v if v is not None else "")

    return desc(join) + desc(interest) + asc(title) + asc(location) + asc(start) + asc(end) + asc(type_)


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_dedup_matches_sorted_preference(spark, rows):
    df = records_df(spark, [record(i, title=t, location=loc, start=s, end=e, type_=ty, join=j, interest=n)
                            for i, t, loc, s, e, ty, j, n in rows])
    typed = [tuple(r) for r in records.typed_records(df).collect()]
    best = {}
    for r in typed:
        if r[0] not in best or _key(r) < _key(best[r[0]]):
            best[r[0]] = r
    got = {r.id: tuple(r) for r in records.dedup_activities(records.typed_records(df)).collect()}
    assert got == best
