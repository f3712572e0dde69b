"""Round trip: records rendered as listing markup come back out of the extraction unchanged.

Titles, addresses and counts are generated (made up for the test), including
characters that must be escaped in markup.
"""

import datetime
import html

from hypothesis import given, settings
from hypothesis import strategies as st

from citypulse.operators import extract

TEXT = st.lists(
    st.sampled_from(list("ab &<>\"'×·上海展音乐会　") + ["&amp;"]), min_size=1, max_size=12
).map(lambda parts: "".join(parts).strip(" 　") or "x")
WHEN = st.datetimes(min_value=datetime.datetime(2007, 1, 1), max_value=datetime.datetime(2011, 12, 31)).map(
    lambda d: d.replace(microsecond=0))

RECORD = st.fixed_dictionaries({
    "id": st.integers(min_value=1, max_value=10**12),
    "title": TEXT,
    "address": TEXT,
    "start": WHEN,
    "end": st.one_of(st.none(), WHEN),
    "join": st.integers(min_value=0, max_value=10**6),
    "interest": st.integers(min_value=0, max_value=10**6),
    "slash": st.booleans(),
    "link_first": st.booleans(),
})


def render(r):
    href = f"https://www.example.org/event/{r['id']}" + ("/" if r["slash"] else "")
    attrs = [f'href="{href}"', f'title="{html.escape(r["title"])}"', 'itemprop="url"']
    if r["link_first"]:
        attrs.reverse()
    end = (f'<time itemprop="endDate" datetime="{r["end"]:%Y-%m-%dT%H:%M:%S}"></time>'
           if r["end"] else "")
    return (
        '<li class="list-entry" itemscope="itemscope">\n<div class="info">\n<div class="title">\n'
        f'<a {" ".join(attrs)}>\n<span itemprop="summary">{html.escape(r["title"], quote=False)} </span>\n</a>\n</div>\n'
        f'<ul>\n<li class="event-time"><time itemprop="startDate" datetime="{r["start"]:%Y-%m-%dT%H:%M:%S}"></time>\n'
        f'{end}</li>\n<li title="{html.escape(r["address"])}"><meta itemprop="location" content="{html.escape(r["address"])}" /></li>\n'
        '<li class="fee"><strong>免费</strong></li>\n</ul>\n'
        f'<p class="counts">\n<span>{r["join"]}人参加</span> <span class="pipe"></span> <span>{r["interest"]}人感兴趣</span>\n</p>\n'
        '</div>\n</li>\n'
    )


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(RECORD, min_size=0, max_size=10), min_size=1, max_size=8))
def test_rendered_records_round_trip(spark, pages):
    rows = [(f"/run-1/2009/2009010{i}-music-10", "".join(render(r) for r in page)) for i, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "path string, html string")
    got = {(r.path, r.pos): r for r in extract.entry_records(extract.listing_entries(df)).collect()}
    want = {(f"/run-1/2009/2009010{i}-music-10", pos): r for i, page in enumerate(pages) for pos, r in enumerate(page)}
    assert set(got) == set(want)
    for key, r in want.items():
        g = got[key]
        assert (g.id, g.title, g.address, g.start_date, g.end_date, g.people_join, g.people_interested) == (
            r["id"], r["title"], r["address"], r["start"], r["end"], r["join"], r["interest"])
