"""Markup edge cases: containers, entries, comments, attribute order, bad counts.

The pages below are made up for the test.
"""

from pyspark.sql import functions as F

from citypulse.operators import crawl, extract

CONTAINER = '<ul class="events-list events-list-pic100 events-list-psmall">'


def entry(eid="123/", title="A &amp; B ", counts="<span>3人参加</span> <span class=\"pipe\"></span> <span>4人感兴趣</span>",
          link_first=False):
    link = (f'<a itemprop="url" title="T" href="https://www.example.org/event/{eid}">' if link_first
            else f'<a href="https://www.example.org/event/{eid}" title="T" itemprop="url">')
    return (
        '<li class="list-entry other">'
        f'<div class="title">{link}<span itemprop="summary">{title}</span></a></div>'
        '<ul><li class="event-time"><time itemprop="startDate" datetime="2009-12-23T16:00:00"></time></li>'
        '<li><meta itemprop="location" content="上海 徐汇区 某馆" /></li>'
        '<li class="fee"><strong> 免费 </strong></li></ul>'
        f'<p class="counts">{counts}</p></li>'
    )


def _fragments(spark, pages):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(pages)], "id int, html string")
    return [r.f for r in df.select("id", extract.container_fragment(F.col("html")).alias("f")).orderBy("id").collect()]


def test_container_cases(spark):
    nested = f"<ul class='x'><li>a</li></ul>{CONTAINER}<li><ul><li>in</li></ul></li></ul><ul><li>z</li></ul>"
    pages = [
        nested,
        f"<p>x</p>{CONTAINER}</ul>",
        "<ul class='events-list'><li>no</li></ul>",
        None,
        f"<!-- {CONTAINER}<li>fake</li></ul> -->{CONTAINER}<li>real</li></ul>",
    ]
    assert _fragments(spark, pages) == ["<li><ul><li>in</li></ul></li>", "", None, None, "<li>real</li>"]


def test_entries_skip_comments_and_count_nesting(spark):
    html = ('<!-- slot: <li class="list-entry">placeholder</li> -->' + entry() + entry("456", link_first=True))
    pages = spark.createDataFrame([("/p", html), ("/empty", ""), ("/none", "<li>x</li>")], "path string, html string")
    rows = extract.listing_entries(pages).orderBy("path", "pos").collect()
    assert [(r.path, r.pos) for r in rows] == [("/p", 0), ("/p", 1)]
    assert rows[0].entry_html == entry()
    recs = {r.pos: r for r in extract.entry_records(extract.listing_entries(pages)).collect()}
    assert recs[0].id == 123 and recs[1].id == 456
    assert recs[0].title == "A & B"
    assert recs[0].address == "上海 徐汇区 某馆"
    assert (recs[0].people_join, recs[0].people_interested) == (3, 4)


def test_rejects(spark):
    bad = [
        entry(eid="abc/"),
        entry(counts="<span>3人参加</span> <span>4人感兴趣</span>"),
        entry(counts="<span>1.2万人参加</span> <span></span> <span>4人感兴趣</span>"),
        entry(),
    ]
    pages = spark.createDataFrame([("/p", "".join(bad))], "path string, html string")
    entries = extract.listing_entries(pages)
    rejects = {r.pos: r.reason for r in extract.entry_rejects(entries).collect()}
    assert rejects == {0: "bad id", 1: "bad count", 2: "bad count"}
    assert [r.pos for r in extract.entry_records(entries).collect()] == [3]


def test_details_keep_suffixes(spark):
    pages = spark.createDataFrame([("/p", entry())], "path string, html string")
    d = extract.listing_details(extract.listing_entries(pages)).collect()[0]
    assert (d.raw_title, d.fee, d.joined_text, d.interested_text) == ("T", "免费", "3人参加", "4人感兴趣")
    assert d.start_text == "2009-12-23T16:00:00" and d.end_text is None


def test_cutoff_empty_container_does_not_end_list(spark):
    rows = [
        (1, 1, "2010-01-01", "music", 0, 200, "2010-01-02 00:00:00", f"{CONTAINER}{entry()}</ul>"),
        (2, 1, "2010-01-01", "music", 10, 200, "2010-01-02 00:00:01", f"{CONTAINER}</ul>"),
        (3, 1, "2010-01-01", "music", 20, 500, "2010-01-02 00:00:02", "error"),
        (4, 1, "2010-01-01", "music", 30, 200, "2010-01-02 00:00:03", f"{CONTAINER}{entry()}</ul>"),
        (5, 1, "2010-01-01", "music", 20, 200, "2010-01-01 00:00:00", f"{CONTAINER}{entry()}</ul>"),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, run_id long, day string, type string, page_offset int, "
                                     "status int, fetched_at string, html string").select(
        "fetch_id", "run_id", F.col("day").cast("date").alias("day"), "type", "page_offset", "status",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "html",
        F.lit("u").alias("url"))
    kept = sorted((r.page_offset, r.fetch_id) for r in crawl.pagination_cutoff(df).collect())
    assert kept == [(0, 1), (10, 2)]
    frontier = crawl.crawl_resume_frontier(df).where(F.col("type") == "music").collect()
    assert [(r.page_offset, r.reason) for r in frontier] == [(20, "error")]


def test_values_are_read_as_text_and_names_keep_their_case(spark):
    plain = "<span>4人感兴趣</span>"
    pages = [entry(title="it&apos;s &amp;apos;", counts=f"<span><b>12</b>人参加</span><span></span>{plain}"),
             entry(counts=f"<span>+12人参加</span><span></span>{plain}"),
             entry().replace("list-entry", "List-Entry")]
    df = spark.createDataFrame([(str(i), h) for i, h in enumerate(pages)], "path string, html string")
    parsed = {r.path: r for r in extract.parsed_entries(extract.listing_entries(df)).collect()}
    assert set(parsed) == {"0", "1"} and parsed["1"].reason == "bad count"
    assert (parsed["0"].title, parsed["0"].people_join, parsed["0"].reason) == ("it's &apos;", 12, None)
    assert _fragments(spark, [f"{CONTAINER.upper()}</ul>", f"{CONTAINER.replace('ul class', 'UL CLASS')}</UL>"]) == [None, ""]


def test_an_entry_inside_an_entry(spark):
    """Markup made up for the test: entries inside entries, one of them never closed."""
    inner = '<li class="list-entry">b<ul><li>x</li></ul></li>'
    outer = f'<li class="list-entry">a<ul>{inner}<li>y</li></ul></li>'
    rows = [("/1", outer + inner), ("/2", f'<li>z</li><li class="list-entry">{inner}')]
    found = extract.listing_entries(spark.createDataFrame(rows, "path string, html string")).orderBy("path", "pos").collect()
    assert [tuple(r) for r in found] == [
        ("/1", 0, outer), ("/1", 1, inner), ("/1", 2, inner), ("/2", 0, f'<li class="list-entry">{inner}'), ("/2", 1, inner)]
