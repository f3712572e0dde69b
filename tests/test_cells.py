"""Report cells, keyed upsert, diff and read-back."""

from citypulse.operators import cells

CELL_SCHEMA = "table_name string, row_key string, family string, qualifier string, value string"
REPORT_SCHEMA = ("report string, id bigint, type string, location string, year int, season int, "
                 "total bigint, pinum bigint, pjnum bigint, level double")


def test_cell_layout_and_level_text(spark):
    rows = [("group", 1, "drama", None, None, None, 3, 1, 2, 2.0),
            ("location", 2, None, "徐汇区", None, None, 3, 25, 12, 37 / 3),
            ("y_s_group", 3, "film", None, 2009, 4, 0, None, None, None),
            ("s_group", 4, None, None, None, 1, 1, 1, 1, 0.00005)]
    got = {(r.table_name, r.row_key, r.family, r.qualifier): r.value
           for r in cells.report_cells(spark.createDataFrame(rows, REPORT_SCHEMA)).collect()}
    assert got == {
        ("group", "1", "info", "level"): "2.0000", ("group", "1", "info", "type"): "drama",
        ("location", "2", "info", "level"): "12.3333", ("location", "2", "info", "location"): "徐汇区",
        ("y_s_group", "3", "ysg", "type"): "film", ("y_s_group", "3", "ysg", "year"): "2009",
        ("y_s_group", "3", "ysg", "season"): "4",
        ("s_group", "4", "sga", "season"): "1", ("s_group", "4", "info", "level"): "0.0001",
    }


def test_upsert_keeps_stale_cells_and_is_idempotent(spark):
    old = spark.createDataFrame([("group", "1", "info", "level", "1.0000"), ("group", "1", "info", "group", "x"),
                                 ("group", "9", "info", "type", "old")], CELL_SCHEMA)
    new = spark.createDataFrame([("group", "1", "info", "level", "2.0000"), ("group", "2", "info", "type", "film")],
                                CELL_SCHEMA)
    once = cells.report_upsert(old, new)
    twice = cells.report_upsert(once, new)
    want = {("group", "1", "info", "level", "2.0000"), ("group", "1", "info", "group", "x"),
            ("group", "9", "info", "type", "old"), ("group", "2", "info", "type", "film")}
    assert set(map(tuple, once.collect())) == want
    assert set(map(tuple, twice.collect())) == want and twice.count() == 4
    diff = {(r.row_key, r.qualifier): (r.old_value, r.new_value, r.change) for r in cells.report_diff(old, new).collect()}
    assert diff == {("1", "level"): ("1.0000", "2.0000", "changed"), ("1", "group"): ("x", None, "stale"),
                    ("9", "type"): ("old", None, "stale"), ("2", "type"): (None, "film", "added")}


def test_cells_read_back_into_reports(spark):
    rows = [("y_s_group", "1", "ysg", "type", "film"), ("y_s_group", "1", "ysg", "year", "2009"),
            ("y_s_group", "1", "ysg", "season", "x"), ("y_s_group", "1", "info", "level", "2.5000"),
            ("y_s_group", "1", "info", "group", "7")]
    r = cells.cells_to_reports(spark.createDataFrame(rows, CELL_SCHEMA)).collect()[0]
    assert (r.type, r.location, r.year, r.season, r.level) == ("film", None, 2009, None, 2.5)
