"""Small hand-built record tables for edge-case tests; every row is made up for the tests."""

import datetime

RECORD_SCHEMA = (
    "id bigint, title string, location string, startDate string, endDate string, type string, "
    "peopleJoin int, peopleInterested int, source string, written_at timestamp_ntz"
)

W = datetime.datetime(2010, 1, 5, 12, 0, 0)


def record(id_, title="t", location="黄浦区", start="2009-12-23T16:00:00", end="2010-01-22T07:00:00",
           type_="drama", join=1, interest=1, source="run-00000001/2010/20100101-drama-10", written=W):
    return (id_, title, location, start, end, type_, join, interest, source, written)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
