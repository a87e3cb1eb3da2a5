"""Hand-made access-log lines: what the parser keeps and what the reports say.

All lines are made up for the test, including the binary and truncated ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.logline import requests_only, stamp_time
from quarry.operators import logs

EDGE_LINES = [
    ('10.0.0.1 - - [t] "GET /a HTTP/1.1" 200 5000', ("10.0.0.1", "/a", 200, 5000)),
    ('10.0.0.1 - - [t] "POST /a?x=1 HTTP/1.1" 200 5001 "-" "agent"', ("10.0.0.1", "/a?x=1", 200, 5001)),
    ('host.example - - [t] "GET /b HTTP/1.0" 404 -', ("host.example", "/b", 404, 0)),
    ('10.0.0.2 - - [] "GET /a HTTP/1.1" 499 12abc', ("10.0.0.2", "/a", 499, 12)),
    ('10.0.0.2 - - [t] "GET /b HTTP/1.1" 500 -5', ("10.0.0.2", "/b", 500, 0)),
    ('10.0.0.3 - - [t] "HEAD /a HTTP/1.1" 200 1', None),
    ('10.0.0.3 - - [t] "get /a HTTP/1.1" 200 1', None),
    ('10.0.0.3 - member [t] "GET /a HTTP/1.1" 200 1', None),
    ('10.0.0.3 - - [t] "GET /a" 200 1', None),
    ('10.0.0.3 - - [t] "GET /a HTTP/1.1" 2000 1', None),
    ('proxy 10.0.0.3 - - [t] "GET /a HTTP/1.1" 200 1', None),
    ("", None),
    ('  10.0.0.3 - - [t] "GET /a HTTP/1.1" 200 1', None),
    ("\x16\x03\x01 - - [-] \"-\" 400 -", None),
]


@pytest.fixture(scope="module")
def edge_lines(spark):
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("f.log", i + 1, t0, line) for i, (line, _) in enumerate(EDGE_LINES)]
    # The first line arrives twice; the copy must count once.
    rows.append(("f.log", 1, t0 + dt.timedelta(hours=1), EDGE_LINES[0][0]))
    return spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")


def test_parser_keeps_exactly_the_request_lines(spark, edge_lines):
    got = {
        r["line_no"]: (r["ip"], r["url"], r["status"], r["bytes"])
        for r in logs.requests(edge_lines).collect()
    }
    want = {i + 1: exp for i, (_, exp) in enumerate(EDGE_LINES) if exp is not None}
    assert got == want


def test_reports_over_edge_lines(spark, edge_lines):
    reqs = logs.requests(edge_lines)
    assert sorted(r.ip for r in logs.unique_ips(reqs).collect()) == ["10.0.0.1", "10.0.0.2", "host.example"]
    assert sorted(tuple(r) for r in logs.ok_count_by_url(reqs).collect()) == [("/a", 1), ("/a?x=1", 1)]
    assert logs.client_error_count(reqs).collect()[0][0] == 2
    assert logs.large_response_count(reqs).collect()[0][0] == 1
    assert [tuple(r) for r in logs.top_url(reqs).collect()] == [("/a", 2)]
    assert [tuple(r) for r in logs.top_url(reqs, status=404).collect()] == [("/b", 1)]
    rejected = {r.line_no for r in logs.rejected_lines(edge_lines).collect()}
    assert rejected == {i + 1 for i, (_, exp) in enumerate(EDGE_LINES) if exp is None}


def test_top_url_is_empty_without_requests(spark, edge_lines):
    none = logs.requests(edge_lines.where("line_no > 5"))
    assert logs.top_url(none).count() == 0
    assert logs.top_url(logs.requests(edge_lines), status=302).count() == 0


def test_size_beyond_int_is_kept_and_beyond_bigint_is_null(spark):
    df = spark.createDataFrame(
        [('h - - [t] "GET /a HTTP/1.1" 200 3000000000',), ('h - - [t] "GET /a HTTP/1.1" 200 99999999999999999999',)],
        "line string",
    )
    got = sorted((r.bytes is None, r.bytes) for r in requests_only(df).collect())
    assert got == [(False, 3000000000), (True, None)]


def test_stamp_time_reads_offsets_and_rejects_other_text(spark):
    df = spark.createDataFrame(
        [("29/Feb/2024:19:06:53 -0500",), ("01/Mar/2024:00:00:00 +0130",), ("29/feb/2024:19:06:53 -0500",),
         ("31/Feb/2024:10:00:00 +0000",), ("-",)],
        "s string",
    )
    got = [r.t for r in df.select(stamp_time(F.col("s")).alias("t")).collect()]
    assert got[0].replace(tzinfo=None) == dt.datetime(2024, 3, 1, 0, 6, 53)
    assert got[1].replace(tzinfo=None) == dt.datetime(2024, 2, 29, 22, 30, 0)
    assert got[2:] == [None, None, None]


def test_method_counts_include_unparsed_methods(spark, edge_lines):
    got = {r.method: r.lines for r in logs.method_counts(edge_lines).collect()}
    assert got == {"GET": 9, "POST": 1, "HEAD": 1, "get": 1, "-": 1}
