"""The archive of requests by day: hand-worked lines, and any order of arrival."""

import datetime as dt

import pytest

from quarry.functions.timeparts import utc_date
from quarry.plans.log_archive import LogArchive
from quarry.sources.tables import new_work_dir, read_table

UTC = dt.timezone.utc


def at(hour, day=2):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


# Made-up lines; each is followed by what the archive holds of it, None for a rejected one.
ENTRIES = [
    ('10.0.0.1 - - [02/Mar/2024:01:30:00 +0200] "GET /a HTTP/1.1" 200 12',
     (dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 23, 30), "10.0.0.1", "-", "GET", "/a", "HTTP/1.1", 200, 12, None, None)),
    ('host.example - ann [02/Mar/2024:10:00:00 +0000] "propfind /b" 207 - "" "curl/8"',
     (dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 10), "host.example", "ann", "propfind", "/b", None, 207, 0, "", "curl/8")),
    ('::1 - - [02/Mar/2024:10:00:00 +0000] "GET /c HTTP/2.0" 200 99999999999999999999 "-" "a b"',
     (dt.date(2024, 3, 2), dt.datetime(2024, 3, 2, 10), "::1", "-", "GET", "/c", "HTTP/2.0", 200, None, "-", "a b")),
    ('::1 - - [31/Feb/2024:10:00:00 +0000] "GET /c HTTP/2.0" 200 1', None),
    ('::1 - - [02/Mar/2024:10:00:00 +0000] "GET /c HTTP/2.0" 200 1 "-"', None),
    ('::1 - - [02/Mar/2024:10:00:00 +0000] "GET /c  HTTP/2.0" 200 1', None),
    (' ::1 - - [02/Mar/2024:10:00:00 +0000] "GET /c HTTP/2.0" 200 1', None),
    ("", None),
]


def test_arrival_order_grouping_reruns_and_stops_change_nothing(spark, odd, monkeypatch):
    lines = read_table(spark, odd, "access_lines")
    days = sorted(r[0] for r in lines.select(utc_date("received_at")).distinct().collect())
    third = len(days) // 3
    parts = [lines.where(utc_date("received_at").isin(days[i : i + third + 1])) for i in range(0, len(days), third + 1)]
    states = []
    for order in ([lines], [parts[2], parts[0], parts[1], parts[0]]):
        archive = LogArchive(spark, new_work_dir(spark, "archive"))
        for arrived in order:
            archive.load(arrived)
        states.append((sorted(map(str, archive.requests().collect())), sorted(map(str, archive.rejected().collect()))))
    assert states[0] == states[1]
    assert sum(map(len, states[0])) == lines.select("log_file", "line_no").distinct().count()
    # A load that stops before it publishes is not seen, and running it again completes it.
    archive = LogArchive(spark, new_work_dir(spark, "archive"))
    archive.load(parts[0])
    before = archive.requests().count()
    with monkeypatch.context() as patch:
        patch.setattr(archive.versions, "publish", lambda state: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            archive.load(lines)
    assert archive.requests().count() == before
    archive.load(lines)
    assert sorted(map(str, archive.requests().collect())) == states[0][0]
