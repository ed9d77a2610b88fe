"""Landed request lines and status periods on small rows that were made up for the test."""

import datetime as dt

from landwise.operators.requests import parse_request_lines, request_status_history
from landwise.plans.jobs import load_request_files

WRITTEN = "2021-05-01T10:00:00Z"


def _line(**values: str) -> str:
    fields = [""] * 22
    fields[0], fields[1], fields[3], fields[6] = "21-1", "Pothole", "New", WRITTEN
    places = {"key": 0, "created": 5, "written": 6, "address": 8, "city": 11, "lat": 16, "district": 19}
    for name, value in values.items():
        fields[places[name]] = value
    return ",".join(fields)


def _lines(spark, *values: tuple[str, int, str]):
    return spark.createDataFrame(values, "file_name string, line_no bigint, value string")


def test_quoted_fields(spark):
    long = "x" * 200_000
    rows = parse_request_lines(_lines(
        spark,
        ("f", 2, _line(address='"1 Elm St, ""Rear"" \\"', city=" Austin ", created="2021-05-01T10:00:00.250-06:00")),
        ("f", 3, _line(address=f'"{long}"', city='""')),
        ("f", 4, ""))).orderBy("line_no").collect()
    assert [r.valid for r in rows] == [True, True]
    assert rows[0].address == '1 Elm St, "Rear" \\' and rows[0].city == " Austin "
    assert rows[0].created_date.timestamp() == dt.datetime(2021, 5, 1, 16, 0, 0, 250000, dt.timezone.utc).timestamp()
    assert rows[1].address == long and rows[1].city is None


def test_lines_that_do_not_fit(spark):
    bad = [_line() + ",", _line().rsplit(",", 1)[0], _line(key=""), _line(written=""), _line(created="2021-02-30T00:00:00Z"),
           _line(lat="north"), _line(lat="1d"), _line(district="1.5"), _line(address='a "b" c'), "   "]
    rows = parse_request_lines(_lines(spark, *[("f", i + 2, value) for i, value in enumerate(bad)])).collect()
    assert len(rows) == len(bad) and not any(r.valid for r in rows)


def test_a_file_loads_whole_or_not_at_all(spark, tmp_path):
    lines = _lines(spark, ("good", 1, "header"), ("good", 2, _line()), ("good", 3, _line()),
                   ("bad", 1, "header"), ("bad", 2, _line()), ("bad", 3, _line(lat="x")))
    report = load_request_files(spark, lines, "landwise_request_load.requests", str(tmp_path / "load"))
    assert sorted((r.file_name, r.line_no) for r in report.rows.collect()) == [("good", 2), ("good", 3)]
    assert [tuple(r) for r in report.refused.collect()] == [("bad", 3)]
    assert report.table_rows == 2


def test_status_that_returns_starts_a_new_period(spark):
    day = [dt.datetime(2021, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    feed = spark.createDataFrame(
        [("a", day[0], "New"), ("a", day[1], "Open"), ("a", day[1], "Open"), ("a", day[2], "Open"), ("a", day[3], "New"),
         ("b", day[4], "New")], "unique_key string, last_updat_date timestamp, status string")
    got = [(r.unique_key, r.status, r.updates, r.is_current, r.valid_to is None)
           for r in request_status_history(feed).orderBy("unique_key", "valid_from").collect()]
    assert got == [("a", "New", 1, False, False), ("a", "Open", 2, False, False), ("a", "New", 1, True, True),
                   ("b", "New", 1, True, True)]
