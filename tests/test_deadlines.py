"""Warnings of requests about to miss their deadline, from a feed in any order."""

import datetime as dt

import pytest

from landwise.streaming.deadlines import deadline_alerts, follow_requests, start_deadline_alerts

SCHEMA = "unique_key string, complaint string, created_date timestamp, last_updat_date timestamp, close_date timestamp"
START = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return None if hours is None else START + dt.timedelta(hours=hours)


def feed(*rows):
    return [(key, what, at(created), at(updated), at(closed)) for key, what, created, updated, closed in rows]


BATCHES = [
    feed(("late", "noise", 0, 1, None), ("quick", "noise", 0, 1, None), ("undated", "noise", None, 1, None), ("ends", "tree", 0, 2, None)),
    feed(("quick", "noise", 0, 30, 29), ("other", "road", 20, 30, None)),
    # The clock reaches hour 36: "late" and "ends" are warned of without rows of their own.
    feed(("other", "road", 20, 36, None)),
    # An older row changes nothing; "ends" turns out to have been closed in time; "late" gets another type.
    feed(("late", "noise", 0, 0, 5), ("ends", "tree", 0, 40, 35), ("late", "loud noise", 0, 41, None), ("late", "loud noise", 0, 41, None)),
    feed(("after", "tree", 10, 47, 46.5), ("young", "tree", 45, 47, None)),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0]])
def test_alerts_after_restarts(spark, tmp_path, order):
    out, steps = str(tmp_path / "out"), []
    for n, k in enumerate(order):
        spark.createDataFrame(BATCHES[k], SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"feed/part-{n}"))
        # Every start goes on from the checkpoint of the one before.
        start_deadline_alerts(spark, str(tmp_path / "feed/*/*.parquet"), spark.createDataFrame([], SCHEMA).schema, out,
                              str(tmp_path / "checkpoint")).awaitTermination()
        steps.append({r.unique_key: (r.complaint, r.warn_at, r.due_at) for r in deadline_alerts(spark, out).collect()})
    plain = lambda hours: at(hours).replace(tzinfo=None)
    assert steps[-1] == {"late": ("loud noise", plain(36), plain(48)), "after": ("tree", plain(46), plain(58))}
    if order[0] == 0:
        assert [sorted(s) for s in steps] == [[], [], ["ends", "late"], ["late"], ["after", "late"]]
        changes = spark.read.parquet(out)
        assert sorted((r.unique_key, r.complaint, r.raised) for r in changes.collect()) == [
            ("after", "tree", True), ("ends", "tree", False), ("ends", "tree", True), ("late", "loud noise", True), ("late", "noise", True)]


def test_very_late_request_is_warned_of(spark):
    rows = lambda *r: spark.createDataFrame(feed(*r), SCHEMA)
    known = follow_requests(None, rows(("now", "noise", 0, 40, None)), 36)
    years = 24 * 365 * 12
    after = follow_requests(known, rows(("old", "tree", -years, 1 - years, None)), 36).where("raised").collect()
    assert sorted((r.unique_key, r.changed, r.changes) for r in after) == [("now", False, 1), ("old", True, 1)]
