"""Re-delivered file detection on made-up landed files."""

import datetime as dt

from landwise.operators.content import redelivered_files


def test_redelivery_rules(spark):
    t = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    body = ["h", "a,1", "b,2"]
    files = {
        ("names", "x/first.csv"): (t, body),
        ("names", "x/copy_later.csv"): (t + dt.timedelta(hours=1), body),
        ("names", "x/copy_same_time_b.csv"): (t + dt.timedelta(hours=2), body),
        ("names", "x/copy_same_time_a.csv"): (t + dt.timedelta(hours=2), body),
        ("names", "x/one_line_1.csv"): (t, ["h"]),
        ("names", "x/one_line_2.csv"): (t, ["h"]),
        ("names", "x/differs.csv"): (t, ["h", "a,1", "b,3"]),
        ("names", "x/swapped.csv"): (t, ["h", "b,2", "a,1"]),
        ("food_orders", "y/same_text_other_kind.csv"): (t - dt.timedelta(days=1), body),
        ("food_orders", "y/early_original.csv"): (t - dt.timedelta(days=2), ["h", "z"]),
        ("food_orders", "y/late_copy.csv"): (t + dt.timedelta(days=2), ["h", "z"]),
    }
    lines = spark.createDataFrame(
        [(k, f, i + 1, v) for (k, f), (_, vals) in files.items() for i, v in enumerate(vals)],
        "kind string, file_name string, line_no bigint, value string")
    listing = spark.createDataFrame([(f, a) for (_, f), (a, _) in files.items()],
                                    "file_name string, arrived_at timestamp")
    got = {r.file_name: r.original for r in redelivered_files(lines, listing).collect()}
    assert got == {
        "x/copy_later.csv": "x/first.csv",
        "x/copy_same_time_a.csv": "x/first.csv",
        "x/copy_same_time_b.csv": "x/first.csv",
        "y/late_copy.csv": "y/early_original.csv",
    }
