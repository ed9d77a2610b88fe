"""Properties over generated inputs: routing partitions the input, ingest
counts add up, totals equal Python sums, and CSV exports read back unchanged."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landwise.operators.aggregates import totals_by_key
from landwise.operators.names import ingest_counts, validate_name_lines
from landwise.operators.orders import route_with_quarantine
from landwise.plans.jobs import export_table

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

text = st.text(alphabet=st.sampled_from(list("aZ09 ,:?%&\"é\t-+")), max_size=40)


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 2, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


@SETTINGS
@given(st.lists(text, max_size=30))
def test_routes_partition_the_lines(spark, values):
    routed = route_with_quarantine(_lines(spark, values)).collect()
    assert len(routed) == len(values)
    assert all(r.route in ("delivered", "other", "quarantine") for r in routed)
    assert all((r.route == "quarantine") == (r.raw.count(",") < 10) for r in routed)


@SETTINGS
@given(st.lists(text, max_size=30))
def test_ingest_counts_add_up(spark, values):
    df = _lines(spark, values)
    c = ingest_counts(df).first()
    tagged = validate_name_lines(df).collect()
    assert c.inserted + c.rejected == c.total == len(values)
    assert c.inserted == sum(1 for r in tagged if r.accepted)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["F", "M", None, "f "]),
                          st.one_of(st.none(), st.integers(-10**12, 10**12))), max_size=40))
def test_totals_equal_python_sums(spark, rows):
    df = spark.createDataFrame(rows, "gender string, count bigint")
    got = {r.gender: r.total_count for r in totals_by_key(df, "gender", "count").collect()}
    want = {}
    for g, c in rows:
        want.setdefault(g, None)
        if c is not None:
            want[g] = (want[g] or 0) + c
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)),
                          st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
                          st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1),
                                                            max_value=dt.datetime(2100, 1, 1),
                                                            timezones=st.just(dt.timezone.utc)))),
                max_size=20))
def test_csv_export_round_trip(spark, tmp_path_factory, rows):
    rows += [("\\N", None, None), ("\\\\N", 1.0, None), ("\\", None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "s string, f double, t timestamp")
    back = export_table(spark, df, str(tmp_path_factory.mktemp("csv") / "out"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
