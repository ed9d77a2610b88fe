"""Edge cases of the column rules: order cleaning and routing, name
validation, strict integers, day-first dates, hours and text folding."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landwise.functions.dates import parse_order_date, utc_day, utc_hour_start, year_from_file_name
from landwise.functions.text import field_count, fold_spaces_upper, is_blank, is_strict_bigint, strict_bigint
from landwise.operators.names import load_exprs, validate_name_lines
from landwise.operators.orders import clean_order_records, route_with_quarantine, status_counts
from landwise.plans.orders import hourly_order_profile, item_frequency


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 2, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def _order(items="Soup", status="Delivered", feedback="ok", extra=""):
    # Made-up order line for the test.
    return f"C1,01-02-2020,9:30:00,O1,{items},100,Cash,Cafe,{status},5,{feedback}{extra}"


@pytest.mark.parametrize("items,expected", [
    ("Veg R?oll:", "veg roll"),
    ("Tea:Bun::", "tea:bun:"),
    ("Fish & Rice:%", "fish  rice:"),
    (":", ""),
    ("Plain", "plain"),
])
def test_items_cleaning(spark, items, expected):
    rec = clean_order_records(_lines(spark, [_order(items=items)])).first()
    assert rec["items"] == expected


def test_other_fields_keep_colons_and_lose_special_characters(spark):
    rec = clean_order_records(_lines(spark, [_order(feedback="100% Good:")])).first()
    assert rec["feedback"] == "100 good:" and rec["timestamp"] == "9:30:00" and rec["new_col"] == "1"


@pytest.mark.parametrize("status,route", [
    ("DELIV?ERED", "delivered"), ("Delivered", "delivered"), ("Not delivered", "other"),
    ("Delivered ", "other"), ("", "other"), ("Cancelled", "other"),
])
def test_routing(spark, status, route):
    got = route_with_quarantine(_lines(spark, [_order(status=status)])).first()
    assert got["route"] == route


def test_short_long_and_quoted_lines(spark):
    ten = "C1,01-02-2020,9:30:00,O1,Soup,100,Cash,Cafe,Delivered,ok"
    twelve = _order(extra=",X12,X13")
    quoted = 'C1,01-02-2020,9:30:00,O1,Soup,100,Cash,Cafe,Delivered,5,"cold, late"'
    got = {r.line_no: r for r in route_with_quarantine(_lines(spark, [ten, twelve, quoted, ""])).collect()}
    assert got[2].route == "quarantine" and got[2].customer_id is None and got[2].raw == ten
    assert got[3].new_col == "x12"
    assert got[4].feedback == '"cold' and got[4].new_col == ' late"'
    assert got[5].route == "quarantine" and got[5].raw == ""


def test_status_counts_labels_and_empty_input(spark):
    recs = clean_order_records(_lines(spark, [_order(), _order(status="x"), _order()]))
    r = status_counts(recs).first()
    assert (r.total_count, r.delivered_count, r.other_count) == (3, 2, 1)
    assert (r.total_label, r.delivered_label, r.other_label) == ("Total Count:3", "Delivered count:2", "Others count:1")
    empty = status_counts(recs.where("false")).first()
    assert (empty.total_count, empty.other_label) == (0, "Others count:0")


@pytest.mark.parametrize("line,accepted", [
    ("Ada,F,12", True), ("Nan,F,3", True), ("Ada,F,12,extra", True), (",F,12", False),
    ("Ada,,12", False), ("Ada,F", False), ("Ada,F,x", False), ("", False), ("Ada,F, 12 ", True),
    ("Ada,F,+7", True), ("Ada,F,-4", True), ("Ada,F,1.0", False), ("Ada,F,9e3", False), ("Ada,F,0x1F", False),
    ("Ada,F,１２", False), ("Ada,F,9223372036854775807", True), ("Ada,F,9223372036854775808", False),
    (" Ada ,f,5", True), ("Ada,F,\t5", False),
])
def test_name_validation(spark, line, accepted):
    got = validate_name_lines(_lines(spark, [line])).first()
    assert got.accepted is accepted
    assert (got.reason is None) is accepted
    if accepted:
        assert got["name"] == line.split(",")[0]


def test_load_rule(spark):
    rows = _lines(spark, ["Ada,F,12", "Ada,,", "Ada,F,12,x", ",F,1", "", "Ada,F, 3"])
    e = load_exprs("value")
    got = [(r.valid, r.blank, r.gender, r["count"]) for r in rows.select(
        e["valid"].alias("valid"), e["blank"].alias("blank"), e["gender"].alias("gender"),
        e["count"].alias("count")).orderBy(F.col("valid")).collect()]
    # Invalid lines (four fields; empty name) still expose their parsed fields.
    assert sorted(got, key=str) == sorted([(True, False, "F", 12), (True, False, None, None), (False, False, "F", 12),
                                           (False, False, "F", 1), (True, True, None, None), (True, False, "F", 3)],
                                          key=str)


@pytest.mark.parametrize("text,value", [
    ("12", 12), (" 12", 12), ("+12 ", 12), ("-0", 0), ("", None), (" ", None), ("1 2", None), ("12\n", None),
])
def test_strict_bigint(spark, text, value):
    r = spark.createDataFrame([(text,)], "s string").select(
        strict_bigint("s").alias("v"), is_strict_bigint("s").alias("ok")).first()
    assert r.v == value and r.ok is (value is not None)


@pytest.mark.parametrize("text,day", [
    ("15-01-2019", dt.date(2019, 1, 15)), ("2019-01-15", dt.date(2019, 1, 15)), ("5/1/2019", dt.date(2019, 1, 5)),
    ("05/01/2019", dt.date(2019, 1, 5)), ("2019-1-5", dt.date(2019, 1, 5)), ("30-02-2020", None),
    ("29-02-2020", dt.date(2020, 2, 29)), ("2019/01/15", None), ("", None), ("date", None), (" 15-01-2019", None),
])
def test_order_dates(spark, text, day):
    assert spark.createDataFrame([(text,)], "s string").select(parse_order_date("s")).first()[0] == day


def test_hour_buckets(spark):
    recs = clean_order_records(_lines(spark, [
        _order().replace("9:30:00", t) for t in ("9:30:00", "23:59:59", "24:00:00", "x:1", "07", "")]))
    got = {r.hour: r.orders for r in hourly_order_profile(recs).collect()}
    assert got == {9: 1, 23: 1, None: 3, 7: 1}


def test_item_frequency_counts_records_and_mentions(spark):
    recs = clean_order_records(_lines(spark, [_order(items="Tea:Tea:Bun"), _order(items="Tea::")]))
    got = {r.item: (r.orders, r.mentions) for r in item_frequency(recs).collect()}
    assert got == {"tea": (2, 3), "bun": (1, 1)}


def test_time_buckets_ignore_session_zone(spark):
    ts = dt.datetime(2021, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = df.select(utc_day("t").alias("d"), F.unix_micros(utc_hour_start("t")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2021, 1, 1) and r.h == int(ts.replace(minute=0).timestamp()) * 1_000_000


def test_text_helpers(spark):
    df = spark.createDataFrame([("  new  york\t",), (None,), (" ",), ("",), ("a,,b,",)], "s string")
    got = df.select(fold_spaces_upper("s"), is_blank("s"), field_count("s")).collect()
    assert [tuple(r) for r in got] == [("NEW YORK", False, 1), (None, None, None), ("", True, 1), ("", True, 1),
                                       ("A,,B,", False, 4)]
    assert spark.range(1).select(year_from_file_name(F.lit("landing/names/batch_1/yob1880_copy.csv"))).first()[0] == 1880
