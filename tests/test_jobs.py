"""ETL jobs with sinks: outputs read back and compared with plain SQL or
brute force over the same tables."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from landwise.plans import jobs, jobs_sql, names_sql, orders_sql, requests_sql
from landwise.schemas import ORDER_COLUMNS
from landwise.sinks import fs
from landwise.sinks.files import run_stamp
from landwise.sources.tables import food_order_lines, landing_files, name_file_lines, service_requests
from tests.compare import assert_same, duck_rows, spark_rows


def test_preview_returns_ten_table_rows(spark, duck, sf001):
    got = jobs.preview_table_run(spark, sf001).collect()
    assert len(got) == 10
    table = {}
    for r in duck.sql(names_sql.PREVIEW_SOURCE_SQL).fetchall():
        table[tuple(r)] = table.get(tuple(r), 0) + 1
    for r in got:
        key = tuple(r)
        assert table.get(key, 0) > 0
        table[key] -= 1


def test_preview_short_table_returns_all_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "x string, y bigint")
    assert sorted(map(tuple, jobs.preview(spark, df, 10).collect()), key=str) == [("a", 1), ("b", None)]


def test_copy_and_total_writes_copy_and_totals(spark, duck, sf001):
    totals = jobs.copy_and_total_names_run(spark, sf001)
    assert_same(totals, duck, names_sql.COPY_AND_TOTAL_NAMES_SQL)


def test_copy_and_total_appends_again(spark):
    # Made-up name rows for the test.
    src = spark.createDataFrame([("Ada", "F", 3, 1900), ("Ada", "F", 3, 1900), ("Bo", None, None, 1900)],
                                "name string, gender string, count bigint, year int")
    db = "landwise_copy_total_again"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for _ in range(2):
        jobs.copy_and_total(spark, src, f"{db}.c", f"{db}.t")
    assert spark.table(f"{db}.c").count() == 6
    got = sorted(map(tuple, spark.table(f"{db}.t").collect()), key=str)
    assert got == sorted([("F", 6), ("F", 6), (None, None), (None, None)], key=str)


def test_clean_and_route_fails_on_short_line_before_writing(spark, sf001):
    run_dir = fs.join(spark.conf.get("spark.checkpoint.dir"), "route-fail")
    with pytest.raises(jobs.ShortLineError, match="fewer than 11 fields"):
        jobs.clean_and_route(spark, food_order_lines(spark, sf001), "default.d1", "default.o1",
                             fs.join(run_dir, "routed"))
    assert not fs.exists(fs.join(run_dir, "routed"))


def test_clean_and_route_routes_complete_files(spark, duck, sf001):
    lines = food_order_lines(spark, sf001)
    short = (lines.where(F.size(F.split("value", ",", -1)) < 11)
             .select("file_name").distinct())
    complete = lines.join(short, "file_name", "left_anti")
    run_dir = fs.join(spark.conf.get("spark.checkpoint.dir"), "route-ok")
    spark.sql("CREATE DATABASE IF NOT EXISTS landwise_route_ok")
    rep = jobs.clean_and_route(spark, complete, "landwise_route_ok.d", "landwise_route_ok.o",
                               fs.join(run_dir, "routed"))
    assert rep.total_count == rep.delivered_count + rep.other_count
    assert spark.table("landwise_route_ok.d").count() == rep.delivered_count
    assert spark.table("landwise_route_ok.d").columns == list(ORDER_COLUMNS)
    assert spark.table("landwise_route_ok.o").where("status = 'delivered'").count() == 0
    assert rep.labels()[0] == f"Total Count:{rep.total_count}"


def test_route_with_quarantine_matches_sql(spark, duck, sf001):
    assert_same(jobs.route_orders_with_quarantine_run(spark, sf001), duck,
                orders_sql.ROUTE_ORDERS_WITH_QUARANTINE_SQL)


def test_load_name_files_matches_sql(spark, duck, sf001):
    assert_same(jobs.load_name_files_run(spark, sf001), duck, jobs_sql.LOAD_NAME_FILES_SQL)


def test_load_name_files_refuses_whole_file(spark):
    # Made-up name files for the test: f1 is clean, f2 has one bad line.
    lines = spark.createDataFrame([
        ("f1", 1, "Name,Gender,Count"), ("f1", 2, "Ada,F,12"), ("f1", 3, ""), ("f1", 4, "Bo,,"),
        ("f2", 1, "Name,Gender,Count"), ("f2", 2, "Cy,M,4"), ("f2", 3, "Di,F,x"),
        ("f3", 1, "Name,Gender,Count"),
    ], "file_name string, line_no bigint, value string")
    files = spark.createDataFrame([("f1",), ("f2",), ("f3",), ("f4",)], "file_name string")
    rep = jobs.load_name_files(spark, lines, files, "landwise_load_unit.names")
    assert spark.catalog.databaseExists("landwise_load_unit")
    got = {r.file_name: (r.status, r.rows, r.first_bad_line) for r in rep.files.collect()}
    assert got == {"f1": ("loaded", 2, None), "f2": ("refused", 0, 3), "f3": ("loaded", 0, None),
                   "f4": ("loaded", 0, None)}
    assert rep.table_rows == 2
    assert sorted(map(tuple, spark.table("landwise_load_unit.names").collect()), key=str) == \
        sorted([("Ada", "F", 12), ("Bo", None, None)], key=str)


def test_export_table_round_trips(spark, duck, sf001):
    assert_same(jobs.export_table_csv_run(spark, sf001), duck, requests_sql.EXPORT_SOURCE_SQL)


def test_export_round_trip_keeps_hard_values(spark, tmp_path):
    t = dt.datetime(2021, 1, 1, 1, 1, 1, 123456, tzinfo=dt.timezone.utc)
    rows = [(" a ", "x,y", 'q"r', "l1\nl2", "", None, t, 0.1 + 0.2, "é"), (None,) * 9]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, "
                                     "ts timestamp, v double, g string")
    back = jobs.export_table(spark, df, str(tmp_path / "x"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert all(open(p, encoding="utf-8").readline().startswith("a,b,c")
               for p in (tmp_path / "x").glob("*.csv"))


def test_export_since_is_inclusive_and_fails_if_folder_exists(spark, tmp_path):
    cut = jobs.LAST_EXTRACT_CUTOFF
    rows = [(cut - dt.timedelta(microseconds=1),), (cut,), (dt.datetime(2020, 12, 31, 20, 1, 1,
             tzinfo=dt.timezone(dt.timedelta(hours=-5))),), (None,)]
    df = spark.createDataFrame(rows, "created_date timestamp")
    run_ts = dt.datetime(2024, 5, 6, 7, 8, 9, 123456, tzinfo=dt.timezone.utc)
    back = jobs.export_requests_since(spark, df, F.lit(cut), str(tmp_path), run_ts)
    assert back.count() == 2
    assert os.path.isdir(tmp_path / f"extracted_data_{run_stamp(run_ts)}")
    assert run_stamp(run_ts) == "20240506T070809123456"
    with pytest.raises(Exception):
        jobs.export_requests_since(spark, df, F.lit(cut), str(tmp_path), run_ts)


def test_export_requests_since_matches_sql(spark, duck, sf001):
    assert_same(jobs.export_requests_since_run(spark, sf001), duck, requests_sql.EXPORT_REQUESTS_SINCE_SQL)


def test_upsert_name_counts_matches_sql(spark, duck, sf001):
    got = jobs.upsert_name_counts_run(spark, sf001)
    want = duck_rows(duck, jobs_sql.UPSERT_NAME_COUNTS_KEYS_SQL, ["name", "gender", "year"])
    assert spark_rows(got, ["name", "gender", "year"]) == want
    # Keys from files carry the newest file's count.
    newest = duck.sql("SELECT name, gender, year, count FROM (" + jobs_sql.UPSERT_NAME_COUNTS_KEYS_SQL +
                      ") WHERE count IS NOT NULL AND gender IS NOT NULL").fetchall()
    got_counts = {(r.name, r.gender, r.year): r["count"] for r in got.collect() if r.gender is not None}
    assert all(got_counts[(n, g, y)] == c for n, g, y, c in newest)


def test_upsert_name_counts_rerun_is_stable(spark, sf001):
    first = spark_rows(jobs.upsert_name_counts_run(spark, sf001))
    assert first == spark_rows(jobs.upsert_name_counts_run(spark, sf001))


def test_upsert_request_states_equals_latest_state(spark, duck, sf001):
    assert_same(jobs.upsert_request_states_run(spark, sf001), duck, requests_sql.CURRENT_REQUESTS_SQL)


def test_feed_of_many_files_is_merged_in_few_batches(spark, tmp_path):
    for k in range(7):
        spark.range(10 * k, 10 * k + k).coalesce(1).write.parquet(str(tmp_path / f"feed/part-{k}"))
    feed = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "feed"))
    parts = [sorted(r.id for r in part.collect()) for part in jobs.feed_batches(feed, 4)]
    assert [len(part) for part in parts] == [6, 6, 6, 3]
    assert sum(parts, []) == [10 * k + i for k in range(7) for i in range(k)]


def test_request_batch_remerge_changes_nothing(spark, sf001, tmp_path):
    feed = service_requests(spark, sf001)
    spark.sql("CREATE DATABASE IF NOT EXISTS landwise_remerge")
    table = "landwise_remerge.state"
    half = feed.where(F.col("last_updat_date") < "2021-01-01")
    jobs.merge_request_batch(spark, table, half, str(tmp_path))
    jobs.merge_request_batch(spark, table, feed, str(tmp_path))
    once = spark_rows(spark.table(table))
    jobs.merge_request_batch(spark, table, half, str(tmp_path))
    assert spark_rows(spark.table(table)) == once
    # A late batch of old rows touches only its own buckets and changes nothing.
    jobs.merge_request_batch(spark, table, feed.limit(5), str(tmp_path))
    assert spark_rows(spark.table(table)) == once


def test_quarantine_invalid_requests_matches_sql(spark, duck, sf001):
    assert_same(jobs.quarantine_invalid_requests_run(spark, sf001), duck,
                requests_sql.QUARANTINE_INVALID_REQUESTS_SQL)


def test_resumable_ingest_survives_stops(spark, duck, sf001, tmp_path):
    files = landing_files(spark, sf001).where(F.col("kind") == "names")
    lines = name_file_lines(spark, sf001)
    out = str(tmp_path / "ingest")
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.sql("CREATE DATABASE IF NOT EXISTS landwise_resumed")
    jobs.resumable_ingest(spark, lines, files, out, ts, max_files=2)
    # As if a run had stopped between its accepted rows and its audit.
    jobs.resumable_ingest(spark, lines, files, str(tmp_path / "other"), ts, max_files=5)
    for folder in (tmp_path / "other" / "accepted").glob("source_file=*"):
        if not (tmp_path / "ingest" / "accepted" / folder.name).exists():
            shutil.copytree(folder, tmp_path / "ingest" / "accepted" / folder.name)
    later = ts + dt.timedelta(days=1)
    jobs.resumable_ingest(spark, lines, files, out, later, "landwise_resumed.names", max_files=2)
    audit = jobs.resumable_ingest(spark, lines, files, out, later, "landwise_resumed.names")
    assert audit.where(F.col("date_inserted") == F.lit(ts)).count() == 2
    assert_same(audit.select("filename", "inserts", "rejects", "total"), duck, jobs_sql.INGEST_AUDIT_SQL)
    loaded = spark.table("landwise_resumed.names")
    assert loaded.columns == ["name", "gender", "count"]
    assert loaded.count() == sum(r.inserts for r in audit.collect())


def test_scheduled_extract_covers_feed_once(spark, sf001):
    got = jobs.checkpointed_request_extract_run(spark, sf001)
    feed = service_requests(spark, sf001).where(F.col("created_date").isNotNull())
    assert spark_rows(got.drop("extract")) == spark_rows(feed)
    assert got.select("extract").distinct().count() > 1


def test_totals_overflow_is_an_error(spark):
    from landwise.operators.aggregates import totals_by_key
    big = 9_223_372_036_854_775_807
    df = spark.createDataFrame([("F", big), ("F", 1), ("M", None), ("M", 5), ("X", None)],
                               "gender string, count bigint")
    with pytest.raises(Exception, match="64-bit"):
        totals_by_key(df, "gender", "count").collect()
    ok = totals_by_key(df.where("count IS NULL OR count < 100"), "gender", "count")
    assert sorted(map(tuple, ok.collect()), key=str) == sorted([("F", 1), ("M", 5), ("X", None)], key=str)
