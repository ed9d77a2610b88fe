"""The scheduled run over a landing folder, also stopped between any two sinks."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from landwise.cli import main
from landwise.plans import landing_run
from landwise.plans.landing_run import LandingTables, ingest_landing_folder
from landwise.sources.lines import list_files, read_text_lines

ORDER = "C1,01-02-2020,9:15:00,O{n},Rice:,{n}00,Card,Cafe,{status},4,fine"
# Made up for the test.  The second name file is a copy of the first.
FILES = {
    "names/a/yob1999.csv": ["Name,Gender,Count", "Mary,F,7", "Mary,F,7", "Nan,M,12", "Eve,F,x", ""],
    "names/a/yob1999_copy.csv": ["Name,Gender,Count", "Mary,F,7", "Mary,F,7", "Nan,M,12", "Eve,F,x", ""],
    "names/b/yob2000.csv": ["Name,Gender,Count"],
    "names/b/yob2001.csv": [],
    "food/1.csv": ["customer_id", ORDER.format(n=1, status="Delivered"), ORDER.format(n=2, status="Cancelled"), "short,line"],
    "food/2.csv": ["customer_id", ORDER.format(n=3, status="deli?vered")],
}
LATER = {"food/3.csv": ["customer_id", ORDER.format(n=9, status="Delivered")], "food/4_resend.csv": FILES["food/2.csv"]}
RUN = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def land(root, files, minute):
    for k, (name, lines) in enumerate(files.items()):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.writelines(line + "\n" for line in lines)
        os.utime(path, (1_600_000_000 + minute * 60 + k,) * 2)


def names_of(database):
    return LandingTables(*(f"{database}.{t}" for t in ("names", "delivered", "other", "rejects", "audit")))


def contents(spark, tables):
    rows = lambda table, *columns: sorted(map(tuple, spark.table(table).select(*columns).collect()), key=str)
    return {
        "names": rows(tables.names, "name", "gender", "count"), "delivered": rows(tables.delivered, "order_id", "status", "items"),
        "other": rows(tables.other, "order_id", "new_col"), "rejects": rows(tables.rejects, "file_name", "line_no", "raw"),
        "audit": rows(tables.audit, "filename", "kind", "outcome", "inserts", "rejects", "total")}


FIRST = {
    "names": [("Mary", "F", 7), ("Mary", "F", 7), ("Nan", "M", 12)],
    "delivered": [("o1", "delivered", "rice"), ("o3", "delivered", "rice")], "other": [("o2", "1")],
    "rejects": [("food/1.csv", 4, "short,line"), ("names/a/yob1999.csv", 5, "Eve,F,x"), ("names/a/yob1999.csv", 6, "")],
    "audit": [("food/1.csv", "food_orders", "ingested", 2, 1, 3), ("food/2.csv", "food_orders", "ingested", 1, 0, 1),
              ("names/a/yob1999.csv", "names", "ingested", 3, 2, 5), ("names/a/yob1999_copy.csv", "names", "redelivered", 0, 0, 0),
              ("names/b/yob2000.csv", "names", "ingested", 0, 0, 0), ("names/b/yob2001.csv", "names", "ingested", 0, 0, 0)],
}


def archived(root, out):
    found = {}
    for name in [*FILES, *LATER]:
        if os.path.exists(copy := f"{out}/archive/{name}"):
            with open(copy, "rb") as a, open(f"{root}/{name}", "rb") as b:
                assert a.read() == b.read()
            found[name] = True
    return set(found)


def test_stop_between_any_two_sinks(spark, tmp_path, monkeypatch):
    root, out, tables = str(tmp_path / "landing"), str(tmp_path / "out"), names_of(f"landing_{uuid.uuid4().hex[:8]}")
    land(root, FILES, 0)

    def start(run_ts):
        kind = F.when(F.col("file_name").startswith("names/"), "names").otherwise("food_orders")
        lines, files = (df.withColumn("kind", kind) for df in (read_text_lines(spark, root), list_files(spark, root)))
        return ingest_landing_folder(spark, lines, files, tables, root, out, f"{out}/work", run_ts)

    copy, calls = landing_run.copy_files, []

    def stopping(limit, after):
        def run(*args, **kwargs):
            calls.append(1)
            if len(calls) > limit and not after:
                raise InterruptedError
            result = copy(*args, **kwargs)
            if len(calls) > limit:
                raise InterruptedError
            return result
        return run

    for sink in range(7):  # five sets of rows, the audit and the archive
        calls.clear()
        monkeypatch.setattr(landing_run, "copy_files", stopping(sink, after=sink % 2))
        with pytest.raises(InterruptedError):
            start(RUN + dt.timedelta(hours=sink))
    assert archived(root, out) <= set(FILES)
    monkeypatch.setattr(landing_run, "copy_files", copy)
    report = start(RUN)
    assert contents(spark, tables) == FIRST and archived(root, out) == set(FILES)
    assert report.orders.labels() == ["Total Count:3", "Delivered count:2", "Others count:1"]
    assert {r.date_inserted for r in spark.table(tables.audit).collect()} == {r.date_inserted for r in report.files.collect()}

    start(RUN)
    assert contents(spark, tables) == FIRST
    land(root, LATER, 5)
    later = start(RUN + dt.timedelta(days=1))
    assert sorted((r.filename, r.outcome, r.inserts) for r in later.files.collect()) == [
        ("food/3.csv", "ingested", 1), ("food/4_resend.csv", "redelivered", 0)]
    assert len(contents(spark, tables)["delivered"]) == 3 and archived(root, out) == {*FILES, *LATER}


def test_command_line(spark, tmp_path, capsys):
    root, out, tables = str(tmp_path / "landing"), str(tmp_path / "out"), names_of(f"landing_{uuid.uuid4().hex[:8]}")
    land(root, FILES, 0)
    assert main(["land", root, tables.names, tables.delivered, tables.other, tables.rejects, tables.audit, out, f"{out}/work",
                 "--run-time", "2024-05-01T00:00:00"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "Total Count:3", "Delivered count:2", "Others count:1", "6 files ingested and archived"]
    assert contents(spark, tables) == FIRST
