"""The command line runs reports and jobs."""

import os

from landwise.cli import main, reports


def test_reports_are_discovered():
    names = reports()
    assert "top_names_per_year" in names and "order_status_counts" in names
    assert all(callable(f) for f in names.values())


def test_run_writes_csv(spark, sf0001, tmp_path):
    out = tmp_path / "counts"
    assert main(["run", "order_status_counts", sf0001, str(out), "--format", "csv"]) == 0
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files
    header = (out / files[0]).read_text(encoding="utf-8").splitlines()[0]
    assert header.startswith("total_count,delivered_count,other_count")


def test_jobs_run_from_paths_and_table_names(spark, tmp_path, capsys):
    # Made-up files for the test.
    spark.sql("CREATE DATABASE IF NOT EXISTS landwise_cli")
    for kind, name, text in (("names", "yob2000.csv", "Name,Gender,Count\nAda,F,12\nBo,M,x\n"), ("names", "empty.csv", ""),
                             ("orders", "day.csv", "header\nC1,01-01-2020,1:00:00,O1,Soup:,9,UPI,Inn,Delivered,5,ok\nshort\n"),
                             ("typed", "t.csv", "name,n\nAda,1\n\"Bo, \"\"B\"\"\",2\n")):
        (tmp_path / kind).mkdir(exist_ok=True)
        (tmp_path / kind / name).write_text(text, encoding="utf-8")
    folder = str(tmp_path)
    assert main(["load", f"{folder}/typed", "landwise_cli.typed", "name string, n bigint", "--skip-rows", "1"]) == 0
    assert {tuple(r) for r in spark.table("landwise_cli.typed").collect()} == {("Ada", 1), ('Bo, "B"', 2)}
    main(["route", f"{folder}/orders", "landwise_cli.d", "landwise_cli.o", "landwise_cli.q", f"{folder}/routed"])
    assert "Total Count:1" in capsys.readouterr().out
    assert [r.items for r in spark.table("landwise_cli.d").collect()] == ["soup"]
    assert [r.raw for r in spark.table("landwise_cli.q").collect()] == ["short"]
    main(["ingest", f"{folder}/names", "landwise_cli.n", "landwise_cli.r", "landwise_cli.a", f"{folder}/kept"])
    assert [tuple(r) for r in spark.table("landwise_cli.n").collect()] == [("Ada", "F", 12)]
    assert {(r.filename, r.total) for r in spark.table("landwise_cli.a").collect()} == {("yob2000.csv", 2), ("empty.csv", 0)}
    assert sorted(os.listdir(f"{folder}/kept/archive")) == ["empty.csv", "yob2000.csv"]
    main(["export", "landwise_cli.n", f"{folder}/exported"])
    assert any(f.endswith(".csv") for f in os.listdir(f"{folder}/exported"))


def test_archive_restore_and_changed_columns(spark, tmp_path, capsys):
    # Made-up files for the test.
    landed = tmp_path / "in" / "a"
    landed.mkdir(parents=True)
    (landed / "1.csv").write_text("Name,N\nAda,1\n", encoding="utf-8")
    (landed / "2.csv").write_text("n,name\nx,Bo\n", encoding="utf-8")
    main(["archive", f"{tmp_path}/in", f"{tmp_path}/archive"])
    main(["restore", f"{tmp_path}/archive", f"{tmp_path}/out"])
    assert {f: (tmp_path / "out/a" / f).read_bytes() for f in os.listdir(tmp_path / "out/a")} == {
        f: (landed / f).read_bytes() for f in ("1.csv", "2.csv")}
    table = f"changed_{tmp_path.name.replace('-', '_')}"
    main(["load-changed", f"{tmp_path}/in", table, "name string, n bigint"])
    assert [tuple(r) for r in spark.table(table).collect()] == [("Ada", 1)]
    out = capsys.readouterr().out
    assert "2 files of 25 bytes archived, 25 of them new" in out
    assert "loaded: 1 files" in out and "refused: 1 files (a value doesn't fit n)" in out
