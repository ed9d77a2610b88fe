"""Command line: run a named report over a table folder, or one of the jobs.

    python -m landwise list
    python -m landwise run <report> <tables-folder> <output-folder> [--format parquet|csv]
    python -m landwise load <csv-folder> <table> "<column type, ...>" [--skip-rows n]
    python -m landwise route <orders-folder> <delivered-table> <other-table> <quarantine-table> <output-folder>
    python -m landwise ingest <names-folder> <table> <rejects-table> <audit-table> <archive-folder>
    python -m landwise land <folder> <names-table> <delivered-table> <other-table> <rejects-table> <audit-table> <archive-folder> <work-folder> [--run-time t]
    python -m landwise load-changed <csv-folder> <table> "<column type, ...>"
    python -m landwise archive <folder> <archive-folder>
    python -m landwise restore <archive-folder> <output-folder>
    python -m landwise export <table> <output-folder> [--since <column> <time>]

Works the same under ``spark-submit``; the session picks up the cluster's
settings and adds the landwise defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landwise.plans import jobs, landing, landing_run, models, names, orders, requests
from landwise.plans.changed_files import load_changed_files
from landwise.session import build_session, new_run_dir
from landwise.sinks.files import export_since, write_csv
from landwise.sinks.shared_archive import archive_once, restore
from landwise.sources.lines import list_files, read_text_lines

_MODULES = (landing, names, orders, requests, models)


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_report(spark, root)`` function of the plan modules."""
    found = {}
    for module in _MODULES:
        for attr in dir(module):
            if attr.endswith("_report"):
                found[attr[: -len("_report")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def _load(spark: SparkSession, args: argparse.Namespace) -> str:
    schema = spark.createDataFrame([], args.columns).schema
    return f"{args.table}: {jobs.load_csv_table(spark, args.folder, args.table, schema, args.skip_rows)} rows"


def _load_changed(spark: SparkSession, args: argparse.Namespace) -> str:
    schema = spark.createDataFrame([], args.columns).schema
    report = load_changed_files(spark, args.folder, args.table, schema, new_run_dir(spark, "load-changed"))
    return "\n".join(f"{r.status}: {r.n} files{f' ({r.reason})' if r.reason else ''}" for r in
                     report.files.groupBy("status", "reason").agg(F.count("*").alias("n")).orderBy("status", "reason").collect())


def _archive(spark: SparkSession, args: argparse.Namespace) -> str:
    folder = os.path.abspath(args.folder) if "://" not in args.folder else args.folder.rstrip("/")
    files = list_files(spark, args.folder).select(
        F.col("file_name").alias("source"), F.concat(F.lit(folder + "/"), "file_name").alias("path"), "arrived_at")
    total = archive_once(spark, files, args.archive).agg(F.count("*"), F.sum("bytes"), F.sum("new_bytes")).first()
    return f"{total[0]} files of {total[1] or 0} bytes archived, {total[2] or 0} of them new"


def _restore(spark: SparkSession, args: argparse.Namespace) -> str:
    return f"{restore(spark, args.archive, args.output).count()} files restored"


def _route(spark: SparkSession, args: argparse.Namespace) -> str:
    report = jobs.route_with_quarantine(spark, read_text_lines(spark, args.folder), args.delivered, args.other,
                                        args.quarantine, args.output)
    return "\n".join(report.labels())


def _ingest(spark: SparkSession, args: argparse.Namespace) -> str:
    copies = jobs.audited_ingest(
        spark, read_text_lines(spark, args.folder), list_files(spark, args.folder), args.table, args.rejects, args.audit,
        os.path.abspath(args.folder) if "://" not in args.folder else args.folder, args.archive,
        dt.datetime.now(dt.timezone.utc), new_run_dir(spark, "ingest"))
    return f"{copies.count()} files ingested and archived"


def _land(spark: SparkSession, args: argparse.Namespace) -> str:
    kind = (F.when(F.col("file_name").startswith(args.names_under), landing.NAMES_KIND)
            .when(F.col("file_name").startswith(args.orders_under), landing.ORDERS_KIND))
    lines, files = (df.withColumn("kind", kind).where("kind IS NOT NULL")
                    for df in (read_text_lines(spark, args.folder), list_files(spark, args.folder)))
    tables = landing_run.LandingTables(args.names, args.delivered, args.other, args.rejects, args.audit)
    run_ts = dt.datetime.fromisoformat(args.run_time) if args.run_time else dt.datetime.now(dt.timezone.utc)
    report = landing_run.ingest_landing_folder(
        spark, lines, files, tables, os.path.abspath(args.folder) if "://" not in args.folder else args.folder,
        args.archive, args.work, run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc))
    return "\n".join([*report.orders.labels(), f"{report.files.count()} files ingested and archived"])


def _export(spark: SparkSession, args: argparse.Namespace) -> str:
    if args.since:
        column, cutoff = args.since
        return export_since(spark.table(args.table), column, F.lit(cutoff).cast("timestamp"), args.output,
                            dt.datetime.now(dt.timezone.utc))
    write_csv(spark.table(args.table), args.output)
    return args.output


# Each job with its positional arguments.
_JOBS = {
    "load": (_load, "load CSV files into a typed table", ("folder", "table", "columns")),
    "route": (_route, "clean food orders and split them by status", ("folder", "delivered", "other", "quarantine", "output")),
    "ingest": (_ingest, "validate, load, audit and archive name files", ("folder", "table", "rejects", "audit", "archive")),
    "land": (_land, "load, route, audit and archive all new files of a landing folder",
             ("folder", "names", "delivered", "other", "rejects", "audit", "archive", "work")),
    "load-changed": (_load_changed, "load CSV files whose columns have changed into a typed table", ("folder", "table", "columns")),
    "archive": (_archive, "archive files with shared content stored once", ("folder", "archive")),
    "restore": (_restore, "write archived files as they were", ("archive", "output")),
    "export": (_export, "write a table as CSV", ("table", "output")),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="landwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report and write its result")
    run.add_argument("report")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    commands = {}
    for name, (_, text, arguments) in _JOBS.items():
        commands[name] = sub.add_parser(name, help=text)
        for argument in arguments:
            commands[name].add_argument(argument)
    commands["load"].add_argument("--skip-rows", type=int, default=0)
    commands["land"].add_argument("--names-under", default="names/", help="where name files lie in the folder")
    commands["land"].add_argument("--orders-under", default="food/", help="where order files lie in the folder")
    commands["land"].add_argument("--run-time", help="time of the run, in UTC unless it says otherwise; now by default")
    commands["export"].add_argument("--since", nargs=2, metavar=("COLUMN", "TIME"))
    args = parser.parse_args(argv)
    if args.command in _JOBS:
        sys.stdout.write(_JOBS[args.command][0](build_session(f"landwise-{args.command}"), args) + "\n")
        return 0
    if args.command == "list":
        sys.stdout.write("\n".join(reports()) + "\n")
        return 0
    fn = reports().get(args.report)
    if fn is None:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    spark = build_session(f"landwise-{args.report}")
    df = fn(spark, args.tables)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.mode("errorifexists").parquet(args.output)
    return 0
