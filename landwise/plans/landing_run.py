"""One scheduled run over a whole landing folder: load, route, audit and archive.

A run has two halves.  The first one validates and routes all new files and stores
what each table is to get in a folder of the run.  Nothing else sees that yet, so a
run that stops here leaves no trace in the tables.  A line in the run log then
commits the run.  From there on it only copies: files of finished rows into the
tables, the audit rows after them, and the landed files into the archive last.
Copies get names of their own run, so repeating one replaces it by itself.  A run
that stops in this half is finished by the next start, with every row in place once.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landwise import schemas
from landwise.operators.content import redelivered_files
from landwise.operators.names import validate_name_lines
from landwise.operators.orders import route_with_quarantine
from landwise.plans.jobs import RouteReport, archive_plan
from landwise.plans.landing import NAMES_KIND, ORDERS_KIND
from landwise.session import new_run_dir
from landwise.sinks import fs
from landwise.sinks.files import copy_files, run_stamp
from landwise.sinks.tables import ensure_namespace, ensure_table
from landwise.sources.lines import data_lines

log = logging.getLogger(__name__)

REJECTS = T.StructType([*schemas.LINES_RAW.fields, T.StructField("reason", T.StringType())])
LANDING_AUDIT = T.StructType([
    schemas.AUDIT["filename"], T.StructField("kind", T.StringType()), T.StructField("outcome", T.StringType()),
    *(schemas.AUDIT[c] for c in ("inserts", "rejects", "total", "date_inserted"))])


@dataclasses.dataclass(frozen=True)
class LandingTables:
    """The tables that a run appends to; missing ones are created."""

    names: str
    delivered: str
    other: str
    rejects: str
    audit: str

    def targets(self) -> list[tuple[str, str, T.StructType]]:
        """Folders of a run's stored rows with the table and columns each is for, in order."""
        return [("names/route=accepted", self.names, schemas.NAMES),
                ("orders/route=delivered", self.delivered, schemas.ORDERS),
                ("orders/route=other", self.other, schemas.ORDERS),
                ("names/route=rejected", self.rejects, REJECTS),
                ("orders/route=rejected", self.rejects, REJECTS),
                ("audit", self.audit, LANDING_AUDIT)]


def _new_files(spark: SparkSession, files: DataFrame, audit_table: str) -> DataFrame:
    """Listed files without an audit row."""
    if not spark.catalog.tableExists(audit_table):
        return files
    return files.join(spark.table(audit_table).select(F.col("filename").alias("file_name")), "file_name", "left_anti")


def _store(spark: SparkSession, lines: DataFrame, files: DataFrame, tables: LandingTables, folder: str, run_ts: dt.datetime) -> None:
    """Store what every table is to get, and the files to archive."""
    copies = redelivered_files(lines, files).select("file_name", F.lit(True).alias("copy"))
    listed = (_new_files(spark, files, tables.audit).select("file_name", "kind").join(copies, "file_name", "left")
              .select("file_name", "kind", F.when(F.col("copy"), "redelivered").otherwise("ingested").alias("outcome")))
    listed.write.parquet(f"{folder}/files")
    listed = spark.read.parquet(f"{folder}/files")
    data = data_lines(lines).join(listed.where(F.col("outcome") == "ingested").select("file_name", "kind"),
                                  ["file_name", "kind"], "left_semi")

    checked = validate_name_lines(data.where(F.col("kind") == NAMES_KIND))
    (checked.select("file_name", "line_no", "name", "gender", "count", F.when(~F.col("accepted"), F.col("value")).alias("raw"),
                    "reason", F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("route"))
     .write.partitionBy("route").parquet(f"{folder}/names"))
    routed = route_with_quarantine(data.where(F.col("kind") == ORDERS_KIND))
    short = F.col("route") == "quarantine"
    (routed.select("file_name", "line_no", *schemas.ORDER_COLUMNS, F.when(short, F.col("raw")).alias("raw"),
                   F.when(short, "too few fields").alias("reason"), F.when(short, "rejected").otherwise(F.col("route")).alias("route"))
     .write.partitionBy("route").parquet(f"{folder}/orders"))

    stored = [spark.read.schema("file_name string, route string").parquet(f"{folder}/{kind}") for kind in ("names", "orders")]
    rejected = F.col("route") == "rejected"
    counts = stored[0].unionByName(stored[1]).groupBy("file_name").agg(
        F.count_if(~rejected).alias("inserts"), F.count_if(rejected).alias("rejects"))
    zero = F.lit(0).cast("bigint")
    (listed.join(counts, "file_name", "left")
     .select(F.col("file_name").alias("filename"), "kind", "outcome", F.coalesce("inserts", zero).alias("inserts"),
             F.coalesce("rejects", zero).alias("rejects"))
     .select("*", (F.col("inserts") + F.col("rejects")).alias("total"), F.lit(run_ts).cast("timestamp").alias("date_inserted"))
     .write.parquet(f"{folder}/audit"))


def _table_location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _add_rows(spark: SparkSession, folder: str, table: str, schema: T.StructType, prefix: str) -> None:
    """Copy a folder of finished rows into a table, under names that a repeated copy uses again."""
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    ensure_table(spark, table, schema)
    parts = [name for name, _ in fs.files_under(folder)] if fs.exists(folder) else []
    if parts:
        location = _table_location(spark, table)
        plan = spark.createDataFrame([(p, p, fs.join(folder, p), fs.join(location, f"{prefix}-{p}")) for p in parts],
                                     "source string, destination string, source_path string, destination_path string")
        copy_files(spark, plan, new_run_dir(spark, "added-rows"))
    spark.catalog.refreshTable(table)


def _finish(spark: SparkSession, run: str, folder: str, tables: LandingTables, source_root: str, archive_root: str) -> None:
    """Bring a committed run's rows into the tables, then archive its files."""
    for part, table, schema in tables.targets():
        _add_rows(spark, fs.join(folder, part), table, schema, f"run-{run}-{part.replace('/route=', '-')}")
    files = spark.read.parquet(f"{folder}/files")
    copy_files(spark, archive_plan(files, source_root, archive_root), new_run_dir(spark, "archived-files"))


def _log_entries(run_log: str, state: str) -> dict[str, str]:
    """Runs in a state, oldest first, with what the log says of them."""
    names = [name for name, _ in fs.files_under(run_log)] if fs.exists(run_log) else []
    return {name.removesuffix(f".{state}"): fs.read_text(fs.join(run_log, name))
            for name in sorted(names) if name.endswith(f".{state}")}


@dataclasses.dataclass
class LandingReport:
    files: DataFrame
    orders: RouteReport


def ingest_landing_folder(spark: SparkSession, lines: DataFrame, files: DataFrame, tables: LandingTables, source_root: str,
                          archive_root: str, work_dir: str, run_ts: dt.datetime) -> LandingReport:
    """Ingest all files of a landing folder that have no audit row yet.

    ``files`` lists them with ``file_name``, ``kind`` ('names' or 'food_orders') and
    ``arrived_at``; ``lines`` has their numbered lines with the kind.  Of files with
    equal content only the first to arrive is loaded.  Accepted name rows and the
    delivered and other orders are appended to their tables; lines that don't pass
    go to the rejects with a reason.  Then come one audit row per file, and last a
    byte-exact copy of each file under ``archive/`` in ``archive_root``.

    ``work_dir`` keeps the run log and must stay the same between runs.  A run that
    was stopped is finished first.  Starting a finished run again, by the same
    ``run_ts``, changes nothing.  Only one run may be active at a time.
    Returns the run's audit rows and its order counts.
    """
    run_log, run = fs.join(work_dir, "log"), run_stamp(run_ts)
    committed, finished = _log_entries(run_log, "committed"), _log_entries(run_log, "finished")
    open_runs = {r: text for r, text in committed.items() if r not in finished}

    def finish(name: str, text: str) -> None:
        _finish(spark, name, json.loads(text)["folder"], tables, source_root, archive_root)
        fs.write_text_atomic(fs.join(run_log, f"{name}.finished"), text)

    for name, text in open_runs.items():
        log.info("finishing run %s, which was stopped", name)
        finish(name, text)
    if run not in committed:
        folder = new_run_dir(spark, "landing-run")
        _store(spark, lines, files, tables, folder, run_ts)
        committed[run] = json.dumps({"folder": folder})
        fs.write_text_atomic(fs.join(run_log, f"{run}.committed"), committed[run])
        finish(run, committed[run])
    folder = json.loads(committed[run])["folder"]
    counts = spark.read.schema("route string").parquet(f"{folder}/orders").groupBy("route").count().collect()
    by_route = {r["route"]: r["count"] for r in counts}
    delivered, other = by_route.get("delivered", 0), by_route.get("other", 0)
    report = RouteReport(delivered + other, delivered, other, by_route.get("rejected", 0))
    for label in report.labels():
        log.info(label)
    return LandingReport(spark.read.schema(LANDING_AUDIT).parquet(f"{folder}/audit"), report)
