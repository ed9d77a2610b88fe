"""End-to-end ETL jobs with sinks.

Every job takes DataFrames (or paths) and table names as arguments; the
``*_run`` functions at the bottom run a job over a table folder inside a
fresh run folder and return what the job wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landwise import schemas
from landwise.functions.dates import year_from_file_name
from landwise.functions.text import field_count
from landwise.operators.aggregates import totals_by_key
from landwise.operators.latest import latest_by_key
from landwise.operators.names import accepted_rows, load_exprs, validate_name_lines
from landwise.operators.requests import changed_requests, parse_request_lines, request_status_history
from landwise.operators.orders import MIN_ORDER_FIELDS, parse_order_lines, route_column
from landwise.session import new_run_dir
from landwise.sinks import fs
from landwise.sinks.files import copy_files, export_since, read_csv, run_stamp, write_csv
from landwise.sinks.tables import append, ensure_namespace, ensure_table, replace_atomically
from landwise.sources.lines import data_lines

log = logging.getLogger(__name__)


class ShortLineError(ValueError):
    """A food-order data line has too few fields to name."""


# Load a typed table ---------------------------------------------------------------------

@dataclasses.dataclass
class FileLoadReport:
    files: DataFrame
    table_rows: int


@dataclasses.dataclass
class RequestLoadReport:
    rows: DataFrame
    refused: DataFrame
    table_rows: int


def load_name_files(spark: SparkSession, lines: DataFrame, files: DataFrame, table: str,
                    database: str | None = None, location: str | None = None) -> FileLoadReport:
    """Load name files into ``table`` (name, gender, count), each file as a unit.

    A file loads only if every non-blank data line passes the load rule;
    otherwise it is refused whole, with its first bad line reported.
    Per-file outcomes come from one aggregation; the rows of loaded files are
    appended with one write; the table's total row count is returned.
    """
    database = database or (table.rsplit(".", 1)[0] if "." in table else None)
    if database:
        ensure_namespace(spark, database, location)
    e = load_exprs("value")
    data = data_lines(lines)
    outcome = data.groupBy("file_name").agg(
        F.min(F.when(~e["valid"], F.col("line_no"))).alias("first_bad_line"),
        F.count_if(~e["blank"]).alias("_rows"))
    listed = files.select("file_name").join(outcome, "file_name", "left")
    report = listed.select(
        "file_name",
        F.when(F.col("first_bad_line").isNull(), F.lit("loaded")).otherwise(F.lit("refused")).alias("status"),
        F.when(F.col("first_bad_line").isNull(), F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("rows"),
        F.col("first_bad_line").cast("bigint").alias("first_bad_line"),
    )
    report_path = f"{new_run_dir(spark, 'load-report')}"
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    loaded = report.where(F.col("status") == "loaded").select("file_name")
    rows = (data.join(loaded, "file_name", "left_semi").where(~e["blank"])
            .select(e["name"].alias("name"), e["gender"].alias("gender"), e["count"].alias("count")))
    ensure_table(spark, table, schemas.NAMES)
    append(rows, table, schemas.NAMES)
    total = spark.table(table).count()
    log.info("loaded %s: %d rows in table", table, total)
    return FileLoadReport(report, total)


def load_csv_table(spark: SparkSession, path: str, table: str, schema: T.StructType,
                   skip_rows: int = 0) -> int:
    """Load CSV files into a typed table and return the table's row count.

    Columns bind by position; the first ``skip_rows`` lines of each file are
    skipped (0 by default, as a header must be asked for).  A value that does
    not fit its type, or a null in a non-nullable column, fails the load
    before anything is appended.
    """
    from landwise.sources.lines import read_text_lines

    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    lines = read_text_lines(spark, path).where(F.col("line_no") > skip_rows)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(F.from_csv("value", ddl, {"mode": "FAILFAST", "escape": '"'}).alias("r")).select("r.*")
    checked = parsed.select(*[
        (F.when(F.col(f.name).isNull(), F.raise_error(F.lit(f"null in required column {f.name}")))
         .otherwise(F.col(f.name)) if not f.nullable else F.col(f.name)).alias(f.name)
        for f in schema.fields])
    ensure_table(spark, table, schema)
    append(checked, table, schema)
    return spark.table(table).count()


# Preview -------------------------------------------------------------------------------

def preview(spark: SparkSession, source: DataFrame | str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of a table through SQL, in no particular order."""
    if isinstance(source, str):
        return spark.sql(f"SELECT * FROM {source} LIMIT {int(n)}")
    return spark.sql("SELECT * FROM {t} LIMIT {n}", t=source, n=int(n))


# Copy and total ------------------------------------------------------------------------

def copy_and_total(spark: SparkSession, source: DataFrame, copy_table: str, totals_table: str,
                   key: str = "gender", value: str = "count") -> None:
    """Append a full copy of ``source`` and append sums of ``value`` by ``key``.

    Sums skip nulls, are null for an all-null group, and overflow is an
    error.  The two writes are separate jobs over a columnar source, so the
    second rescans the (pruned) input rather than caching it.
    """
    source.write.mode("append").format("parquet").saveAsTable(copy_table)
    totals = totals_by_key(source, key, value)
    append(totals.withColumnRenamed(key, "gender"), totals_table, schemas.NAME_TOTALS)


def load_request_files(spark: SparkSession, lines: DataFrame, table: str, work_dir: str,
                       database: str | None = None, location: str | None = None) -> RequestLoadReport:
    """Load service-request CSV files into the typed ``table``, each file as a unit.

    A file with an invalid data line is refused whole, and its first such line
    reported.  Lines are parsed once, into ``work_dir``; the table gets the
    rows of the other files from there.  Empty lines are skipped.
    """
    database = database or (table.rsplit(".", 1)[0] if "." in table else None)
    if database:
        ensure_namespace(spark, database, location)
    parse_request_lines(data_lines(lines)).write.parquet(fs.join(work_dir, "parsed"))
    parsed = spark.read.parquet(fs.join(work_dir, "parsed"))
    (parsed.where(~F.col("valid")).groupBy("file_name").agg(F.min("line_no").alias("first_bad_line"))
     .write.parquet(fs.join(work_dir, "refused")))
    refused = spark.read.parquet(fs.join(work_dir, "refused"))
    rows = parsed.join(refused, "file_name", "left_anti").select("file_name", "line_no", *schemas.REQUEST_COLUMNS)
    ensure_table(spark, table, schemas.REQUESTS)
    append(rows, table, schemas.REQUESTS)
    total = spark.table(table).count()
    log.info("loaded %s: %d rows in table", table, total)
    return RequestLoadReport(rows, refused, total)


# Clean and route food orders -----------------------------------------------------------

ROUTED_COLUMNS = ("file_name", "line_no", "raw") + schemas.ORDER_COLUMNS + ("route",)


def _routed(data: DataFrame, quarantine: bool) -> DataFrame:
    parsed = parse_order_lines(data)
    route = route_column("status")
    if quarantine:
        route = F.when(F.col("short"), F.lit("quarantine")).otherwise(route)
    return parsed.select("file_name", "line_no", "raw", *schemas.ORDER_COLUMNS, route.alias("route"))


def _first_short_line(data: DataFrame):
    short = data.where(field_count("value") < MIN_ORDER_FIELDS).select("file_name", "line_no", "value")
    return short.limit(1).collect()


def write_routed(spark: SparkSession, routed: DataFrame, base: str, tables: dict[str, str]) -> dict[str, int]:
    """Write routed records once, in folders by route and run, and expose
    each route's folder as its table, with the order columns only.

    One pass over the input feeds every sink.  Each run lands in its own
    ``run=`` folder, so per-route counts of this run are read from the
    committed files' Parquet footers, without scanning data again.
    """
    run_id = uuid.uuid4().hex
    (routed.withColumn("run", F.lit(run_id))
     .write.mode("append").partitionBy("route", "run").parquet(base))
    counts = {}
    for route, table in tables.items():
        schema = schemas.ORDERS if route != "quarantine" else schemas.LINES_RAW
        location = fs.join(base, f"route={route}")
        ensure_external(spark, table, schema, location)
        part = fs.join(location, f"run={run_id}")
        counts[route] = spark.read.parquet(part).count() if fs.exists(part) else 0
        spark.catalog.refreshTable(table)
    return counts


def ensure_external(spark: SparkSession, table: str, schema: T.StructType, location: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")


@dataclasses.dataclass
class RouteReport:
    total_count: int
    delivered_count: int
    other_count: int
    quarantine_count: int = 0

    def labels(self) -> list[str]:
        return [f"Total Count:{self.total_count}", f"Delivered count:{self.delivered_count}",
                f"Others count:{self.other_count}"]


def clean_and_route(spark: SparkSession, lines: DataFrame, delivered_table: str, other_table: str,
                    base: str, database: str | None = None, location: str | None = None) -> RouteReport:
    """The daily order job: fail if any data line has fewer than eleven
    fields (naming it, before writing anything); otherwise clean, route and
    append delivered and other records, and report the three counts.  A missing
    ``database`` is created at ``location`` once the lines are known to be good."""
    data = data_lines(lines)
    bad = _first_short_line(data)
    if bad:
        r = bad[0]
        raise ShortLineError(f"{r.file_name} line {r.line_no} has fewer than {MIN_ORDER_FIELDS} fields: {r.value!r}")
    if database:
        ensure_namespace(spark, database, location)
    counts = write_routed(spark, _routed(data, quarantine=False), base,
                          {"delivered": delivered_table, "other": other_table})
    rep = RouteReport(counts["delivered"] + counts["other"], counts["delivered"], counts["other"])
    for label in rep.labels():
        log.info(label)
    return rep


def route_with_quarantine(spark: SparkSession, lines: DataFrame, delivered_table: str, other_table: str,
                          quarantine_table: str, base: str) -> RouteReport:
    """Like ``clean_and_route`` but short and blank lines go to a quarantine
    table with file name, line number and raw text instead of failing."""
    counts = write_routed(spark, _routed(data_lines(lines), quarantine=True), base,
                          {"delivered": delivered_table, "other": other_table,
                           "quarantine": quarantine_table})
    rep = RouteReport(counts["delivered"] + counts["other"], counts["delivered"], counts["other"],
                      counts["quarantine"])
    for label in rep.labels():
        log.info(label)
    return rep


def read_routed(spark: SparkSession, base: str) -> DataFrame:
    """Everything ``write_routed`` wrote under ``base``, with its route."""
    return spark.read.parquet(base).select(*ROUTED_COLUMNS)



# Audited ingest ------------------------------------------------------------------------

def ingest_audit(data: DataFrame, files: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One audit row per listed file (files without data lines get zeros)."""
    tagged = validate_name_lines(data)
    per_file = tagged.groupBy("file_name").agg(
        F.count_if("accepted").alias("inserts"), F.count_if(~F.col("accepted")).alias("rejects"))
    return (files.select("file_name").join(per_file, "file_name", "left")
            .select(F.col("file_name").alias("filename"),
                    F.coalesce("inserts", F.lit(0)).cast("bigint").alias("inserts"),
                    F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"))
            .withColumn("total", F.col("inserts") + F.col("rejects"))
            .withColumn("date_inserted", F.lit(run_ts).cast("timestamp")))


def audited_ingest(spark: SparkSession, lines: DataFrame, files: DataFrame, table: str,
                   rejects_table: str, audit_table: str, source_root: str, archive_root: str,
                   run_ts: dt.datetime, work_dir: str, delete_source: bool = False) -> DataFrame:
    """Validate landed name files, load accepted rows, keep rejects, then
    audit, then archive.

    Order matters: audit rows are appended only after the load succeeded,
    and files are copied byte for byte under ``archive/`` only after the
    audit.  Sources stay in place unless ``delete_source`` is set, in which
    case a source is removed only after its copy has the same size.
    Returns the manifest of the archive copies.
    """
    data = data_lines(lines).join(files.select("file_name"), "file_name", "left_semi")
    tagged = validate_name_lines(data)
    ensure_table(spark, table, schemas.NAMES)
    append(tagged.where("accepted").select("name", "gender", "count"), table, schemas.NAMES)
    append(tagged.where(~F.col("accepted")).select("file_name", "line_no", F.col("value").alias("raw"), "reason"),
           rejects_table)
    ensure_table(spark, audit_table, schemas.AUDIT)
    append(ingest_audit(data, files, run_ts), audit_table, schemas.AUDIT)
    plan = archive_plan(files, source_root, archive_root)
    return copy_files(spark, plan, fs.join(work_dir, "archive-manifest"), delete_source=delete_source)


def archive_plan(files: DataFrame, source_root: str, archive_root: str) -> DataFrame:
    """Copy plan for listed files: ``archive/<file_name>`` under ``archive_root``."""
    return files.select(
        F.col("file_name").alias("source"),
        F.concat(F.lit("archive/"), "file_name").alias("destination"),
        F.concat(F.lit(source_root.rstrip("/") + "/"), "file_name").alias("source_path"),
        F.concat(F.lit(archive_root.rstrip("/") + "/archive/"), "file_name").alias("destination_path"))


def archive_files(spark: SparkSession, files: DataFrame, source_root: str, archive_root: str,
                  manifest_path: str) -> DataFrame:
    """Copy every listed file byte for byte under ``archive/`` and return the
    manifest (source, destination, bytes).  Rerunning gives the same archive."""
    return copy_files(spark, archive_plan(files, source_root, archive_root), manifest_path)


# Exports -------------------------------------------------------------------------------

def export_table(spark: SparkSession, df: DataFrame, path: str,
                 header: list[str] | None = None) -> DataFrame:
    """Export every row as CSV shards with a header, and read them back with
    the table's schema.  ``header`` relabels the columns (same length)."""
    write_csv(df, path, header=header)
    back = read_csv(spark, path, df.toDF(*header).schema if header else df.schema)
    return back.toDF(*df.columns) if header else back


def export_requests_since(spark: SparkSession, df: DataFrame, cutoff, root: str,
                          run_ts: dt.datetime, ts_col: str = "created_date") -> DataFrame:
    """Export rows created at or after ``cutoff`` to a new run-stamped folder
    (failing if it exists) and read the export back."""
    path = export_since(df, ts_col, cutoff, root, run_ts)
    return read_csv(spark, path, df.schema)


def export_changed_requests(spark: SparkSession, feed: DataFrame, since, root: str, run_ts: dt.datetime) -> DataFrame:
    """Write the requests that are new or changed since ``since`` to a new
    run-stamped Parquet folder (failing if it exists) and read them back."""
    path = fs.join(root, "changed_requests_" + run_stamp(run_ts))
    changed_requests(feed, since).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Upserts -------------------------------------------------------------------------------

def upsert_name_counts(spark: SparkSession, target_table: str, lines: DataFrame, files: DataFrame,
                       base_location: str) -> DataFrame:
    """Merge accepted rows of name files into the name table by (name,
    gender, year); the latest-arriving file wins (ties: larger file name),
    then the last line within it.  Target keys not found in files keep one
    row; target rows with a null gender stay as they are.  The merged
    content replaces the table in one metadata commit, and a rerun on the
    same input gives the same table."""
    incoming = (accepted_rows(data_lines(lines))
                .join(files.select("file_name", "arrived_at"), "file_name")
                .withColumn("year", year_from_file_name("file_name")))
    newest = incoming.groupBy("name", "gender", "year").agg(
        F.max_by("count", F.struct("arrived_at", "file_name", "line_no")).alias("count"))
    target = spark.table(target_table).select("name", "gender", "count", "year")
    keyed = target.where(F.col("gender").isNotNull())
    kept = (keyed.join(newest.select("name", "gender", "year"), ["name", "gender", "year"], "left_anti")
            .dropDuplicates(["name", "gender", "year"]))
    merged = (newest.select("name", "gender", "count", "year")
              .unionByName(kept).unionByName(target.where(F.col("gender").isNull())))
    replace_atomically(spark, merged, target_table, base_location)
    return spark.table(target_table)


STATE_BUCKETS = 16


def _state_bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_request_batch(spark: SparkSession, state_table: str, batch: DataFrame, base_location: str,
                        buckets: int = STATE_BUCKETS) -> None:
    """Merge one feed batch into the current-state table: a row replaces the
    stored row of its request only if it was written later.

    The state is partitioned into hash buckets of the request id.  A batch
    reads and rewrites only the buckets it touches: the merged rows of those
    buckets are written to a fresh folder, and each bucket's partition is
    then pointed at its new folder, one atomic catalog update per bucket.
    Latest-wins is idempotent, so merging a batch again changes nothing and
    re-merging after a stop between bucket swaps completes the merge.
    """
    cols = list(schemas.REQUEST_COLUMNS)
    incoming = batch.select(*cols).withColumn("bucket", _state_bucket("unique_key", buckets))
    if not spark.catalog.tableExists(state_table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.select(*cols).schema.fields)
        spark.sql(f"CREATE TABLE {state_table} ({ddl}, bucket INT) USING parquet PARTITIONED BY (bucket) "
                  f"LOCATION '{fs.join(base_location, 'initial')}'")
    # The touched bucket ids: at most ``buckets`` small integers.
    touched = sorted(r.bucket for r in incoming.select("bucket").distinct().collect())
    if not touched:
        return
    current = spark.table(state_table).where(F.col("bucket").isin(touched)).select(*cols, "bucket")
    merged = latest_by_key(current.unionByName(incoming), ["unique_key"], ["last_updat_date"])
    # Few files per bucket: without this, every task would write one into each.
    merged = merged.hint("rebalance", "bucket")
    version = fs.join(base_location, f"version-{uuid.uuid4().hex[:12]}")
    merged.write.mode("errorifexists").partitionBy("bucket").parquet(version)
    existing = {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {state_table}").collect()}
    new = [b for b in touched if b not in existing]
    if new:
        specs = " ".join(f"PARTITION (bucket = {b}) LOCATION '{fs.join(version, f'bucket={b}')}'" for b in new)
        spark.sql(f"ALTER TABLE {state_table} ADD IF NOT EXISTS {specs}")
    for b in touched:
        if b in existing:
            spark.sql(f"ALTER TABLE {state_table} PARTITION (bucket = {b}) "
                      f"SET LOCATION '{fs.join(version, f'bucket={b}')}'")
    spark.catalog.refreshTable(state_table)


def feed_batches(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Cut a feed read from files into ``batches`` consecutive parts of equal length, in
    feed order (position in its files).  A part may span files."""
    ordered = feed.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One number per file.
    sizes = sorted((r._file, r.n) for r in ordered.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect())
    step = max(1, -(-sum(n for _, n in sizes) // batches))
    parts, before = [[] for _ in range(batches)], 0
    for file, n in sizes:
        for b in range(before // step, (before + n - 1) // step + 1):
            parts[b].append((file, max(0, b * step - before), min(n, (b + 1) * step - before), n))
        before += n
    cut = []
    for part in filter(None, parts):
        # Files that lie wholly in the part need no look at positions.
        wanted = F.col("_file").isin([file for file, start, end, n in part if end - start == n])
        for file, start, end, n in part:
            if end - start < n:
                wanted |= (F.col("_file") == file) & (F.col("_row") >= start) & (F.col("_row") < end)
        cut.append(ordered.where(wanted).drop("_file", "_row"))
    return cut


def upsert_request_states(spark: SparkSession, feed: DataFrame, state_table: str, base_location: str,
                          batches: int = 4) -> DataFrame:
    """Merge the feed in ``batches`` consecutive batches, in feed order, however many files it has."""
    for batch in feed_batches(feed, batches):
        merge_request_batch(spark, state_table, batch, base_location)
    return spark.table(state_table).select(*schemas.REQUEST_COLUMNS)


# Requests quarantine -------------------------------------------------------------------

def quarantine_requests(feed: DataFrame, clean_table: str) -> DataFrame:
    """Append usable feed rows unchanged to a clean table and return the
    others with the first reason that applies."""
    from landwise.plans.requests import invalid_requests, valid_requests

    append(valid_requests(feed), clean_table)
    return invalid_requests(feed)


# Resumable ingest ----------------------------------------------------------------------

def resumable_ingest(spark: SparkSession, lines: DataFrame, files: DataFrame, out_dir: str,
                     run_ts: dt.datetime, table: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest name files in arrival order (ties by file name) so that a stop
    at any moment followed by any number of restarts ends in the same state
    as one uninterrupted run.

    A run takes all files that have no audit row yet, or the ``max_files``
    earliest of them, in one pass.  It writes the accepted rows first, in a
    folder per source file, so that a file that was stopped in between replaces
    its earlier output instead of repeating it.  The audit rows come last: a file
    with an audit row is done and never touched again.  ``table`` exposes the
    accepted rows as name, gender and count.  Returns the audit as it stands.
    """
    accepted_path, audit_path = fs.join(out_dir, "accepted"), fs.join(out_dir, "audit")
    waiting = files.select("file_name", "arrived_at")
    if fs.exists(audit_path):
        audited = spark.read.schema(schemas.AUDIT).parquet(audit_path)
        waiting = waiting.join(audited.select(F.col("filename").alias("file_name")), "file_name", "left_anti")
    if max_files is not None:
        waiting = waiting.orderBy("arrived_at", "file_name").limit(max_files)
    # Stored, so that both writes below see the same files and know how few they are.
    waiting_path = new_run_dir(spark, "waiting-files")
    waiting.select("file_name").write.parquet(waiting_path)
    waiting = spark.read.parquet(waiting_path)
    data = data_lines(lines).join(waiting, "file_name", "left_semi")
    (validate_name_lines(data).where("accepted").select("name", "gender", "count", F.col("file_name").alias("source_file"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(accepted_path))
    ingest_audit(data, waiting, run_ts).write.mode("append").parquet(audit_path)
    if table:
        ensure_external(spark, table, schemas.NAMES, accepted_path)
        spark.catalog.refreshTable(table)
    return spark.read.schema(schemas.AUDIT).parquet(audit_path)


# Scheduled extract with a saved high-water mark ----------------------------------------------

def scheduled_extract(spark: SparkSession, feed: DataFrame, state_dir: str, export_root: str,
                      as_of: dt.datetime, run_ts: dt.datetime, ts_col: str = "created_date") -> str | None:
    """Export rows created after the saved high-water mark and up to ``as_of``.

    The window (mark, as_of] is recorded as pending before the export and
    the mark is advanced to ``as_of`` only after the export committed, so a
    stop at any point is resumed by the next run: a pending window whose
    export completed is committed without exporting again; otherwise it is
    exported again to a new folder (an incomplete folder has no _SUCCESS
    marker).  Rows that arrive after their window was exported with an
    older creation time are not picked up; a feed with late rows should
    extract by arrival time instead.  Returns the export folder, or None
    when the window is empty.
    """
    import json

    state_file = fs.join(state_dir, "high_water_mark.json")
    state = json.loads(fs.read_text(state_file) or "{}")
    pending = state.get("pending")
    if pending and fs.exists(fs.join(pending["folder"], "_SUCCESS")):
        state = {"mark": pending["to"]}
        fs.write_text_atomic(state_file, json.dumps(state))
    mark = state.get("mark")
    upper = as_of.astimezone(dt.timezone.utc).isoformat() if as_of.tzinfo else as_of.isoformat()
    if mark is not None and upper <= mark:
        return None
    from landwise.sinks.files import run_stamp
    folder = fs.join(export_root, "extracted_data_" + run_stamp(run_ts))
    fs.write_text_atomic(state_file, json.dumps({"mark": mark, "pending": {"to": upper, "folder": folder}}))
    cond = F.col(ts_col) <= F.lit(upper).cast("timestamp")
    if mark is not None:
        cond = cond & (F.col(ts_col) > F.lit(mark).cast("timestamp"))
    write_csv(feed.where(cond), folder)
    fs.write_text_atomic(state_file, json.dumps({"mark": upper}))
    return folder


# Runs over a table folder ----------------------------------------------------------------
#
# Each run works in a fresh folder under the shared folder with its own
# database, and returns what it wrote, read back.

# Cutoff of the since-last-extract request export: 2021-01-01 01:01:01 UTC.
LAST_EXTRACT_CUTOFF = dt.datetime(2021, 1, 1, 1, 1, 1, tzinfo=dt.timezone.utc)


def _run_space(spark: SparkSession, label: str) -> tuple[str, str]:
    run_dir = new_run_dir(spark, label)
    database = f"landwise_{label}_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, database, fs.join(run_dir, "warehouse"))
    return run_dir, database


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def preview_table_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import name_counts
    return preview(spark, name_counts(spark, root), 10)


def copy_and_total_names_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import name_counts
    _, db = _run_space(spark, "copy_total")
    copy_and_total(spark, name_counts(spark, root), f"{db}.copied_table", f"{db}.aggregated_table")
    return spark.table(f"{db}.aggregated_table")


def clean_and_route_orders_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import food_order_lines
    run_dir, db = new_run_dir(spark, "route"), f"landwise_route_{uuid.uuid4().hex[:8]}"
    base = fs.join(run_dir, "routed")
    clean_and_route(spark, food_order_lines(spark, root), f"{db}.delivered_orders",
                    f"{db}.other_status_orders", base, db, fs.join(run_dir, "warehouse"))
    return read_routed(spark, base).select(*schemas.ORDER_COLUMNS, "route")


def route_orders_with_quarantine_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import food_order_lines
    run_dir, db = _run_space(spark, "quarantine_route")
    base = fs.join(run_dir, "routed")
    route_with_quarantine(spark, food_order_lines(spark, root), f"{db}.delivered_orders",
                          f"{db}.other_status_orders", f"{db}.quarantined_lines", base)
    return read_routed(spark, base)


def load_name_files_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import landing_files, name_file_lines
    run_dir, db = _run_space(spark, "load_names")
    files = landing_files(spark, root).where(F.col("kind") == "names")
    report = load_name_files(spark, name_file_lines(spark, root), files, f"{db}.names")
    return report.files


def export_table_csv_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import service_requests
    run_dir = new_run_dir(spark, "export")
    return export_table(spark, service_requests(spark, root), fs.join(run_dir, "requests"))


def export_requests_since_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import service_requests
    run_dir = new_run_dir(spark, "export_since")
    return export_requests_since(spark, service_requests(spark, root), F.lit(LAST_EXTRACT_CUTOFF),
                                 run_dir, _utc_now())


def changed_requests_since_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import service_requests
    return export_changed_requests(spark, service_requests(spark, root), F.lit(LAST_EXTRACT_CUTOFF),
                                   new_run_dir(spark, "changed_requests"), _utc_now())


def request_status_history_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import service_requests
    _, db = _run_space(spark, "status_history")
    append(request_status_history(service_requests(spark, root)), f"{db}.request_status_history")
    return spark.table(f"{db}.request_status_history")


def load_request_files_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import read_table
    run_dir, db = _run_space(spark, "load_requests")
    return load_request_files(spark, read_table(spark, root, "request_file_lines"), f"{db}.requests", run_dir).rows


def upsert_name_counts_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import landing_files, name_counts, name_file_lines
    run_dir, db = _run_space(spark, "upsert_names")
    table = f"{db}.name_counts"
    replace_atomically(spark, name_counts(spark, root), table, fs.join(run_dir, "name_counts"))
    files = landing_files(spark, root).where(F.col("kind") == "names")
    return upsert_name_counts(spark, table, name_file_lines(spark, root), files,
                              fs.join(run_dir, "name_counts"))


def upsert_request_states_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import table_path
    run_dir, db = _run_space(spark, "upsert_requests")
    feed = spark.read.parquet(table_path(root, "service_requests"))
    return upsert_request_states(spark, feed, f"{db}.request_state", fs.join(run_dir, "request_state"))


def quarantine_invalid_requests_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import service_requests
    _, db = _run_space(spark, "request_quarantine")
    return quarantine_requests(service_requests(spark, root), f"{db}.clean_requests")


def resumable_name_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    from landwise.sources.tables import landing_files, name_file_lines
    run_dir, db = _run_space(spark, "resumable_ingest")
    files = landing_files(spark, root).where(F.col("kind") == "names")
    audit = resumable_ingest(spark, name_file_lines(spark, root), files, run_dir, _utc_now(), f"{db}.names")
    return audit.select("filename", "inserts", "rejects", "total")


def checkpointed_request_extract_run(spark: SparkSession, root: str, runs: int = 6) -> DataFrame:
    """Extract the feed on a schedule of ``runs`` evenly spaced run times
    across its creation span; returns every export read back, with the
    export folder of each row."""
    from landwise.sources.tables import service_requests
    run_dir = new_run_dir(spark, "scheduled_extract")
    feed = service_requests(spark, root)
    span = feed.agg(F.unix_micros(F.min("created_date")).alias("lo"),
                    F.unix_micros(F.max("created_date")).alias("hi")).first()
    if span.lo is None:
        return spark.createDataFrame([], feed.schema).withColumn("extract", F.lit(None).cast("string"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo = epoch + dt.timedelta(microseconds=span.lo)
    hi = epoch + dt.timedelta(microseconds=span.hi)
    step = (hi - lo) / runs
    folders = []
    for i in range(1, runs + 1):
        as_of = hi if i == runs else lo + step * i
        folder = scheduled_extract(spark, feed, fs.join(run_dir, "state"), fs.join(run_dir, "exports"),
                                   as_of, _utc_now())
        if folder:
            folders.append(folder)
    out = None
    for folder in folders:
        part = read_csv(spark, folder, feed.schema).withColumn("extract", F.lit(folder.rsplit("/", 1)[-1]))
        out = part if out is None else out.unionByName(part)
    return out
