"""Load CSV files whose columns were renamed, reordered, dropped or added into a typed table."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landwise.operators.column_match import match_columns, plain_name
from landwise.operators.requests import FORMATS
from landwise.sinks import fs
from landwise.sinks.tables import append, ensure_table

# What a value of each type looks like; fractions may have an exponent.
SHAPES = FORMATS | {T.DoubleType(): r"^[+-]?[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?\z"}
# Stands for a quoted empty field while a file is read, as Spark would make it null.
_EMPTY = "\x00empty\x00"


@dataclass
class ChangedFilesReport:
    """``files`` has file, status ('loaded' or 'refused'), reason, and columns, a map
    from the file's columns to those of the table; ``rows`` are those loaded."""

    files: DataFrame
    rows: DataFrame


def _first_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        headers = []
        for file in files["file"]:
            system, path = fs.resolve(file)
            with system.open_input_stream(path) as stream, io.TextIOWrapper(stream, "utf-8-sig", newline="") as text:
                headers.append(next(csv.reader(text), []))
        yield files.assign(header=headers)


def _typed(text: Column, kind: T.DataType) -> Column:
    return F.when(text.rlike(SHAPES[kind]), text.try_cast(kind)) if kind in SHAPES else text


def _read_layout(spark: SparkSession, paths: Sequence[str], layout: int, width: int) -> DataFrame:
    """All records of files with the same header: file, layout, values, and whether one is ``broken``."""
    names = [f"c{i}" for i in range(width)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "_broken"]])
    return (spark.read.schema(schema).options(header="true", multiLine="true", escape='"', emptyValue=_EMPTY, lineSep="\n",
                                              columnNameOfCorruptRecord="_broken").csv(list(paths))
            .select(F.col("_metadata.file_path").alias("file"), F.lit(layout).alias("layout"),
                    F.array(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in names]).alias("values"),
                    F.col("_broken").isNotNull().alias("broken")))


def _compare_values(records: DataFrame, headers: list[list[str]], schema: T.StructType):
    """What ``match_columns`` asks about the values of columns with unknown names."""
    by_name = {plain_name(f.name): f.name for f in schema.fields}
    examples, unknown = [], []
    for layout, header in enumerate(headers):
        known = {by_name[n] for n in map(plain_name, header) if n in by_name}
        for at, name in enumerate(map(plain_name, header)):
            if name in by_name:
                examples.append((layout, at, by_name[name]))
            elif len(known) < len(by_name):
                unknown.append((layout, at, None))
    if not unknown:
        return {}, {}
    wanted = records.sparkSession.createDataFrame(examples + unknown, "layout int, at int, name string")
    values = (records.select("layout", F.posexplode("values").alias("at", "value")).where("value IS NOT NULL")
              .join(wanted, ["layout", "at"]))
    kinds = list({f.dataType for f in schema.fields} & SHAPES.keys())
    wrong = {(r.layout, r.at): {k for i, k in enumerate(kinds) if r[f"k{i}"]} for r in
             values.where("name IS NULL").groupBy("layout", "at")
             .agg(*[F.max(_typed(F.col("value"), k).isNull()).alias(f"k{i}") for i, k in enumerate(kinds)]).collect()}

    # Digits count one by one, letters and blanks as one run.
    shape = F.xxhash64(F.regexp_replace(F.regexp_replace("value", r"[0-9]", "9"), r"[\p{L} ]+", "a"))
    counts = values.groupBy("layout", "at", "name", shape.alias("shape")).agg(F.count("*").alias("n"))
    new, old = counts.where("name IS NULL"), counts.where("name IS NOT NULL").groupBy("name", "shape").agg(F.sum("n").alias("n"))
    new = new.drop("name").join(new.groupBy("layout", "at").agg(F.sum("n").alias("all")), ["layout", "at"])
    old = old.join(old.groupBy("name").agg(F.sum("n").alias("all_old")), "name").withColumnRenamed("n", "n_old")
    common = F.sum(F.least(F.col("n") / F.col("all"), F.col("n_old") / F.col("all_old"))).alias("common")
    alike = {(r.layout, r.at, r.name): r.common for r in new.join(old, "shape").groupBy("layout", "at", "name").agg(common).collect()}
    for name in {name for _, _, name in examples}:
        for layout, at, _ in unknown:
            alike.setdefault((layout, at, name), 0.0)
    return wrong, alike


def load_changed_files(spark: SparkSession, folder: str, table: str, schema: T.StructType, work_dir: str) -> ChangedFilesReport:
    """Append the CSV files under ``folder`` to ``table``, each file as a unit.

    Columns are matched by their names, and where these differ, by likeness of the
    names and of the values to those of files that have the column (see
    ``match_columns``).  A missing column is null, an added one is left out.  Quoted
    fields may span lines; an empty field is null, a quoted one an empty text.
    Files of zero bytes are passed over.
    A file is refused, with the reason, if its columns can't be matched, or if a
    record has too many or too few fields or a value that doesn't fit its column.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    (listed.where("length > 0").select("path", F.col("_metadata.file_path").alias("file")).repartition(spark.sparkContext.defaultParallelism)
     .mapInPandas(_first_records, "path string, file string, header array<string>").write.parquet(fs.join(work_dir, "headers")))
    files = spark.read.parquet(fs.join(work_dir, "headers"))
    layouts = files.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    headers = [r.header for r in layouts]
    for i, r in enumerate(layouts):
        _read_layout(spark, r.paths, i, len(r.header)).write.mode("append").parquet(fs.join(work_dir, "records"))
    ensure_table(spark, table, schema)
    if not layouts:
        none = spark.createDataFrame([], "file string, status string, reason string, columns map<string,string>")
        return ChangedFilesReport(none, spark.createDataFrame([], schema))
    records = spark.read.parquet(fs.join(work_dir, "records"))

    wrong, alike = _compare_values(records, headers, schema)
    kinds = {f.name: f.dataType for f in schema.fields}
    places, matches = {c: {} for c in kinds}, []
    for i, header in enumerate(headers):
        matched, reason = match_columns(header, list(kinds), lambda at, c: kinds[c] not in wrong.get((i, at), ()),
                                        lambda at, c: alike.get((i, at, c)))
        matches.append((header, i, reason, {header[at]: c for at, c in matched.items()}))
        for at, c in matched.items():
            places[c][i] = at

    def text(column: str) -> Column:
        at = places[column]
        pairs = [F.lit(x) for pair in at.items() for x in pair]
        return F.get("values", F.create_map(*pairs)[F.col("layout")]) if at else F.lit(None).cast("string")

    matched = spark.createDataFrame(matches, "header array<string>, layout int, reason string, columns map<string,string>")
    misfits = F.array_compact(F.array(*[F.when(text(c).isNotNull() & _typed(text(c), k).isNull(), F.lit(c))
                                        for c, k in kinds.items() if k in SHAPES]))
    problem = (F.when(F.col("broken"), "a record has too many or too few fields")
               .when(F.size(misfits) > 0, F.concat(F.lit("a value doesn't fit "), F.get(misfits, F.lit(0)))))
    bad = records.groupBy("file").agg(F.min(problem).alias("problem"))
    reason = F.coalesce("reason", "problem")
    (files.join(matched, "header").join(bad, "file", "left")
     .select("file", F.when(reason.isNull(), "loaded").otherwise("refused").alias("status"), reason.alias("reason"), "columns")
     .write.parquet(fs.join(work_dir, "report")))
    report = spark.read.parquet(fs.join(work_dir, "report"))
    rows = (records.join(report.where("status = 'loaded'").select("file"), "file", "left_semi")
            .select(*[_typed(text(c), k).alias(c) for c, k in kinds.items()]))
    append(rows, table, schema)
    return ChangedFilesReport(report, rows)
