"""File sinks: lossless CSV extracts and byte-exact distributed file copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landwise.sinks import fs

# CSV options that make an export read back to the same rows: RFC 4180 quote
# doubling, no trimming, microsecond ISO timestamps with offset, LF line ends
# and an explicit null marker, so null and the empty string stay distinct.
# A text that is itself the marker gets one more backslash in the file, which
# reading takes away again.
NULL_MARKER = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _strings(df: DataFrame, pattern: str, change: Callable[[Column], Column]) -> DataFrame:
    """Change the values of string columns that match ``pattern``."""
    return df.select(*[
        F.when(df[f"`{f.name}`"].rlike(pattern), change(df[f"`{f.name}`"])).otherwise(df[f"`{f.name}`"]).alias(f.name)
        if isinstance(f.dataType, T.StringType) else df[f"`{f.name}`"] for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None,
              mode: str = "errorifexists") -> None:
    """Write CSV shards, each starting with a header line.  ``header``
    overrides the column labels and must name every column."""
    if header is not None:
        if len(header) != len(df.columns):
            raise ValueError(f"header has {len(header)} labels for {len(df.columns)} columns")
        df = df.toDF(*header)
    df = _strings(df, r"^\\+N\z", lambda c: F.concat(F.lit("\\"), c))
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the writer's options and the table's schema."""
    stored = (spark.read.schema(schema).options(**CSV_OPTIONS)
              .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return _strings(stored, r"^\\{2,}N\z", lambda c: F.substring(c, F.lit(2), F.length(c)))


def run_stamp(run_ts: dt.datetime) -> str:
    """yyyyMMddTHHmmssSSSSSS in UTC; no colons, which break Hadoop paths."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y%m%dT%H%M%S%f")


def export_since(df: DataFrame, ts_col: str, cutoff, root: str, run_ts: dt.datetime,
                 prefix: str = "extracted_data_") -> str:
    """Write rows with ``ts_col >= cutoff`` (inclusive; nulls dropped) to a new
    run-stamped folder under ``root``; fails if that folder exists.  The
    filter is a plain comparison, so it reaches the Parquet scan."""
    path = fs.join(root, prefix + run_stamp(run_ts))
    write_csv(df.where(F.col(ts_col) >= cutoff), path, mode="errorifexists")
    return path


# Distributed byte-exact copies ----------------------------------------------------------

COPY_CHUNK = 8 << 20

MANIFEST = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


def _copy_one(src: str, dst: str) -> int:
    """Stream one file in chunks to a temporary sibling, then rename it into
    place: a reader never sees a partial copy under the final name, and a
    retried task simply copies again."""
    import os

    sfs, sp = fs.resolve(src)
    dfs, dp = fs.resolve(dst)
    parent = dp.rsplit("/", 1)[0]
    dfs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.copying-{os.urandom(8).hex()}"
    n = 0
    with sfs.open_input_stream(sp) as inp, dfs.open_output_stream(tmp) as out:
        while True:
            chunk = inp.read(COPY_CHUNK)
            if not chunk:
                break
            out.write(chunk)
            n += len(chunk)
    dfs.move(tmp, dp)
    return n


def _remove_if_copied(src: str, dst: str, n: int) -> None:
    sfs, sp = fs.resolve(src)
    dfs, dp = fs.resolve(dst)
    if sfs.get_file_info(sp).size == dfs.get_file_info(dp).size == n:
        sfs.delete_file(sp)


def _copier(delete_source: bool):
    def copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sizes = []
            for s, d in zip(pdf["source_path"], pdf["destination_path"]):
                n = _copy_one(s, d)
                if delete_source:
                    _remove_if_copied(s, d, n)
                sizes.append(n)
            yield pd.DataFrame({"source": pdf["source"], "destination": pdf["destination"],
                                "bytes": pd.Series(sizes, dtype="int64")})
    return copy_batches


def copy_files(spark: SparkSession, plan: DataFrame, manifest_path: str,
               max_tasks: int | None = None, delete_source: bool = False) -> DataFrame:
    """Copy files on the executors and return the manifest.

    ``plan`` has source, destination (labels kept in the manifest) and
    source_path, destination_path (full URIs).  Files are spread over tasks
    by hash of the source; each task streams its files in fixed-size chunks,
    so memory use does not depend on file size.  The manifest is written to
    ``manifest_path`` in the same job, which is what triggers the copies,
    and then read back.  With ``delete_source`` a source is removed only
    after its copy is in place with the same size.
    """
    n_files = plan.count()
    parallelism = spark.sparkContext.defaultParallelism
    tasks = max(1, min(n_files, max_tasks or parallelism * 4))
    spread = plan.repartition(tasks, "source")
    spread.mapInPandas(_copier(delete_source), MANIFEST).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)
