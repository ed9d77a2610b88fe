"""Landed files as lines: (file_name, line_no, value), line_no 1-based.

Two representations feed the same operators: a line table that already
carries line numbers, and raw text files read with ``read_text_lines``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landwise.sinks import fs


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line but each file's first (its header), whatever the first line
    holds.  Blank lines, repeats and header-like lines further down stay.
    The predicate is a plain column filter, so it reaches the Parquet scan."""
    return lines.where(F.col("line_no") > 1)


def lines_of_kind(lines_by_kind: dict[str, DataFrame]) -> DataFrame:
    """Union several line tables, tagging each row with its file kind."""
    out = None
    for kind, df in lines_by_kind.items():
        tagged = df.select("file_name", "line_no", "value", F.lit(kind).alias("kind"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def _strip_scheme(c):
    return F.regexp_replace(c, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def raw_text_columns() -> list:
    """Columns a text scan must carry for ``number_lines``."""
    return [F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            "value"]


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as LF-separated lines with exact line
    numbers; ``file_name`` is the path relative to ``root``.  Only LF ends a
    line (a CR stays in the value).  A UTF-8 byte-order mark at the start of
    a file is dropped by the line reader, so it is not part of line 1.
    Zero-byte files produce no lines.  See ``number_lines``."""
    root = _absolute(root)
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
           .select(*raw_text_columns()))
    return number_lines(raw, root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``: ``file_name`` as in ``read_text_lines`` and
    ``arrived_at``, its modification time.  Spark's readers pass over empty
    files, so this asks the file system."""
    found = fs.files_under(root)
    return spark.createDataFrame(found, "file_name string, arrived_at timestamp")


def _absolute(root: str) -> str:
    if "://" not in root and not root.startswith("file:"):
        return os.path.abspath(root)
    return root


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Number the lines of a (static) text scan carrying path, block_start, value.

    Line numbers are computed without sorting or windowing per file, so a
    single huge file is still spread over many tasks: within one input split
    rows keep file order and ``monotonically_increasing_id`` is contiguous,
    so a line's number is its offset inside its split plus the number of
    lines in the earlier splits of the same file.  Only one small row per
    split crosses a shuffle.
    """
    root = _absolute(root)
    raw = raw.withColumn("rid", F.monotonically_increasing_id())
    splits = raw.groupBy("path", "block_start").agg(
        F.min("rid").alias("first_rid"), F.count("*").alias("n"))
    # Lines in the earlier splits of the same file: a running sum over one
    # small row per split.
    w = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    root_path = _strip_scheme(F.lit(root.rstrip("/") + "/"))
    return (
        raw.join(offsets, ["path", "block_start"])
        .select(
            F.substring(_strip_scheme(F.col("path")), F.length(root_path) + 1, 1 << 30).alias("file_name"),
            (F.col("before") + F.col("rid") - F.col("first_rid") + 1).alias("line_no"),
            "value",
        )
    )
