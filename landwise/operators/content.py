"""File content identity from line tables: fingerprints and re-deliveries.

A file's content is its number of lines and the value at every line number.
Two independent 64-bit hashes of (line_no, value), combined with XOR (order
free, so no per-file sort), plus the kind and line count, group files that
are candidates for equal content.  Each candidate group is then verified
line by line in one more pass, so a hash collision can never mark different
content as a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprints(lines: DataFrame) -> DataFrame:
    """Per (kind, file_name): lines, h1, h2.  ``lines`` carries a kind column."""
    return lines.groupBy("kind", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64(F.lit("a"), "line_no", "value")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("b"), "value", "line_no")).alias("h2"),
    )


def redelivered_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(file_name, original) for every file whose content repeats an
    earlier-arrived file (ties: smaller file name).  Files with at most one
    line are left out.  ``lines`` has kind, file_name, line_no, value;
    ``files`` has file_name and arrived_at."""
    from landwise.session import ensure_checkpoint_dir

    # One small row per file, used several times below: computed once.
    ensure_checkpoint_dir(lines.sparkSession)
    fp = (fingerprints(lines).where(F.col("lines") > 1)
          .join(files.select("file_name", "arrived_at"), "file_name")).checkpoint()
    group = ["kind", "lines", "h1", "h2"]
    originals = fp.groupBy(*group).agg(
        F.min(F.struct("arrived_at", "file_name")).alias("_o"), F.count(F.lit(1)).alias("_n"))
    candidates = (fp.join(originals.where(F.col("_n") > 1), group)
                  .where(F.col("file_name") != F.col("_o.file_name"))
                  .select("kind", "file_name", F.col("_o.file_name").alias("original"), "lines"))
    # Verify with one scan: gather the lines of every file of a candidate
    # group (its copies and its original), then per (group, line_no) all
    # files must hold the line with one and the same value.  A group that
    # fails (only possible after a hash collision) marks no copies, so a
    # file is never skipped as a copy unless its content was compared.
    members = (candidates.select("kind", "file_name", "original")
               .unionByName(candidates.select("kind", F.col("original").alias("file_name"), "original"))
               .distinct())
    size = members.groupBy("kind", "original").agg(F.count(F.lit(1)).alias("_files"))
    per_line = (lines.join(members, ["kind", "file_name"])
                .groupBy("kind", "original", "line_no")
                .agg(F.count(F.lit(1)).alias("_n"), (F.min("value") == F.max("value")).alias("_same")))
    verified = (per_line.join(size, ["kind", "original"])
                .groupBy("kind", "original")
                .agg(F.count_if(~F.col("_same") | (F.col("_n") != F.col("_files"))).alias("_bad"))
                .where(F.col("_bad") == 0).select("kind", "original"))
    return candidates.join(verified, ["kind", "original"], "left_semi").select("file_name", "original")
