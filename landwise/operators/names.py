"""Validation of yearly name-file lines (``name,gender,count``).

Ingest rule: split on every comma with empty fields kept; a line is accepted
when it has at least three fields, non-empty name and gender, and a count
that is a strict 64-bit integer (outer ASCII spaces ignored, optional sign,
ASCII digits).  Extra fields are ignored and nothing is trimmed or
case-folded, so 'Nan', 'Null' and 'None' stay names.  Blank lines fail.

Load rule (whole-file loads): blank lines are skipped; every other line must
have exactly three fields, a non-empty name and an empty or strict-integer
count; empty gender or count load as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landwise.functions.text import field, is_strict_bigint, split_fields, strict_bigint

REASON_FIELDS = "fewer than 3 fields"
REASON_NAME = "empty name"
REASON_GENDER = "empty gender"
REASON_COUNT = "count is not a 64-bit integer"


def ingest_exprs(value: Column | str = "value") -> dict[str, Column]:
    value = F.col(value) if isinstance(value, str) else value
    f = split_fields(value)
    name, gender, count = field(f, 0), field(f, 1), field(f, 2)
    reason = (
        F.when(F.size(f) < 3, F.lit(REASON_FIELDS))
        .when(name == "", F.lit(REASON_NAME))
        .when(gender == "", F.lit(REASON_GENDER))
        .when(~is_strict_bigint(count), F.lit(REASON_COUNT))
    )
    return {
        "name": name,
        "gender": gender,
        "count": strict_bigint(count),
        "reason": reason,
        "accepted": reason.isNull(),
    }


def validate_name_lines(data: DataFrame) -> DataFrame:
    """Tag each data line: ``accepted``, ``reason`` (null when accepted) and the
    typed ``name``, ``gender``, ``count`` (null when rejected)."""
    e = ingest_exprs("value")
    return data.select(
        "*",
        e["accepted"].alias("accepted"),
        e["reason"].alias("reason"),
        F.when(e["accepted"], e["name"]).alias("name"),
        F.when(e["accepted"], e["gender"]).alias("gender"),
        F.when(e["accepted"], e["count"]).alias("count"),
    )


def accepted_rows(data: DataFrame) -> DataFrame:
    e = ingest_exprs("value")
    return data.where(e["accepted"]).select(
        "file_name", "line_no", e["name"].alias("name"), e["gender"].alias("gender"),
        e["count"].alias("count"))


def rejected_rows(data: DataFrame) -> DataFrame:
    e = ingest_exprs("value")
    return data.where(~e["accepted"]).select(
        "file_name", "line_no", F.col("value").alias("raw"), e["reason"].alias("reason"))


def load_exprs(value: Column | str = "value") -> dict[str, Column]:
    """Strict whole-file load rule; see the module docstring."""
    value = F.col(value) if isinstance(value, str) else value
    f = split_fields(value)
    name, gender, count = field(f, 0), field(f, 1), field(f, 2)
    blank = value == ""
    valid = (F.size(f) == 3) & (name != "") & ((count == "") | is_strict_bigint(count))
    return {
        "blank": blank,
        "valid": blank | valid,
        "name": name,
        "gender": F.when(gender != "", gender),
        "count": F.when(count != "", strict_bigint(count)),
    }


def ingest_counts(data: DataFrame) -> DataFrame:
    """One row: inserted and rejected data lines and their total."""
    e = ingest_exprs("value")
    return data.agg(F.count_if(e["accepted"]).alias("inserted"),
                    F.count_if(~e["accepted"]).alias("rejected")
                    ).withColumn("total", F.col("inserted") + F.col("rejected"))
