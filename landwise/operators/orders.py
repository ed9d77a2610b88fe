"""Cleaning and routing of daily food-order lines.

A data line is split on every comma (quotes are not special).  Cleaning, in
this order: one trailing ':' is removed from the fifth field (items); the
line is lower-cased; every '?', '%' and '&' is deleted (spaces stay); a field
'1' is appended.  The first twelve fields are then named by
``ORDER_COLUMNS``, so a line with twelve or more fields gives its own twelfth
field as ``new_col``.  Nothing is parsed or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landwise.functions.text import field, split_fields
from landwise.operators.alignment import align_fields, learn_field_words
from landwise.schemas import ORDER_COLUMNS

MIN_ORDER_FIELDS = 11
DELIVERED = "delivered"
# Characters deleted from every field of an order line.
SPECIAL_CHARACTERS = "?%&"


def _fields_from(raw: Column, clean: Column) -> dict[str, Column]:
    out: dict[str, Column] = {"fields": F.size(raw)}
    for i, name in enumerate(ORDER_COLUMNS):
        c = field(clean, i)
        if name == "items":
            # Strip one trailing ':' when the raw field ends with one; the
            # cleaned field then also ends with it.
            c = F.when(F.endswith(field(raw, 4), F.lit(":")),
                       F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)
        elif name == "new_col":
            c = F.when(F.size(raw) >= 12, c).otherwise(F.lit("1"))
        out[name] = c
    return out


def order_field_exprs(value: Column | str = "value") -> dict[str, Column]:
    """Expressions for the twelve cleaned fields plus ``fields`` (raw count)."""
    value = F.col(value) if isinstance(value, str) else value
    return _fields_from(split_fields(value), split_fields(F.translate(F.lower(value), SPECIAL_CHARACTERS, "")))


def split_once(df: DataFrame, keep: tuple[str, ...], value: str = "value") -> DataFrame:
    """Split each line once into raw and cleaned field arrays (``_raw``,
    ``_clean``), behind a one-row generator.

    Without the generator the optimizer pushes later filters on derived
    fields (a parsed date, the status) below the projection and inlines the
    whole-line split into every use, re-splitting the line many times per
    row.  Generator outputs are real attributes, so nothing is inlined past
    them, and field lookups afterwards are cheap array accesses.
    """
    v = F.col(value)
    arrays = df.select(*keep, F.col(value).alias("_line"), split_fields(v).alias("_raw"),
                       split_fields(F.translate(F.lower(v), SPECIAL_CHARACTERS, "")).alias("_clean"))
    cols = [*keep, "_line", "_raw", "_clean"]
    return arrays.select(F.inline(F.array(F.struct(*cols))))


def is_delivered(status: Column | str = "status") -> Column:
    """Exact match after cleaning, no trimming; never null."""
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status == F.lit(DELIVERED), F.lit(False))


def parse_order_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Add the cleaned fields to data lines; short lines get null fields.

    Output: ``keep`` columns, ``raw`` (the line), ``fields``, ``short`` and the
    twelve order columns (null for short lines).
    """
    split = split_once(lines, keep)
    exprs = _fields_from(F.col("_raw"), F.col("_clean"))
    short = exprs["fields"] < MIN_ORDER_FIELDS
    return split.select(
        *keep,
        F.col("_line").alias("raw"),
        exprs["fields"].alias("fields"),
        short.alias("short"),
        *[F.when(~short, exprs[c]).alias(c) for c in ORDER_COLUMNS],
    )


def clean_order_records(data: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Clean records: data lines with at least eleven fields, cleaned and named."""
    split = split_once(data, keep)
    exprs = _fields_from(F.col("_raw"), F.col("_clean"))
    return (split.where(exprs["fields"] >= MIN_ORDER_FIELDS)
            .select(*keep, *[exprs[c].alias(c) for c in ORDER_COLUMNS]))


def route_column(status: Column | str = "status") -> Column:
    return F.when(is_delivered(status), F.lit("delivered")).otherwise(F.lit("other"))


def route_with_quarantine(data: DataFrame) -> DataFrame:
    """Every data line with a route: 'quarantine' for lines under eleven
    fields (blank lines included), else 'delivered' or 'other'."""
    parsed = parse_order_lines(data)
    return parsed.select(
        "file_name", "line_no", "raw", *ORDER_COLUMNS,
        F.when(F.col("short"), F.lit("quarantine")).otherwise(route_column("status")).alias("route"),
    )


def status_counts(records: DataFrame) -> DataFrame:
    """Total, delivered and other counts in one pass, with the daily job's
    printed labels (no space after the colon).  Empty input gives zeros."""
    counts = records.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(is_delivered("status")).alias("delivered_count"),
    ).withColumn("other_count", F.col("total_count") - F.col("delivered_count"))
    return counts.select(
        "total_count", "delivered_count", "other_count",
        F.concat(F.lit("Total Count:"), F.col("total_count").cast("string")).alias("total_label"),
        F.concat(F.lit("Delivered count:"), F.col("delivered_count").cast("string")).alias("delivered_label"),
        F.concat(F.lit("Others count:"), F.col("other_count").cast("string")).alias("other_label"),
    )


def repair_shifted_lines(data: DataFrame) -> DataFrame:
    """The eleven fields of every order line with their own texts, where a comma
    inside a field or a missing rating has shifted the later ones."""
    fields = ORDER_COLUMNS[:MIN_ORDER_FIELDS]
    rating = F.get("parts", F.lit(fields.index("ratings")))
    words = learn_field_words(data, fields, optional=["ratings"], trusted=rating.rlike(r"^\s*[0-9.]+\s*$"))
    return align_fields(data, words)
