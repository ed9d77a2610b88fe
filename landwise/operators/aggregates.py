"""Keyed totals and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_sum(value: str) -> Column:
    """Sum of non-null values, null when there are none, and an error (not a
    wrapped value) beyond the 64-bit range, whatever the session's ANSI
    setting: ``try_sum`` is null exactly when non-null inputs overflowed.
    Both buffers are fixed-width, so the aggregate stays hash-based."""
    total = F.try_sum(F.col(value).cast("bigint"))
    return (F.when((F.count(value) > 0) & total.isNull(),
                   F.raise_error(F.lit(f"sum of {value} exceeds the 64-bit range")).cast("bigint"))
            .otherwise(total))


def totals_by_key(df: DataFrame, key: str, value: str, out: str = "total_count") -> DataFrame:
    """One row per key value (null its own group) with ``checked_sum``.
    Partial sums are combined map-side, so a hot key costs one row per task."""
    return df.groupBy(key).agg(checked_sum(value).alias(out))
