"""Pick one row per key by an ordering, with a single aggregation.

``max_by``/``min_by`` over a struct of the wanted columns are declarative
aggregates, so Spark combines them map-side before the shuffle: a key that
holds a third of all rows costs one row per map task, never a whole group in
one task, which a ``row_number`` window would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> Column:
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return parts[0] if len(parts) == 1 else F.struct(*parts)


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """For each key, the row with the greatest ``order`` value; columns unchanged."""
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*rest), _order(order)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def earliest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """For each key, the row with the smallest ``order`` value; columns unchanged."""
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*rest), _order(order)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
