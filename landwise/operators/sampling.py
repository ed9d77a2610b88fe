"""Repeatable weighted samples of bounded size per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_sample(df: DataFrame, group: Sequence[str], weight: str, k: int, seed: int) -> DataFrame:
    """Draw up to ``k`` rows of each group without replacement, each draw picking a
    remaining row with a chance in proportion to its ``weight``.

    Every row waits for a random time, the shorter the heavier it is, and the first
    ``k`` are drawn.  The times come from the row's values, the number of its copy
    and the seed, so the order of rows doesn't matter.  Equal rows are separate rows.
    Rows without a weight above 0 are never drawn.  Spark keeps the first ``k`` rows
    of each task before it shuffles any.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    copies = (df.where(F.col(weight) > 0).groupBy(*columns).agg(F.count("*").alias("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies"))))
    # Hashing skips nulls, so which columns are null is hashed as well.
    code = F.xxhash64(F.lit(seed), "_copy", *columns, *(c.isNull() for c in columns))
    chance = (F.shiftrightunsigned(code, 11) + 0.5) / float(1 << 53)
    first = Window.partitionBy(*group).orderBy("_wait", "_code")
    return (copies.withColumns({"_code": code, "_wait": -F.log(chance) / F.col(weight)})
            .withColumn("_turn", F.row_number().over(first)).where(F.col("_turn") <= k).select(*columns))
