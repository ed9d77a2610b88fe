"""Exact order statistics per group without gathering a group in one task.

``percentile_approx`` gives, per group, values whose rank is off by at most
n / accuracy.  Two such values bracket the exact target rank; counting the
rows below the bracket and ranking only the rows inside it (about
4n / accuracy rows per group) yields the exact value.  A group whose bracket
check fails (it cannot with the documented error bound, but the check is
cheap) is solved again over its full value range, so the result is always
exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def _pick(df: DataFrame, group: Sequence[str], value: str, bounds: DataFrame) -> DataFrame:
    """Given per-group (_k, _lo, _hi), return the _k-th smallest value or
    a flag that the bracket missed it."""
    j = df.join(bounds, list(group))
    lo_ok = F.col("_lo").isNull() | (F.col(value) >= F.col("_lo"))
    hi_ok = F.col("_hi").isNull() | (F.col(value) <= F.col("_hi"))
    below = (j.where(F.col("_lo").isNotNull() & (F.col(value) < F.col("_lo")))
             .groupBy(*group).agg(F.count(F.lit(1)).alias("_below")))
    inside = j.where(lo_ok & hi_ok).select(*group, value, "_k")
    counts = inside.groupBy(*group).agg(F.count(F.lit(1)).alias("_inside"))
    w = Window.partitionBy(*group).orderBy(F.col(value))
    ranked = (inside.join(below, list(group), "left")
              .withColumn("_below", F.coalesce("_below", F.lit(0)))
              .withColumn("_pos", F.row_number().over(w) + F.col("_below")))
    hits = ranked.where(F.col("_pos") == F.col("_k")).select(*group, F.col(value).alias("_value"))
    return bounds.join(counts, list(group), "left").join(hits, list(group), "left")


def exact_lower_quantile(df: DataFrame, group: Sequence[str], value: str, q: float,
                         out: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group, the value at position ceil(q * n) of the ascending order
    (the lower median for q = 0.5).  Null values are ignored."""
    from landwise.session import ensure_checkpoint_dir

    # The algorithm reads its input several times: materialize the two
    # needed columns once in the shared checkpoint folder so the upstream
    # plan (a scan and aggregation) runs once, and retries read the copy.
    ensure_checkpoint_dir(df.sparkSession)
    data = df.where(F.col(value).isNotNull()).select(*group, value).checkpoint()
    eps = 2.0 / accuracy
    lo_q, hi_q = q - eps, q + eps
    stats = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(lo_q, 0.0), min(hi_q, 1.0)], accuracy).alias("_b"),
    )
    bounds = stats.select(
        *group,
        F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1)).cast("long").alias("_k"),
        (F.col("_b")[0] if lo_q > 0 else F.lit(None).cast("double")).alias("_lo"),
        (F.col("_b")[1] if hi_q < 1 else F.lit(None).cast("double")).alias("_hi"),
    )
    first = _pick(data, group, value, bounds)
    solved = first.where(F.col("_value").isNotNull()).select(*group, F.col("_value").alias(out))
    missed = first.where(F.col("_value").isNull()).select(
        *group, "_k", F.lit(None).cast("double").alias("_lo"), F.lit(None).cast("double").alias("_hi"))
    retry = _pick(data.join(missed.select(*group), list(group), "left_semi"), group, value, missed)
    return solved.unionByName(retry.select(*group, F.col("_value").alias(out)))
