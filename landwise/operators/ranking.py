"""Competition ranks ("1 + number strictly greater") that survive hot groups.

A window ``rank()`` partitioned by group sorts each whole group in one task;
when one group holds a third of all rows, that task holds a third of the
data.  These operators avoid it:

* ``rank_desc`` ranks every row through the group's histogram of values:
  the distinct (group, value) pairs are far fewer than rows, their running
  counts give each value's rank, and a join brings the rank back.
* ``top_k_with_ties`` first keeps, inside salted sub-groups, the rows whose
  local rank is at most k.  Every row whose global rank is at most k
  survives (its local rank can only be smaller), and any row that survives
  with a global rank above k still sees at least k strictly greater
  survivors, so ranking the survivors gives exact global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def rank_desc(df: DataFrame, group: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + rows in the same group with a strictly greater value."""
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*group).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(*group, value,
                        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return df.join(ranks, [*group, value])


def top_k_with_ties(df: DataFrame, group: Sequence[str], value: str, k: int,
                    salt_of: str, rank_col: str = "rank",
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows whose competition rank within ``group`` is at most ``k`` (ties kept).

    ``salt_of`` names a column that spreads a group's rows over sub-groups
    (for example the row's own key).
    """
    salt = F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salt_buckets)).alias("_salt")
    salted = df.select("*", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc())
    survivors = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k)
    glob = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (survivors.withColumn(rank_col, F.rank().over(glob).cast("int"))
            .where(F.col(rank_col) <= k).drop("_salt", "_local"))
