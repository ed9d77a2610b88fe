"""Pairs of texts that differ by one character.

Two texts of equal length differ by one replaced character if they are equal once
the character at the same place is taken out of both.  A shorter text differs from
a longer one by one missing character if taking one out of the longer gives it.  So
every text is listed once for each of its characters, without that one, and equal
remainders meet in a join.  Only texts that are variants of each other share a
remainder, so no group holds pairs that don't belong to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landwise.session import new_run_dir


def one_letter_variants(texts: DataFrame, column: str) -> DataFrame:
    """Every pair of different texts that one inserted, removed or replaced character
    (code point) turns into each other, once, as ``first`` < ``second``.

    Null and repeated texts are ignored.  Remainders are joined by their hash, and
    the pairs checked on the texts themselves, so long texts don't multiply."""
    spark = texts.sparkSession
    path = new_run_dir(spark, "variants")
    (texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
     .select(F.monotonically_increasing_id().alias("id"), "text").write.parquet(path))
    stored = spark.read.parquet(path)

    without = F.concat(F.substring("text", F.lit(1), F.col("at") - 1), F.substring("text", F.col("at") + 1, F.length("text")))
    # Taking out any letter of a run of equal ones leaves the same, so the first one stands for all.
    leads = (F.col("at") == 1) | (F.substring("text", F.col("at"), F.lit(1)) != F.substring("text", F.col("at") - 1, F.lit(1)))
    rests = (stored.where("text <> ''").select("id", "text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at"))
             .select("id", "at", leads.alias("leads"), F.xxhash64(without).alias("rest")))
    a, b = rests.alias("a"), rests.alias("b")
    replaced = a.join(b, (F.col("a.at") == F.col("b.at")) & (F.col("a.rest") == F.col("b.rest")) & (F.col("a.id") < F.col("b.id")))
    whole = stored.select(F.col("id").alias("short"), F.xxhash64("text").alias("rest"))
    removed = rests.where("leads").join(whole, "rest")
    pairs = (replaced.select(F.col("a.id").alias("x"), F.col("b.id").alias("y"))
             .unionByName(removed.select(F.col("id").alias("x"), F.col("short").alias("y"))))
    x, y = stored.select(F.col("id").alias("x"), F.col("text").alias("one")), stored.select(F.col("id").alias("y"), F.col("text").alias("other"))
    return (pairs.join(x, "x").join(y, "y").where(F.levenshtein("one", "other", 1) == 1)
            .select(F.least("one", "other").alias("first"), F.greatest("one", "other").alias("second")))
