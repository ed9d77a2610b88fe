"""Mixing sources over the course of training.

Every source has a weight that changes over training time 0 to 1.  The
integral of its weight says how many words it gives in all; inverting the
integral says at which time a given part of them is due.  Documents are laid
end to end in a random order per source, and each gets the time at which its
words are due as its training position.  Sorting by position gives the mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landwise.llm.columns import unused_name
from landwise.session import new_run_dir

BUCKET_DOCUMENTS = 10_000
MAX_REPEATS = 2.0


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sources: DataFrame, total: Column, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words that each source gives.

    ``sources`` has one row per source, with ``source_size`` and the weights
    ``from_weight`` and ``to_weight`` at the start and end of training, between
    which the weight moves evenly.  The sources share ``total`` words by their
    mean weight.  None gives more than ``max_repeats`` times its size; what is
    left over is shared by the others in the same way.
    """
    # Sources reach their limit in the order of limit / weight.  One reaches it
    # if an even share of what those before it leave over is at least its limit.
    weight = (F.col("from_weight") + F.col("to_weight")) / 2
    limit = max_repeats * F.col("source_size")
    rows = sources.withColumns({"_weight": weight, "_limit": limit})
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = rows.withColumn("_left", total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
    rows = rows.withColumn("_shares", F.sum("_weight").over(everything)
                           - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("_full", F.col("_left") * F.col("_weight") >= F.col("_limit") * F.col("_shares"))
    free = F.when(~F.col("_full"), F.struct(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source",
                                            (F.col("_left") / F.col("_shares")).alias("level")))
    level = F.min(free).over(everything)["level"]
    return rows.withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(level * F.col("_weight"))).drop(
        "_weight", "_limit", "_left", "_shares", "_full")


def _choose(group: pd.DataFrame) -> pd.DataFrame:
    """Copies of each document of a group, and the words that come before it in each pass.

    All documents are taken as often as the source is needed as a whole.  For the
    remaining fraction, documents are taken or left from the longest to the
    shortest, so that the words taken stay next to the words needed.
    """
    group = group.sort_values(["place", "id", "text_hash"], ignore_index=True)
    sizes = group["size"].to_numpy()
    repeats = group["repeats"].iloc[0]
    whole = int(repeats)
    copies = np.full(len(group), whole, dtype=np.int64)
    needed = taken = 0.0
    for i in np.argsort(-sizes, kind="stable"):
        needed += (repeats - whole) * sizes[i]
        if sizes[i] and needed - taken >= sizes[i] / 2:
            taken += sizes[i]
            copies[i] += 1
    copies[sizes == 0] = 0
    for k in (0, 1):
        words = np.where(copies > k, sizes, 0)
        group[f"before_{k}"] = np.cumsum(words) - words
        group[f"words_{k}"] = words.sum()
    return group.assign(copies=copies)


def due(share: Column, from_weight: Column, to_weight: Column) -> Column:
    """The time by which a source has given ``share`` of its words."""
    rise = to_weight - from_weight
    root = F.sqrt(from_weight * from_weight + rise * (from_weight + to_weight) * share)
    return F.when(F.abs(rise) < 1e-9, share).otherwise((root - from_weight) / rise)


def plan(docs: DataFrame, weigh, share: float = 1.0, id_column: str = "doc_id", text_column: str = "text",
         source_column: str = "source", seed: int = 0, bucket_documents: int = BUCKET_DOCUMENTS) -> DataFrame:
    """Decide how often and when every document is trained on.

    ``weigh`` gets one row per source (``source``, ``source_size`` in words and
    ``documents``) and adds ``from_weight`` and ``to_weight``, both above 0.
    Together the sources give ``share`` times the words of all documents; see
    ``targets``.  A null source is a source like others.  A document without
    words is never taken.  Rows that repeat an id, a text and a source are one
    document.  The same rows and seed give the same plan.

    Returns one row per document: the id, ``text_hash`` (``xxhash64`` of its
    text), ``source``, ``size``, ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``positions`` (a training time for each time it is taken).
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "mix")
    (docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                 F.col(source_column).alias("source"), count_words(F.col(text_column)).alias("size"))
     .distinct().write.parquet(f"{path}/sizes"))
    sizes = spark.read.parquet(f"{path}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    everything = share * F.sum("source_size").over(Window.partitionBy())
    sources = targets(weigh(sources), everything).withColumn(
        "repeats", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    sources.write.parquet(f"{path}/sources")
    sources = spark.read.parquet(f"{path}/sources")

    # A source is dealt into buckets of consecutive places in its random order.
    place = F.pmod(F.xxhash64("id", "text_hash", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    placed = (sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("place", place)
              .withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("documents") / bucket_documents))))
    extra = ", ".join(f"{k} bigint" for k in ("before_0", "words_0", "before_1", "words_1", "copies"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema) + ", " + extra
    placed.groupBy("source", "bucket").applyInPandas(_choose, schema).write.parquet(f"{path}/chosen")
    chosen = spark.read.parquet(f"{path}/chosen")

    # Words of the source before each bucket: the second pass follows the whole first one.
    buckets = chosen.groupBy("source", "bucket").agg(F.first("words_0").alias("w0"), F.first("words_1").alias("w1"))
    own = Window.partitionBy("source")
    earlier = own.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    buckets = buckets.select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("w0").over(earlier), zero).alias("from_0"),
        (F.sum("w0").over(own) + F.coalesce(F.sum("w1").over(earlier), zero)).alias("from_1"),
        (F.sum("w0").over(own) + F.sum("w1").over(own)).alias("given"))
    middle = F.col("size") / 2
    times = F.array(*(F.when(F.col("copies") > k, due(
        (F.col(f"from_{k}") + F.col(f"before_{k}") + middle) / F.col("given"), F.col("from_weight"), F.col("to_weight")))
        for k in (0, 1)))
    return (chosen.join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .select(F.col("id").alias(id_column), "text_hash", "source", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), F.array_compact(times).alias("positions")))


def in_training_order(docs: DataFrame, planned: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      source_column: str = "source") -> DataFrame:
    """The documents as often as planned, with all their columns, sorted by position."""
    due_rows = planned.where(F.size("positions") > 0).select(
        F.col(id_column).alias("id"), "text_hash", F.col(source_column).alias("source"), "positions")
    code, position = unused_name(docs, "_code"), unused_name(docs, "_position")
    rows = docs.withColumn(code, F.xxhash64(text_column)).dropDuplicates([id_column, code, source_column])
    return (rows.join(due_rows, (rows[code] == due_rows["text_hash"]) & rows[id_column].eqNullSafe(due_rows["id"])
                      & rows[source_column].eqNullSafe(due_rows["source"]))
            .select(*(rows[c] for c in docs.columns), F.explode(due_rows["positions"]).alias(position))
            .orderBy(position, id_column).drop(position))


def cycling_weights(weights: tuple[float, ...] = (5.0, 2.0, 1.0), swing: float = 0.5):
    """Weights for ``plan``: sources by name, null last, take the given mean weights
    in turn.  Sources of the first weight start ``swing`` above it and end as much
    below; the others do the opposite, so that training moves from heavy to light sources."""
    def weigh(sources: DataFrame) -> DataFrame:
        turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
        mean = F.get(F.array(*map(F.lit, weights)), turn)
        lean = F.when(turn == 0, swing).otherwise(-swing)
        return sources.withColumns({"from_weight": mean * (1 + lean), "to_weight": mean * (1 - lean)})

    return weigh
