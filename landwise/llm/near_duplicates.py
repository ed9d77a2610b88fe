"""Near-duplicate documents by MinHash bands and star-shaped candidate edges.

Documents are sets of word shingles.  Copies with equal sets count as one.
Signatures come from one-permutation hashing (see ``minhash``); sets whose
signatures agree in a band meet in a bucket.  A bucket of n sets offers n - 1
candidate pairs, from every set to a hub, not all n * n / 2.  Sets that their
hubs leave in different groups are then compared by their rarest shingles, which
finds every pair that is left.  Every candidate is confirmed on the full sets
before it links two documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landwise.llm import minhash
from landwise.llm.words import SPACED_FOLDED, slices, word_codes
from landwise.operators.components import connected_components
from landwise.session import ensure_checkpoint_dir, new_run_dir

SHINGLE_WORDS = 5
PERCENT = 80


def _sets(batch: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    codes, at = word_codes(batch.column("text"), SPACED_FOLDED)
    return [minhash.shingle_set(codes[a:b], shingle_words) for a, b in zip(at[:-1], at[1:], strict=True)]


def _contents(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary())


def _profiles(shingle_words: int, percent: int):
    bands, rows = minhash.band_shape(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch, shingle_words)
            some = [i for i, s in enumerate(sets) if len(s)]
            codes = minhash.band_codes(minhash.signatures([sets[i] for i in some]), bands, rows).view(np.int64)
            ends = np.zeros(len(sets) + 1, dtype=np.int32)
            ends[np.array(some, dtype=np.int64) + 1] = bands
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                _contents(sets),
                pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(codes.ravel())),
            ], ["id", "n_shingles", "content", "bands"])

    return run


def _shingles(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = _sets(batch, shingle_words)
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _contents(sets), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["id", "content", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("src"), F.col("shingles").alias("a"))
    b = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(a, "src").join(b, "dst")
            .select("src", "dst", common.alias("common"), (F.size("a") + F.size("b")).alias("total"))
            .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
            .select("src", "dst").distinct())


def _first_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of every set among which it shares one with each similar set of another label.

    All sets order their shingles alike, those of the fewest labels first.  Sets
    with enough in common can't have all of it at their ends, so the first common
    shingle has a low ``place`` in both.  Shingles of one label only count as
    places.  ``major`` is the label that has a shingle most often."""
    each = sets.select("id", "content", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = (each.groupBy("shingle", "label").agg(F.count("*").alias("n"))
              .groupBy("shingle").agg(F.count("*").alias("labels"), F.max_by("label", F.struct("n", "label")).alias("major"))
              .where("labels > 1"))
    ordered = (each.join(shared, "shingle").groupBy("id", "content", "label", "size")
               .agg(F.sort_array(F.collect_set(F.struct("labels", "shingle", "major"))).alias("shared")))
    alone = F.col("size") - F.size("shared")
    return (ordered.select("id", "label", "size", alone.alias("alone"), F.posexplode("shared").alias("at", "s"))
            .select("id", "label", "size", (F.col("alone") + F.col("at")).alias("place"), "s.shingle", "s.major")
            .where(100 * (F.col("size") - F.col("place")) >= percent * F.col("size")))


def _pairs_between_labels(first: DataFrame, percent: int) -> DataFrame:
    """All pairs of different labels that may be similar enough, from their first shingles."""
    a, b = first.where("label <> major").alias("a"), first.alias("b")
    needed = percent * (F.col("a.size") + F.col("b.size"))
    # A shingle's most frequent label is on one side only, so a large group doesn't meet itself.
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
                   & ((100 + percent) * (F.col("a.size") - F.col("a.place")) >= needed)
                   & ((100 + percent) * (F.col("b.size") - F.col("b.place")) >= needed))
            .select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by near copies.

    Words are runs without ASCII white space, with A-Z lower-cased.  Two
    documents are linked if their sets of ``shingle_words``-word shingles share
    at least ``percent`` % of their union.  A text with fewer words is one
    shingle.  A null text, or one without words, is linked with nothing.
    Where rows repeat an id, each row follows its own text, and texts with the
    same smallest id count as one group.  Rows with a null id are always kept.
    Other columns are ignored.

    Returns one row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id that links lead to, its own included) and
    ``kept`` (whether that is its own id).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "near-duplicates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    profiles = saved(docs.mapInArrow(_profiles(shingle_words, percent),
                                     f"id {id_type}, n_shingles bigint, content binary, bands array<bigint>"), "profiles")
    known = profiles.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    classes = known.groupBy("content").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))

    # Members of every bucket that holds two sets or more.
    members = classes.select("id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = saved(members.join(crowded, "bucket"), "members")
    # A set that shares buckets with many others is the likeliest origin of a group of copies.
    standing = members.groupBy("id").agg(F.sum("members").alias("standing"))
    members = saved(members.join(standing, "id").select("id", "bucket", "standing"), "ranked")
    sets = saved(docs.join(standing.select("id"), "id", "left_semi")
                 .mapInArrow(_shingles(shingle_words), f"id {id_type}, content binary, shingles array<bigint>"), "sets")

    hubs = members.groupBy("bucket").agg(F.max_by("id", F.struct("standing", "id")).alias("best"),
                                         F.min("id").alias("least"))
    pairs = members.join(hubs, "bucket").select("id", F.explode(F.array("best", "least")).alias("dst"))
    links = labels = None
    for turn in count():
        found = saved(_confirmed(pairs.where("id <> dst").select(F.col("id").alias("src"), "dst").distinct(),
                                 sets, percent), f"links-{turn}")
        if turn and found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        labels = connected_components(spark, links)
        # Buckets that still hold several groups get another hub, while hubs add links.
        placed = members.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
            "id", "bucket", F.coalesce("label", "id").alias("label"))
        hubs = (placed.groupBy("bucket")
                .agg(F.min_by(F.struct("id", "label"), F.xxhash64("id", F.lit(turn))).alias("hub"),
                     F.min("label").alias("low"), F.max("label").alias("high"))
                .where("low <> high").select("bucket", "hub"))
        pairs = (placed.join(hubs, "bucket").where(F.col("label") != F.col("hub.label"))
                 .select("id", F.col("hub.id").alias("dst")))

    # What is left in such buckets is compared without hubs.
    apart = placed.join(hubs.select("bucket"), "bucket", "left_semi").select("id", "label").distinct()
    apart = sets.join(apart.join(classes.select("id", "content"), "id"), ["id", "content"])
    first = saved(_first_shingles(apart, percent), "first-shingles")
    found = saved(_confirmed(_pairs_between_labels(first, percent), sets, percent), "links-apart")
    if not found.isEmpty():
        labels = connected_components(spark, links.unionByName(found))

    groups = (classes.select("content", "id")
              .join(labels.select(F.col("node").alias("id"), "label"), "id", "left")
              .select("content", F.coalesce("label", "id").alias("component_id")))
    return (profiles.select("id", "n_shingles", "content").join(groups, "content", "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group of ``near_duplicates``, that of the smallest id,
    with all its columns.  Rows that repeat an id stay or go together."""
    gone = near_duplicates(docs, id_column, text_column, shingle_words, percent).where(~F.col("kept"))
    gone = gone.select(F.col(id_column).alias("gone"))
    return docs.join(gone, docs[id_column] == gone["gone"], "left_anti")
