"""The tree of turn sequences with which conversations start.

A conversation becomes its path, the digests of its turns one after another, so
that sorting paths puts equal beginnings side by side.  Sorted paths are dealt
into blocks.  In a block, a sparse table over the lengths that neighbours have in
common answers how far a beginning reaches: each one searches for its left and
right end by itself, all at the same time.  Sums over the stretch in between give
its figures.  A block also sees the paths next to it, so it knows which beginnings
go on beyond it; the parts of those are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landwise.session import new_run_dir

BLOCK_TURNS = 1 << 18
DIGEST_BYTES = 16
_NONE = np.iinfo(np.int64).max


def _digest(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted ids of each path within a batch as one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ids = batch.column("id").cast(pa.string())
        runs = pa.ListArray.from_arrays(pa.array(np.append(starts, len(key)), pa.int32()), ids)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(starts)), batch.column("id").take(pa.array(starts)), pc.binary_join(runs, ",")],
            ["key", "id", "ids"])


def _hashed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's ids, read run by run."""
    current, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if key == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                keys.append(current)
                digests.append(digest.hexdigest())
            current, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string())], ["key", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "ends"])


def _end_digests(paths: DataFrame) -> DataFrame:
    """Digest of the ids of each path's conversations.  Sorting the ids of a hot path is
    spread over tasks; one task then reads them as a few long texts."""
    order = ["key", "id"]
    runs = (paths.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_id_runs, "key string, id bigint, ids string"))
    return runs.repartition("key").sortWithinPartitions(*order).mapInArrow(_hashed_runs, "key string, ends string")


def sparse_table(values: np.ndarray, beyond: int) -> np.ndarray:
    """Row k has the least of 2 ** k values from each place on; ``beyond`` if they don't all exist."""
    n = len(values)
    table = np.full((max(1, n.bit_length()), n + 1), beyond, dtype=np.int64)
    table[0, :n] = values
    for k in range(1, len(table)):
        half = 1 << k - 1
        some = n - 2 * half + 1
        if some > 0:
            table[k, :some] = np.minimum(table[k - 1, :some], table[k - 1, half:half + some])
    return table


def reach_right(common: np.ndarray, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Last row that still shares ``depth`` turns with ``row``; ``common`` is the sparse
    table of what each row shares with the one before it."""
    end = row.copy()
    for k in reversed(range(len(common))):
        end += (common[k, np.minimum(end + 1, common.shape[1] - 1)] >= depth).astype(np.int64) << k
    return end


def reach_left(common: np.ndarray, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """First row that already shares ``depth`` turns with ``row``."""
    start = row.copy()
    for k in reversed(range(len(common))):
        at = start - (1 << k) + 1
        start -= ((at > 0) & (common[k, np.maximum(at, 0)] >= depth)).astype(np.int64) << k
    return start


def _least(table: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    k = np.frexp(last - first + 1)[1] - 1
    return np.minimum(table[k, first], table[k, last - (1 << k) + 1])


def common_turns(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the one before it; the first shares -1."""
    both = np.minimum(length[1:], length[:-1])
    at = np.cumsum(both) - both
    step = np.arange(both.sum()) - np.repeat(at, both)
    differ = (turns[np.repeat(start[1:], both) + step] != turns[np.repeat(start[:-1], both) + step]).any(axis=1)
    differ = np.append(np.flatnonzero(differ), _NONE)
    return np.concatenate([[-1], np.minimum(differ[np.searchsorted(differ, at)] - at, both)])


def _keys(path: bytes, depths: int) -> list[str]:
    """Keys of the beginnings of 0, 1, ... turns of a path."""
    digest = hashlib.md5(usedforsecurity=False)
    keys = [digest.hexdigest()]
    for k in range(depths - 1):
        digest.update(path[k * DIGEST_BYTES:(k + 1) * DIGEST_BYTES])
        keys.append(digest.copy().hexdigest())
    return keys


def _grow(block: pa.Table) -> pa.Table:
    """Every beginning in a block of distinct paths.  Rows without ``n`` are the neighbours outside."""
    block = block.take(pc.sort_indices(block, [("path", "ascending")])).combine_chunks()
    paths = block.column("path").combine_chunks()
    own = np.flatnonzero(block.column("n").is_valid().to_numpy())
    low, high = own[0], own[-1]
    count = block.column("n").fill_null(0).to_numpy()
    length = pc.binary_length(paths).to_numpy().astype(np.int64) // DIGEST_BYTES
    start = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(paths.to_pylist()), dtype="<u8").reshape(-1, 2)
    shared = common_turns(turns, start, length)
    common = sparse_table(shared, -2)

    # Bytes in the first turns of a path, and those of its turns that no path before it has.
    size = np.zeros(len(turns), dtype=np.int64)
    size[start[low]:start[high] + length[high]] = block.column("sizes").combine_chunks().flatten().to_numpy()
    sums = np.concatenate([[0], np.cumsum(size)])
    upto = lambda row, depth: sums[start[row] + np.maximum(depth, 0)] - sums[start[row]]
    rows = np.arange(len(length))
    new = np.where(count > 0, upto(rows, length) - upto(rows, shared), 0)
    leaf = (count > 0) & (np.append(shared[1:], -1) < length)
    total = lambda values: np.concatenate([[0], np.cumsum(values)])
    counts, news, leaves, bytes_read = total(count), total(new), total(leaf), total(count * upto(rows, length))

    # A beginning belongs to the first path that has it; those that go on from the block before, to the first row.
    first = np.where(rows == low, 0, shared + 1)[low:high + 1]
    each = length[low:high + 1] - first + 1
    offset = np.cumsum(each) - each
    row = np.repeat(own, each)
    depth = np.arange(each.sum()) - np.repeat(offset - first, each)
    begins = depth > shared[row]
    reached = reach_right(common, row, depth)
    end = np.minimum(reached, high)
    cut = ~begins | (reached > high)
    parent_row = np.maximum(reach_left(common, row, depth - 1), low) - low
    parent = np.where(depth > 0, offset[parent_row] + depth - 1 - first[parent_row], 0)

    members = counts[end + 1] - counts[row]
    repeated = bytes_read[end + 1] - bytes_read[row] - members * upto(row, depth - 1)
    once = news[end + 1] - news[row] + np.where(begins, upto(row, shared[row]) - upto(row, depth - 1), 0)
    least = _least(sparse_table(block.column("id").fill_null(_NONE).to_numpy(), _NONE), row, end)
    children = np.bincount(parent[begins & (depth > 0)], minlength=len(row))
    key = np.full(len(row), None, dtype=object)
    for r in np.unique(row[cut]):
        some = np.flatnonzero(cut & (row == r))
        names = _keys(paths[int(r)].as_py(), int(depth[some].max()) + 1)
        key[some] = [names[d] for d in depth[some]]
    inner = depth > 0
    ends = pc.if_else(pa.array(begins & (depth == length[row])), block.column("ends").take(pa.array(row)), pa.scalar(None, pa.string()))
    return pa.table({
        "key": pa.array(key, pa.string()), "parent_key": pa.array(np.where(inner, key[parent], None), pa.string()),
        "conv_id": least, "depth": depth, "parent_conv_id": pa.array(least[parent], mask=~inner | cut[parent]),
        "n_convs": members, "n_children": children, "n_leaves": leaves[end + 1] - leaves[row],
        "saved": repeated - once, "ends": ends})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                turn_column: str = "turn", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Find every sequence of turns with which conversations start.

    ``turns`` has a whole-number id, the turn's place, ``role`` and ``text``; null
    places come first, null roles and texts are empty, and turns that share a place
    follow each other by content.  Conversations without turns can't show in
    ``turns``; they count if ``conversations`` lists their ids.  Rows with a null id
    are left out, other columns ignored.  One task holds the digests of one whole
    conversation, 24 bytes a turn.

    Returns one row per node, from the root of ``depth`` 0: ``conv_id``, the
    smallest member (a conversation that starts with these turns); that of its
    parent, null for the root; ``n_convs`` members; ``n_children``; ``n_leaves``,
    the nodes without children from here on; ``saved``, the bytes of text from here on
    that are stored once rather than for each member; ``ends_sha256``, a digest of the
    comma-joined ids of members that end here, in ascending order.
    Without conversations there are no rows.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "prefix-tree")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    each = turns.select(F.col(id_column).cast("bigint").alias("id"), F.struct(
        F.col(turn_column).alias("turn"), _digest(role, text).alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col(id_column).cast("bigint").alias("id"), F.lit(None).cast(each.schema["turn"].dataType).alias("turn")))
    paths = (each.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")))
    paths = saved(paths.withColumn("key", F.md5("path")), "paths")

    distinct = (paths.groupBy("key").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"),
                                         F.min("id").alias("id"), F.count("*").alias("n"))
                .join(_end_digests(paths), "key").drop("key"))
    distinct = saved(distinct, "distinct")
    n_turns = distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    blocks = max(ceil(n_turns / block_turns), spark.sparkContext.defaultParallelism)
    sorted_paths = saved(distinct.repartitionByRange(blocks, "path").withColumn("block", F.spark_partition_id()), "blocks")

    in_order = Window.orderBy("block")
    edges = (sorted_paths.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("block", F.array(F.lag("high").over(in_order), F.lead("low").over(in_order)).alias("beside"))
             .select("block", F.explode("beside").alias("path"))
             .where("path IS NOT NULL"))
    nodes = saved(sorted_paths.unionByName(edges, allowMissingColumns=True).groupBy("block").applyInArrow(
        _grow, "key string, parent_key string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved bigint, ends string"), "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    cut = saved(nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *sums, F.max("ends").alias("ends")), "cut")
    below = nodes.where("key IS NULL AND parent_key IS NOT NULL").drop("parent_conv_id").unionByName(cut)
    above = cut.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = (nodes.where("key IS NULL AND parent_key IS NULL")
             .unionByName(below.join(above, "parent_key", "left")))
    return whole.select(F.col("conv_id").alias(id_column), "depth", F.col("parent_conv_id").alias(f"parent_{id_column}"), "n_convs",
                        "n_children", "n_leaves", "saved", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
