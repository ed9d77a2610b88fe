"""Removal of passages that an earlier document holds as well.

A passage is a window of words.  Its anchor is the smallest code among its short
runs of words, so equal windows have equal anchors, and neighbouring windows
mostly share one.  Only stretches of text whose anchor occurs in several
documents can repeat.  These are dealt into shards by anchor; each distinct
stretch goes into its shard's full-text index once, with the first document that
holds it.  Searching the index for the windows of every stretch gives the first
document of each window, and that decides which words go.

Windows of very common anchors are dealt by their own code instead, so that no
shard grows with one phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landwise.llm.fm_index import FmIndex
from landwise.llm.words import SPACED, group_codes, run_codes, slices, word_codes
from landwise.session import new_run_dir

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
COMMON_DOCUMENTS = 10_000
SHARD_WORDS = 1 << 17
FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word codes of all texts, the offsets of the texts in them, and of every window
    its first word, its text and its anchor."""
    codes, at = word_codes(batch.column("text"), SPACED)
    anchors = run_codes(codes, ANCHOR_WORDS)
    reach, lowest = 1, anchors
    while reach * 2 <= WINDOW_WORDS - ANCHOR_WORDS + 1:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = WINDOW_WORDS - ANCHOR_WORDS + 1 - reach
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    counts = np.maximum(np.diff(at) - WINDOW_WORDS + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(text)) + np.repeat(at[:-1] - np.cumsum(counts) + counts, counts)
    return codes, at, first, text, (lowest[first] if len(first) else lowest[:0]).view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, _, _, text, anchor = _windows(batch)
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(anchor[new]), batch.column("id").take(pa.array(text[new]))], ["anchor", "id"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that share an anchor with other documents; windows of common anchors one by one.

    A task spells out the words of equal runs once only."""
    spelled = np.zeros(0, dtype=np.int64)
    for batch in slices(batches):
        codes, at, first, text, anchor = _windows(batch)
        chosen, alone = np.zeros(len(first), dtype=bool), np.zeros(len(first), dtype=bool)
        edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            chosen[a:b] = np.isin(anchor[a:b], batch.column("shared")[i].values.to_numpy())
            if len(common := batch.column("common")[i].values):
                alone[a:b] = np.isin(anchor[a:b], common.to_numpy())
        first, text, anchor, alone = first[chosen], text[chosen], anchor[chosen].copy(), alone[chosen]
        if not len(first):
            continue
        anchor[alone] = run_codes(codes, WINDOW_WORDS)[first[alone]].view(np.int64)
        new = np.ones(len(first), dtype=bool)
        new[1:] = (first[1:] != first[:-1] + 1) | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | alone[1:]
        start = np.flatnonzero(new)
        sizes = np.diff(start, append=len(first)) + WINDOW_WORDS - 1
        ends = np.cumsum(sizes)
        words = codes[np.arange(ends[-1]) + np.repeat(first[start] - ends + sizes, sizes)]
        content = group_codes(words, sizes).view(np.int64)
        fresh = np.zeros(len(start), dtype=bool)
        fresh[np.unique(content, return_index=True)[1]] = True
        fresh &= ~np.isin(content, spelled)
        spelled = np.concatenate([spelled, content[fresh]])
        # Half of a word's code is enough to tell the words of one shard apart.
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.where(fresh, sizes, 0))]), pa.int32()),
            pa.array((words[np.repeat(fresh, sizes)] >> np.uint64(32)).astype(np.uint32).view(np.int32)), mask=pa.array(~fresh))
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(text[start])), batch.column("text_hash").take(pa.array(text[start])),
            pa.array(first[start] - at[text[start]], pa.int32()), pa.array(anchor[start]), pa.array(content), lists,
        ], ["id", "text_hash", "start", "deal", "content", "words"])


def _first_documents(shard: pa.Table) -> pa.Table:
    """For every window of every stretch of a shard, the smallest document id that holds it."""
    lists = shard.column("words").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    names, symbols = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    # Symbol 0 separates the stretches.
    text = np.zeros(len(symbols) + len(sizes), dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    place = np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)
    text[place] = symbols + 1
    owner = np.repeat(shard.column("first_id").to_numpy(), sizes + 1)
    index = FmIndex(text, len(names) + 1)

    windows = sizes - WINDOW_WORDS + 1
    first = np.arange(windows.sum()) + np.repeat(starts - np.cumsum(windows) + windows, windows)
    low, high = index.search(np.lib.stride_tricks.sliding_window_view(text, WINDOW_WORDS)[first])
    # Ranges of different windows don't overlap, so one pass finds the smallest owner of each.
    low, which = np.unique(low, return_inverse=True)
    ends = np.zeros(len(low), dtype=np.int64)
    ends[which] = high
    owners = np.append(owner, np.iinfo(np.int64).max)[index.positions]
    smallest = np.minimum.reduceat(np.append(owners, np.iinfo(np.int64).max), np.stack([low, ends], axis=1).ravel())[::2]
    return pa.table({
        "deal": shard.column("deal"), "content": shard.column("content"),
        "firsts": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(windows)]), pa.int32()), pa.array(smallest[which]))})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, gone, texts = [], [], []
        for text, removed in zip(batch.column("text"), batch.column("removed"), strict=True):
            # bytes.split() splits at ASCII white space only.
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            keep = np.ones(len(words), dtype=bool)
            if removed.is_valid:
                keep[(removed.values.to_numpy()[:, None] + np.arange(WINDOW_WORDS)).ravel()] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            else:
                kept = words
            sizes.append(len(words))
            gone.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
            ["id", "n_words", "n_removed", "text"])


def _saved(df: DataFrame, path: str) -> DataFrame:
    """Write a step's result and read it back; the shuffle files behind it leave the executors' disks."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLE_FILES, "false")
    conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLE_FILES, before)
    return df.sparkSession.read.parquet(path)


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           common_documents: int = COMMON_DOCUMENTS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Remove every word inside a window of WINDOW_WORDS words that also starts in
    a document with a smaller id.

    Words are runs without ASCII white space.  Windows are judged on the texts as
    they come, not on what is left.  A null text has no words.  Rows with a null id
    are neither judged nor compared with; rows that repeat an id are told apart by
    their text and never remove words of each other.  Other columns are ignored.

    Returns one row per input row: the id, ``n_words``, ``n_removed``, and
    ``text``, the words that are left, joined by blanks.
    """
    path = new_run_dir(docs.sparkSession, "passages")
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_hash"))
    known = rows.where(F.col("id").isNotNull())
    anchors = _saved(known.select("id", "text").mapInArrow(_anchors, "anchor bigint, id bigint"), f"{path}/anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
              .where("low < high").select("anchor", (F.col("n") > common_documents).alias("is_common")))
    wanted = _saved(anchors.join(shared, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("is_common"), F.col("anchor"))).alias("common")),
        f"{path}/wanted")
    stretches = _saved(known.join(wanted, "id").mapInArrow(
        _stretches, "id bigint, text_hash bigint, start int, deal bigint, content bigint, words array<int>"), f"{path}/stretches")

    distinct = stretches.groupBy("deal", "content").agg(
        F.first("words", ignorenulls=True).alias("words"), F.min("id").alias("first_id"))
    shards = (stretches.where("words is not null").agg(F.sum(F.size("words"))).first()[0] or 0) // shard_words + 1
    firsts = _saved(distinct.groupBy(F.pmod("deal", F.lit(shards)).alias("shard"))
                    .applyInArrow(_first_documents, "deal bigint, content bigint, firsts array<bigint>"), f"{path}/firsts")
    earlier = F.filter(F.transform("firsts", lambda x, i: F.when(x < F.col("id"), F.col("start") + i)), lambda x: x.isNotNull())
    removed = _saved(stretches.select("id", "text_hash", "start", "deal", "content").join(firsts, ["deal", "content"])
                     .select("id", "text_hash", earlier.alias("removed")).where(F.size("removed") > 0)
                     .groupBy("id", "text_hash").agg(F.flatten(F.collect_list("removed")).alias("removed")), f"{path}/removed")
    return (rows.join(removed, ["id", "text_hash"], "left").select("id", "text", "removed")
            .mapInArrow(_without, "id bigint, n_words bigint, n_removed bigint, text string").withColumnRenamed("id", id_column))
