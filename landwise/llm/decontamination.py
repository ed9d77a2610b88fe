"""Benchmark passages in documents, by a prefix-filtered containment join.

An item is cut into windows of its words.  A window is the set of its short
shingles, ordered from rare to frequent in the documents.  A document that
contains the whole window contains its rarest shingle, so that one is all the
prefix that the join needs.  Its place in the window fixes where the window
would start and end in the document; what fits there is verified word by word.

Windows are matched in blocks of bounded size, each sent to all tasks, so
documents are scanned where they lie and any number of items can be used.  Items
with equal windows share them; their ids are attached after the match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landwise.llm.words import ALNUM_FOLDED, run_codes, slices, word_codes
from landwise.session import new_run_dir

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_WINDOWS = 1 << 18
MIN_HIT_PERCENT = 5


def _cut_items(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, at = word_codes(batch.column("text"), ALNUM_FOLDED)
            for item, a, b in zip(batch.column("item").to_pylist(), at[:-1], at[1:], strict=True):
                size = min(window_words, int(b - a))
                if size:
                    windows = np.lib.stride_tricks.sliding_window_view(codes[a:b].view(np.int64), size)
                    yield pa.RecordBatch.from_pydict({
                        "item": pa.array([item] * len(windows), pa.string()),
                        "words": pa.array(list(windows), pa.list_(pa.int64()))})

    return run


class _Windows:
    """A block of item windows: their ids, words and shingles."""

    def __init__(self, block: pa.Table):
        words = block.column("words").to_pylist()
        self.ids = block.column("window").to_numpy()
        self.sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.words = np.zeros((len(words), int(self.sizes.max(initial=1))), dtype=np.int64)
        for i, w in enumerate(words):
            self.words[i, :len(w)] = w
        self.words = self.words.view(np.uint64)
        self.shingle_sizes = np.minimum(SHINGLE_WORDS, self.sizes)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that use shingles of ``size`` words, their shingle codes, and which of these exist."""
        rows = np.flatnonzero(self.shingle_sizes == size)
        codes = run_codes(self.words[rows], size)
        return rows, codes, np.arange(codes.shape[1]) <= (self.sizes[rows] - size)[:, None]


class _Lookup:
    """Places of wanted codes in a long array of codes."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = wanted
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[(wanted >> np.uint64(44)).astype(np.int64)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``codes``, and the index in ``wanted`` of what is there."""
        at = np.flatnonzero(self.likely[(codes >> np.uint64(44)).astype(np.int64)])
        index = np.searchsorted(self.wanted, codes[at])
        index[index == len(self.wanted)] = 0
        same = self.wanted[index] == codes[at]
        return at[same], index[same]


def _count_shingles(wanted: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {size: _Lookup(codes) for size, codes in wanted.items()}
        counts = {size: np.zeros(len(codes), dtype=np.int64) for size, codes in wanted.items()}
        for batch in slices(batches):
            codes, _ = word_codes(batch.column("text"), ALNUM_FOLDED)
            for size, lookup in lookups.items():
                counts[size] += np.bincount(lookup.find(run_codes(codes, size))[1], minlength=len(lookup.wanted))
        for size, n in counts.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({
                "size": pa.array(np.full(len(some), size), pa.int32()), "shingle": pa.array(some, pa.int64()), "n": n[some]})

    return run


def _match(windows: _Windows, prefixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
    """``prefixes``: by shingle size, the sorted rarest shingles with their windows and places in these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = {size: np.unique(p[0], return_index=True, return_counts=True) for size, p in prefixes.items()}
        lookups = {size: _Lookup(d[0]) for size, d in distinct.items()}
        for batch in slices(batches):
            codes, at = word_codes(batch.column("text"), ALNUM_FOLDED)
            change = np.zeros(len(codes) + 1, dtype=np.int64)
            found = [np.zeros((0, 2), dtype=np.int64)]
            for size, (_, window, place) in prefixes.items():
                where, which = lookups[size].find(run_codes(codes, size))
                _, first, n = distinct[size]
                # Every window with this prefix, at the only start that fits.
                entry = np.repeat(first[which] - np.cumsum(n[which]) + n[which], n[which]) + np.arange(n[which].sum())
                start, w = np.repeat(where, n[which]) - place[entry], window[entry]
                doc = np.searchsorted(at, np.repeat(where, n[which]), "right") - 1
                fits = (start >= at[doc]) & (start + windows.sizes[w] <= at[doc + 1])
                start, w, doc = start[fits], w[fits], doc[fits]
                for k in range(windows.words.shape[1]):
                    longer = windows.sizes[w] > k
                    same = ~longer | (codes[np.minimum(start + k, len(codes) - 1)] == windows.words[w, k])
                    start, w, doc = start[same], w[same], doc[same]
                np.add.at(change, start, 1)
                np.add.at(change, start + windows.sizes[w], -1)
                found.append(np.stack([doc, w], axis=1))
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            ends = np.searchsorted(hit, at)
            doc, w = np.unique(np.concatenate(found), axis=0).T
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text_hash"), pa.array(np.diff(at), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                    hit - np.repeat(at[:-1], np.diff(ends)), pa.int64())),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(batch.num_rows + 1)), pa.int32()),
                                         pa.array(windows.ids[w], pa.int64())),
            ], ["id", "text_hash", "n_words", "hit", "windows"])

    return run


def _block_hits(texts: DataFrame, block: pa.Table) -> DataFrame:
    id_type = texts.schema["id"].dataType.simpleString()
    windows = _Windows(block)
    sizes = [int(s) for s in np.unique(windows.shingle_sizes)]
    shingles = {s: windows.shingles(s) for s in sizes}
    wanted = {s: np.unique(codes[real]) for s, (_, codes, real) in shingles.items()}
    counted = (texts.select("text").mapInArrow(_count_shingles(wanted), "size int, shingle bigint, n bigint")
               .groupBy("size", "shingle").agg(F.sum("n").alias("n")).toPandas())
    prefixes = {}
    for s, (rows, codes, real) in shingles.items():
        frequency = np.zeros(len(wanted[s]), dtype=np.int64)
        own = counted[counted["size"] == s]
        frequency[own["shingle"]] = own["n"]
        rank = frequency[np.minimum(np.searchsorted(wanted[s], codes), len(wanted[s]) - 1)]
        place = np.where(real, rank, np.iinfo(np.int64).max).argmin(axis=1)
        rarest = codes[np.arange(len(rows)), place]
        order = np.argsort(rarest, kind="stable")
        prefixes[s] = rarest[order], rows[order], place[order]
    return texts.mapInArrow(_match(windows, prefixes),
                            f"id {id_type}, text_hash bigint, n_words bigint, hit array<bigint>, windows array<bigint>")


def benchmark_hits(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_id_column: str = "item_id", item_text_column: str = "text",
                   window_words: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Count the words of documents that lie in passages of benchmark items.

    Words are runs of ASCII letters and digits and of any other characters, with
    A-Z lower-cased.  A window is ``window_words`` consecutive words of an item;
    a shorter item is one window, an item without words none.  A word is hit if
    it lies in any occurrence of any window.  A null text has no words, a null
    item id counts as an empty one.  Rows that repeat an id and a text are one
    document.  Other columns are ignored.

    Returns the id, ``text_hash`` (``xxhash64`` of the text), ``n_words``,
    ``n_hit``, and ``items``, the sorted ids of the items found, as strings.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_hash"))
    path = new_run_dir(spark, "item-windows")
    (items.select(F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item"),
                  F.col(item_text_column).alias("text"))
     .mapInArrow(_cut_items(window_words), "item string, words array<bigint>")
     .groupBy("words").agg(F.collect_set("item").alias("items"))
     .withColumn("window", F.monotonically_increasing_id()).write.parquet(f"{path}/windows"))
    windows = spark.read.parquet(f"{path}/windows")
    blocks = windows.count() // block_windows + 1
    found = None
    for k in range(blocks):
        hits = _block_hits(texts, windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).select("window", "words").toArrow())
        found = hits if found is None else found.unionByName(hits)
    found.write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    named = (found.select("id", "text_hash", F.explode("windows").alias("window"))
             .join(windows.select("window", "items"), "window").drop("window"))
    return (found.drop("windows").unionByName(named, allowMissingColumns=True).groupBy("id", "text_hash")
            .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hit")).alias("hit"),
                 F.flatten(F.collect_set("items")).alias("items"))
            .select(F.col("id").alias(id_column), "text_hash", "n_words",
                    F.size(F.array_distinct("hit")).cast("bigint").alias("n_hit"),
                    F.array_sort(F.array_distinct("items")).alias("items")))


def contaminated(min_percent: int = MIN_HIT_PERCENT):
    """Whether a row of ``benchmark_hits`` has hits, and these are ``min_percent`` % of its words or more."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_percent: int = MIN_HIT_PERCENT) -> DataFrame:
    """The documents that aren't ``contaminated``, with all their columns."""
    bad = benchmark_hits(docs, items, id_column, text_column).where(contaminated(min_percent)).select(
        F.col(id_column).alias("bad_id"), F.col("text_hash").alias("bad_text"))
    return docs.join(bad, docs[id_column].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text_column]) == bad["bad_text"]), "left_anti")
