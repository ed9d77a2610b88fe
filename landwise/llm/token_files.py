"""Token files: token ids of documents in a compact binary form.

A token dataset is a folder of Parquet files whose rows are blocks of about
BLOCK_TOKENS ids.  Files and blocks follow the order of the documents' ids.
In a block, ids are replaced by their rank by frequency, so that most ranks fit
one byte.  The ranks are stored in one to four bytes each, and apart from them
control bytes say how many: two bits per rank, lowest bits first.  A lookup in a
table of the 256 control bytes decodes four ranks at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landwise.llm.words import ASCII_SPACE, slices, text_bytes

BLOCK_TOKENS = 1 << 20
ENCODE_BYTES = 4 << 20
CACHED_PIECES = 1 << 18

# Which of a group's 16 bytes are stored, by control byte.
_STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]
_STORED = _STORED.reshape(256, 16)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(values) // 4) * 4, dtype="<u4")
    padded[:len(values)] = values
    sizes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (sizes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` stored."""
    stored = _STORED[np.frombuffer(control, dtype=np.uint8)]
    out = np.zeros(stored.shape, dtype=np.uint8)
    out[stored] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(-1).view("<u4")[:n]


class TextEncoder:
    """Token ids of whole texts, encoding every distinct piece of text once.

    A byte-level tokenizer never joins a word with the white space after it, nor
    an ASCII letter with a stop or comma, so texts are cut there, and around added
    tokens, and the ids of their pieces are joined.  Other tokenizers get whole texts.

    With ``special_tokens``, a text that holds the name of a special token gets its
    id there; without, the name is text like other text.
    """

    def __init__(self, definition: str, special_tokens: bool = True):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special_tokens
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        added = [t for t in parts.get("added_tokens") or [] if special_tokens or not t["special"]]
        self.cuts = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not parts.get("normalizer")
                     and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
        self.added = "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))
        self.leading = splitter.get("add_prefix_space", False)
        size = self.tokenizer.get_vocab_size()
        self.opens = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0
        self.start, self.size = np.zeros(1 << 16, dtype=np.int64), np.zeros(1 << 16, dtype=np.int64)

    def _add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        n = len(self.known)
        while n + len(pieces) > len(self.size):
            self.start, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.size))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        self.size[n:n + len(pieces)] = sizes
        self.start[n:n + len(pieces)] = self.used + np.cumsum(sizes) - sizes
        self.known.update(zip(pieces, range(n, n + len(pieces)), strict=True))
        self.used += len(ids)

    def _learn(self, pieces: list[str]) -> None:
        # Pieces of one space and one word can share a call: each starts at a token that holds the space.
        words = [p for p in pieces if p[0] == " " and p.split() == [p[1:]]]
        runs = ["".join(words[i:i + 500]) for i in range(0, len(words), 500)]
        if words:
            ids = np.concatenate([np.array(e.ids, dtype=np.uint32)
                                  for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)])
            first = np.flatnonzero(self.opens[ids])
            self._add(words, ids, np.diff(first, append=len(ids)))
        rest = [p for p in pieces if p not in self.known]
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        self._add(rest, np.array([i for x in lists for i in x], dtype=np.uint32), np.array([len(x) for x in lists], dtype=np.int64))

    def _added_tokens(self, texts: pa.Array, raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Byte spans of the added tokens that the texts hold."""
        if self.added:
            holds = pc.fill_null(pc.match_substring_regex(texts, self.added), False).to_numpy(zero_copy_only=False)
            for i in np.flatnonzero(holds):
                for found in re.finditer(self.added.encode(), raw[offsets[i]:offsets[i + 1]].tobytes()):
                    yield int(offsets[i]) + found.start(), int(offsets[i]) + found.end()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the n + 1 offsets of the texts in them; null is empty."""
        if not self.cuts or self.leading:
            lists = [e.ids for e in self.tokenizer.encode_batch(
                [t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([i for x in lists for i in x], dtype=np.uint32), np.cumsum([0, *map(len, lists)])
        raw, offsets = text_bytes(texts)
        cuts = _cuts(raw, offsets)
        for first, last in self._added_tokens(texts, raw, offsets):
            cuts[first:last] = False
            cuts[[first, min(last, len(raw) - 1)]] = True
        starts = np.append(np.flatnonzero(cuts), len(raw)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw)).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        entry = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        sizes = self.size[entry]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.arange(ends[-1]) + np.repeat(self.start[entry] - ends[:-1], sizes)
        return self.ids[place], ends[np.searchsorted(starts, offsets)]


def _cuts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces of text start."""
    cut = np.zeros(len(raw), dtype=bool)
    space, before = np.isin(raw, list(ASCII_SPACE)), raw[:-1]
    plain = (before > 32) & (before < 127)
    # The last two bytes of some white space beyond ASCII look like these; no cut is made after them.
    wide = np.zeros(len(plain), dtype=bool)
    wide[1:] = (before[1:] >= 128) & ~np.isin(before[:-1], [0xC2, 0x80, 0x81, 0x9A])
    letter = ((before | 32) >= 97) & ((before | 32) <= 122)
    cut[1:] = space[1:] & (plain | wide) | letter & np.isin(raw[1:], list(b",.;:!?"))
    cut[offsets[offsets < len(raw)]] = True
    return cut


_ENCODERS: dict[int, TextEncoder] = {}


def _encoder(definition: str, special_tokens: bool) -> TextEncoder:
    """One encoder per Python worker, so that tasks share the pieces it knows."""
    key = hash((definition, special_tokens))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition, special_tokens)
    return _ENCODERS[key]


def _block(part: int, before: int, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), dtype=np.uint32)
    rank[vocabulary] = np.arange(len(vocabulary))
    control, data = pack(rank[ids])
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()), one(doc_ids),
        one(pa.array(sizes, pa.int64())), *(pa.array([x], pa.binary()) for x in (vocabulary.tobytes(), control, data)),
    ], ["part", "tokens_before", "n_tokens", "ids", "sizes", "vocabulary", "control", "data"])


def _encode(definition: str, end_id: int, special_tokens: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, before = _encoder(definition, special_tokens), TaskContext.get().partitionId(), 0
        for batch in slices(batches, max_bytes=ENCODE_BYTES):
            ids, at = encoder.encode(batch.column("text"))
            ids = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_TOKENS, "right")) - 1)
                yield _block(part, before, batch.column("id")[first:last], np.diff(at[first:last + 1]), ids[at[first]:at[last]])
                before += int(at[last] - at[first])
                first = last

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", order_column: str | None = None, special_tokens: bool = True) -> None:
    """Encode whole texts and write them to a new token dataset, by ascending
    ``order_column``, which is the id unless another one is named.

    ``end_id`` follows every document.  A null text is empty.  A null order comes
    first; rows that repeat an order follow each other by text.  Other columns are
    ignored.  The tokenizer file is read here and sent to the tasks.  The names of
    special tokens in a text become these tokens, unless ``special_tokens`` is false.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(order_column or id_column).alias("order"))
    id_type = rows.schema["id"].dataType.simpleString()
    (rows.repartitionByRange("order").sortWithinPartitions("order", "text")
     .mapInArrow(_encode(definition, end_id, special_tokens), f"part int, tokens_before bigint, n_tokens bigint, ids array<{id_type}>, "
                 "sizes array<bigint>, vocabulary binary, control binary, data binary")
     .write.option("compression", "zstd").parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            sizes = row["sizes"].values.to_numpy()
            ranks = unpack(row["control"].as_py(), row["data"].as_py(), row["n_tokens"].as_py())
            tokens = np.frombuffer(row["vocabulary"].as_py(), dtype="<u4")[ranks]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays([
                row["ids"].values, pa.array(row["start"].as_py() + ends[:-1], pa.int64()), pa.array(sizes, pa.int64()),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer((4 * ends).astype(np.int64)), pa.py_buffer(tokens)]).cast(pa.binary()),
            ], ["id", "start", "n_tokens", "tokens"])


def read_tokens(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row per document of a token dataset: its id, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``tokens`` (little-endian unsigned
    32-bit ids)."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    # One row per partition of the writing job.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("bigint")).alias("part_start"))
    return (blocks.join(F.broadcast(parts), "part")
            .select("ids", "sizes", "n_tokens", (F.col("part_start") + F.col("tokens_before")).alias("start"),
                    "vocabulary", "control", "data")
            .mapInArrow(_decode, f"id {id_type}, start bigint, n_tokens bigint, tokens binary")
            .withColumnRenamed("id", id_column))
