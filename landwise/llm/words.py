"""Words of Arrow text columns as numpy arrays of 64-bit codes.

Everything works on the UTF-8 bytes of a whole batch at once.  A word is a
run of bytes that are not separators; its code is a polynomial hash of its
bytes, so equal words have equal codes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Alphabet:
    """Which bytes separate words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.separator = np.zeros(256, dtype=bool)
        self.separator[list(separators)] = True
        self.value = np.arange(1, 257, dtype=np.uint64)
        if fold_case:
            self.value[65:91] += np.uint64(32)


ASCII_SPACE = bytes([9, 10, 11, 12, 13, 32])
# ASCII characters that are neither digits nor letters.
ASCII_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

SPACED = Alphabet(ASCII_SPACE, fold_case=False)
SPACED_FOLDED = Alphabet(ASCII_SPACE, fold_case=True)
ALNUM_FOLDED = Alphabet(ASCII_PUNCTUATION, fold_case=True)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all bits (a bijection)."""
    z = codes.copy()
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets of the texts in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (raw[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(offsets) else (raw[:0], np.zeros(1, np.int64))


def word_spans(raw: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and the n + 1 offsets of the texts in the words."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~alphabet.separator[raw]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_UP, _DOWN = _powers(_BASE, 2 * BLOCK_BYTES), _powers(_BASE_INVERSE, 2 * BLOCK_BYTES)


def span_codes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    """The code of every byte span; works in blocks, so its scratch memory is bounded."""
    codes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, "right")))
        n = int(ends[j - 1] - at)
        up, down = (_UP, _DOWN) if n < len(_UP) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(alphabet.value[raw[at:at + n]] * up[:n], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        codes[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(codes)


def word_codes(texts: pa.Array, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of all texts, and the n + 1 offsets of the texts in them."""
    raw, offsets = text_bytes(texts)
    starts, ends, at = word_spans(raw, offsets, alphabet)
    return span_codes(raw, starts, ends, alphabet), at


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Code of every run of ``length`` consecutive words (last axis), by the run's first word."""
    n = max(0, codes.shape[-1] - length + 1)
    out = np.zeros((*codes.shape[:-1], n), dtype=np.uint64)
    for k in range(length):
        out *= np.uint64(_BASE)
        out += codes[..., k:k + n]
    return mix(out)


def group_codes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One code for each of several consecutive groups of words, none of them empty."""
    starts = np.cumsum(sizes) - sizes
    powers = _powers(_BASE, int(sizes.max(initial=1)))
    return mix(np.add.reduceat(codes * powers[np.arange(len(codes)) - np.repeat(starts, sizes)], starts) + sizes.astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of up to ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
