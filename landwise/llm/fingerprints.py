"""Document fingerprints: every shingle hash below a threshold.

A fingerprint keeps the hashes below a fixed fraction of their range, so that a
long document has a long one and the part of one document that another holds can
be estimated however unequal they are.  Short documents, which would be left with
few hashes or none, double their own fraction until they keep enough.  Two
fingerprints are compared, and merged, below the smaller fraction of the two.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landwise.llm.minhash import shingle_set
from landwise.llm.words import SPACED_FOLDED, slices, word_codes

SHINGLE_WORDS = 5
HALVINGS = 4
MIN_HASHES = 32


def _below(hashes: np.ndarray, halvings: int) -> np.ndarray:
    """The part of sorted hashes below 1 / 2 ** halvings of their range."""
    return hashes[:np.searchsorted(hashes, np.uint64((1 << 64 - halvings) - 1), "right")]


def sketch(hashes: np.ndarray, halvings: int = HALVINGS, min_hashes: int = MIN_HASHES) -> bytes:
    """Fingerprint of sorted distinct hashes: the number of halvings, then the hashes kept."""
    while halvings and len(_below(hashes, halvings)) < min_hashes:
        halvings -= 1
    return bytes([halvings]) + _below(hashes, halvings).astype("<u8").tobytes()


def _open(fingerprint: bytes) -> tuple[int, np.ndarray]:
    return fingerprint[0], np.frombuffer(fingerprint, dtype="<u8", offset=1)


def merge(fingerprints: Sequence[bytes]) -> bytes:
    """Fingerprint of several documents taken together."""
    parts = [_open(f) for f in fingerprints]
    halvings = max(h for h, _ in parts)
    return bytes([halvings]) + _below(np.unique(np.concatenate([x for _, x in parts])), halvings).tobytes()


def containment(a: bytes, b: bytes) -> float:
    """Estimated part of a's shingles that b has as well, 0 to 1.

    Documents without shingles hold each other; otherwise such a document holds
    nothing and is held by none.  If all hashes of ``a`` lie above the smaller
    fraction, the estimate is 0 unless both are equal."""
    if a == b:
        return 1.0
    (h, x), (k, y) = _open(a), _open(b)
    x, y = _below(x, max(h, k)), _below(y, max(h, k))
    return len(np.intersect1d(x, y, assume_unique=True)) / len(x) if len(x) else 0.0


def _sketches(texts: pa.Array, shingle_words: int) -> list[bytes]:
    codes, at = word_codes(texts, SPACED_FOLDED)
    return [sketch(shingle_set(codes[i:j], shingle_words)) for i, j in zip(at[:-1], at[1:], strict=True)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str] | None = None, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add binary columns with the fingerprints of whole texts.

    ``columns`` names a new column for each text column; without it, ``text`` gets
    ``fingerprint``.  Words are runs without ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; a null text, or one
    without words, has none.  Texts with equal words have equal fingerprints.  A
    column that already has the name of a new one is replaced.
    """
    columns = columns or {"text": "fingerprint"}
    stay = [f for f in docs.schema.fields if f.name not in columns.values()]
    schema = T.StructType(stay + [T.StructField(into, T.BinaryType()) for into in columns.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in columns:
            batches = slices(batches, text)
        for batch in batches:
            made = [pa.array(_sketches(batch.column(text), shingle_words), pa.binary()) for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in stay), *made], schema.names)

    return docs.mapInArrow(run, schema)


@F.udf(T.DoubleType(), useArrow=True)
def containment_of(a: bytes | None, b: bytes | None) -> float | None:
    """``containment`` of fingerprint columns; null if one is null."""
    return None if a is None or b is None else containment(a, b)
