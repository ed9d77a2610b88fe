"""Cut files into chunks at places that their content decides.

A chunk ends where a hash of the last 32 bytes has its top bits clear.  An insertion
therefore changes the chunks around it, and all later ones stay as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

WINDOW = 32
SMALLEST, LARGEST = 2 << 10, 64 << 10
# Of the bytes beyond the smallest size, one in 2 ** 13 ends a chunk.
_CUT_BELOW = np.uint32(1 << (32 - 13))
# The hashes of a block take many times its size in memory; where it ends changes no chunk.
READ_BYTES = 1 << 20

_BYTE_CODES = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:4] for b in range(256)), dtype="<u4")


def _ends(data: np.ndarray) -> np.ndarray:
    """Positions behind which a chunk may end."""
    codes = _BYTE_CODES[data]
    span = 1
    while span < WINDOW:
        longer = codes.copy()
        longer[span:] += codes[:-span] << np.uint32(span)
        codes, span = longer, 2 * span
    return np.flatnonzero(codes < _CUT_BELOW) + 1


def _cuts(data: np.ndarray, last: bool) -> Iterator[int]:
    """Ends of the chunks of ``data``; what may still grow is left, unless it is the ``last``."""
    ends, start = _ends(data), 0
    while len(data) - start >= LARGEST or (last and start < len(data)):
        at = np.searchsorted(ends, start + SMALLEST)
        end = min(int(ends[at]) if at < len(ends) else len(data), start + LARGEST, len(data))
        yield end
        start = end


def chunks(source: BinaryIO) -> Iterator[bytes]:
    """The chunks of a stream, one after another; an empty one has one empty chunk."""
    rest, some = b"", False
    while True:
        read = source.read(READ_BYTES)
        rest += read
        start = 0
        for end in _cuts(np.frombuffer(rest, dtype=np.uint8), last=not read):
            yield rest[start:end]
            start, some = end, True
        rest = rest[start:]
        if not read:
            break
    if not some:
        yield b""
