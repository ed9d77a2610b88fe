"""One-permutation MinHash signatures with optimal densification.

One hash per shingle serves all bins: its top bits pick the bin and the
smallest hash of a bin is the bin's value.  An empty bin copies the value of a
full bin that a fixed random sequence picks for it, so two sets agree in a bin
with a probability equal to their similarity.
"""

from __future__ import annotations

import numpy as np

from landwise.llm.words import mix, run_codes

BIN_BITS = 8
BINS = 1 << BIN_BITS


def band_shape(threshold: float, miss: float = 1e-5) -> tuple[int, int]:
    """(bands, rows per band): the most selective bands over BINS bins that leave
    out a pair of similarity ``threshold`` with a probability of at most ``miss``."""
    for rows in range(BINS // 2, 1, -1):
        if (1 - threshold ** rows) ** (BINS // rows) <= miss:
            return BINS // rows, rows
    return BINS, 1


def shingle_set(codes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingle codes of one text's words; a text with fewer words
    than a shingle is one shingle, one without words has none."""
    if not len(codes):
        return codes
    runs = np.sort(run_codes(codes, min(size, len(codes))))
    keep = np.ones(len(runs), dtype=bool)
    np.not_equal(runs[1:], runs[:-1], out=keep[1:])
    return runs[keep]


def _probes() -> np.ndarray:
    return np.random.default_rng(1).integers(0, BINS, size=(16 * BINS, BINS), dtype=np.uint8)


_PROBES = _probes()


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Densified signatures (one row per non-empty set, BINS columns)."""
    values = np.zeros((len(sets), BINS), dtype=np.uint64)
    full = np.zeros((len(sets), BINS), dtype=bool)
    for i, s in enumerate(sets):
        bins = (s >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        first = np.ones(len(s), dtype=bool)
        np.not_equal(bins[1:], bins[:-1], out=first[1:])
        values[i, bins[first]] = s[first]
        full[i, bins[first]] = True
    open_rows, open_bins = np.nonzero(~full)
    for probe in _PROBES:
        if not len(open_rows):
            return values
        source = probe[open_bins]
        hit = full[open_rows, source]
        values[open_rows[hit], open_bins[hit]] = values[open_rows[hit], source[hit]]
        open_rows, open_bins = open_rows[~hit], open_bins[~hit]
    # Only a set with very few full bins can get here: take its smallest value.
    values[open_rows, open_bins] = np.array([s[0] for s in sets], dtype=np.uint64)[open_rows]
    return values


def band_codes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One code per set and band, different between bands."""
    grouped = signature[:, :bands * rows].reshape(len(signature), bands, rows)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands)).copy()
    for k in range(rows):
        out = mix(out + grouped[:, :, k])
    return out
