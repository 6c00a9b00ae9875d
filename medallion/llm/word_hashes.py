"""Hashes of all words of a text at once, by whole-array operations."""

from __future__ import annotations

import numpy as np

#: Random odd factors, one for each byte of a word; longer words go round.
FACTORS = np.random.default_rng(20240229).integers(1, 2**63, 1 << 10, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly (the finishing step of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def separators(spaces: str) -> bytes:
    """A table for ``bytes.translate``: lower case, and 0 for each of ``spaces``."""
    return bytes(0 if chr(i) in spaces else i for i in bytes(range(256)).lower())


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than 0."""
    inside = np.frombuffer(b"\0" + data + b"\0", np.uint8) != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; spans follow each other and aren't empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = np.frombuffer(data, np.uint8)[within + np.repeat(starts, lengths)].astype(np.uint64)
    sums = np.add.reduceat((values + np.uint64(1)) * FACTORS[within & (len(FACTORS) - 1)], first)
    return mix(sums + lengths.astype(np.uint64))
