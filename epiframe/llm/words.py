"""Vectorised hashing of the words of many texts.

Hashes depend on the word's bytes alone, so every task, worker and run gives
the same word the same 64-bit number.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer text is cut at white space.
PART = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_RNG = np.random.default_rng(20240229)
_VALUES = _RNG.integers(1, 2 ** 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            made.append(np.multiply.accumulate(powers))
        _POWERS[:] = made
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and each text's number of
    words.  Words are the longest runs without ASCII white space."""
    return hashes_and_tails(texts)[:2]


def hashes_and_tails(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """word_hashes, and each word's last two bytes as one number."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint16)
    lasts = np.cumsum([len(text) + 1 for text in texts])
    hashes, places, tails, start = [], [], [], 0
    while start < len(data):
        size = PART
        while True:
            stop = min(len(data), start + size)
            space = _SPACE[data[start:stop]]
            breaks = np.flatnonzero(space)
            if len(breaks):
                break
            size *= 2
        stop = start + int(breaks[-1]) + 1
        space = space[:stop - start]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        begins, ends = edges[0::2], edges[1::2]
        up, down = _powers(stop - start + 1)
        sums = np.zeros(stop - start + 1, np.uint64)
        np.cumsum(_VALUES[data[start:stop]] * up[:stop - start], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * down[begins]))
        places.append(begins + start)
        last = data[start:stop][ends - 1].astype(np.uint16)
        tails.append(last + (data[start:stop][np.maximum(ends - 2, begins)].astype(np.uint16) << 8))
        start = stop
    where = np.searchsorted(lasts, np.concatenate(places), side="right")
    return (np.concatenate(hashes),
            np.bincount(where, minlength=len(texts)).astype(np.int64),
            np.concatenate(tails))


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words and the first word of each."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(np.cumsum(counts), counts)
    firsts = np.flatnonzero(np.arange(len(hashes)) + size <= ends)
    found = hashes[firsts].copy()
    for k in range(1, size):
        found = found * np.uint64(_BASE) + hashes[firsts + k]
    return mix(found), firsts
