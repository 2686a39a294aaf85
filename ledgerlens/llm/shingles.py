"""Hashed word shingles of many texts at once, in numpy.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# An odd base has an inverse modulo 2^64, so the hash of a word is a difference of prefix sums.
_BASE = 0x100000001B3
_POWERS: dict[int, np.ndarray] = {}
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; kept between calls up to a few megabytes."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 20:
            _POWERS[base] = known
    return known[:n]


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each text (with a final total)."""
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))
    text_starts = np.cumsum([1] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; all words as one shingle where there are fewer than five."""
    words, first = word_hashes(texts)
    combined = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(combined)]
    combined = mix(combined)
    sets = []
    for start, end in zip(first[:-1], first[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            ordered = np.sort(combined[start : end - SHINGLE_WORDS + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            whole = np.zeros(min(1, end - start), dtype=np.uint64)
            for word in words[start:end]:
                whole = whole * np.uint64(0xD6E8FEB86659FD93) + word
            sets.append(mix(whole + np.uint64(end - start)))
    return sets


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit signature of a set of shingles, as a signed number."""
    return int(mix(shingles * np.uint64(0xC2B2AE3D27D4EB4F)).sum(dtype=np.uint64).astype(np.int64))
