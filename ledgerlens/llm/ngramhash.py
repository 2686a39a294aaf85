"""CRC-32 values of all runs of one to three words of many texts at once, in numpy.

Words are runs of ASCII digits, ASCII letters (A-Z in lower case) and non-ASCII
characters. The checksum of a joined run follows from those of its parts: adding
n bytes to a text changes its checksum by a linear step that depends on n only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

MAX_WORDS = 3
# Texts are gathered until they hold this many bytes, and a quarter as many words are hashed at once.
PART_BYTES = 1 << 20

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
# Effect of one more byte on the checksum register: the standard table of the reflected polynomial.
_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _STEP = np.where(_STEP & 1, (_STEP >> 1) ^ np.uint32(0xEDB88320), _STEP >> 1)
_SHORT = 64


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Linear maps of 32-bit values, given as what each of their four bytes adds."""
    return (
        tables[..., 0, :].reshape(-1)[values & 255] ^ tables[..., 1, :].reshape(-1)[values >> 8 & 255]
        ^ tables[..., 2, :].reshape(-1)[values >> 16 & 255] ^ tables[..., 3, :].reshape(-1)[values >> 24]
    )


def _zero_bytes() -> tuple[np.ndarray, list[np.ndarray]]:
    """Maps for appending 0 to 63 zero bytes, and for 64, 128, 256 ... of them."""
    every = np.arange(256, dtype=np.uint32)
    maps = np.empty((_SHORT, 4, 256), dtype=np.uint32)
    maps[0] = [every << np.uint32(8 * i) for i in range(4)]
    for n in range(1, _SHORT):
        maps[n] = _STEP[maps[n - 1] & 255] ^ (maps[n - 1] >> 8)
    longer = [_STEP[maps[-1] & 255] ^ (maps[-1] >> 8)]
    while len(longer) < 26:
        longer.append(_apply(longer[-1], longer[-1]))
    return maps, longer


_FEW, _MANY = _zero_bytes()


def shifted(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What ``values`` add to a checksum after ``lengths`` more bytes."""
    at = (lengths & (_SHORT - 1)) * 1024
    flat = _FEW.reshape(-1)
    out = flat[at + (values & 255)]
    for i in range(1, 4):
        out ^= flat[at + 256 * i + (values >> np.uint32(8 * i) & 255)]
    rest = lengths // _SHORT
    if rest.any():
        for bit, table in enumerate(_MANY):
            some = np.flatnonzero(rest >> bit & 1)
            out[some] = _apply(table, out[some])
    return out


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word of ``data``."""
    register = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    short = np.flatnonzero(lengths < _SHORT)
    short = short[np.argsort(-lengths[short], kind="stable")]
    # With the longest words first, those that still have a byte left are always the first ones.
    left = len(short) - np.cumsum(np.bincount(lengths[short], minlength=_SHORT))
    held, at = register[short], starts[short]
    for i in range(_SHORT):
        n = left[i]
        if not n:
            break
        held[:n] = _STEP[(held[:n] ^ data[at[:n] + i]) & 255] ^ (held[:n] >> 8)
    register[short] = held
    register = ~register
    for i in np.flatnonzero(lengths >= _SHORT):
        register[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return register


def _word_spans(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The bytes of each text, where its words start, their lengths, and the number of the text."""
    for number, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _WORD[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        yield data, edges[::2], edges[1::2] - edges[::2], number


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Checksums of the runs of one to three words, the text that each belongs to, and words per text.

    Comes in parts of bounded size; a long text spans several. Each run is in
    exactly one part.
    """
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]] = []
    held = 0
    for piece in _word_spans(texts):
        parts.append(piece)
        held += len(piece[0])
        if held >= PART_BYTES:
            yield from _joined(parts, len(texts))
            parts, held = [], 0
    if parts:
        yield from _joined(parts, len(texts))


def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray, int]], texts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    offsets = np.cumsum([0] + [len(p[0]) for p in parts])
    data = np.concatenate([p[0] for p in parts])
    starts = np.concatenate([p[1] + o for p, o in zip(parts, offsets, strict=False)])
    lengths = np.concatenate([p[2] for p in parts])
    owner = np.repeat([p[3] for p in parts], [len(p[1]) for p in parts])
    words_at_once = PART_BYTES // 4
    for first in range(0, len(starts), words_at_once):
        # Two words before the part let runs cross its start.
        begin, end = max(0, first - MAX_WORDS + 1), min(len(starts), first + words_at_once)
        own, size = owner[begin:end], lengths[begin:end]
        one = _word_checksums(data, starts[begin:end], size)
        skip = first - begin
        sums, owners = [one[skip:]], [own[skip:]]
        run = one
        for n in range(1, MAX_WORDS):
            # The run so far, a space, and the next word.
            spaced = ~(_STEP[(~run[:-1] ^ np.uint32(0x20)) & 255] ^ (~run[:-1] >> 8))
            run = shifted(spaced, size[n:]) ^ one[n:]
            kept = own[n:] == own[:-n]
            kept[: max(0, skip - n)] = False
            sums.append(run[kept])
            owners.append(own[n:][kept])
        yield np.concatenate(sums), np.concatenate(owners), np.bincount(own[skip:], minlength=texts)
