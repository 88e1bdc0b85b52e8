"""Word and n-gram hashes of whole Arrow batches, computed with NumPy on the UTF-8 bytes.

Words are runs of bytes other than space and ``\\x09-\\x0D``; A-Z count as a-z. Hashes have 64 bits
and depend on the words alone, so they are equal on every executor."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_PIECE = 1 << 18
_powers: dict[str, np.ndarray] = {}


class Grams(NamedTuple):
    """``hashes[starts[i]:starts[i + 1]]`` belong to text ``i``."""
    hashes: np.ndarray
    starts: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts in them; nulls become empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, _PIECE)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _piece(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of neighbouring texts and the number of words in each."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    filled = offsets[:-1][np.diff(offsets) > 0]
    space = _SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[filled] = True
    after[filled[1:] - 1] = True
    first, last = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space)
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * up[:len(data)], out=sums[1:])
    return (_mixed((sums[last + 1] - sums[first]) * down[first]),
            np.diff(np.searchsorted(first, offsets)))


def word_hashes(column: pa.Array) -> Grams:
    """One hash for each word of each text, in order. Texts are taken about a quarter of
    a megabyte at a time."""
    data, offsets = text_buffer(column)
    hashes, counts, i, n = [], [], 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _PIECE, "right")) - 1)
        h, c = _piece(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        hashes.append(h)
        counts.append(c)
        i = j
    return Grams(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
                 np.concatenate([[0], *counts]).cumsum())


def _combined(h: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hashes of all windows of ``width`` words."""
    n = len(h) - width + 1
    out = np.full(max(n, 0), width, np.uint64)
    for k in range(width if n > 0 else 0):
        out = out * np.uint64(_BASE) + h[k:n + k]
    return _mixed(out)


def word_grams(words: Grams, width: int, short_whole: bool = False) -> Grams:
    """Hashes of all runs of ``width`` words that lie within one text. A text with fewer words has
    none, or with ``short_whole`` one for its whole sequence of words."""
    counts = np.diff(words.starts)
    grams = _combined(words.hashes, width)
    inside = np.ones(len(grams), bool)
    if len(grams):
        for k in range(1, width):  # windows that begin among the last words of a text
            at = words.starts[1:][counts >= k] - k
            inside[at[at < len(grams)]] = False
    sizes = np.maximum(counts - width + 1, 0)
    grams = grams[inside]
    short = np.flatnonzero((counts > 0) & (counts < width)) if short_whole else ()
    if len(short):
        own = [_combined(words.hashes[words.starts[i]:words.starts[i + 1]], int(counts[i]))[0]
               for i in short]
        grams = np.insert(grams, np.concatenate([[0], sizes]).cumsum()[short], own)
        sizes[short] = 1
    return Grams(grams, np.concatenate([[0], sizes]).cumsum())
