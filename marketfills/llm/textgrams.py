"""64-bit hashes of words and word n-grams, computed for a whole Arrow column at once.

Words are runs of bytes other than ASCII white space, so UTF-8 text needs no
decoding. A word's hash is a polynomial over its bytes, taken from running sums
over the column's data buffer; n-gram hashes combine word hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base % 2**64, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and each text's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_binary()).combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-last byte of every word; words never cross ``offsets``."""
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    before[edge] = False
    after[edge - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and where each text's words begin in that list."""
    data, offsets = raw_bytes(texts)
    if lower:
        data = _LOWER[data]
    starts, ends = word_spans(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, in blocks so that long columns need little memory."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + _BLOCK, side="right")))
        size = int(ends[j - 1] - a)
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_BASE, size + 1), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODE[data[a : ends[j - 1]]] * up[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return mix(out)


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, n: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, and where each text's begin.

    A text of fewer than ``n`` words has none or, with ``whole_if_short``, its
    whole word sequence as the only one.
    """
    size = np.diff(offsets)
    held = np.maximum(size - n + 1, 0)
    if whole_if_short:
        held = np.where(size > 0, np.maximum(held, 1), 0)
    out_at = np.concatenate([[0], np.cumsum(held)])
    out, long = np.empty(out_at[-1], np.uint64), np.ones(out_at[-1], bool)
    step = np.uint64(_BASE)
    for m in range(1, n):
        if whole_if_short and (short := np.flatnonzero(size == m)).size:
            h = words[offsets[short]]
            for k in range(1, m):
                h = mix(h * step + words[offsets[short] + k])
            out[out_at[short]], long[out_at[short]] = mix(h + np.uint64(m)), False
    if long.any():
        h = words.copy()
        for k in range(1, n):
            h[:-k] = mix(h[:-k] * step + words[k:])
        out[long] = mix(h + np.uint64(n))[np.arange(len(words)) < np.repeat(offsets[1:] - n + 1, size)]
    return out, out_at
