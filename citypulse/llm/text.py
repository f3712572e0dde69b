"""Words, word hashes and word n-gram sets of whole texts, computed per Arrow batch.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``;
only A-Z are lower-cased.  Both rules work on UTF-8 bytes, so whole batches
are handled with numpy and no Python object is made per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is handled on its own.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    return x


def text_chunks(ids: pa.Array, texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(ids, bytes, row offsets) of slices holding about ``size`` bytes each; null texts are empty."""
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        part = offsets[first:last + 1]
        yield ids.slice(first, last - first), data[part[0]:part[-1]], part - part[0]
        first = last


def run_hashes(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs of bytes; ``padded`` has 8 bytes more than the text."""
    words = np.ndarray(shape=(len(padded) - 7,), dtype="<u8", buffer=padded.data, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1))
    rest, at = np.arange(len(starts)), 0
    while len(rest):
        left = np.minimum(lengths[rest] - at, 8).astype(np.uint64)
        piece = words[starts[rest] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - left) * np.uint64(8)))
        hashes[rest] = mix(hashes[rest] * np.uint64(3) ^ piece)
        at += 8
        rest = rest[lengths[rest] > at]
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the position of each row's first word (one more at the end)."""
    size = len(data)
    padded = np.zeros(size + 8, dtype=np.uint8)
    padded[:size] = _LOWER[data]
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(size + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return run_hashes(padded, starts, ends - starts), np.searchsorted(starts, offsets)


def word_ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its word n-grams.

    A row with fewer than ``n`` words has one n-gram, the whole sequence; a
    row without words has none.
    """
    whole = hashes[:max(0, len(hashes) - n + 1)].copy()
    for k in range(1, n):
        whole = mix(whole * np.uint64(5) + hashes[k:k + len(whole)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(whole[a:b - n + 1]))
        elif b > a:
            one = hashes[a:a + 1].copy()
            for k in range(a + 1, b):
                one = mix(one * np.uint64(5) + hashes[k:k + 1])
            out.append(mix(one + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out
