"""Vectorised 64-bit hashes of substrings and words inside Arrow text batches.

The text operators work on the UTF-8 bytes of an Arrow string column, which
numpy can view without copying. A polynomial prefix sum over the bytes gives the
hash of any substring from two look-ups, so the cost per byte stays the same for
words, windows of words and byte windows of any length.

Batches are cut into chunks of whole texts (``text_chunks``) to bound memory; a
text longer than a chunk is a chunk of its own and is still processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

#: One random 64-bit value per byte value, fixed by its seed so that all tasks agree.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    step = base
    while len(out) < n:
        out = np.concatenate([out, out * _U(step)])
        step = step * step % (1 << 64)
    return out[:n]


_cache: dict[str, np.ndarray] = {}


def _table(name: str, base: int, n: int) -> np.ndarray:
    if name not in _cache or len(_cache[name]) < n:
        _cache[name] = _powers(base, max(n, CHUNK_BYTES + (CHUNK_BYTES >> 1)))
    return _cache[name][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash (a multiply and shift finaliser)."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


class Bytes:
    """Prefix sums of one chunk; ``span_hash`` hashes any of its substrings."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = BYTE_VALUES
        if lower:
            values = values.copy()
            values[65:91] = values[97:123]
        self.data = data
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * _table("power", _BASE, len(data)), out=self.sums[1:])

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _table("inverse", _INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start])

    def window_hash(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        if len(self.data) < size:
            return np.zeros(0, dtype=np.uint64)
        n = len(self.data) - size + 1
        return mix((self.sums[size:] - self.sums[:n]) * _table("inverse", _INVERSE, n))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts of about ``limit`` bytes.

    Null texts have no bytes. ``offsets`` holds one more entry than the run has rows.
    """
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    n = len(texts)
    if not n:
        return
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """A look-up table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(pattern_bytes)] = True
    return table


#: Everything but ASCII white space.
NON_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and the index of each text's first word.

    A word is a maximal run of bytes of the class ``in_word`` and never crosses texts.
    The third array has one more entry than there are texts.
    """
    n = len(data)
    inside = in_word[data]
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[offsets] = True
    before = np.empty(n, dtype=bool)
    after = np.empty(n, dtype=bool)
    if n:
        before[0] = False
        before[1:] = inside[:-1]
        after[-1] = False
        after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | breaks[:n]))
    ends = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The order-sensitive hash of each ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    factor = 1
    for k in range(size):
        total += hashes[k:k + n] * _U(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(total + _U(size))
