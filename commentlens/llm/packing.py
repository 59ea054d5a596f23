"""Arrays packed into one binary value per bucket.

Hash values of all words or byte windows of a corpus are far more numerous than
its rows. Each task therefore deals its values into buckets and hands Spark one
compact row per bucket; Spark shuffles these rows and groups them by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard


def _shuffled(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.dtype.itemsize).T).tobytes()


def pack(hashes: Sequence[np.ndarray], small: Sequence[np.ndarray]) -> bytes:
    """One value from equally long arrays: ``hashes`` stay as they are, ``small`` are compressed.

    Random bits can't be compressed; ids and positions, which grow along the array, can.
    """
    n = len((*hashes, *small)[0])
    body = zstandard.ZstdCompressor(level=1).compress(
        b"".join(_shuffled(np.diff(a, prepend=a.dtype.type(0))) for a in small))
    return b"".join([np.array([n, len(body)], np.int64).tobytes(), *(h.tobytes() for h in hashes), body])


def unpack(value: bytes, hashes: Sequence[type], small: Sequence[type]) -> list[np.ndarray]:
    """The arrays of :func:`pack`, given their types."""
    n, size = (int(x) for x in np.frombuffer(value, np.int64, 2))
    out, at = [], 16
    for kind in hashes:
        out.append(np.frombuffer(value, kind, n, at))
        at += n * np.dtype(kind).itemsize
    body = zstandard.ZstdDecompressor().decompress(value[at:at + size])
    at = 0
    for kind in small:
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(body, np.uint8, n * width, at).reshape(width, n)
        out.append(np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind))
        at += n * width
    return out


def unpack_all(values: Sequence[bytes], hashes: Sequence[type], small: Sequence[type]) -> list[np.ndarray]:
    """The arrays of several packed values, joined."""
    parts = [unpack(v, hashes, small) for v in values]
    return [np.concatenate(column) for column in zip(*parts)]


def by_bucket(bucket: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by bucket, and where each bucket begins in it (one more entry than buckets)."""
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(n_buckets + 1))


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin in arrays sorted by them."""
    new = np.ones(len(sorted_keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)
