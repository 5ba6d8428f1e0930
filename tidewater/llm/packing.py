"""Columns of numbers as small binary values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed_numbers(*columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed: of each, first the lowest bytes of all numbers, then the next."""
    planes = (np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns)
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def unpacked_numbers(data: bytes, size: int, *kinds: type) -> list[np.ndarray]:
    """The columns of ``size`` numbers each that were packed."""
    widths = [np.dtype(k).itemsize for k in kinds]
    planes = np.frombuffer(pa.decompress(data, size * sum(widths), "zstd", asbytes=True), np.uint8)
    parts = np.split(planes.reshape(sum(widths), size), np.cumsum(widths)[:-1])
    return [np.ascontiguousarray(p.T).view(k).ravel() for p, k in zip(parts, kinds)]
