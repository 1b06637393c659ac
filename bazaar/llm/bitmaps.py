"""Compressed bitmaps over small ranges: sorted positions where few bits are set, else all bits."""

from __future__ import annotations

import numpy as np


def pack(positions: np.ndarray, starts: np.ndarray, bits: int) -> list[bytes]:
    """One bitmap for each run of ``positions`` that begins at ``starts``.

    A run holds distinct positions below ``bits``, which is a power of two up to 65536.
    """
    small = positions.astype("<u2")
    ends = np.append(starts[1:], len(positions))
    return [
        small[a:b].tobytes() if 16 * (b - a) < bits else np.packbits(np.bincount(positions[a:b], minlength=bits).astype(bool)).tobytes()
        for a, b in zip(starts.tolist(), ends.tolist())
    ]


def unpack(bitmap: bytes, bits: int) -> np.ndarray:
    """The positions set in a bitmap."""
    if 8 * len(bitmap) < bits:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
