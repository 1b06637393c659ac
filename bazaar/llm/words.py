"""Cut whole batches of UTF-8 texts into words with array operations.

A word cutter looks only at the class of each byte, so every byte of a character beyond
ASCII stays with its word.  Texts are processed in slices of about a megabyte, which
keeps the working arrays small however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def plain_strings(column: pa.Array) -> pa.Array:
    """The column as plain strings, with an empty text for each null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    return column.cast(pa.string())


class WordCutter:
    """Cuts texts where the class of a byte changes.

    ``classes`` gives each byte a class from 0 to 7; class 0 separates words and is
    dropped.  ``cuts`` lists the pairs of neighbouring classes between which a new word
    starts, besides every start after a separator.
    """

    def __init__(self, classes: np.ndarray, cuts: tuple[tuple[int, int], ...] = (), lower: bool = False):
        self.classes = classes.astype(np.uint8)
        self.lower = lower
        self.starts = np.zeros(64, bool)
        self.starts[1:8] = True
        for before, here in cuts:
            self.starts[before * 8 + here] = True

    @classmethod
    def separated_by(cls, separators: bytes, lower: bool = False) -> WordCutter:
        """Words are the longest runs without any of the separator bytes."""
        classes = np.ones(256, np.uint8)
        classes[list(separators)] = 0
        return cls(classes, lower=lower)

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words of ``texts`` in order, and how many words each text has."""
        parts = [self._cut_slice(part) for part in slices(texts)]
        if not parts:
            return pa.array([], pa.string()), np.zeros(0, np.int64)
        return pa.concat_arrays([w for w, _ in parts]), np.concatenate([n for _, n in parts])

    def _cut_slice(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
        kind = self.classes[data]
        before = np.empty_like(kind)
        before[0] = 0
        before[1:] = kind[:-1]
        before[offsets[:-1][offsets[1:] > offsets[:-1]]] = 0
        start = self.starts[before * 8 + kind]
        kept = kind > 0
        end = kept.copy()
        end[:-1] &= start[1:] | ~kept[1:]
        first = np.flatnonzero(start)
        bounds = np.zeros(len(first) + 1, np.int32)
        np.cumsum(np.flatnonzero(end) - first + 1, out=bounds[1:])
        letters = data[kept]
        if self.lower:
            letters = _LOWER[letters]
        words = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(letters))
        return words, np.diff(np.searchsorted(first, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset of each text in them."""
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int32)[texts.offset : texts.offset + len(texts) + 1] if bounds else np.zeros(1, np.int32)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, each of about ``size`` bytes or one text."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last
