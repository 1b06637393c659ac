"""Return memory that Python workers no longer use.

A worker stays alive between tasks, and its allocators keep what the last batches needed: up
to a few hundred MB that the executor's other work then lacks.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Return the free memory of Arrow and of the C library, where that can do so, to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        del batch
        release_memory()


def releasing(work: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``work`` over batches, with unused memory returned after each batch and at the end."""

    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch], *args, **kwargs) -> Iterator[pa.RecordBatch]:
        yield from work(_each(batches), *args, **kwargs)
        release_memory()

    return run
