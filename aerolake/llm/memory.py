"""Memory of Python processes that outlive a step.

Spark keeps Python workers for later tasks, of other queries too, and allocators keep much of what a task has freed. A
worker would then hold the most that any of its tasks ever needed, beside the executor's own memory.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can do so."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function over the batches of a task, between two calls of :func:`release_memory`."""

    @wraps(run)
    def released(batches: Iterator) -> Iterator:
        release_memory()
        yield from run(batches)
        release_memory()

    return released
