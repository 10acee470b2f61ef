"""What Python workers owe each other: Spark keeps them alive between stages, with all the memory they hold."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system. Call it when a task has dropped its large objects."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
