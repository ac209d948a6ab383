"""Python workers that return the memory of finished tasks.

A worker outlives its task and waits for another one, and the C library keeps most of what
the task has freed. That would count against the executor through all the stages
that follow, so tasks that read whole texts return it at their end.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def return_memory() -> None:
    """Give freed memory back to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A function for ``mapInArrow`` that returns memory when its last batch is done."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        return_memory()
    return run


def lean_group(task: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """A function for ``applyInArrow`` that returns memory after each group."""
    def run(table: pa.Table) -> pa.Table:
        made = task(table)
        return_memory()
        return made
    return run
