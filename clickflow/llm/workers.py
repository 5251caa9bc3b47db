"""Values that a Python process makes once and keeps between tasks."""

from __future__ import annotations

import ctypes
import pickle
import sys
import types
import uuid
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

# Values that a worker process holds on to; the ones unused for longest go first.
# A task uses a model or table of its own and the powers for hashing words.
KEPT_VALUES = 2


def _return_freed_memory() -> None:
    """Give memory that is no longer used back to the system.

    Python and Arrow keep what was freed for later use, so a worker that has
    gone through several jobs would hold as much as all of them together left.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)


def once_per_process(name: str, make: Callable[[], T]) -> T:
    """``make()``, called once in each Python process.

    Functions of this library reach executors by value, so module globals are
    new in every task. Lookup tables and tokenizers are kept in a module of
    their own instead, which lives as long as the reused worker process. Only
    the last few values used are kept, since a worker outlives many jobs; older
    ones go before a new one is made.
    """
    kept = sys.modules.setdefault("clickflow_kept", types.ModuleType("clickflow_kept")).__dict__.setdefault(
        "values", {})
    if name in kept:
        kept[name] = kept.pop(name)
    else:
        while len(kept) >= KEPT_VALUES:
            del kept[next(iter(kept))]
        _return_freed_memory()
        kept[name] = make()
    return kept[name]


def sent_to_workers(spark: SparkSession, value: T) -> Callable[[], T]:
    """A function that gives ``value`` in any task, sent to each executor once.

    Classes of this library travel with their instances, so executors need no
    copy of it.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    name = f"sent {uuid.uuid4().hex}"
    return lambda: once_per_process(name, lambda: pickle.loads(packed.value))
