"""Helpers to limit the memory that text jobs use outside the JVM heap, which Spark cannot spill to disk."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about `BATCH_BYTES`, unless a limit is already configured.

    By default, a batch of documents takes tens of megabytes, and both the JVM and the worker hold several
    copies. Spark reads this setting at execution time, so it must stay set after the query is built.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_arrow_batch_size` to queries run in this context, and restore the session config on exit."""
    has_existing_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is not None
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not has_existing_limit:
            spark.conf.unset(BATCH_BYTES_CONFIG_KEY)


def release_freed_memory() -> None:
    """Release memory freed by this process to the operating system.

    Python workers are reused across jobs, and each allocator retains its peak allocation. Arrow has its
    own memory pool. NumPy and the tokenizer use the C allocator, which can only be trimmed on glibc.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
