"""Helpers for limiting executor memory overhead (memory outside the JVM heap).

Spark reuses Python workers across tasks, and both the Arrow and C allocators retain freed pages.
Unless those are released, a worker holds both allocators' peak memory for its entire lifetime.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import SparkSession

from closebell.llm.ragged import Ragged
from closebell.session import size_at_most

_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size in this context. The JVM and worker each hold two copies."""
    return size_at_most(spark, _BATCH_SIZE, _MAX_BATCH_BYTES)


def release_free_pages() -> None:
    """Release unused allocator pages to the operating system. Call this from within a task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def text_chunks(texts: pa.Array, chunk_size: int) -> Iterator[tuple[int, Ragged]]:
    """Yield :meth:`Ragged.chunks` for a string column, then release unused memory."""
    yield from Ragged.of_texts(texts).chunks(chunk_size)
    release_free_pages()
