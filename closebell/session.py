"""SparkSession creation and configuration helpers."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.closebell.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.closebell.maxBroadcastBytes"

_ROWS_PER_SORT_PARTITION = 1_500_000
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 32 * 1024 * 1024


def create_session_builder(app_name: str = "closebell") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also works without them."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Streaming state grows with the ticker universe, so keep it on disk, not on the heap.
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            # A single pipeline run or micro-batch overflows the default codegen cache.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # A duplicate JSON key should not invalidate an entire profile response.
            "spark.sql.variant.allowDuplicateKeys": "true",
            # Recording the call site of each column operation costs milliseconds per operation.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_session() -> SparkSession:
    """Get or create a session. New local sessions default to one shuffle partition per core."""
    if active := SparkSession.getActiveSession():
        return active
    spark = create_session_builder().getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory that all executors share for intermediate data.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebell-"))
    return sc.getCheckpointDir()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size one task may sort. Larger groups are range-partitioned."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "200000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold. Join sides whose measured size exceeds it are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort ``row_count`` bars on all cores without spilling."""
    return max(
        spark.sparkContext.defaultParallelism, -(-row_count // _ROWS_PER_SORT_PARTITION)
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the file split size for jobs and streams started within this context.

    Decoded bars take about eight times their Parquet size, and a task buffers all of its rows
    before a shuffle into many partitions. Spark's default split size would cause spills.
    """
    return size_at_most(spark, _MAX_PARTITION_BYTES_KEY, _MAX_SPLIT_BYTES)


@contextmanager
def size_at_most(spark: SparkSession, key: str, size: int) -> Iterator[None]:
    """Temporarily cap a Spark setting at ``size`` bytes, leaving smaller values unchanged."""
    original_value = spark.conf.get(key)
    number, unit = re.search(r"(\d+)([kmgtp]?)", original_value.lower()).groups()
    if int(number) * 1024 ** "bkmgtp".index(unit or "b") <= size:
        yield
        return
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
