"""Spark session setup and the library's session-level configuration."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SizeLimit(NamedTuple):
    """A size limit configurable per session. It affects how work is partitioned, never the results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Rows of a single key to sort or join as one group.
GROUP_ROWS = SizeLimit("spark.loopwise.groupRows", 250_000)
# Rows to sort or aggregate per task, across all keys.
TASK_ROWS = SizeLimit("spark.loopwise.taskRows", 1_000_000)
# Maximum row count of a broadcast table.
BROADCAST_ROWS = SizeLimit("spark.loopwise.broadcastRows", 200_000)
# Bytes of XML text to parse per split.
FILE_SPLIT_BYTES = SizeLimit("spark.loopwise.pieceBytes", 2**20)
# Input bytes per micro-batch or load step. Limits reprocessing after a failure in a large backlog.
BATCH_BYTES = SizeLimit("spark.loopwise.batchBytes", 8 * 2**30)
# Bytes of stored readings to rewrite per compaction step.
STEP_BYTES = SizeLimit("spark.loopwise.stepBytes", 256 * 2**30)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many steps generate more classes than the default cache size of 100, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Any other session gives the same results."""
    builder = SparkSession.builder.appName("loopwise").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_default_task_count(spark: SparkSession) -> int:
    """Return a task count large enough to use the whole cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks to use for sorting or aggregating `row_count` rows.

    Spark sizes tasks by compressed bytes, which greatly underestimates narrow rows, and caps the
    task count at the session's number of shuffle partitions.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / TASK_ROWS.of(spark)),
    )


def small_split_settings(spark: SparkSession, row_count: int) -> dict[str, str | int]:
    """Return settings for reading `row_count` rows in splits small enough to shuffle without spilling."""
    # A row buffered for a shuffle is held in memory once, not by several operators.
    return {
        "spark.sql.files.minPartitionNum": get_task_count_for_rows(
            spark, row_count // 4
        )
    }


def small_file_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return settings for many small files: cap listing parallelism and size read tasks by bytes."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_default_task_count(
            spark
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already configured.

    Text columns fill Spark's default 64 MB batches, and both the JVM and the Python worker hold several
    such buffers off-heap. The setting must persist after this call because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


@contextmanager
def using_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Result](
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle.

    Waits for all actions to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
