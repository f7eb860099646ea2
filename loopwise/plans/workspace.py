"""Checkpoints and scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from loopwise.schemas import Schema, to_ddl
from loopwise.session import using_settings
from loopwise.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Let AQE size cached partitions to the data instead of keeping one per shuffle partition. Cached data is
# expensive to compute, so use a low minimum partition size to parallelise even small inputs.
_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

PersistFn = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loopwise-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/loopwise-{purpose}-{uuid.uuid4().hex}"


def saved(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and return it with its lineage truncated."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet and read it back. Use instead of `saved` for iterative self-joins.

    A checkpoint preserves Spark's size estimate, and joins multiply estimates. After a dozen iterations
    the estimate has millions of digits and query planning stalls. Parquet files report their actual size.
    """
    return _round_trip_parquet(rows, new_scratch_dir(rows.sparkSession, "step"))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it recursively on exit."""
    folder = Folder(spark, get_checkpoint_dir(spark)).new_subfolder(
        f"loopwise-{purpose}-"
    )
    try:
        yield folder.location
    finally:
        folder.remove()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like `written` whose Parquet output is deleted on exit."""
    step_ids = count()
    with scratch_folder(spark, "steps") as scratch_dir:
        yield lambda rows: _round_trip_parquet(rows, f"{scratch_dir}/{next(step_ids)}")


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors and unpersist it on exit. Lost partitions are recomputed."""
    with using_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so reading them needs no Python worker."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(to_ddl(schema)))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
        )
    )
