"""Readers for the input tables in a data folder, where table `name` is the file or folder `name.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loopwise.schemas import ARRIVAL, INPUT_TABLES, Schema, to_ddl
from loopwise.session import BATCH_BYTES
from loopwise.sources.folders import Folder


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", INPUT_TABLES[table_name]
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical readings table, the input to most analyses."""
    return read_input(spark, data_dir, "detector_readings")


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream incoming readings from a landing folder of Parquet files or from a single Parquet file."""
    reader = file_stream_reader(spark, files_per_batch).schema(to_ddl(ARRIVAL))
    parent, _, name = Folder(spark, path).location.rpartition("/")
    if Folder(spark, f"{parent}/").is_file(name):
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        return reader.parquet(f"{parent}/{{{name}}}")
    return reader.parquet(path)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches by `files_per_batch` if given, otherwise by bytes."""
    # By default Spark ignores files last modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
