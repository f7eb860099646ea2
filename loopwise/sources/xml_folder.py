"""Read and write folders of detector XML files.

Times in a file are offsets, so loading it requires a base timestamp. The file name can encode an ID
and that timestamp, as in `17@20250404T161342.645551Z.xml`. For any other file, the base timestamp is
the caller's `start`, falling back to the modification time, and the ID is a hash of the file's name
and content.
"""

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loopwise.functions.clock import EPOCH, MICROSECOND, timestamp_lit
from loopwise.plans.workspace import create_local_df
from loopwise.sources.folders import Folder
from loopwise.sources.inputs import file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TIMESTAMPED_NAME_PATTERN = r"^(-?\d+)@(\d{8}T\d{6}\.\d{6}Z)\.xml$"


def read_folder(
    spark: SparkSession, folder: str, start: datetime | None = None
) -> DataFrame:
    """Read a folder's XML files as `file_id`, `file_name`, `load_start`, `file_size` and binary `xml_text`."""
    return next(read_folder_in_batches(spark, folder, math.inf, start))


def read_folder_in_batches(
    spark: SparkSession, folder: str, batch_bytes: float, start: datetime | None = None
) -> Iterator[DataFrame]:
    """Yield the rows of `read_folder` in batches of about `batch_bytes`. Each batch opens only its own files."""
    files_df = _load_binary_files(spark.read, folder)
    file_count, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    batch_count = max(math.ceil((total_bytes or 0) / batch_bytes), 1)
    batch_id = F.pmod(
        F.xxhash64(F.substring_index("_metadata.file_name", "@", 1)), F.lit(batch_count)
    )
    yield _with_file_metadata(
        files_df.filter(batch_id == 0).unionByName(
            _list_skipped_empty_files(files_df, file_count)
        ),
        start,
    )
    for index in range(1, batch_count):
        yield _with_file_metadata(files_df.filter(batch_id == index), start)


def stream_folder(
    spark: SparkSession,
    folder: str,
    start: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of `read_folder`, excluding zero-byte files (see `list_empty_files`).

    Files must be added to the folder atomically, for example by a rename.
    """
    return _with_file_metadata(
        _load_binary_files(file_stream_reader(spark, files_per_batch), folder), start
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of `read_folder` for zero-byte files only."""
    files_df = _load_binary_files(spark.read, folder)
    return _with_file_metadata(
        _list_skipped_empty_files(files_df, files_df.count()), None
    )


def _load_binary_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xml")
        .load(folder)
    )


def _list_skipped_empty_files(files_df: DataFrame, row_count: int) -> DataFrame:
    """Return placeholder rows for zero-byte files, which Spark lists but omits from the `row_count` rows it reads."""
    uris = files_df.inputFiles()
    if len(uris) == row_count:
        return files_df.limit(0)
    names_df = create_local_df(
        files_df.sparkSession,
        [(unquote(uri.rpartition("/")[2]),) for uri in uris],
        {"path": "string"},
    )
    skipped_df = names_df.subtract(files_df.select(F.substring_index("path", "/", -1)))
    return skipped_df.withColumns(
        {
            "modificationTime": timestamp_lit(EPOCH),
            "length": F.lit(0),
            "content": F.lit(b""),
        }
    )


def _with_file_metadata(files_df: DataFrame, start: datetime | None) -> DataFrame:
    name = F.substring_index("path", "/", -1)
    parsed_id = F.regexp_extract(name, _TIMESTAMPED_NAME_PATTERN, 1).try_cast("bigint")
    parsed_start = F.try_to_timestamp(
        F.regexp_extract(name, _TIMESTAMPED_NAME_PATTERN, 2),
        F.lit("yyyyMMdd'T'HHmmss.SSSSSSX"),
    )
    return files_df.select(
        F.coalesce(parsed_id, F.xxhash64(name, "content")).alias("file_id"),
        name.alias("file_name"),
        F.coalesce(
            parsed_start, timestamp_lit(start) if start else F.col("modificationTime")
        ).alias("load_start"),
        F.col("length").alias("file_size"),
        F.col("content").alias("xml_text"),
    )


def export_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's XML text to a file with a timestamped name in a new folder, and return the file count.

    Executors write to a temporary path and then rename. Task retries are idempotent: they write the same files.
    """
    # Arrow supports only the s3 scheme for Amazon S3, not s3a or s3n.
    location = re.sub(
        r"^s3[an]:", "s3:", Folder(files_df.sparkSession, folder).location
    )
    file_system, path = pyarrow.fs.FileSystem.from_uri(location.removeprefix("file:"))
    if file_system.get_file_info(path).type != pyarrow.fs.FileType.NotFound:
        raise FileExistsError(folder)
    file_system.create_dir(path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(row["xml_text"] or b"")
                timestamp = (EPOCH + row["micros"] * MICROSECOND).strftime(
                    "%Y%m%dT%H%M%S.%fZ"
                )
                file_system.move(temp_path, f"{path}/{row['file_id']}@{timestamp}.xml")
            yield pa.record_batch({"files": [batch.num_rows]})

    xml_df = files_df.select(
        "file_id",
        F.unix_micros("load_start").alias("micros"),
        F.col("xml_text").cast("binary"),
    )
    return (
        xml_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
