"""Write WACZ packages (zipped web archives) and read records directly from them.

A package stores its WARC files without ZIP compression, alongside CDXJ indexes that give each
record's offset. Reading has two stages. First, one task per package parses the ZIP directory and the
indexes into a DataFrame of byte ranges, which callers can filter. The ranges are then repartitioned
across the cluster and fetched, so nothing is extracted and a large package is read in parallel.

Tasks open the files with PyArrow, so they must be on a shared file system, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain, groupby
from operator import itemgetter
from posixpath import basename
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loopwise.llm.warc import parse_record
from loopwise.llm.zip_members import (
    STORED,
    Member,
    decompress_chunks,
    list_members,
    iter_member_chunks,
)
from loopwise.session import get_default_task_count

_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        name: pa.string()
        for name in ("package", "member", "url", "timestamp", "mime", "status")
    }
    | {"start": pa.int64(), "size": pa.int64()}
)
_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {"package": pa.string(), "start": pa.int64()}
    | {
        "fields": _STRING_MAP_TYPE,
        "status": pa.int32(),
        "headers": _STRING_MAP_TYPE,
        "payload": pa.binary(),
    }
)
_INDEXED_FIELDS = ("url", "mime", "status", "digest")
_INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
# Requested records that start within the same span of this size are coalesced into a single range read.
_SPAN_BYTES = 2**22
_ENTRIES_PER_BATCH = 10_000


def write_packages(
    records: DataFrame, output_dir: str, package_records: int = 100_000
) -> DataFrame:
    """Write rows from `build_page_records` to new packages in `output_dir` and return each `package` location.

    The listing is also saved there as the Parquet table `packages`, which must not exist yet. Always read
    through the listing: Spark commits it, so it excludes orphan files from failed or retried tasks.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_rows = enumerate(row for batch in batches for row in batch.to_pylist())
        for _, package_rows in groupby(
            indexed_rows, key=lambda indexed_row: indexed_row[0] // package_records
        ):
            location = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            _write_package(location, map(itemgetter(1), package_rows))
            yield pa.record_batch({"package": [location]})

    listing_path = f"{output_dir}/packages"
    records.select(*_INDEXED_FIELDS, "date", "record").mapInArrow(
        write_partition, "package string"
    ).write.parquet(listing_path)
    return records.sparkSession.read.schema("package string").parquet(listing_path)


def find_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `package` locations in a directory written by another tool."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.wacz", recursiveFileLookup=True)
        .load(input_dir)
    )
    return files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Read the index entries of each `package`: archive `member`, `url`, `timestamp`, `start` and `size`.

    The `mime` type and HTTP `status` (null if not indexed) allow filtering pages before fetching them.
    Package locations are deduplicated and nulls are ignored. A package that is corrupt, has no index
    or contains ZIP-compressed archives fails the job, with its location in the error message.
    """

    def read_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location for batch in batches for location in batch["package"].to_pylist()
        )
        for entry_batch in batched(
            chain.from_iterable(map(_iter_index_entries, locations)), _ENTRIES_PER_BATCH
        ):
            yield pa.record_batch(
                list(zip(*entry_batch, strict=True)), schema=_INDEX_ENTRY_SCHEMA
            )

    package_locations = (
        packages.select("package")
        .dropna()
        .repartition(get_default_task_count(packages.sparkSession), "package")
    )
    index_entries = package_locations.distinct().mapInArrow(
        read_entries, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )
    return index_entries.withColumn("status", F.col("status").try_cast("int"))


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch the WARC records referenced by entries from `read_index`.

    Each row has its `package`, `start` and a `fields` map with lower-case keys. The main fields are also
    exposed as `record_type`, `record_id`, `refers_to`, `digest` and `url`. HTTP messages are parsed into
    `status`, `headers` and `payload`; see `parse_record`.
    """

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_entries = (entry for batch in batches for entry in batch.to_pylist())
        for location, package_entries in groupby(
            partition_entries, key=itemgetter("package")
        ):
            with _open_package(location) as file:
                for _, span_entries in groupby(package_entries, key=itemgetter("span")):
                    for entry_batch in batched(span_entries, _ENTRIES_PER_BATCH):
                        yield from _iter_record_batches(file, entry_batch)

    fields = F.col("fields")
    return (
        entries.select(
            "package",
            "start",
            "size",
            F.floor(F.col("start") / _SPAN_BYTES).alias("span"),
        )
        .repartition(get_default_task_count(entries.sparkSession), "package", "span")
        .sortWithinPartitions("package", "start")
        .mapInArrow(fetch_records, from_arrow_schema(_RECORD_SCHEMA))
        .withColumns(
            {
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "refers_to": fields["warc-refers-to"],
                "digest": fields["warc-payload-digest"],
                "url": fields["warc-target-uri"],
            }
        )
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow file system and path."""
    if location.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:/*", "/", location)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))


@contextmanager
def _open_package(location: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _resolve_filesystem(location)
    try:
        with filesystem.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"cannot read {location}: {error}") from error


def _iter_index_entries(location: str) -> Iterator[tuple]:
    with _open_package(location) as file:
        members = list(list_members(file))
        archives = {
            basename(member.name): member
            for member in members
            if member.name.startswith("archive/")
        }
        indexes = [
            member for member in members if _INDEX_NAME_PATTERN.fullmatch(member.name)
        ]
        if not indexes:
            raise ValueError("it has no index")
        for line in chain.from_iterable(
            _iter_member_lines(file, index) for index in indexes
        ):
            if not line.strip() or line.startswith(b"!"):
                continue
            _, timestamp, entry_json = line.split(b" ", 2)
            entry = json.loads(entry_json)
            archive, offset, size = (
                archives[basename(entry["filename"])],
                int(entry["offset"]),
                int(entry["length"]),
            )
            if archive.method != STORED:
                raise ValueError(
                    f"{archive.name} is compressed, so its records cannot be reached"
                )
            if offset < 0 or not 0 < size <= archive.size - offset:
                raise ValueError(f"the index points outside {archive.name}")
            capture = (
                entry.get("url"),
                timestamp.decode(),
                entry.get("mime"),
                str(entry.get("status", "")),
            )
            yield location, archive.name, *capture, archive.start + offset, size


def _iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = iter_member_chunks(file, member)
    partial_line = b""
    for chunk in (
        decompress_chunks(chunks, _GZIP_WINDOW_BITS)
        if member.name.endswith(".gz")
        else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _iter_record_batches(
    file: pa.NativeFile, entries: tuple[dict, ...]
) -> Iterator[pa.RecordBatch]:
    span_start = entries[0]["start"]
    buffer = file.read_at(
        max(entry["start"] + entry["size"] for entry in entries) - span_start,
        span_start,
    )
    records, uncompressed_bytes = [], 0
    for entry in entries:
        record = buffer[
            entry["start"] - span_start : entry["start"] - span_start + entry["size"]
        ]
        if record.startswith(_GZIP_MAGIC):
            record = zlib.decompress(record, _GZIP_WINDOW_BITS)
        parsed = parse_record(record)
        records.append((entry["package"], entry["start"], *parsed))
        uncompressed_bytes += max(len(record), len(parsed.payload))
        if uncompressed_bytes >= _SPAN_BYTES or entry is entries[-1]:
            yield pa.record_batch(
                list(zip(*records, strict=True)), schema=_RECORD_SCHEMA
            )
            records, uncompressed_bytes = [], 0


def _write_package(location: str, rows: Iterable[dict]) -> None:
    index_lines = []
    pages = [{"format": "json-pages-1.0", "id": "pages"}]

    def compress_and_index_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            record = gzip.compress(row["record"], compresslevel=2, mtime=0)
            byte_range = {
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            entry_json = json.dumps(
                {name: row[name] for name in _INDEXED_FIELDS} | byte_range
            )
            index_lines.append(
                f"{_surt_key(row['url'])} {re.sub('[^0-9]', '', row['date'])} {entry_json}\n".encode()
            )
            pages.append({"url": row["url"], "ts": row["date"]})
            offset += len(record)
            yield record

    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_output_stream(
        path, buffer_size=2**20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = [
            _add_member(package, "archive/data.warc.gz", compress_and_index_records()),
            _add_member(package, "indexes/index.cdxj", sorted(index_lines)),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{json.dumps(page)}\n".encode() for page in pages),
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": basename(name),
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _surt_key(url: str) -> str:
    """Return the URL's SURT form (host labels reversed), the sort key that replay tools use to search an index."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return quote(
        f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}",
        safe="%&()+,/:;=?@",
    )
