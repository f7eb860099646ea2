"""Parse detector XML into rows of raw attribute strings.

Spark's XML source cannot validate that a file is complete: it returns the leading records of a
truncated file, and also matches `interval` elements nested deeper in the tree. Tasks therefore use
the standard library's parser, and all downstream processing uses column expressions.

Small files are parsed by the task that reads them. Validation is many times faster than record extraction,
so for a large file that task only validates and splits it, and the splits are parsed across the cluster.
"""

from __future__ import annotations

import codecs
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loopwise.session import FILE_SPLIT_BYTES, use_small_arrow_batches

RECORD_TAG = "interval"
# Maps each XML attribute of a record to its raw string column.
ATTRIBUTES = {
    "begin": "begin_text",
    "id": "id_text",
    "nVehContrib": "contrib_text",
    "flow": "flow_text",
    "occupancy": "occupancy_text",
    "speed": "speed_text",
    "length": "length_text",
    "nVehEntered": "entered_text",
}
RECORD = "record"
SOUND_FILE = "sound_file"
BROKEN_FILE = "broken_file"

_START_TAG = re.compile(rb"""<(?P<name>[^\s/>]+)(?:[^"'>]|"[^"]*"|'[^']*')*>""")
# Leading bytes that identify the encoding when the XML declaration is not readable as ASCII or must be ignored.
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)""")
_PARSE_CHUNK_BYTES = 4_096
_ROWS_PER_BATCH = 20_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_files(files: DataFrame) -> DataFrame:
    """Parse each file's `xml_text` into rows, preserving the other columns.

    Every file produces at least one status row whose `kind` indicates whether it is well-formed. A
    well-formed file also produces one row of kind "record" per `interval` element directly under its
    root, with the raw attribute values. Missing attributes are null.

    Binary content is decoded using its detected or declared encoding. If there is a `file_size` column,
    a source that supports filter pushdown on it reads each file only once.
    """
    use_small_arrow_batches(files.sparkSession)
    split_bytes = FILE_SPLIT_BYTES.of(files.sparkSession)
    encoded = dict(files.dtypes)["xml_text"] == "binary"
    is_small = (
        F.col("file_size") if "file_size" in files.columns else F.length("xml_text")
    ) <= split_bytes
    binary_files = files.withColumn(
        "xml_text", F.coalesce(F.col("xml_text").cast("binary"), F.lit(b""))
    )
    parsed_fields = [
        StructField(name, StringType()) for name in ("kind", *ATTRIBUTES.values())
    ]
    schema = StructType([*files.drop("xml_text").schema, *parsed_fields])
    splits = binary_files.filter(~is_small).mapInArrow(
        lambda batches: _split_files(batches, split_bytes, encoded), binary_files.schema
    )
    return (
        binary_files.filter(is_small)
        .mapInArrow(lambda batches: _scan_batches(batches, encoded), schema)
        .union(
            splits.hint("rebalance").mapInArrow(
                lambda batches: _scan_batches(batches, False), schema
            )
        )
    )


def read_intervals(files: DataFrame) -> DataFrame:
    """Return the records of all well-formed files as `file_id` and unvalidated attribute strings."""
    return (
        scan_files(files.select("file_id", "xml_text"))
        .filter(F.col("kind") == RECORD)
        .drop("kind")
    )


def to_utf8(content: bytes) -> bytes:
    """Transcode a file to UTF-8, detecting its encoding from the leading bytes or the XML declaration.

    Returns empty bytes if decoding fails, so the file is reported as malformed.
    """
    declared = _DECLARED_ENCODING.match(content)
    detected = (
        encoding
        for signature, encoding in _ENCODING_SIGNATURES.items()
        if content.startswith(signature)
    )
    encoding = next(detected, declared[1].decode().lower() if declared else "utf-8")
    try:
        return content if encoding == "utf-8" else content.decode(encoding).encode()
    except (LookupError, UnicodeError):
        return b""


def _iter_xml_contents(
    batch: pa.RecordBatch, encoded: bool
) -> Iterator[tuple[int, bytes]]:
    return enumerate(
        to_utf8(text.as_py()) if encoded else text.as_py() for text in batch["xml_text"]
    )


def _split_files(
    batches: Iterable[pa.RecordBatch], size: int, encoded: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column_index = batch.schema.get_field_index("xml_text")
        field = batch.field("xml_text")
        for row_index, content in _iter_xml_contents(batch, encoded):
            for split in split_document(content, size):
                yield batch.slice(row_index, 1).set_column(
                    column_index, field, pa.array([split], field.type)
                )


def split_document(content: bytes, size: int) -> Iterator[bytes]:
    """Split a file's records into documents of about `size` bytes. A malformed file yields one empty document.

    A split point is valid if closing the root there produces a well-formed document. This excludes
    offsets inside comments, CDATA sections and nested elements.
    """
    if not _is_well_formed(content):
        yield b""
        return
    header, closing_tag = _get_header_and_footer(content)
    start, search_offset = len(header), size
    while (end := content.find(f"<{RECORD_TAG}".encode(), start + search_offset)) >= 0:
        split = header + content[start:end] + closing_tag
        if _is_well_formed(split):
            yield split
            start, search_offset = end, size
        else:
            search_offset = 2 * (end - start)
    yield header + content[start:]


def _get_header_and_footer(content: bytes) -> tuple[bytes, bytes]:
    """Return a well-formed document's prefix through the root start tag, and the root closing tag."""
    parser = _create_parser()
    tag_offsets = []
    parser.StartElementHandler = lambda tag, attributes: tag_offsets.append(
        parser.CurrentByteIndex
    )
    offset = 0
    while not tag_offsets:
        parser.Parse(
            content[offset : offset + _PARSE_CHUNK_BYTES], offset >= len(content)
        )
        offset += _PARSE_CHUNK_BYTES
    root = _START_TAG.match(content, tag_offsets[0])
    return content[: root.end()], b"</" + root["name"] + b">"


def _scan_batches(
    batches: Iterable[pa.RecordBatch], encoded: bool
) -> Iterator[pa.RecordBatch]:
    attributes_type = pa.struct([(attribute, pa.string()) for attribute in ATTRIBUTES])
    for batch in batches:
        files = batch.drop_columns("xml_text")
        parsed = (
            (row_index, *entry)
            for row_index, content in _iter_xml_contents(batch, encoded)
            for entry in _parse_entries(content)
        )
        for entries in batched(parsed, _ROWS_PER_BATCH):
            row_indices, kinds, attributes = zip(*entries, strict=True)
            columns = [
                *files.take(pa.array(row_indices)).columns,
                pa.array(kinds),
                *pa.array(attributes, attributes_type).flatten(),
            ]
            yield pa.record_batch(
                columns, names=[*files.schema.names, "kind", *ATTRIBUTES.values()]
            )


def _parse_entries(content: bytes) -> list[tuple[str, dict[str, str]]]:
    """Return a document's status entry followed by its records, as (kind, attributes) pairs."""
    open_tags, entries = [], [(SOUND_FILE, {})]

    def handle_start_element(tag: str, attributes: dict[str, str]) -> None:
        if tag == RECORD_TAG and len(open_tags) == 1:
            entries.append((RECORD, attributes))
        open_tags.append(tag)

    parser = _create_parser()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda tag: open_tags.pop()
    return entries if _is_well_formed(content, parser) else [(BROKEN_FILE, {})]


def _is_well_formed(content: bytes, parser: expat.XMLParserType | None = None) -> bool:
    try:
        (parser or _create_parser()).Parse(content, True)
    except expat.ExpatError:
        return False
    return True


def _create_parser() -> expat.XMLParserType:
    return expat.ParserCreate("UTF-8", namespace_separator="}")
