"""Build WARC 1.1 records from pages, parse them, and resolve revisit records."""

import re
import zlib
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import as_utc
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import written

RESPONSE, REVISIT = "response", "revisit"
# Bodies that would exceed this size stay compressed, so a decompression bomb cannot exhaust a task's memory.
MAX_DECOMPRESSED_BYTES = 2**26

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BLANK_LINE = b"\r\n\r\n"
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")
_GZIP_OR_ZLIB = 32 + zlib.MAX_WBITS


class WarcRecord(NamedTuple):
    """A parsed WARC record. Field and header names are lowercase. Only HTTP messages have a `status` or `headers`."""

    fields: dict[str, str]
    status: int | None
    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used by web archives."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            F.lpad(F.conv(F.substring(digest, pos, 10), 16, 32), 8, "0")
            for pos in range(1, 40, 10)
        ]
        return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def build_page_records(
    pages: DataFrame, captured_at: datetime | None = None, min_revisit_bytes: int = 0
) -> DataFrame:
    """Serialize each row of `page_id`, `url` and `html` to a binary WARC `record`, with its index metadata.

    The payload is the UTF-8 HTML, or empty if that is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: rows with the minimum id store the payload as a response, and the rest become revisits
    that refer to it. Null ids sort last, null URLs are written as "about:blank", and whitespace in
    URLs is escaped. Other columns are ignored.
    """
    warc_date = f"{as_utc(captured_at or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"
    page_id = F.col("page_id")
    original_id = F.col("first")
    payload_size = F.length("payload")
    records = pages.select(
        page_id.cast("bigint"),
        F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")
        ).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    by_content = records.filter(payload_size >= min_revisit_bytes).groupBy("content")
    originals = by_content.agg(
        F.min(page_id).alias("first"), F.count("*").alias("rows")
    )
    records = Lookup(
        written(originals.filter(F.col("rows") > 1).drop("rows")), ["content"]
    ).onto(records, "left")

    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d",
        payload_size,
    )
    block = F.concat(
        http_header.cast("binary"),
        F.lit(_BLANK_LINE),
        F.when(is_revisit, b"").otherwise(F.col("payload")),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id)),
        "Page-ID": page_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    return records.withColumns(
        {"block": block, "digest": F.concat(F.lit("sha1:"), payload_digest("payload"))}
    ).select(
        F.make_valid_utf8("url").alias("url"),
        F.lit(warc_date).alias("date"),
        "digest",
        F.when(is_revisit, "warc/revisit").otherwise("text/html").alias("mime"),
        F.lit(200).alias("status"),
        F.concat(warc_header, F.lit(_BLANK_LINE), "block", F.lit(_BLANK_LINE)).alias(
            "record"
        ),
    )


def parse_record(record: bytes) -> WarcRecord:
    """Parse a WARC record. Raises ValueError if it is truncated or malformed.

    Chunked, gzip and deflate HTTP bodies are decoded, and the corresponding encoding header is removed.
    If decoding fails or the encoding is unsupported, the body and that header are left unchanged.
    """
    version, fields, rest = _parse_headers(record)
    content_length = int(fields.get("content-length", -1))
    if not (
        _BLANK_LINE in record
        and version.startswith("WARC/")
        and 0 <= content_length <= len(rest)
    ):
        raise ValueError("not a whole WARC record")
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return WarcRecord(fields, None, {}, rest[:content_length])
    start_line, headers, body = _parse_headers(rest[:content_length])
    decoders = {
        "chunked": _decode_chunked_body,
        "gzip": _decompress_body,
        "x-gzip": _decompress_body,
        "deflate": _decompress_body,
    }
    for header in ("transfer-encoding", "content-encoding"):
        decode = decoders.get(headers.get(header, "").lower())
        if decode and (decoded := decode(body)) is not None:
            body = decoded
            del headers[header]
    status_match = _STATUS_LINE.match(start_line)
    return WarcRecord(
        fields, int(status_match[1]) if status_match else None, headers, body
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct to each record, containing `columns` from the record that stores its payload.

    A revisit resolves through `refers_to`; any other record is its own original. A revisit without `refers_to`
    gets the minimum struct among records with the same `digest`. `original` is null if there is no match.
    `records` is scanned several times, so materialize it first and keep `columns` narrow.
    """
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    non_revisits = records.filter(~is_revisit).withColumn(
        "original", F.struct(*columns)
    )
    revisits = (
        records.filter(is_revisit)
        .drop("original")
        .withColumn("_sought", F.coalesce("refers_to", "digest"))
    )
    referenced_keys = Lookup(
        written(revisits.select("_sought").distinct()), ["_sought"]
    )
    candidates = non_revisits.select(
        F.explode(F.array("record_id", "digest")).alias("_sought"), "original"
    )
    originals = written(
        referenced_keys.onto(candidates, "left_semi")
        .groupBy("_sought")
        .agg(F.min("original").alias("original"))
    )
    return non_revisits.unionByName(
        Lookup(originals, ["_sought"], referenced_keys.rows)
        .onto(revisits, "left")
        .drop("_sought")
    )


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its start line, headers and remaining bytes."""
    header_block, _, rest = message.partition(_BLANK_LINE)
    start_line, *lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.strip().lower(): value.strip(" \t") for name, _, value in fields},
        rest,
    )


def _decode_chunked_body(body: bytes) -> bytes | None:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(body[size_match.end() : size_match.end() + size])
        offset = size_match.end() + size + len(b"\r\n")
    return None


def _decompress_body(body: bytes) -> bytes | None:
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB)
    try:
        content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return content if decompressor.eof and not decompressor.unused_data else None


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and content hash, so a revisit can reference its response without a join."""
    hex_digest = F.md5(F.concat_ws(":", "content", page_id))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
