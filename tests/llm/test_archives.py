"""Test WACZ packages against the standard library's zipfile and verify lossless page round trips."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from loopwise.llm.archives import (
    find_packages,
    read_index,
    read_records,
    write_packages,
)
from loopwise.llm.documents import CORPUS_TABLES, read_table
from loopwise.llm.queries import archive_round_trip
from loopwise.llm.warc import (
    MAX_DECOMPRESSED_BYTES,
    build_page_records,
    resolve_revisits,
    parse_record,
)
from loopwise.llm.zip_members import list_members, iter_member_chunks
from loopwise.plans.workspace import create_local_df, written
from tests.llm.corpus import generate_edge_case_texts, with_conflicting_columns

MEMBERS = {
    "empty": b"",
    "stored/é.bin": Random(1).randbytes(600_000),
    "deflated.txt": b"again and " * 90_000,
}


def make_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "deflated" in name else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def make_warc_response(headers: dict[str, str], body: bytes) -> bytes:
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    block = f"HTTP/1.1 404 Not Found\r\n{header_lines}\r\n".encode() + body
    return (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def chunked(body: bytes) -> bytes:
    return b"".join(
        b"%X;note\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (body[:11], body[11:], b"")
    )


def expected_rows(pages: list[tuple]) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    rows = Counter()
    for page_id, payload in payloads:
        original_id = min(
            (
                pid
                for pid, content in payloads
                if content == payload and pid is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return rows


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06" + b"?" * 60_000], ids=["plain", "misleading comment"]
)
def test_locates_members_from_central_directory(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    data = make_zip(MEMBERS, comment)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    assert {
        member.name: b"".join(iter_member_chunks(file, member))
        for member in list_members(file)
    } == MEMBERS


@pytest.mark.parametrize(
    "damage", [slice(0), slice(-1), slice(700_000), slice(1, None)]
)
def test_rejects_corrupt_zip_file(damage):
    with pytest.raises(ValueError, match="ZIP directory"):
        list(
            list_members(
                pa.BufferReader(make_zip({**MEMBERS, "more": bytes(200_000)})[damage])
            )
        )


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="whole"):
        parse_record(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort")


@pytest.mark.parametrize(
    ("headers", "encode"),
    [
        ({"Transfer-Encoding": "Chunked"}, chunked),
        ({"Content-Encoding": "deflate"}, zlib.compress),
        (
            {"Content-Encoding": "gzip", "Transfer-Encoding": "chunked"},
            lambda body: chunked(gzip.compress(body)),
        ),
    ],
)
def test_decodes_body_or_falls_back_to_raw_body_and_headers(headers, encode):
    page = b"<p>one\r\n0\r\n\r\ntwo</p>"
    assert parse_record(make_warc_response(headers, encode(page)))[1:] == (
        404,
        {},
        page,
    )
    lowercase_headers = {name.lower(): value for name, value in headers.items()}
    for raw_body in (page, encode(page)[:-12], b""):
        assert parse_record(make_warc_response(headers, raw_body))[1:] == (
            404,
            lowercase_headers,
            raw_body,
        )


def test_body_exceeding_decompression_limit_stays_compressed():
    compressed = gzip.compress(bytes(MAX_DECOMPRESSED_BYTES + 1), compresslevel=1)
    record = parse_record(make_warc_response({"content-encoding": "gzip"}, compressed))
    assert (record.headers, record.payload) == (
        {"content-encoding": "gzip"},
        compressed,
    )


def test_resolves_revisit_by_digest_when_refers_to_is_null(spark, as_if_huge):
    rows = [
        ("a", "response", None, "sha1:A"),
        ("b", "response", None, "sha1:A"),
        ("c", None, None, None),
    ]
    rows += [
        ("named", "revisit", "b", "sha1:A"),
        ("lost", "revisit", None, "sha1:B"),
        ("bare", "revisit", None, None),
    ]
    rows += [("unnamed", "revisit", None, "sha1:A")] * 300
    records = create_local_df(
        spark,
        rows,
        dict.fromkeys(("record_id", "record_type", "refers_to", "digest"), "string"),
    )
    resolved = (
        resolve_revisits(records, "record_id")
        .select("record_id", "original.record_id")
        .collect()
    )
    assert len(resolved) == len(rows)
    assert dict(resolved) == {
        "a": "a",
        "b": "b",
        "c": "c",
        "named": "b",
        "unnamed": "a",
        "lost": None,
        "bare": None,
    }


def test_round_trip_query_matches_input_pages(spark, larger_dir):
    pages = read_table(spark, larger_dir, "pages").collect()
    assert Counter(
        map(tuple, archive_round_trip(spark, larger_dir).collect())
    ) == expected_rows(pages)


@pytest.mark.parametrize("size", ["empty", "odd"])
def test_round_trip_query_handles_edge_cases_and_payload_skew(
    spark, tmp_path, as_if_huge, size
):
    # The synthetic line breaks and embedded WARC record are designed to break naive record framing.
    htmls = [
        *generate_edge_case_texts(Random(2)),
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *["<p>the same é</p>"] * 400,
    ]
    pages = [
        (-n, f"http://example.org/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    pages = (
        []
        if size == "empty"
        else [*pages, pages[3], (None, None, htmls[4]), (None, "", "only here")]
    )
    with_conflicting_columns(
        create_local_df(spark, pages, CORPUS_TABLES["pages"])
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert Counter(
        map(tuple, archive_round_trip(spark, str(tmp_path)).collect())
    ) == expected_rows(pages)


def test_payloads_round_trip_and_packages_open_with_standard_tools(spark, tmp_path):
    pages = [
        (n, f"https://example.org/{n}", "tiny" if n < 5 else f"<p>page {n % 7}</p>")
        for n in range(30)
    ]
    records = build_page_records(
        create_local_df(spark, pages, CORPUS_TABLES["pages"]).coalesce(1),
        min_revisit_bytes=5,
    )
    packages = write_packages(records, f"{tmp_path}/with space", package_records=8)
    actual = resolve_revisits(
        written(read_records(read_index(packages.union(packages)))), "payload"
    ).collect()
    assert sorted((row.url, row.original.payload.decode()) for row in actual) == sorted(
        page[1:] for page in pages
    )
    assert Counter(row.record_type for row in actual) == {
        "response": 5 + 7,
        "revisit": 18,
    }

    assert {(row.status, row.headers["content-type"]) for row in actual} == {
        (200, "text/html; charset=utf-8")
    }
    assert (
        read_index(packages).filter("mime = 'text/html' AND status = 200").count()
        == 5 + 7
    )

    assert packages.count() == 4
    with zipfile.ZipFile(packages.first().package) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )


def test_reads_only_requested_byte_ranges_from_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    compressed = gzip.compress(record)
    garbage = b"made-up rubble that is no record"

    def make_cdx_line(url: str, name: str, offset: int, size: int) -> bytes:
        return f'key 2024 {{"url": "{url}", "filename": "{name}", "offset": "{offset}", "length": "{size}"}}\n'.encode()

    members = {
        "archive/plain.warc": garbage + record,
        "archive/packed.warc.gz": compressed + garbage,
        "indexes/deflated.cdx": b"!meta 0 {}\n"
        + make_cdx_line("plain", "plain.warc", len(garbage), len(record)),
        "indexes/blocks.cdx.gz": gzip.compress(
            make_cdx_line("rubble", "plain.warc", 0, len(garbage))
        )
        + gzip.compress(make_cdx_line("packed", "packed.warc.gz", 0, len(compressed))),
    }
    Path(tmp_path, "crawl.wacz").write_bytes(make_zip(members))
    actual = read_records(
        read_index(find_packages(spark, str(tmp_path))).filter("url <> 'rubble'")
    ).collect()
    assert [(row.record_type, row.fields["x-note"], row.payload) for row in actual] == [
        ("resource", "folded line", b"hello")
    ] * 2


def test_missing_index_error_includes_package_name(spark, tmp_path):
    Path(tmp_path, "bare.wacz").write_bytes(make_zip({"archive/data.warc": b""}))
    with pytest.raises(PythonException, match="bare.wacz: it has no index"):
        read_index(find_packages(spark, str(tmp_path))).collect()
