"""Synthetic detector XML samples, many deliberately corrupted, and a pure-Python reference parser."""

import math
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

ATTRIBUTES = (
    "begin",
    "id",
    "nVehContrib",
    "flow",
    "occupancy",
    "speed",
    "length",
    "nVehEntered",
)

_COMPLETE_RECORD = 'begin="0.00" end="1" id="a" nVehContrib="1" flow="3600" occupancy="40" speed="12.5" length="5" nVehEntered="1"'


def make_xml_document(*records: str) -> str:
    """Build an XML document with one `interval` element per attribute string."""
    return f"<detector>{''.join(f'<interval {attributes}/>' for attributes in records)}</detector>"


_VALID_TEXTS = [
    make_xml_document(
        _COMPLETE_RECORD,
        _COMPLETE_RECORD,
        'begin="1" id="a" speed="-1.00" length="-1.00"',
        'begin="86400.25" id="b"',
    ),
    make_xml_document(
        'begin=" -2.5 " id=" a " flow="1.8e3" occupancy=".5" speed="5." nVehContrib="+1" nVehEntered=" 007 "'
    ),
    make_xml_document(
        'begin="0.0000016" id=""',
        f'begin="1E2" id="{"ü" * 50}" nVehEntered="-2147483648"',
    ),
    make_xml_document(
        'begin="&#49;" id="A&amp;B &#x7EBF;&#9;" Flow="nonsense" note="1 > 0"',
        'begin="2" id="two\nlines"',
    ),
    "<?xml version='1.0' encoding='UTF-8'?>\r\n<loops>\r\n<interval id='c' begin='3'>text</interval>\r\n</loops>\r\n",
    '<interval begin="9" id="root"><interval begin="4" id="c"><interval begin="9" id="deep"/></interval></interval>',
    '<d><!-- <interval begin="9" id="x"/> --><![CDATA[<interval begin="9" id="x"/>]]><g><interval id="x"/></g></d>',
    '<d><Interval id="x"/><intervalSummary id="x"/><interval begin="5" id="c"/></d><!-- the end -->',
    '\ufeff<!DOCTYPE d [<!ENTITY site "north">]><d><interval begin="6" id="&site;"/></d>',
    '<n:d xmlns:n="urn:n" note="a > b"><interval begin="7" id="c"/><interval begin="8" id="c"/></n:d>',
    "<detector/><!-- <interval/> -->",
]
_INVALID_RECORDS = [
    "",
    'id="a"',
    'begin="" id="a"',
    'begin="00:00:05" id="a" flow="x"',
    'begin="1e300" id="a"',
    'begin="1"',
    f'begin="1" id="{"x" * 51}" flow="x"',
    *[
        f'begin="1" id="a" speed="{text}"'
        for text in ("", " ", ".", "12,40", "4.5f", "1d", "0x1p3")
    ],
    *[f'begin="1" id="a" flow="{text}"' for text in ("NaN", "inf", "1e999")],
    *[
        f'begin="1" id="a" nVehEntered="{text}"'
        for text in ("2.0", "1e3", "2147483648", "1 2", "+")
    ],
]
_MALFORMED_TEXTS = [
    None,
    "",
    "   ",
    make_xml_document(_COMPLETE_RECORD, _COMPLETE_RECORD)[:-30],
    make_xml_document(_COMPLETE_RECORD).removesuffix("</detector>"),
    make_xml_document(_COMPLETE_RECORD) + "<detector/>",
    make_xml_document('begin="1" id="a" id="b"'),
    make_xml_document('begin="1" id="A&B"'),
    '<d><interval begin="1" id="a"></d>',
]
EDGE_CASE_TEXTS = [
    *_VALID_TEXTS,
    *[make_xml_document(_COMPLETE_RECORD, record) for record in _INVALID_RECORDS],
    make_xml_document(*_INVALID_RECORDS, *_INVALID_RECORDS),
    *_MALFORMED_TEXTS,
]


class Record(NamedTuple):
    """A record's raw attribute values (`texts`) and either its parsed `reading` or its rejection `reason`."""

    texts: tuple
    reading: tuple | None = None
    reason: str | None = None


def parse(file: dict) -> list[Record] | None:
    """Parse a `detector_files` row into records, or return None if its XML is malformed."""
    try:
        root = ElementTree.fromstring(file["xml_text"] or "")
    except ElementTree.ParseError:
        return None
    return [
        _parse_record(tuple(map(element.get, ATTRIBUTES)), file["load_start"])
        for element in root.findall("interval")
    ]


def status(records: list[Record] | None) -> str:
    """Return the load status of a parsed file."""
    if records is None:
        return "broken"
    return "invalid" if any(record.reason for record in records) else "loaded"


def get_expected_readings(files: list[dict]) -> list[tuple]:
    """Return the readings from well-formed files that contain no invalid records."""
    return [
        record.reading
        for records in map(parse, files)
        if status(records) == "loaded"
        for record in records
    ]


def _parse_record(texts: tuple, load_start: datetime) -> Record:
    begin, detector_id, *metrics = texts
    try:
        timestamp = load_start + timedelta(seconds=float(begin))
    except (TypeError, ValueError, OverflowError):
        return Record(texts, reason="bad_begin")
    if detector_id is None or len(detector_id) > 50:
        return Record(texts, reason="bad_id")
    contributed, *decimals, entered = [
        "0" if text is None else text for text in metrics
    ]
    try:
        counts = [int(contributed), int(entered)]
        values = [float(text) for text in decimals]
    except ValueError:
        return Record(texts, reason="bad_metric")
    if not all(map(math.isfinite, values)) or not all(
        -(2**31) <= count < 2**31 for count in counts
    ):
        return Record(texts, reason="bad_metric")
    return Record(texts, (timestamp, detector_id, counts[0], *values, counts[1]))
