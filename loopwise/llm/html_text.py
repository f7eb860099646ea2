"""Extract visible text from HTML, with browser-like layout for blocks, lists and tables."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.llm.html_styles import apply_style_sheets, parse_declarations
from loopwise.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from loopwise.llm.texts import make_text_udf

# Tags grouped by how the HTML standard's default style sheet renders them.
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
_INDENTED_TAGS = frozenset({"blockquote", "dd"})

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][\t\n\f\r ]*| [\t\n\f\r ]+")
_INTEGER_PATTERN = re.compile(r"\s*+(-?[0-9]{1,9})")
_GUTTER = 2
# Wider tables are assumed to be layout tables rather than data tables, so padding would only add whitespace.
_MAX_TABLE_WIDTH = 240


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `text` column computed by `visible_text`, preserving nulls and other columns."""

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if html is None else visible_text(html)
                for html in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(F.make_valid_utf8("html"))
    ).drop("html")


def visible_text(html: str) -> str:
    """Return a page's visible text, including navigation and footers, or an empty string if there is none.

    Blocks start on a new line, and paragraphs, headings, lists and tables are surrounded by blank lines.
    List items get markers and indentation, and table cells are padded into columns. Scripts, comments,
    the head and content hidden by attributes or embedded style sheets are excluded. External style
    sheets are not fetched, and `details` elements are treated as open.
    """
    root = parse_html(html.replace("\0", "").removeprefix("\N{BYTE ORDER MARK}"))
    buffer = _TextBuffer()
    apply_style_sheets(root)
    _render_children(root, buffer, _Style())
    return "\n".join(buffer.finished())


class _Style(NamedTuple):
    """Inherited rendering state. Inside an ordered list, `numbers` holds the next item number."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbers: list[int] | None = None


@dataclass
class _TextBuffer:
    """Buffer of rendered lines. `margins` holds the prefix each enclosing block adds to the next line."""

    lines: list[str] = field(default_factory=list)
    margins: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    blank_lines_due: int = 0

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.replace("\r\n", "\n").split("\n")
            for line in complete_lines:
                self.line.append(line)
                self.end_line(even_if_empty=True)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            if not self.line or self.line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, even_if_empty: bool = False, spaced: bool = False) -> None:
        if text := "".join(self.line).replace("\xa0", " ").rstrip(" "):
            self.lines += [""] * (self.blank_lines_due if self.lines else 0)
            self.lines.append("".join(self.margins) + text)
            self.margins = [" " * len(margin) for margin in self.margins]
            self.blank_lines_due = 0
        elif even_if_empty:
            self.blank_lines_due += 1
        self.line = []
        self.blank_lines_due = max(self.blank_lines_due, spaced)

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def _parse_inline_style(element: Element) -> dict[str, str]:
    style = element.attributes.get("style")
    return parse_declarations(style) if style else {}


def _is_displayed(element: Element) -> bool:
    is_closed = element.name == "dialog" and "open" not in element.attributes
    display = _parse_inline_style(element).get(
        "display", "none" if is_closed or "hidden" in element.attributes else ""
    )
    return element.name not in _NON_RENDERED_TAGS and display != "none"


def _compute_style(element: Element, style: _Style) -> _Style:
    declarations = _parse_inline_style(element)
    if declarations.get("visibility") in ("collapse", "hidden", "visible"):
        style = style._replace(visible=declarations["visibility"] == "visible")
    if element.name in _PREFORMATTED_TAGS or "white-space" in declarations:
        style = style._replace(
            preformatted=declarations.get("white-space", "pre").startswith("pre")
        )
    if element.name in LIST_TAGS:
        style = style._replace(
            in_list=True,
            numbers=(
                [_get_int_attribute(element, "start", 1)]
                if element.name == "ol"
                else None
            ),
        )
    return style


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_children(parent: Element, sheet: _TextBuffer, style: _Style) -> None:
    for child in parent.children:
        if not isinstance(child, str):
            if _is_displayed(child):
                _render_element(child, sheet, style)
        elif style.visible:
            is_pre_start = (
                parent.name in _PREFORMATTED_TAGS and child is parent.children[0]
            )
            sheet.write(
                child.removeprefix("\r").removeprefix("\n") if is_pre_start else child,
                style.preformatted,
            )


def _render_element(element: Element, sheet: _TextBuffer, parent_style: _Style) -> None:
    name = element.name
    style = _compute_style(element, parent_style)
    display = _parse_inline_style(element).get(
        "display", "block" if name in _LINE_BREAK_TAGS else "inline"
    )
    if name == "br":
        sheet.end_line(even_if_empty=True)
    elif display.startswith(("inline", "contents")) and name != "table":
        _render_children(element, sheet, style)
    else:
        spaced = name in _BLANK_LINE_TAGS and not (
            name in LIST_TAGS and parent_style.in_list
        )
        sheet.end_line(spaced=spaced)
        sheet.margins.append(
            _next_list_marker(element, style)
            if name == "li"
            else "  " * (name in _INDENTED_TAGS)
        )
        (_render_table if name == "table" else _render_children)(element, sheet, style)
        sheet.end_line(spaced=spaced)
        sheet.margins.pop()


def _next_list_marker(item: Element, style: _Style) -> str:
    if style.numbers is None:
        return "* "
    number = _get_int_attribute(item, "value", style.numbers[0])
    style.numbers[0] = number + 1
    return f"{number}. "


class _Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int
    align: str

    @property
    def width(self) -> int:
        return max(map(_width, self.lines), default=0)


def _width(text: str) -> int:
    """Return the display width of `text` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "FW")
        )
        for char in text
    )


def _render_table(table: Element, sheet: _TextBuffer, style: _Style) -> None:
    rows = [
        [_render_cell(*cell) for cell in _parts(*row, CELL_TAGS, sheet)]
        for group in _parts(table, style, ROW_GROUP_TAGS, sheet)
        for row in _parts(*group, frozenset({"tr"}), sheet)
    ]
    sheet.end_line()
    for line in _format_aligned_rows(rows) or _format_unaligned_rows(rows):
        sheet.write(f"{line}\n", preformatted=True)


def _parts(
    parent: Element, style: _Style, tags: frozenset[str], sheet: _TextBuffer
) -> Iterator[tuple[Element, _Style]]:
    """Yield displayed children matching `tags`, with their styles. Render captions and other nodes above the table."""
    for child in parent.children:
        if isinstance(child, str) or child.name not in tags:
            _render_children(Element(parent.name, {}, [child]), sheet, style)
        elif _is_displayed(child):
            yield child, _compute_style(child, style)


def _render_cell(element: Element, style: _Style) -> _Cell:
    buffer = _TextBuffer()
    _render_children(element, buffer, style)
    align = _parse_inline_style(element).get(
        "text-align", element.attributes.get("align", "").lower()
    )
    return _Cell(
        buffer.finished(),
        max(_get_int_attribute(element, "colspan", 1), 1),
        _get_int_attribute(element, "rowspan", 1),
        align,
    )


def _format_aligned_rows(rows: list[list[_Cell]]) -> list[str] | None:
    """Return the table's lines with cells padded into columns, or None if it would exceed `_MAX_TABLE_WIDTH`."""
    grid: list[list[tuple[int, _Cell]]] = []
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            if column + cell.columns > _MAX_TABLE_WIDTH:
                return None
            grid[-1].append((column, cell))
            next_free_row |= dict.fromkeys(
                range(column, column + cell.columns), row_index + cell.rows
            )
            column += cell.columns

    widths = [0] * (max(next_free_row, default=0) + 1)
    for column, cell in sorted(
        (entry for row in grid for entry in row), key=lambda entry: entry[1].columns
    ):
        if cell.lines:
            extra_width = (
                cell.width + _GUTTER - sum(widths[column : column + cell.columns])
            )
            widths[column + cell.columns - 1] += max(extra_width, 0)
    offsets = [0, *accumulate(widths)]
    if offsets[-1] > _MAX_TABLE_WIDTH:
        return None

    table_lines = []
    for row in grid:
        lines = [""] * max((len(cell.lines) for _, cell in row), default=0)
        for column, cell in row:
            for line_index, text in enumerate(cell.lines):
                padding = (
                    offsets[column + cell.columns]
                    - offsets[column]
                    - _GUTTER
                    - _width(text)
                )
                start = offsets[column] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.align, 0)
                lines[line_index] += " " * (start - _width(lines[line_index])) + text
        table_lines += lines
    return table_lines


def _format_unaligned_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield one line per row, or stack a row's cells vertically if any of them is multiline."""
    for row in rows:
        lines = [line for cell in row for line in cell.lines]
        if any(len(cell.lines) > 1 for cell in row):
            yield from lines
        elif lines:
            yield (" " * _GUTTER).join(lines)
