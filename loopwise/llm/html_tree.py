"""A lenient parser that builds an element tree from real-world HTML, inferring omitted optional tags."""

import re
from collections.abc import Collection, Mapping
from html import unescape
from typing import NamedTuple

# Tags grouped by their parsing and rendering rules in the HTML standard.
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
LIST_TAGS = frozenset({"dir", "menu", "ol", "ul"})
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main nav p pre search section summary table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    {"iframe", "noembed", "noframes", "noscript", "script", "style", "xmp"}
)
_ESCAPABLE_TEXT_TAGS = frozenset({"textarea", "title"})
_FOREIGN_TAGS = frozenset({"math", "svg"})
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
# These tags are optional wrappers around the document, so the parser skips them.
_DOCUMENT_TAGS = frozenset({"body", "head", "html"})
# Scope boundaries: a tag inside one of these elements cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS: Mapping[str, tuple[Collection[str], Collection[str]]] = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS),
    "optgroup": ({"optgroup"}, _SCOPE_TAGS),
    "tr": ({"caption", "colgroup", "tr"}, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table", "template"})
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS,
        (ROW_GROUP_TAGS | {"caption", "colgroup"}, {"table", "template"}),
    ),
}
# As in browsers, elements nested deeper than this become siblings. This bounds traversal depth without losing text.
_MAX_DEPTH = 128

# Unterminated markup matches to the end of the input, which prevents backtracking in these patterns.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<ends>/?) (?P<name>[A-Za-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in _RAW_TEXT_TAGS | _ESCAPABLE_TEXT_TAGS
}
# Used to truncate long character references: int() rejects thousands of digits, and eight already exceed
# the Unicode range.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML element node. Its children are elements or text strings."""

    name: str
    attributes: dict[str, str]
    children: list


def parse_html(html: str) -> Element:
    """Parse an HTML document or fragment into a tree. Accepts any string and runs in linear time."""
    stack, pos = [Element("body", {}, [])], 0
    while pos < len(html):
        match = _MARKUP_PATTERN.search(html, pos)
        if text := html[pos : match.start() if match else None]:
            stack[-1].children.append(_decode_entities(text))
        if not match:
            break
        pos = match.end()
        tag = (match["name"] or "").lower()
        if not tag or tag in _DOCUMENT_TAGS:
            continue
        if match["ends"]:
            _handle_end_tag(stack, tag)
            continue
        is_empty = match["attributes"].endswith("/") and not _FOREIGN_TAGS.isdisjoint(
            [tag, *(node.name for node in stack)]
        )
        _handle_start_tag(
            stack,
            tag,
            _parse_attributes(match["attributes"]),
            is_empty or tag in _VOID_TAGS,
        )
        if tag in _TEXT_END_PATTERNS and not is_empty:
            text = html[pos : _TEXT_END_PATTERNS[tag].search(html, pos).start()]
            stack[-1].children.append(
                _decode_entities(text) if tag in _ESCAPABLE_TEXT_TAGS else text
            )
            pos += len(text)
    return stack[0]


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of each name."""
    return {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _find_open_element(
    stack: list[Element], tags: Collection[str], scope_tags: Collection[str] = ()
) -> int | None:
    """Return the stack index of the innermost open element matching `tags`, or None if there is none in scope."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].name in tags:
            return depth
        if stack[depth].name in scope_tags:
            break
    return None


def _close_element(
    stack: list[Element], tags: Collection[str], scope_tags: Collection[str]
) -> None:
    if depth := _find_open_element(stack, tags, scope_tags):
        del stack[depth:]


def _handle_start_tag(
    stack: list[Element], tag: str, attributes: dict[str, str], is_empty: bool = False
) -> None:
    if tag in _TABLE_PART_TAGS and not _find_open_element(stack, {"table"}):
        return
    if tag in _IMPLIED_END_TAGS:
        _close_element(stack, *_IMPLIED_END_TAGS[tag])
    if tag in BLOCK_TAGS:
        _close_element(stack, {"p"}, _SCOPE_TAGS)
    elif tag in CELL_TAGS and not _find_open_element(stack, {"tr"}, {"table"}):
        _handle_start_tag(stack, "tr", {})
    elif tag == "tr" and not _find_open_element(stack, ROW_GROUP_TAGS, {"table"}):
        _handle_start_tag(stack, "tbody", {})
    del stack[_MAX_DEPTH:]
    stack[-1].children.append(element := Element(tag, attributes, []))
    if not is_empty:
        stack.append(element)


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    is_table_tag = tag == "table" or tag in _TABLE_PART_TAGS
    depth = _find_open_element(
        stack,
        HEADING_TAGS if tag in HEADING_TAGS else {tag},
        {"table"} if is_table_tag else _SCOPE_TAGS,
    )
    if not depth:
        if tag in ("br", "p"):
            _handle_start_tag(stack, tag, {}, is_empty=True)
    elif (
        is_table_tag
        or tag in BLOCK_TAGS
        or tag in _SCOPE_TAGS
        or BLOCK_TAGS.isdisjoint(node.name for node in stack[depth:])
    ):
        del stack[depth:]
    else:
        # Misnested tags: close the inline element but leave the block inside it open.
        del stack[depth]
