"""Apply the `display` and `visibility` rules from a page's embedded style sheets.

Matching errs on the side of keeping text. A rule hides an element only if it is unconditional and its
selector is a tag, a class, an id, or a tag with one class or id. A rule that shows an element is applied
regardless of conditions, to every element matching the rightmost name in its selector.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

from loopwise.llm.html_tree import Element

_HIDDEN_VALUES = {"display": ("none",), "visibility": ("collapse", "hidden")}
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+([\w-]++)\s*+:\s*+([\w-]++)(\s*+!\s*+important)?"
)
_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE_PATTERN = re.compile(r"([^{}]*+)([{}]?)")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"([\w-]*+)([.#][\w-]++)?")
_CONDITION_PATTERN = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?|:++[\w-]*+")
_SELECTOR_NAME_PATTERN = re.compile(r"[.#]?[\w-]++|\*")


def parse_declarations(style: str) -> dict[str, str]:
    """Map each CSS property to the first word of its value, lowercased.

    Later declarations override earlier ones, but `!important` declarations take precedence.
    """
    return {name: value for name, (value, _) in _parse_with_importance(style).items()}


def apply_style_sheets(root: Element) -> None:
    """Prepend matching `display` and `visibility` declarations from `<style>` tags to each element's inline style."""
    rules = chain.from_iterable(
        _iter_rules(element)
        for element in _iter_descendants(root)
        if element.name == "style"
    )
    cascade: dict[str, dict[str, tuple]] = defaultdict(dict)
    for source_order, (selectors, declarations, is_unconditional) in enumerate(rules):
        for name, (value, important) in _parse_with_importance(declarations).items():
            for selector in (
                map(str.strip, selectors.split(",")) if name in _HIDDEN_VALUES else ()
            ):
                match = _SIMPLE_SELECTOR_PATTERN.fullmatch(selector)
                if (match and is_unconditional) or value not in _HIDDEN_VALUES[name]:
                    key = (
                        match[1].lower() + (match[2] or "")
                        if match
                        else _rightmost_selector_name(selector)
                    )
                    priority = (important, *_specificity(selector), source_order, value)
                    cascade[name][key] = max(cascade[name].get(key, priority), priority)

    for element in _iter_descendants(root) if cascade else ():
        keys = _candidate_selectors(element)
        for name, priorities in cascade.items():
            important, *_, value = max(
                (priorities[key] for key in keys if key in priorities),
                default=(False, None),
            )
            if value in (*_HIDDEN_VALUES[name], "visible"):
                inline_style = element.attributes.get("style", "")
                element.attributes["style"] = (
                    f"{name}:{value}{'!important' * important};{inline_style}"
                )


def _parse_with_importance(style: str) -> dict[str, tuple[str, bool]]:
    declarations = sorted(
        _DECLARATION_PATTERN.findall(style.lower()),
        key=lambda declaration: bool(declaration[2]),
    )
    return {name: (value, bool(important)) for name, value, important in declarations}


def _iter_descendants(root: Element) -> Iterator[Element]:
    stack = root.children[::-1]
    while stack:
        if not isinstance(node := stack.pop(), str) and node.name != "template":
            yield node
            stack += node.children[::-1]


def _iter_rules(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its declarations, and whether it applies unconditionally to screen media."""
    is_screen_media = sheet.attributes.get("media", "").strip().lower() in (
        "",
        "all",
        "screen",
    )
    open_rules = []
    for text, brace in _UP_TO_BRACE_PATTERN.findall(
        _COMMENT_OR_STRING_PATTERN.sub("", "".join(sheet.children))
    ):
        if brace == "{":
            open_rules.append(text.rpartition(";")[2])
        elif open_rules:
            yield open_rules.pop(), text, is_screen_media and not open_rules


def _rightmost_selector_name(selector: str) -> str:
    name = _SELECTOR_NAME_PATTERN.findall(
        "*" + _CONDITION_PATTERN.sub("", selector).replace(" ", " *").replace(">", " *")
    )[-1]
    return name if name[0] in ".#" else name.lower()


def _specificity(selector: str) -> tuple[int, int, int]:
    """Return a selector's specificity as counts of (ids, classes/attributes/pseudo-selectors, tags)."""
    tag_count = sum(
        name[0] not in ".#*" for name in _SELECTOR_NAME_PATTERN.findall(selector)
    )
    return selector.count("#"), sum(map(selector.count, ".:[")), tag_count


def _candidate_selectors(element: Element) -> list[str]:
    selectors = [
        f".{class_name}" for class_name in element.attributes.get("class", "").split()
    ]
    selectors.append(f"#{element.attributes.get('id', '')}")
    return [
        "*",
        element.name,
        *selectors,
        *(element.name + selector for selector in selectors),
    ]
