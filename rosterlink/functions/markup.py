"""Parse captured HTML into an element tree with browser-style error recovery.

Only the recovery rules that determine which cell, list item or span contains a text are applied:
raw-text elements, omitted end tags, misplaced table elements and truncated pages.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from functools import lru_cache
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, SubElement

# Element categories of the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_STRUCTURAL_TAGS = {"html", "head", "body", "colgroup"}
_BLOCK_TAGS = set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary "
    "table ul".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_TABLE_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_CELL_TAGS = {"td", "th", "caption"}
# Maps each table tag to its valid parents and the implied parent to insert if none is open.
_TABLE_PARENT_RULES = {
    **dict.fromkeys(("td", "th"), ({"tr"}, "tr")),
    "tr": (_TABLE_SECTION_TAGS, "tbody"),
    **dict.fromkeys((*_TABLE_SECTION_TAGS, "caption"), ({"table"}, None)),
}
_TABLE_CONTAINER_TAGS = _TABLE_SECTION_TAGS | {"table", "tr"}
_IMPLICIT_CLOSE_TRIGGERS = {*_TABLE_PARENT_RULES, *_BLOCK_TAGS, *_STRUCTURAL_TAGS, "a"}
_ALLOWED_TABLE_CHILDREN = {
    parent: {
        child
        for child, (parents, _) in _TABLE_PARENT_RULES.items()
        if parent in parents
    }
    for parent in _TABLE_CONTAINER_TAGS
}
# Elements that a start tag may implicitly close, except for tags that always need special handling.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ["p"]),
    "li": ["li", "p"],
    "table": ["table", "p"],
    "a": ["a"],
}
_SPECIAL_HANDLING_TAGS = {*_TABLE_PARENT_RULES, *_STRUCTURAL_TAGS, "template"}
_TEXTLESS_TAGS = _VOID_TAGS | _TABLE_CONTAINER_TAGS

# Scope boundaries: open elements that an explicit or implied end tag cannot cross.
_TABLE_SCOPE = {"table", "template"}
_CELL_SCOPE = _TABLE_SCOPE | _CELL_TAGS | {"object"}
_INLINE_SCOPE = {*_CELL_SCOPE, *_TABLE_PARENT_RULES, *_BLOCK_TAGS, "button"}
_LIST_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}

_RAW_TEXT_TAGS = "script style title textarea iframe noembed noframes xmp".split()
_TEXT_PATTERN = r"[^<]+|<(?![a-z!?/])"
_NAME = r"[a-z][^\s/>]*+"
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_LIST_PATTERN = r"""[^>=]*+(?:=(?:\s*"[^"]*"?|\s*'[^']*'?|)[^>=]*+)*+"""
_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[^>]*>?"
_REGEX_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
# Matches text, an end tag, a raw-text element, or a start tag with optional text and its end tag.
_TOKEN_PATTERN = re.compile(
    rf"({_TEXT_PATTERN})|</({_NAME}){_ATTRIBUTE_LIST_PATTERN}>"
    rf"|<({'|'.join(_RAW_TEXT_TAGS)}){_NAME_END}{_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\3{_NAME_END}[^>]*>?|\Z)"
    rf"|<({_NAME})({_ATTRIBUTE_LIST_PATTERN})>(?:([^<]++)</\5>)?|</?{_NAME}{_ATTRIBUTE_LIST_PATTERN}|{_COMMENT_PATTERN}",
    _REGEX_FLAGS,
)
_RAW_ELEMENT_PATTERN = "|".join(
    rf"<{tag}{_NAME_END}{_ATTRIBUTE_LIST_PATTERN}>?.*?(?:</{tag}{_NAME_END}[^>]*>?|\Z)"
    for tag in _RAW_TEXT_TAGS
)
_BEFORE_TABLES_PATTERN = re.compile(
    rf"(?:(?!<table|<template)(?:{_TEXT_PATTERN}|{_RAW_ELEMENT_PATTERN}|</?{_NAME}{_ATTRIBUTE_LIST_PATTERN}>?|{_COMMENT_PATTERN}))*+",
    _REGEX_FLAGS,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|(\w+[;=]?))", re.ASCII)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    # Truncate to eight digits, already beyond Unicode's range, as int() rejects very long inputs.
    return unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute_entity(match: re.Match) -> str:
    # Unlike in text, "&region=1" in a link does not begin with the entity "&reg".
    return (
        _decode_entities(match[0])
        if match[1] is None or match[1] in html5
        else match[0]
    )


def _parse_attribute(source: str, name: str) -> str | None:
    for attr_name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        source
    ):
        if attr_name.lower() == name:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY_PATTERN.sub(_decode_attribute_entity, value)
                if "&" in value
                else value
            )
    return None


def get_attribute(element: Element, name: str) -> str | None:
    """Return an attribute's value, or None if it is absent. Attributes are parsed lazily."""
    return _parse_attribute(element.get("source"), name)


@lru_cache(maxsize=256)
def _parse_classes(source: str) -> frozenset[str]:
    return frozenset((_parse_attribute(source, "class") or "").split())


def has_class(element: Element, class_name: str) -> bool:
    source = element.get("source")
    return (class_name in source or "&" in source) and class_name in _parse_classes(
        source
    )


def text_of(element: Element) -> str:
    """Strip each of the element's text nodes and concatenate them without a separator."""
    return "".join(map(str.strip, element.itertext()))


class _TreeBuilder:
    """Builds a document tree while tracking the stack of open elements."""

    def __init__(self):
        self.root = Element("#document")
        self.open = [self.root]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if none."""
        depths = self.depths.get(tag)
        while depths and (
            depths[-1] >= len(self.open) or self.open[depths[-1]].tag != tag
        ):
            depths.pop()
        return depths[-1] if depths else 0

    def push(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        self.open.append(element)

    def depth_of(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the deepest stack index of any tag, or 0 if a `scope` element is open inside it."""
        depth = max(map(self.innermost, tags))
        if not depth or depth == len(self.open) - 1:
            return depth
        return depth if all(self.innermost(tag) <= depth for tag in scope) else 0

    def close(self, tag: str, scope: Collection[str]) -> None:
        current_tag = self.open[-1].tag
        if (current_tag == tag or current_tag not in scope) and (
            depth := self.depth_of((tag,), scope)
        ):
            del self.open[depth:]

    def add(self, element: Element) -> None:
        """Append to the innermost open element, moving misplaced table content before the table."""
        if (
            self.open[-1].tag in _TABLE_CONTAINER_TAGS
            and element.tag not in _TABLE_PARENT_RULES
        ):
            self.open[self.depth_of(("table",), ()) - 1].insert(-1, element)
        else:
            self.open[-1].append(element)

    def leaf(self, text: str) -> None:
        element = Element("#text")
        element.text = text
        self.add(element)

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if parent.tag in _TABLE_CONTAINER_TAGS and not text.isspace():
            self.leaf(text)
        elif len(parent):
            parent[-1].tail = (parent[-1].tail or "") + text
        else:
            parent.text = (parent.text or "") + text

    def start(self, tag: str, source: str = "") -> None:
        if tag in _IMPLICIT_CLOSE_TRIGGERS and not self.make_room(tag):
            return
        element = Element(tag, source=source)
        if tag != "template":
            self.add(element)
        if tag not in _VOID_TAGS:
            self.push(element)

    def make_room(self, tag: str) -> bool:
        """Close or insert elements as the start tag implies; return False to ignore the tag."""
        if tag in _TABLE_PARENT_RULES:
            parents, implied_parent = _TABLE_PARENT_RULES[tag]
            if depth := self.depth_of(parents, _TABLE_SCOPE):
                del self.open[depth + 1 :]
            elif implied_parent:
                self.start(implied_parent)
            return self.open[-1].tag in parents
        if tag == "a":
            self.end_formatting(tag)
        elif tag in _BLOCK_TAGS:
            if tag in ("li", "table"):
                self.close(tag, _LIST_ITEM_SCOPE if tag == "li" else _CELL_SCOPE)
            self.close("p", _CELL_SCOPE)
        return tag not in _STRUCTURAL_TAGS

    def end_formatting(self, tag: str) -> None:
        """Close a formatting element, leaving any block elements inside it open."""
        if depth := self.depth_of((tag,), _CELL_SCOPE):
            blocks = [inner for inner in self.open[depth:] if inner.tag in _BLOCK_TAGS]
            del self.open[depth:]
            for block in blocks:
                self.push(block)

    def end(self, tag: str) -> None:
        if self.open[-1].tag == tag:
            self.open.pop()
        elif tag in _FORMATTING_TAGS:
            self.end_formatting(tag)
        elif tag == "template":
            self.close(tag, ())
        elif tag in _TABLE_PARENT_RULES or tag == "table":
            self.close(tag, _TABLE_SCOPE)
        elif tag == "li":
            self.close(tag, _CELL_SCOPE | {"ul", "ol"})
        else:
            self.close(tag, _CELL_SCOPE if tag in _INLINE_SCOPE else _INLINE_SCOPE)


def parse(html: str, only_tables: bool = False) -> Element:
    """Parse any string into a document tree. `only_tables` skips non-table content for speed."""
    builder = _TreeBuilder()
    root = builder.root
    stack = builder.open
    depths = builder.depths
    html = html.replace("\r\n", "\n").replace("\r", "\n")
    offset = _BEFORE_TABLES_PATTERN.match(html).end() if only_tables else 0
    # Fast path: most tags are correctly nested and open or close their element without recovery.
    for (
        text,
        end_tag,
        raw_tag,
        raw_text,
        tag,
        source,
        content,
    ) in _TOKEN_PATTERN.findall(html, offset):
        parent = stack[-1]
        if end_tag:
            if end_tag == parent.tag:
                stack.pop()
                depths[end_tag].pop()
            elif parent is not root:
                builder.end(end_tag.lower())
        elif parent is root and only_tables and tag.lower() not in _TABLE_SCOPE:
            continue
        elif tag:
            tag = tag.lower()
            allowed_tags = _ALLOWED_TABLE_CHILDREN.get(parent.tag)
            is_allowed = (
                tag in allowed_tags
                if allowed_tags
                else tag not in _SPECIAL_HANDLING_TAGS
            )
            if not is_allowed or (
                tag in _IMPLIED_END_TAGS
                and any(map(depths.get, _IMPLIED_END_TAGS[tag]))
            ):
                builder.start(tag, source)
            else:
                element = SubElement(parent, tag, {"source": source})
                if content and tag not in _TEXTLESS_TAGS:
                    element.text = _decode_entities(content)
                    continue
                if tag not in _VOID_TAGS:
                    depths[tag].append(len(stack))
                    stack.append(element)
            if content:
                builder.text(_decode_entities(content))
                builder.end(tag)
        elif text:
            builder.text(_decode_entities(text))
        elif raw_tag.lower() in ("title", "textarea"):
            builder.leaf(_decode_entities(raw_text))
        else:
            # This also handles comments, which have no text but separate adjacent text nodes.
            builder.leaf(raw_text)
    return builder.root
