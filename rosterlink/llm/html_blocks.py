"""Parse a page's visible text into blocks, each linked to its position in the element tree.

The parser makes one linear-time pass and tolerates unclosed, misnested or truncated tags at any
depth.
"""

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
UNRENDERED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_LEVEL_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I | re.A)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_NUMERIC_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `names` holds its class, id, role and itemprop attribute values."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int
    is_hidden: bool = False
    is_link: bool = False
    box: "Element | None" = (
        None  # The nearest block-level element: itself or an ancestor.
    )


class TextRun(NamedTuple):
    """Text directly inside an element. `size` excludes leading and trailing whitespace."""

    element: Element
    text: str
    size: int


class Block(NamedTuple):
    text: str
    box: Element
    runs: list[TextRun]

    @classmethod
    def of(cls, runs: list[TextRun]) -> "Block | None":
        """Build a block from text runs, or return None if they contain only whitespace."""
        if first_run := next((run for run in runs if run.size), None):
            return cls(
                " ".join("".join(run.text for run in runs).split()),
                first_run.element.box,
                runs,
            )
        return None

    def without(self, elements: Container[Element]) -> "Block | None":
        """Return the block with each text run from `elements` replaced by a space."""
        runs = [
            TextRun(run.element, " ", 0) if run.element in elements else run
            for run in self.runs
        ]
        return self if runs == self.runs else Block.of(runs)


class Page:
    """A parsed HTML page, with `blocks` and `elements` in document order."""

    def __init__(self, html: str):
        root = Element("html", "", None, 0)
        root.box = root
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open = root
        self._open_count: dict[str, int] = defaultdict(int)
        self._runs: list[TextRun] = []

        pos = 0
        html = html.removeprefix("\ufeff")
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, raw_attrs = markup.groups("")
            tag = tag.lower()
            if tag in BLOCK_LEVEL_TAGS:
                self._end_block()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not raw_attrs.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
            elif (
                tag
                and tag not in VOID_TAGS
                and (tag in BLOCK_LEVEL_TAGS or not raw_attrs.endswith("/"))
            ):
                self._start(tag, raw_attrs)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open.is_hidden:
            text = (
                unescape(_LONG_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._runs.append(TextRun(self._open, text, len(text.strip())))

    def _end_block(self) -> None:
        if self._runs and (block := Block.of(self._runs)):
            self.blocks.append(block)
        self._runs = []

    def _close(self, tag: str) -> None:
        target_count = max(self._open_count[tag] - 1, 0)
        while self._open_count[tag] > target_count:
            self._open_count[self._open.tag] -= 1
            self._open = self._open.parent

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_LEVEL_TAGS:
            while (
                open_tag := self._open.box.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        names = " ".join(
            filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
        )
        is_hidden = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        parent = self._open
        element = Element(tag, names, parent, parent.depth + 1)
        element.is_hidden = (
            parent.is_hidden or tag in UNRENDERED_TAGS or bool(is_hidden)
        )
        is_heading_anchor = parent.box.tag in HEADING_TAGS and attrs.get(
            "href", ""
        ).startswith("#")
        element.is_link = (
            parent.is_link or tag == "a" and "href" in attrs and not is_heading_anchor
        )
        element.box = element if tag in BLOCK_LEVEL_TAGS else parent.box
        self.elements.append(element)
        self._open = element
        self._open_count[tag] += 1
