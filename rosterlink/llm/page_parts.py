"""Detect boilerplate, article content and the densest text region from a page's DOM structure.

These heuristics make no final decision; they are features for the classifier in `main_text`.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

from rosterlink.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags, and keywords in class names, ids and roles, that authors use to label the parts of a page.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    """ad adsense advert advertisement advertising breadcrumb comment complementary contentinfo
    footer header masthead nav newsletter pager pagination popup promo sidebar signup sponsored
    subscribe toolbar topbar widget""".split()
)
# These can also name a topic, as in "side-effects". They reliably indicate boilerplate only when
# the other words in the name are neutral.
AMBIGUOUS_WORDS = frozenset(
    """alert aside banner consent cookie copyright dialog disclaimer discussion foot gdpr legal
    login menu modal navigation notice recommended related replies reply respond responses search
    share sharing side social sponsor subscription""".split()
)
NEUTRAL_WORDS = frozenset(
    """area article bar block body bottom box button col column container content entry form global
    has icon inner item left link list main mobile outer page panel post primary right secondary
    section site slot stories story sub top user with wrap wrapper""".split()
)
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
PROSE_TAGS = frozenset("blockquote p pre".split())

_KNOWN_WORDS = BOILERPLATE_WORDS | AMBIGUOUS_WORDS | NEUTRAL_WORDS
_KNOWN_WORD_PATTERN = (
    f"(?:({'|'.join(sorted(_KNOWN_WORDS, key=lambda word: (-len(word), word)))})s?)"
)
_COMPOUND_WORD_PATTERN = re.compile(
    f"{_KNOWN_WORD_PATTERN}{_KNOWN_WORD_PATTERN}?{_KNOWN_WORD_PATTERN}?"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names, and names that list an article's categories, tags or topics.
_IGNORED_NAME_PATTERN = re.compile(r"\d[a-zA-Z]|^(category|tag|topic)[-_]")
_TEXT_CONTENT_TAGS = (
    PROSE_TAGS | HEADING_TAGS | frozenset("dd dl dt figure li ol section ul".split())
)
_CLOSING_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments|kommentare|commentaires|comentarios|commenti)( \(\d+\))?"
    r"|(\d+|one|no) (comments?|responses?|repl(y|ies))( (on|to) .+)?|(\d+|one) thoughts? on .+"
    r"|responses \(\d+\)|leave a (comment|reply)|related (articles|posts|stories)",
    re.I,
)
_MAX_ANCESTOR_DISTANCE = 8
_MAX_TEASER_CHARS = 400


class _ElementFlags(NamedTuple):
    signs: frozenset[str] = frozenset()
    is_doubtful: bool = False
    is_article: bool = False


def _tokenize_name(name: str) -> set[str]:
    """Split a name into lowercase words.

    Known words are also stripped of a plural "s" and split out of compounds such as "topnav".
    """
    words = set()
    for word in map(str.lower, _NAME_WORD_PATTERN.findall(name)):
        match = _COMPOUND_WORD_PATTERN.fullmatch(word)
        words.update(filter(None, match.groups()) if match else [word])
    return words


def _classify_element(element: Element, title: str) -> _ElementFlags:
    """Classify an element by its tag and names, discounting names that only repeat its `title`."""
    if element.tag in ("html", "body") or element.box.tag == "pre":
        return _ElementFlags()
    signals = BOILERPLATE_TAGS & {element.tag}
    is_ambiguous = False
    is_article = element.tag in ARTICLE_TAGS
    for words in (
        _tokenize_name(name)
        for name in element.names.split()
        if not _IGNORED_NAME_PATTERN.search(name)
    ):
        if title and not words <= _KNOWN_WORDS and words == _tokenize_name(title):
            continue
        # Sections and their headings are often named after their titles.
        is_topical = (
            element.tag in ("section", *HEADING_TAGS) or not words <= _KNOWN_WORDS
        )
        signals |= words & BOILERPLATE_WORDS if is_topical else words - NEUTRAL_WORDS
        is_ambiguous |= bool(words & AMBIGUOUS_WORDS)
        is_article |= bool(words & ARTICLE_WORDS)
    return _ElementFlags(signals, is_ambiguous, is_article)


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class PageParts:
    """A page's elements grouped by role, and its `blocks` with inline boilerplate removed.

    `principal` holds the elements of the page's primary <article>, if any, and then equals `article`.
    `closed` holds teasers and elements that follow a heading for comments or related content.
    """

    def __init__(self, page: Page):
        self._elements = page.elements
        self._titled = _with_ancestors(
            element for element in page.elements if element.tag == "h1"
        )
        self._prose: Counter[Element | None] = Counter()
        for block in page.blocks:
            for run in block.runs:
                self._prose[run.element] += 0 if run.element.is_link else run.size
        for element in reversed(page.elements):
            self._prose[element.parent] += self._prose[element]

        self.boilerplate, self.doubtful, article_elements = self._marked(page.blocks)
        self.principal = self._principal(article_elements)
        self.article = self.principal or article_elements
        self.blocks = [
            block.without(self.boilerplate) or block for block in page.blocks
        ]
        self.densest = self._densest()
        self.closed = self._closed(self.blocks) | self._teasers()

    def _inside(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._elements if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _marked(
        self, blocks: list[Block]
    ) -> tuple[set[Element], set[Element], set[Element]]:
        """Return the elements in definite boilerplate, in ambiguous regions and in article markup."""
        headings = (
            block for block in reversed(blocks) if block.box.tag in HEADING_TAGS
        )
        titles = {
            el: block.text for block in headings for el in (block.box, block.box.parent)
        }
        element_flags = {
            el: _classify_element(el, titles.get(el, "")) for el in self._elements
        }
        prose_sizes = self._prose
        title_ancestors = self._titled
        article_counts = Counter(
            el
            for el, flags in element_flags.items()
            if flags.is_article and not flags.signs
        )
        for element in reversed(self._elements):
            article_counts[element.parent] += article_counts[element]

        def is_page_wrapper(element: Element) -> bool:
            """Check whether an element wraps the whole page, as a form or "has-sidebar" div can."""
            has_all_articles = article_counts[element] == article_counts[None] > 0
            if 2 * prose_sizes[element] <= prose_sizes[None]:
                return element in title_ancestors and has_all_articles
            is_untitled_wrapper = not title_ancestors and (
                has_all_articles or element.tag == "form"
            )
            return element in title_ancestors or is_untitled_wrapper

        boilerplate = set()
        ambiguous = set()
        article = set()
        for element, (signals, is_ambiguous, is_article) in element_flags.items():
            is_title = (
                signals == {"header"}
                and element in title_ancestors
                and element.parent in article
            )
            if (
                element.parent in boilerplate
                or signals
                and not (is_title or is_page_wrapper(element))
            ):
                boilerplate.add(element)
                continue
            if (
                element.parent in ambiguous
                or is_ambiguous
                and not is_page_wrapper(element)
            ):
                ambiguous.add(element)
            if element.parent in article or is_article and prose_sizes[element]:
                article.add(element)
        return boilerplate, ambiguous, article

    def _principal(self, article_elements: set[Element]) -> set[Element]:
        """Return the elements of the primary <article> and its matching siblings, if there is one.

        An <article> takes precedence over <main> if it contains the title, most of the text or the
        first paragraph.
        """
        candidates = [
            el
            for el in self._elements
            if el.tag == "article" and el in article_elements
        ]
        if not candidates:
            return set()
        paragraphs = (
            el for el in self._elements if el.tag in PROSE_TAGS and self._prose[el]
        )
        lead_ancestors = _with_ancestors(
            [next((el for el in paragraphs if el in article_elements), None)]
        )
        total_size = sum(
            self._prose[el]
            for el in article_elements
            if el.parent not in article_elements
        )

        def score_article(el: Element) -> tuple[bool, bool, bool]:
            return (
                el in self._titled,
                2 * self._prose[el] > total_size,
                el in lead_ancestors,
            )

        best = max(candidates, key=score_article)
        if not any(score_article(best)):
            return set()
        signature = best.parent, best.names, best in self._titled
        siblings = (
            el
            for el in candidates
            if (el.parent, el.names, el in self._titled) == signature
        )
        return self._inside(siblings)

    def _densest(self) -> set[Element]:
        """Return the elements of the top-scoring text container and its matching siblings.

        Containers are scored by how much text they hold and how directly they enclose it.
        """
        scores: Counter[Element] = Counter()
        for block in self.blocks:
            non_link_runs = (run for run in block.runs if not run.element.is_link)
            size = sum(
                run.size for run in non_link_runs if run.element not in self.boilerplate
            )
            if self.article and block.box not in self.article:
                size *= 0 if self.principal else 0.25
            if block.box in self.doubtful:
                size *= 0.25
            container = block.box
            for _ in range(_MAX_ANCESTOR_DISTANCE):
                container = (
                    container.parent.box
                    if container.tag in _TEXT_CONTENT_TAGS
                    else container
                )
            scores[container] += size
            scores[container.parent or container] += size * (
                0.6 if container is block.box else 0.4
            )
        root = self._elements[0]
        best = max(
            scores, key=lambda el: scores[el] * (1 + (el in self._titled)), default=root
        )
        signature = best.parent, best.tag, best.names
        siblings = (
            el
            for el in self._elements
            if el.names and (el.parent, el.tag, el.names) == signature
        )
        densest = self._inside([best, *siblings])
        titles = (
            a.box
            for a, b in pairwise(self.blocks)
            if a.box.tag == "h1" and b.box in densest
        )
        return densest | set(titles)

    def _teasers(self) -> set[Element]:
        """Return the elements of teaser cards: short, matching siblings whose headings are links.

        Cards that are inside the primary <article> or together hold most of the text are treated as
        the article's own list items and excluded.
        """
        card_groups: dict[tuple, set[Element]] = defaultdict(set)
        for heading in (
            block.box for block in self.blocks if block.box.tag in HEADING_TAGS
        ):
            card = heading.parent
            if not (
                self._prose[heading] or card in self._titled or card in self.principal
            ):
                card_groups[card.parent, card.tag, card.names].add(card)

        def are_teasers(cards: set[Element]) -> bool:
            sizes = [self._prose[card] for card in cards]
            is_under_half = 2 * sum(sizes) < self._prose[None]
            return len(cards) > 1 and max(sizes) <= _MAX_TEASER_CHARS and is_under_half

        return self._inside(
            card
            for cards in filter(are_teasers, card_groups.values())
            for card in cards
        )

    def _closed(self, blocks: list[Block]) -> set[Element]:
        """Return the elements of comment and related-content sections.

        A section runs from its heading to the end of the heading's parent, or to the next sibling
        heading of the same or a higher level.
        """
        headings = (block for block in blocks if block.box.tag in HEADING_TAGS - {"h1"})
        section_elements = {
            block.box
            for block in headings
            if _CLOSING_HEADING_PATTERN.fullmatch(block.text)
        }
        heading_by_parent: dict[Element, str] = {}
        for element in self._elements if section_elements else ():
            if element in section_elements:
                heading_by_parent[element.parent] = element.tag
            elif element.tag in HEADING_TAGS and element.tag <= heading_by_parent.get(
                element.parent, ""
            ):
                del heading_by_parent[element.parent]
            if (
                element.parent in section_elements
                or element.parent in heading_by_parent
            ):
                section_elements.add(element)
        return section_elements
