"""Reference model for captured pages, parsed with the standard library's HTML parser."""

from collections import Counter, namedtuple
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import pairwise
from urllib.parse import unquote

from tests.model import rules
from tests.model.base import group, matched_fields, origin, review_fields
from tests.model.catalog import CatalogModel
from tests.model.rules import key

Listing = namedtuple("Listing", "row_pos player_name href status_text value_text")
Met = namedtuple("Met", "variant_pos row_pos name url status value score")


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def find(self, tag, *classes):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                child_classes = (child.attributes.get("class") or "").split()
                if child.tag == tag and set(classes) <= set(child_classes):
                    matches.append(child)
                matches += child.find(tag, *classes)
        return matches

    def text(self):
        return "".join(
            c.text() if isinstance(c, Node) else c.strip() for c in self.children
        )


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Node("page")]
        has_truncated_tag = html.rfind("<") > html.rfind(">") and html[-1] not in "</"
        self.feed(html[: html.rfind("<")] if has_truncated_tag else html)
        self.close()
        self.root = self.path[0]

    def handle_starttag(self, tag, attributes):
        for open_tag in {"td": ("td", "th"), "tr": ("tr",), "li": ("li",)}.get(tag, ()):
            self.handle_endtag(open_tag)
        node = Node(tag, attributes)
        self.path[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.path.append(node)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self.path))):
            if self.path[depth].tag == tag:
                del self.path[depth:]
                return
            if self.path[depth].tag in ("table", "ul"):
                return

    def handle_data(self, data):
        siblings = self.path[-1].children
        if siblings and isinstance(siblings[-1], str):
            data = siblings.pop() + data
        siblings.append(data)


@cache
def listings(html):
    tables = Page(html or "").root.find("table", "items")
    results = []
    for row_pos, row in enumerate(tables[0].find("tr") if tables else []):
        links = [
            link for cell in row.find("td", "hauptlink") for link in cell.find("a")
        ]
        link_attrs = [link.attributes for link in links if "title" in link.attributes]
        if row_pos and link_attrs and link_attrs[0]["title"]:
            values = [cell.text() for cell in row.find("td", "rechts", "hauptlink")] + [
                None
            ]
            status = row.find("td")[0].text()
            results.append(
                Listing(
                    row_pos,
                    link_attrs[0]["title"],
                    link_attrs[0].get("href"),
                    status,
                    values[0],
                )
            )
    return results


@cache
def profile(html):
    if html is None:
        return None, None
    root = Page(html).root
    birth_dates = [
        span.text().split("(")[0].strip()
        for block in root.find("div", "data-header__details")
        for items in block.find("ul", "data-header__items")
        for item in items.find("li")
        for span in item.find("span")
        if "Naissance" in item.text() and span.attributes.get("itemprop") == "birthDate"
    ]
    spans = [span.text() for span in root.find("span")]
    end_dates = [
        value for label, value in pairwise(spans) if "Contrat jusqu'à:" in label
    ]
    return (birth_dates + [None])[0], (
        end_dates[0] if end_dates and end_dates[0] not in ("", "-") else "?"
    )


def recency(capture):
    return capture.fetched_at, capture.capture_id


class PageModel(CatalogModel):
    @cache
    def current(self, kind):
        captures = sorted(self.table(f"{kind}_pages"), key=recency)
        return {
            capture.url: capture.html
            for capture in captures
            if capture.html is not None
        }

    @cached_property
    def requests(self):
        queries = (
            pair
            for name in self.searched
            for pair in enumerate(rules.variants(key(name)))
        )
        return group(queries, lambda pair: pair[1])

    @cache
    def met(self, name, queries=None):
        candidates = {}
        if name is None or rules.is_short_name(name) or not rules.words(name):
            return candidates
        for variant_pos, query in enumerate(
            rules.variants(key(name)) if queries is None else queries
        ):
            for row in listings(self.current("search").get(rules.search_url(query))):
                fields = *rules.status_and_value(row), rules.score(
                    name, row.player_name
                )
                candidate = Met(
                    variant_pos,
                    row.row_pos,
                    row.player_name,
                    rules.link(row.href),
                    *fields,
                )
                candidates.setdefault(key(row.player_name), candidate)
        return candidates

    def page_winner(self, name, queries=None):
        matches = [
            match for match in self.met(name, queries).values() if match.score >= 90
        ]
        return max(matches, key=lambda match: (match.score, match.value), default=None)

    def details(self, url, status):
        dob, contract_end = profile(self.current("profile").get(url))
        return dob, "fin de carriere" if status == rules.RETIRED else contract_end

    def page_match(self, name):
        match = self.page_winner(name)
        return match if match and match.url in self.current("profile") else None

    def page_fields(self, name):
        if not (match := self.page_match(name)):
            return review_fields(name)
        dob, contract_end = self.details(match.url, match.status)
        return matched_fields(match.name, dob, match.value, contract_end)

    def extract_search_rows(self):
        for capture in self.table("search_pages"):
            for row in listings(capture.html):
                yield capture.capture_id, row.row_pos, capture.url, *row[1:]

    def extract_profile_details(self):
        return [
            (*capture[:2], *profile(capture.html))
            for capture in self.table("profile_pages")
        ]

    def plan_search_requests(self):
        for query, occurrences in self.requests.items():
            yield rules.search_url(query), query, len(occurrences), min(occurrences)[0]

    def candidates_from_pages(self):
        for name in self.searched:
            for candidate_key, candidate in self.met(name).items():
                yield name, candidate_key, *candidate

    @cached_property
    def captured_texts(self):
        captures = sorted(self.table("search_pages"), key=recency)
        queries = (
            (unquote(c.url.partition("=")[2]), c)
            for c in captures
            if c.html is not None
        )
        return {
            query: c.capture_id
            for query, c in queries
            if rules.search_url(query) == c.url
        }

    @cache
    def orderings(self, name):
        tokens = rules.words(name)
        queries = (
            query for query in self.captured_texts if tokens.issuperset(query.split())
        )
        ranks = {query: rules.variant_rank(key(name), query) for query in queries}
        return tuple(sorted(filter(ranks.get, ranks), key=ranks.get))

    def search_every_ordering(self):
        for name in self.searched:
            match = self.page_winner(name, self.orderings(name))
            for variant_pos, query in enumerate(self.orderings(name)):
                is_first_hit = match and match.variant_pos == variant_pos
                fields = (
                    (match.name, match.url, match.value, match.score)
                    if is_first_hit
                    else [None] * 4
                )
                yield name, variant_pos, query, self.captured_texts[query], *fields

    def search_coverage(self):
        for name in self.searched:
            extra_queries = set(self.orderings(name)) - set(rules.variants(key(name)))
            yield name, len(key(name).split()), len(self.orderings(name)), len(
                extra_queries
            )

    def resolve_names(self):
        for name in self.names:
            unresolved = name, name, 0.0, "actif", "", "", rules.NEEDS_REVIEW
            if match := self.page_match(name):
                dob, contract_end = self.details(match.url, match.status)
                fields = match.name, match.value, match.status, contract_end, dob
                yield name, *fields, None, None, rules.NOW, "matched"
            elif rules.is_short_name(name):
                yield *unresolved, None, rules.NOW, "short"
            elif match := self.page_winner(name):
                yield *unresolved, f"Profil non capturé : {match.url}", rules.NOW, "no_profile"
            else:
                yield *unresolved, f"Aucun joueur trouvé avec le nom {name}", rules.NOW, "no_match"

    def enrich_roster_from_pages(self):
        return [
            (*origin(row), *self.page_fields(row.nom)) for row in self.table("rosters")
        ]

    def pages_to_fetch(self):
        required_urls = {
            "search": {
                rules.search_url(query): len(occurrences)
                for query, occurrences in self.requests.items()
            },
            "profile": Counter(
                match.url for match in map(self.page_winner, self.names) if match
            ),
        }
        for kind, url_counts in required_urls.items():
            attempts = Counter(capture.url for capture in self.table(f"{kind}_pages"))
            for url in url_counts.keys() - self.current(kind).keys():
                yield kind, url, attempts[url], url_counts[url]

    def resolve_links(self):
        for entry in self.table("player_catalog"):
            url = rules.link(entry.href)
            yield entry.candidate_id, url, url in self.current("profile")

    def catalog_from_pages(self):
        search_rows = [
            (c, row)
            for c in self.table("search_pages")
            for row in listings(c.html)
            if row.href
        ]
        for url, occurrences in group(
            search_rows, lambda pair: rules.link(pair[1].href)
        ).items():
            capture, row = max(
                occurrences, key=lambda pair: (*recency(pair[0]), -pair[1].row_pos)
            )
            status, value = rules.status_and_value(row)
            capture_stats = capture.fetched_at, len(
                {capture.capture_id for capture, _ in occurrences}
            )
            yield url, row.player_name, status, value, *self.details(
                url, status
            ), *capture_stats

    def enrich_roster_from_captured_catalog(self):
        players_by_key = {}
        for player in sorted(self.catalog_from_pages(), key=lambda p: (-p[-1], p[0])):
            players_by_key.setdefault(key(player[1]), player)

        @cache
        def get_fields(name):
            tokens = (
                set()
                if name is None or rules.is_short_name(name)
                else rules.words(name)
            )
            candidates = [
                p
                for name_key, p in players_by_key.items()
                if tokens & set(name_key.split())
            ]
            matches = [p for p in candidates if rules.score(name, p[1]) >= 90]
            match = max(
                matches, key=lambda p: (rules.score(name, p[1]), p[3]), default=None
            )
            if not match or match[0] not in self.current("profile"):
                return review_fields(name)
            _, matched_name, _, value, dob, contract_end, *_ = match
            return matched_fields(matched_name, dob, value, contract_end)

        return [(*origin(row), *get_fields(row.nom)) for row in self.table("rosters")]

    def refresh_catalog(self):
        captured_by_url = {player[0]: player for player in self.catalog_from_pages()}
        unmatched = dict(captured_by_url)
        for entry in self.table("player_catalog"):
            url = rules.link(entry.href) if entry.href else None
            old = [entry.player_name, *rules.status_and_value(entry), *entry[-2:]]
            new, last_seen, action = list(old), None, "kept"
            if url in captured_by_url:
                unmatched.pop(url, None)
                _, new[0], status, value, *dates, last_seen, _ = captured_by_url[url]
                new[1:3] = (status, value) if value else old[1:3]
                new[3:] = [
                    a if b in (None, "", "?") else b for a, b in zip(old[3:], dates)
                ]
                action = "confirmed" if new == old else "updated"
            yield entry[0], url, new[0], entry.club, entry.poste, *new[1:], old[
                2
            ], last_seen, action
        for url, name, *fields, last_seen, _ in unmatched.values():
            yield None, url, name, None, None, *fields, None, last_seen, "inserted"

    def contract_changes(self):
        captures = sorted(self.table("profile_pages"), key=recency)
        contract_ends = [
            (c, end) for c in captures if (end := rules.read_date(profile(c.html)[1]))
        ]
        for history in group(contract_ends, lambda pair: pair[0].url).values():
            for (_, old), (capture, new) in pairwise(history):
                if old != new:
                    yield *capture[:3], old, new, (new - old).days

    def capture_health(self):
        def has_profile_details(html):
            return bool(profile(html)[0]) or profile(html)[1] not in (None, "?")

        for kind, has_data in (("search", listings), ("profile", has_profile_details)):
            by_day = group(
                self.table(f"{kind}_pages"), lambda capture: capture.fetched_at.date()
            )
            for day, captures in by_day.items():
                num_failed = sum(capture.html is None for capture in captures)
                num_usable = sum(bool(has_data(capture.html)) for capture in captures)
                total = len(captures)
                urls = {capture.url for capture in captures}
                yield kind, day, total, len(
                    urls
                ), num_failed, num_usable, total - num_failed - num_usable

    def compare_match_sources(self):
        for name in self.names:
            page_match = self.page_match(name)
            catalog_match = self.winner(name)
            urls = page_match and page_match.url, catalog_match and rules.link(
                catalog_match.entry.href
            )
            if page_match and catalog_match and urls[0] == urls[1]:
                yield name, *urls, "same", abs(
                    page_match.value - catalog_match.value
                ) > 1e-6
            elif page_match:
                yield name, *urls, "different" if catalog_match else "pages_only", None
            else:
                yield name, *urls, "catalog_only" if catalog_match else "neither", None
