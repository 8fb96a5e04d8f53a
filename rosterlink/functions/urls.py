"""Search and profile URLs for the player site."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    try_url_decode,
    url_encode,
    when,
)

from rosterlink.functions.text import ColumnOrName, as_column, null_to_empty
from rosterlink.functions.variants import MAX_FULLY_EXPANDED

# Spark uses HTML form encoding; these replacements convert it to RFC 3986 percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}

_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_DOT_SEGMENT_PATTERN = r"/\.\.?(/|\z)"


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode the text's UTF-8 bytes, except ASCII letters, digits and `_.-~/`."""
    encoded = url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        encoded = replace(encoded, lit(form_encoded), lit(percent_encoded))
    return encoded


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat_ws("/", acc, segment))
        )

    # A trailing dot segment refers to a directory, so the result ends in a slash.
    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = split(substr(terminated_path, lit(2)), "/")
    normalized_path = aggregate(segments, lit(""), apply_segment)
    return when(path.rlike(_DOT_SEGMENT_PATTERN), normalized_path).otherwise(path)


@dataclass(frozen=True)
class Site:
    """The source of captured pages: `root` is scheme and host, `search_path` precedes the query.

    Names of up to `max_expanded_tokens` tokens are searched using every permutation of every token
    subset, and longer names using single tokens and pairs. With `every_ordering`, lookups also use
    any other permutations of those longer names that have been captured.
    """

    root: str
    search_path: str
    max_expanded_tokens: int = MAX_FULLY_EXPANDED
    every_ordering: bool = False

    def search_url(self, text: ColumnOrName) -> Column:
        """Build the search page URL for the given text."""
        return concat(lit(self.root + self.search_path), percent_encode(text))

    def searched_text(self, url: ColumnOrName) -> Column:
        """Extract the search text from a URL; null unless `search_url` reproduces it exactly."""
        text = try_url_decode(substr(url, lit(len(self.root + self.search_path) + 1)))
        return when(self.search_url(text) == as_column(url), text)

    def resolve(self, href: ColumnOrName) -> Column:
        """Resolve a link against the root per RFC 3986; a null or empty link returns the root."""
        scheme = self.root.partition(":")[0]
        link = regexp_replace(null_to_empty(href), f"(?i)^{scheme}:(?!//)", "")
        path = regexp_replace(link, r"(?s)^/?([^?#]*).*", "/$1")
        query_and_fragment = regexp_extract(link, r"(?s)[?#].*", 0)
        root = lit(self.root)
        return (
            when(link.rlike(_SCHEME_PATTERN), link)
            .when(link.startswith("//"), concat(lit(f"{scheme}:"), link))
            .when(link.rlike(r"^([?#]|\z)"), concat(root, link))
            .otherwise(concat(root, _remove_dot_segments(path), query_and_fragment))
        )
