"""Find captured searches for any ordering of any subset of a name's tokens, with no token limit.

Twelve tokens have over a billion orderings, but few are ever captured. So the search starts from
the captures: a text is an ordering of a name if its tokens are contained in the name's tokens.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from rosterlink.functions.names import match_key
from rosterlink.functions.text import tokens
from rosterlink.functions.urls import Site
from rosterlink.functions.variants import exceeds_expansion_limit
from rosterlink.operators.containment import containment_join
from rosterlink.operators.frames import aggregate, compute_once
from rosterlink.operators.joins import Side
from rosterlink.operators.names import filter_searchable
from rosterlink.operators.running import with_row_number
from rosterlink.sources.scratch import materialize

# Sort keys that reproduce the order of `search_variants`: the match key itself, then its orderings
# by size, subset and token positions, and finally the key with surrounding whitespace trimmed.
_VARIANT_ORDER = {
    "places": "transform(part, token -> array_position(whole, token))",
    "kind": """CASE variant_text WHEN match_key THEN 0 WHEN array_join(words, ' ') THEN 1
                                 WHEN stripped_key THEN 2 END""",
    "variant_order": "struct(kind, size(places), sort_array(places), places)",
}


def _with_token_multiset(
    df: DataFrame, text_column: str, output_column: str
) -> DataFrame:
    """Tokenize into `words`, and add `output_column` with each token tagged by occurrence index."""
    occurrence_index = "at - size(array_remove(slice(words, 1, at), word))"
    multiset_expr = f"transform(words, (word, at) -> concat(word, ' ', {occurrence_index})) AS {output_column}"
    return compute_once(df, words=tokens(text_column)).selectExpr("*", multiset_expr)


def find_captured_orderings(
    names: DataFrame, captured_urls: DataFrame, site: Site
) -> DataFrame:
    """Join each searchable name from `get_distinct_names` to the captured URLs of its variants.

    `captured_urls` has one row per URL, and its columns are preserved. A token may repeat in a
    variant as often as it does in the name. variant_pos numbers each name's rows in variant order,
    starting at 0.
    """
    # The URL and words can be derived from the text, so only the text is shuffled.
    search_texts = compute_once(
        captured_urls, variant_text=site.searched_text("url")
    ).drop("url")
    variant_tokens = _with_token_multiset(
        search_texts.where("variant_text IS NOT NULL"), "variant_text", "part"
    )
    name_tokens = _with_token_multiset(
        filter_searchable(names)["nom", "match_key"], "match_key", "whole"
    )
    pairs = containment_join(
        Side(materialize(variant_tokens.drop("words")), ["variant_text"]),
        Side(materialize(name_tokens.drop("words")), ["nom"]),
    )
    pairs = _with_token_multiset(pairs.drop("part"), "variant_text", "part")
    pairs = pairs.withColumn("stripped_key", match_key("match_key"))
    with_sort_keys = pairs.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _VARIANT_ORDER.items())
    )
    retained_columns = "nom", "match_key", *search_texts.columns, "variant_order"
    searches = materialize(
        with_sort_keys.where("kind IS NOT NULL").select(*retained_columns)
    )
    numbered = with_row_number(searches, ["nom"], ["variant_order"], "variant_pos")
    return numbered.withColumn("url", site.search_url("variant_text")).selectExpr(
        "nom",
        "match_key",
        "variant_text",
        *captured_urls.columns,
        "int(variant_pos) AS variant_pos",
    )


def compute_search_coverage(
    names: DataFrame, search_pages: DataFrame, site: Site
) -> DataFrame:
    """Count the tokens and successfully captured searches for each searchable name.

    beyond_limit counts the captured_searches that a lookup uses only with `every_ordering`.
    """
    captured_urls = search_pages.where("html IS NOT NULL").select("url").distinct()
    is_full_name = col("variant_text").isin(col("match_key"), match_key("match_key"))
    exceeds_limit = exceeds_expansion_limit(
        tokens("match_key"), site.max_expanded_tokens
    )
    is_beyond_limit = exceeds_limit & (size(tokens("variant_text")) > 2) & ~is_full_name
    searches = find_captured_orderings(names, captured_urls, site).withColumn(
        "is_beyond", is_beyond_limit
    )
    count_exprs = {
        "captured_searches": "count(*)",
        "beyond_limit": "count_if(is_beyond)",
    }
    token_counts = filter_searchable(names).select(
        "nom", size(tokens("match_key")).alias("tokens")
    )
    return token_counts.join(
        aggregate(searches, ["nom"], **count_exprs), "nom", "left"
    ).fillna(0, list(count_exprs))
