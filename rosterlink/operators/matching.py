"""Fuzzy matching of names against catalog entries.

A name's candidates are the entries that share a whole token with it, however common that token is.
`names` has the columns nom and match_key; `entries` has candidate_id, candidate_key and
market_value. Other columns are passed through. Both are read twice, so they should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from rosterlink.functions.text import tokens
from rosterlink.operators.blocking import generate_candidate_pairs
from rosterlink.operators.catalog import prepare_catalog_entries, get_matchable_entries
from rosterlink.operators.closest import generate_top_k_candidates
from rosterlink.operators.frames import aggregate, keep_max_by
from rosterlink.operators.joins import JoinStats, Side, block_join, estimate_join_stats
from rosterlink.operators.names import get_distinct_names, filter_searchable
from rosterlink.operators.running import with_row_number
from rosterlink.operators.scoring import with_score, with_words
from rosterlink.operators.screening import with_summary
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize

# Break score ties by highest market value, then lowest id; "~" reverses the order of ids.
ENTRY_RANK_ORDER = "market_value, ~candidate_id"
MATCH_RANK_ORDER = f"score, {ENTRY_RANK_ORDER}"

# For suggestions, token blocks with more pairs than this are pruned by score bounds before scoring.
MAX_PAIRS_SCORED_OUTRIGHT = 20_000

_SPELLINGS_PER_BUNDLE = 100
_BUNDLE_KEYS = ("match_key", "bundle")
_SHARED_TOKENS = "array_intersect(match_key_words, candidate_key_words)"
# The join emits a pair once per shared token. Keeping the first deduplicates without a shuffle.
_IS_FIRST_SHARED_TOKEN = f"token = array_min({_SHARED_TOKENS})"


def _explode_tokens(rows: DataFrame, key: str, id_columns: Sequence[str]) -> Side:
    tokenized = Side(with_words(rows, key), id_columns)
    return tokenized.adding(f"explode(array_distinct({key}_words)) AS token")


def join_on_shared_tokens(
    names: DataFrame, entries: DataFrame, id_columns: Sequence[str] = ("nom",)
) -> DataFrame:
    """Return one row per name-entry pair with a common token, with its shared_tokens count.

    `id_columns` uniquely identify the rows of `names`.
    """
    pairs = block_join(
        _explode_tokens(names, "match_key", id_columns),
        _explode_tokens(entries, "candidate_key", ["candidate_id"]),
        ["token"],
        _IS_FIRST_SHARED_TOKEN,
    )
    return pairs.selectExpr(
        "* EXCEPT (token)", f"size({_SHARED_TOKENS}) AS shared_tokens"
    )


def _bundle_spellings(names: DataFrame) -> DataFrame:
    """Group each key's `spellings` into numbered bundles, so scoring runs once per bundle."""
    struct_fields = ", ".join(
        column for column in names.columns if column != "match_key"
    )
    numbered = with_row_number(names, ["match_key"], ["nom"], "place")
    bundle = expr(f"place div {_SPELLINGS_PER_BUNDLE} AS bundle")
    spellings = f"collect_list(struct({struct_fields}))"
    return materialize(aggregate(numbered, ["match_key", bundle], spellings=spellings))


def _explode_spellings(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("* EXCEPT (spellings, bundle)", "inline(spellings)")


def score_candidates(names: DataFrame, entries: DataFrame) -> DataFrame:
    """Score every candidate for every name, without applying a threshold."""
    return _explode_spellings(
        with_score(
            join_on_shared_tokens(_bundle_spellings(names), entries, _BUNDLE_KEYS)
        )
    )


def find_matches(
    names: DataFrame, entries: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return candidates that meet the threshold, pruning pairs that cannot reach it up front."""
    candidate_pairs = generate_candidate_pairs(
        _explode_tokens(
            with_summary(names, "match_key", threshold), "match_key", ["nom"]
        ),
        _explode_tokens(
            with_summary(entries, "candidate_key", threshold),
            "candidate_key",
            ["candidate_id"],
        ),
        "token",
        threshold,
    )
    matches = with_score(candidate_pairs.where(_IS_FIRST_SHARED_TOKEN)).where(
        f"score >= {threshold}"
    )
    return matches.selectExpr(*names.columns, *entries.columns, "score")


def find_best_matches(
    names: DataFrame, entries: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return nom, the best entry and its score for each matched name from `get_distinct_names`."""
    matches = find_matches(
        filter_searchable(names).select("nom", "match_key"), entries, threshold
    )
    return keep_max_by(matches.drop("match_key"), ["nom"], MATCH_RANK_ORDER)


def match_roster(
    roster: DataFrame, catalog: DataFrame, *detail_columns: str
) -> DataFrame:
    """Run `find_best_matches` on a roster and catalog, including each match's `detail_columns`."""
    return find_best_matches(
        materialize(get_distinct_names(roster)),
        get_matchable_entries(catalog, *detail_columns),
    )


def prepare_searchable_names(roster: DataFrame) -> DataFrame:
    """Materialize the roster's searchable names as nom, match_key and roster_rows."""
    return materialize(filter_searchable(get_distinct_names(roster)).drop("too_short"))


def explain_matches(
    roster: DataFrame, catalog: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return each name's best match and whether ties or homonyms make it ambiguous."""
    matches = find_matches(
        prepare_searchable_names(roster),
        get_matchable_entries(catalog, "player_name"),
        threshold,
    )
    matches = matches.drop("match_key", "candidate_key", "roster_rows")
    best_per_score = keep_max_by(
        matches, ["nom", "score"], ENTRY_RANK_ORDER, tied="count(*)"
    )
    return keep_max_by(best_per_score, ["nom"], "score").selectExpr(
        "nom",
        "candidate_id",
        "player_name",
        "score",
        "market_value",
        "tied",
        "tied > 1 OR homonyms_dropped > 0 AS ambiguous",
    )


def _contenders(names: DataFrame, entries: DataFrame, count: int) -> DataFrame:
    """Return a scored superset of the top `count` candidates for each name."""
    name_tokens = _explode_tokens(_bundle_spellings(names), "match_key", _BUNDLE_KEYS)
    entry_tokens = _explode_tokens(entries, "candidate_key", ["candidate_id"])
    rows, skewed_blocks = estimate_join_stats(
        [name_tokens, entry_tokens], ["token"], MAX_PAIRS_SCORED_OUTRIGHT
    )
    skewed_hashes = ", ".join(f"{block.key_hash}L" for block in skewed_blocks)
    is_skewed = f"xxhash64(token) IN ({skewed_hashes})" if skewed_blocks else "false"
    unskewed_sides = (
        side.where(f"NOT {is_skewed}") for side in (name_tokens, entry_tokens)
    )
    pairs = block_join(
        *unskewed_sides, ["token"], _IS_FIRST_SHARED_TOKEN, JoinStats(rows, [])
    )
    if skewed_blocks:
        skewed_sides = (side.where(is_skewed) for side in (name_tokens, entry_tokens))
        pairs = pairs.unionByName(
            generate_top_k_candidates(
                *skewed_sides, skewed_blocks, count, _IS_FIRST_SHARED_TOKEN
            )
        )
    return _explode_spellings(with_score(pairs))


def suggest_entries(
    roster: DataFrame,
    catalog: DataFrame,
    max_suggestions: int = 3,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return the top candidates for each unmatched name, for manual review."""
    names = prepare_searchable_names(roster)
    entries = get_matchable_entries(catalog, "player_name")
    matched = find_matches(names, entries, threshold).select("nom").distinct()
    unmatched = materialize(names.join(matched, "nom", "left_anti"))
    # Spark applies the rank limit both before and after the shuffle.
    rank_window = Window.partitionBy("nom").orderBy(
        desc("score"), desc("market_value"), "candidate_id"
    )
    return (
        _contenders(unmatched, entries, max_suggestions)
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .where(col("suggestion_rank") <= max_suggestions)
        .select(
            "nom",
            "suggestion_rank",
            "candidate_id",
            "player_name",
            "score",
            "roster_rows",
        )
    )


def compute_token_block_sizes(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the candidate pairs in each token block without generating them."""

    def explode_key_tokens(df: DataFrame, key: str, in_roster: bool) -> DataFrame:
        token = explode(array_distinct(tokens(key)))
        return df.select(token.alias("token"), lit(in_roster).alias("in_roster"))

    name_tokens = explode_key_tokens(
        filter_searchable(get_distinct_names(roster)), "match_key", True
    )
    entry_tokens = explode_key_tokens(
        prepare_catalog_entries(catalog), "candidate_key", False
    )
    token_counts = aggregate(
        name_tokens.union(entry_tokens),
        ["token"],
        roster_names="count_if(in_roster)",
        catalog_entries="count_if(NOT in_roster)",
    ).selectExpr("*", "roster_names * catalog_entries AS pairs")
    blocks = materialize(token_counts.where("pairs > 0"))
    total_pairs = blocks.selectExpr("sum(double(pairs))").scalar()
    return blocks.withColumn("pair_share", col("pairs") / total_pairs)
