"""Infer surname tokens from capitalization and token order, without manual labels.

Roster names such as "DURAND Luc" mark the surname in uppercase, and the catalogue lists given names
first and surnames last. Each such occurrence counts as a vote on a token. Estimates for rare tokens,
such as misspellings, are smoothed towards those of all tokens with the same suffix.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, transform

from rosterlink.functions.names import is_all_capitals, match_key, surname_first
from rosterlink.functions.text import tokens
from rosterlink.operators.frames import aggregate, compute_once, keep_max_by
from rosterlink.operators.joins import lookup_join
from rosterlink.sources.scratch import materialize

# Keys use a 37-character alphabet, giving at most about 52,000 suffixes: few enough to broadcast.
_SUFFIX_LENGTH = 3
# Log-odds weights for a name's own capitalization and for the prior that the surname comes last.
_CAPITALS_WEIGHT = 4.0
_FAMILY_LAST_WEIGHT = 1.0


def _explode_name_tokens(names: DataFrame) -> DataFrame:
    """Return one row per token of each distinct nom; `marked` flags surnames by capitalization."""
    tokenized = compute_once(names.toDF("nom").distinct(), words=tokens("nom"))
    uppercase_flags = transform(
        "words", lambda word: is_all_capitals(word) & word.rlike(r"\p{L}{2}")
    )
    token_rows = tokenized.withColumn("capitals", uppercase_flags).selectExpr(
        "*", "posexplode(words) AS (place, word)"
    )
    return compute_once(token_rows, token=match_key("word")).selectExpr(
        "nom",
        "words",
        "place",
        "token",
        f"right(token, {_SUFFIX_LENGTH}) AS ending",
        "if(size(array_distinct(capitals)) = 2, capitals[place], NULL) AS marked",
    )


def count_surname_votes(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the total votes and the surname votes for each token."""
    roster_tokens = _explode_name_tokens(roster.select("nom")).select(
        "token", "ending", "marked"
    )
    catalog_tokens = _explode_name_tokens(catalog.select("player_name")).where(
        "size(words) > 1"
    )
    catalog_tokens = catalog_tokens.selectExpr(
        "token",
        "ending",
        "CASE place WHEN 0 THEN false WHEN size(words) - 1 THEN true END",
    )
    occurrences = roster_tokens.union(catalog_tokens).where(
        "marked IS NOT NULL AND token <> ''"
    )
    return aggregate(
        occurrences,
        ["token", "ending"],
        votes="count(*)",
        family_votes="count_if(marked)",
    )


def compute_token_log_odds(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Return (nom, words, place, marked, vote_odds) for each token of each distinct name.

    `vote_odds` is the log-odds that the token is a surname, based only on `count_surname_votes`.
    """
    votes = materialize(votes)
    suffix_priors = aggregate(
        votes,
        ["ending"],
        ending_share="(sum(family_votes / votes) + 1) / (count(*) + 2)",
    )
    token_rows = materialize(_explode_name_tokens(roster.select("nom")))
    token_rows = lookup_join(token_rows, votes.drop("ending"), ["token"], ["nom"])
    return (
        token_rows.join(broadcast(suffix_priors), "ending", "left")
        .selectExpr(
            "nom",
            "words",
            "place",
            "marked",
            """(coalesce(family_votes, 0) + coalesce(ending_share, 0.5)) / (coalesce(votes, 0) + 1)
           AS share""",
            "ln(share / (1 - share)) AS vote_odds",
        )
        .drop("share")
    )


def split_surnames(roster: DataFrame, votes: DataFrame) -> DataFrame:
    """Split each distinct name into family_name and given_names, and build its "FAMILY Given" form.

    The surname is the leading or trailing token span with the highest log-odds. `differs_from_rule`
    flags results that differ from the rule-based `surname_first`.
    """
    scored_tokens = compute_token_log_odds(roster, votes).selectExpr(
        "nom",
        "words",
        "place",
        f"vote_odds + coalesce(2 * int(marked) - 1, 0) * {_CAPITALS_WEIGHT} AS odds",
    )

    # Splitting before a token gives two spans, either of which may be the surname.
    candidate_splits = scored_tokens.selectExpr(
        "*",
        "sum(odds) OVER (PARTITION BY nom ORDER BY place) - odds AS before",
        f"sum(odds) OVER (PARTITION BY nom ORDER BY place DESC) + {_FAMILY_LAST_WEIGHT} AS after",
    ).where("place > 0 OR size(words) = 1")
    best_splits = keep_max_by(
        candidate_splits, ["nom"], "greatest(before, after), place"
    ).selectExpr(
        "nom",
        "array_join(slice(words, 1, place), ' ') AS head",
        "array_join(slice(words, place + 1, size(words)), ' ') AS tail",
        "place > 0 AND before > after AS family_leads",
    )
    return best_splits.withColumn("by_rule", surname_first("nom")).selectExpr(
        "nom",
        "if(family_leads, head, tail) AS family_name",
        "if(family_leads, tail, head) AS given_names",
        "upper(family_name) || ' ' || given_names AS nom_inverse",
        "nom_inverse <> by_rule AS differs_from_rule",
    )
