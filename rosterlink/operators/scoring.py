"""Similarity scoring for DataFrames of (match_key, candidate_key) pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from rosterlink.functions.names import match_key
from rosterlink.functions.similarity import (
    partial_score,
    set_score,
    sort_score,
    sorted_words,
)
from rosterlink.functions.text import ColumnOrName
from rosterlink.operators.frames import compute_once

SCORES = ("sort_score", "partial_score", "set_score")
WORD_COLUMNS = ("match_key_words", "candidate_key_words")


def with_words(df: DataFrame, *keys: str) -> DataFrame:
    """Add a sorted `<key>_words` array for each key column, unless it already exists."""
    untokenized_keys = [key for key in keys if f"{key}_words" not in df.columns]
    word_exprs = {f"{key}_words": sorted_words(key) for key in untokenized_keys}
    return compute_once(df, **word_exprs) if word_exprs else df


def with_scores(pairs: DataFrame) -> DataFrame:
    """Add the three `SCORES`, their maximum as `score`, and the intermediate `WORD_COLUMNS`."""
    scored = compute_once(
        with_words(pairs, "match_key", "candidate_key"),
        sort_score=sort_score(*WORD_COLUMNS),
        partial_score=partial_score("match_key", "candidate_key"),
        set_score=set_score(*WORD_COLUMNS),
    )
    return scored.withColumn("score", greatest(*SCORES))


def with_score(pairs: DataFrame) -> DataFrame:
    """Add only `score`, the maximum similarity score used for matching."""
    return with_scores(pairs).drop(*SCORES, *WORD_COLUMNS)


def score_names(
    pairs: DataFrame, name: ColumnOrName, candidate_name: ColumnOrName
) -> DataFrame:
    """Normalize two raw name columns into match keys and apply `with_scores`."""
    keyed = compute_once(
        pairs, match_key=match_key(name), candidate_key=match_key(candidate_name)
    )
    return with_scores(keyed)
