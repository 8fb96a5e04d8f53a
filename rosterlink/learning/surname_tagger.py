"""Tag the surname tokens in a name, using reviewer verdicts as labels.

A logistic regression classifies each token, so a surname can appear anywhere: before a note, as in
"Luc Durand (prêt)", or apart from its particle, as in "OSTER Jan van". Features cover the token's
spelling, shape and position, and its `count_surname_votes` score relative to the name's other tokens.
Features are hashed into a fixed number of slots, so the weights can always be broadcast.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, broadcast, explode, expr

from rosterlink.functions.text import tokens
from rosterlink.learning.surnames import compute_token_log_odds
from rosterlink.operators.frames import aggregate, compute_once, keep_max_by
from rosterlink.operators.joins import lookup_join
from rosterlink.sources.scratch import materialize_with_counts

NUM_HASH_SLOTS = 2**18

_WEIGHTS_SCHEMA = pa.schema({"slot": pa.string(), "weight": pa.float64()})
# The L2 penalty corresponds to a fixed prior on each weight, so it weakens as labels accumulate.
_PRIOR_PRECISION = 2.0
_MAX_STEPS = 25
_EXAMPLES_PER_TASK = 100_000
_WORD_SHAPE_SQL = r"""CASE
    WHEN word RLIKE r'[\p{N}()]' OR word NOT RLIKE r'\p{L}' THEN 'note'
    WHEN word NOT RLIKE r'\p{L}\p{M}*\p{L}' THEN 'initial'
    WHEN word NOT RLIKE r'\p{Lu}' THEN if(length(word) > 3, 'lower', 'particle')
    WHEN word NOT RLIKE r'\p{Ll}' THEN 'capitals'
    ELSE 'plain' END"""
# Each feature hashes one or more SQL expressions together; each value combination gets a weight.
TOKEN_FEATURES = {
    "token": "lower(word)",
    # "Junior" gets surname votes by ending many catalogue names, but only ever as a third token.
    "surplus_token": "if(size(words) > 2, lower(word), '')",
    "surplus_at_the_end": "if(place > 1 AND next_shape IS NULL, lower(word), '')",
    "before_surplus": "if(place > 0, lower(get(words, place + 1)), '')",
    "last_two_letters": "right(lower(word), 2)",
    "last_three_letters": "right(lower(word), 3)",
    "shape": "shape",
    "capitals": "marked",
    "length": "least(length(word), 12) div 2",
    "place": "place = 0, next_shape IS NULL, least(size(words), 5)",
    "neighbours": "coalesce(previous_shape, 'start'), coalesce(next_shape, 'end')",
    "comma": "endswith(word, ','), contains(nom, ',')",
    "votes": "int(greatest(-4, least(4, round(vote_odds))))",
    "rank_by_votes": "least(vote_rank, 3), vote_rank = size(words), size(words) > 2",
}


def resolve_surname_labels(verdicts: DataFrame) -> DataFrame:
    """Return (nom, family_name) using each name's most frequent verdict, breaking ties by recency.

    Verdicts that are undecided, blank or contain a token missing from the name are ignored.
    """
    tokenized = compute_once(
        verdicts, family=tokens("family_name"), words=tokens("nom")
    )
    valid_verdicts = tokenized.where(
        "size(family) > 0 AND size(array_except(family, words)) = 0"
    )
    family_name = array_join("family", " ").alias("family_name")
    latest_sql = "max(struct(reviewed_at, label_id))"
    label_counts = aggregate(
        valid_verdicts, ["nom", family_name], times="count(*)", latest=latest_sql
    )
    return keep_max_by(label_counts, ["nom"], "times, latest").select(
        "nom", "family_name"
    )


def extract_token_features(
    names: DataFrame, votes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return (nom, words, place, slots, is_family) for each token of each distinct name.

    `is_family` is the label from `resolve_surname_labels`, or null for unlabelled names. No feature
    depends on it.
    """
    window_sql = "OVER (PARTITION BY nom ORDER BY place)"
    token_rows = lookup_join(
        compute_token_log_odds(names, votes), labels, ["nom"], ["nom", "place"]
    )
    token_rows = token_rows.selectExpr("*", "words[place] AS word").withColumns(
        {"shape": expr(_WORD_SHAPE_SQL), "family": tokens("family_name")}
    )
    token_rows = token_rows.selectExpr(
        "*",
        f"lag(shape) {window_sql} AS previous_shape",
        f"lead(shape) {window_sql} AS next_shape",
        "rank() OVER (PARTITION BY nom ORDER BY round(vote_odds, 9) DESC) AS vote_rank",
    )
    slot_exprs = (
        f"string(pmod(xxhash64('{name}', {sql}), {NUM_HASH_SLOTS}))"
        for name, sql in TOKEN_FEATURES.items()
    )
    return token_rows.selectExpr(
        "nom",
        "words",
        "place",
        f"array({', '.join(slot_exprs)}) AS slots",
        "array_contains(family, word) AS is_family",
    )


class SurnameTagger(NamedTuple):
    """A (slot, weight) table of each hashed feature's contribution to the surname log-odds."""

    weights: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> "SurnameTagger":
        """Fit on labelled `extract_token_features` rows. The weights are empty if there are none."""
        labelled = features.where("is_family IS NOT NULL")
        examples = labelled.selectExpr("slots", "int(is_family) AS label")
        examples, counts = materialize_with_counts(examples, tokens="true")
        weights = _WEIGHTS_SCHEMA.empty_table()
        if num_examples := counts["tokens"]:
            examples = examples.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
            vectorizer = CountVectorizer(
                inputCol="slots", outputCol="features", vocabSize=NUM_HASH_SLOTS
            )
            vectorizer_model = vectorizer.fit(examples)
            model = LogisticRegression(
                regParam=_PRIOR_PRECISION / num_examples,
                maxIter=_MAX_STEPS,
                fitIntercept=False,
                standardization=False,
            ).fit(vectorizer_model.transform(examples))
            weights = pa.table(
                [vectorizer_model.vocabulary, model.coefficients.toArray()],
                schema=_WEIGHTS_SCHEMA,
            )
        return cls(features.sparkSession.createDataFrame(weights))

    def tag(self, features: DataFrame) -> DataFrame:
        """Return (nom, words, predicted, confidence, reviewed) per name in `extract_token_features`.

        `predicted` and `reviewed` hold the positions of the surname tokens; `reviewed` is empty for
        unlabelled names. The top-scoring token is always predicted (the last one on ties), and the
        lowest-scoring of several never is. `confidence` is the probability that all tags are correct.
        """
        weighted_slots = features.withColumn("slot", explode("slots"))
        weighted_slots = weighted_slots.join(broadcast(self.weights), "slot", "left")
        token_columns = ["nom", "words", "place", "is_family"]
        names = aggregate(
            aggregate(
                weighted_slots, token_columns, odds="round(coalesce(sum(weight), 0), 9)"
            ),
            ["nom", "words"],
            ranked="sort_array(collect_list(struct(odds, place)), false)",
            reviewed="sort_array(collect_list(if(is_family, place, NULL)))",
        )
        surname_tokens_sql = (
            "filter(ranked, (t, n) -> n = 0 OR t.odds > 0 AND n < size(ranked) - 1)"
        )
        return names.selectExpr(
            "*", f"sort_array({surname_tokens_sql}.place) AS predicted"
        ).selectExpr(
            "nom",
            "words",
            "predicted",
            """aggregate(ranked, 1D, (chance, t) -> chance
               / (1 + exp(if(array_contains(predicted, t.place), -t.odds, t.odds)))) confidence""",
            "reviewed",
        )


def format_tagged_names(tagged: DataFrame) -> DataFrame:
    """Return (nom, family_name, given_names, nom_inverse, decided_by, confidence) per tagged name.

    A reviewer verdict overrides the prediction and has null confidence. All non-surname tokens,
    including notes, are treated as given names, so the "FAMILY Given" form preserves every token.
    """
    resolved = tagged.selectExpr("*", "size(reviewed) > 0 AS is_reviewed")
    resolved = resolved.selectExpr(
        "*", "if(is_reviewed, reviewed, predicted) AS places"
    )
    return resolved.selectExpr(
        "nom",
        "array_join(filter(words, (word, n) -> array_contains(places, n)), ' ') AS family_name",
        "array_join(filter(words, (word, n) -> NOT array_contains(places, n)), ' ') AS given_names",
        "upper(family_name) || ' ' || given_names AS nom_inverse",
        "if(is_reviewed, 'verdict', 'model') AS decided_by",
        "if(is_reviewed, NULL, confidence) AS confidence",
    )
