"""Predict whether two names refer to the same player, using reviewer verdicts as labels.

The model is a logistic regression on features derived only from the two names. It is saved as a
small table of weights and applied as a plain column expression.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlink.functions.similarity import ratio, unshared_text
from rosterlink.functions.text import null_to_empty
from rosterlink.operators.frames import compute_once
from rosterlink.operators.scoring import WORD_COLUMNS, score_names
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize_with_counts
from rosterlink.sources.tables import write_table

_INITIALS_SQL = "sort_array(transform({}, word -> left(word, 1)))"
_LETTERS_SQL = "sort_array(split(concat_ws('', {}), ''))"
# `typed` and `listed` are the input and candidate tokens; `*_rest` is each side's unshared text.
FEATURES = {
    "sort_score": "sort_score / 100",
    "sort_score_above_70": "greatest(sort_score - 70, 0) / 30",
    "same_words": "sort_score = 100",
    "partial_score": "partial_score / 100",
    "contained": "partial_score = 100",
    "set_score": "set_score / 100",
    "set_score_above_80": "greatest(set_score - 80, 0) / 20",
    "subset": "set_score = 100",
    "rest_score": "rest_score / 100",
    "rest_score_above_50": "greatest(rest_score - 50, 0) / 50",
    "rest_score_above_85": "greatest(rest_score - 85, 0) / 15",
    "rests_equally_long": "typed_rest <> '' AND length(typed_rest) = length(listed_rest)",
    "one_more_final_letter": """abs(length(typed_rest) - length(listed_rest)) = 1
        AND (startswith(typed_rest, listed_rest) OR startswith(listed_rest, typed_rest))""",
    "same_letters": f"{_LETTERS_SQL.format('typed')} = {_LETTERS_SQL.format('listed')}",
    "surname_initial_typed": """exists(typed, word ->
        startswith(substring_index(candidate_key, ' ', -1), left(word, 1)))""",
    "same_initials": f"{_INITIALS_SQL.format('typed')} = {_INITIALS_SQL.format('listed')}",
    "abbreviated": "forall(typed, short -> exists(listed, word -> startswith(word, short)))",
    "more_words": "size(typed) > size(listed)",
    "fewer_words": "size(typed) < size(listed)",
    "blank": "size(typed) = 0 OR size(listed) = 0",
}
_INTERCEPT = "intercept"
_RIDGE_PENALTY = 0.01


def with_features(pairs: DataFrame) -> DataFrame:
    """Add the `features` array and best similarity `score` for input_name and candidate_name."""
    scored = score_names(
        pairs, null_to_empty("input_name"), null_to_empty("candidate_name")
    )
    with_unshared = scored.withColumnsRenamed(
        dict(zip(WORD_COLUMNS, ("typed", "listed")))
    ).withColumns(
        {
            "typed_rest": unshared_text("typed", "listed"),
            "listed_rest": unshared_text("listed", "typed"),
        }
    )
    feature_inputs = compute_once(
        with_unshared, rest_score=ratio("typed_rest", "listed_rest")
    )
    features_sql = ", ".join(f"double({feature})" for feature in FEATURES.values())
    return feature_inputs.selectExpr(
        *pairs.columns, "score", f"array({features_sql}) AS features"
    )


@dataclass(frozen=True)
class MatchClassifier:
    """Logistic regression feature weights and intercept for the log-odds of a match."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, verdicts: DataFrame) -> "MatchClassifier":
        """Fit on labelled rows, falling back to the smoothed base rate if a class is missing."""
        examples = with_features(verdicts.where("is_match IS NOT NULL")).select(
            array_to_vector("features").alias("features"),
            expr("double(is_match) AS label"),
        )
        examples, class_counts = materialize_with_counts(
            examples, same="label = 1", different="label = 0"
        )
        if not all(class_counts.values()):
            odds = (class_counts["same"] + 1) / (class_counts["different"] + 1)
            return cls({_INTERCEPT: math.log(odds), **dict.fromkeys(FEATURES, 0.0)})
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE_PENALTY, tol=0.01
        )
        model = estimator.fit(examples)
        return cls(
            {_INTERCEPT: model.intercept, **dict(zip(FEATURES, model.coefficients))}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MatchClassifier":
        return cls(dict(spark.read.parquet(path).select("feature", "weight").collect()))

    def save(self, spark: SparkSession, path: str) -> None:
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        write_table(spark.createDataFrame(weights).coalesce(1), path)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add match_probability, predicted_match and, as a baseline, passes_threshold."""
        terms = [f"{float(self.weights[_INTERCEPT])}D"] + [
            f"{float(self.weights[name])}D * features[{index}]"
            for index, name in enumerate(FEATURES)
        ]
        return with_features(pairs).selectExpr(
            *pairs.columns,
            f"1 / (1 + exp(-({' + '.join(terms)}))) AS match_probability",
            "match_probability >= 0.5 AS predicted_match",
            f"score >= {MATCH_THRESHOLD} AS passes_threshold",
        )
