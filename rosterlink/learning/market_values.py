"""Impute market values that are missing from the source site.

The log of the value is regressed on position, age and contract length. Each club adds an effect
equal to its players' mean residual, shrunk towards zero. The number of clubs grows with the
catalogue, so club effects are kept in a DataFrame and joined rather than stored as coefficients.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, lit, log

from rosterlink.functions.dates import parse_date
from rosterlink.operators.frames import aggregate, compute_once
from rosterlink.operators.joins import lookup_join

# Clip ages and contract lengths so that outliers from mistyped years cannot distort the fit.
_FEATURE_EXPRESSIONS = {
    "age_from_prime": "least(greatest(coalesce(age, 26), 15), 42) - 26",
    "age_squared": "age_from_prime * age_from_prime",
    "age_unknown": "int(age IS NULL)",
    "contract_years": "least(greatest(years_left, 0), 6)",
    "contract_unknown": "int(years_left IS NULL)",
}
_DAYS_PER_YEAR = 365.25
_NUM_HASHED_FEATURES = 256
_RIDGE_PENALTY = 0.001
# Pseudo-count of zero-residual players added to each club's mean residual.
_CLUB_SHRINKAGE = 1


def with_value_features(players: DataFrame, as_of_date: date) -> DataFrame:
    """Add a `features` vector built from poste, birth_date and contract_end."""
    as_of = lit(as_of_date)
    with_durations = compute_once(
        players,
        age=datediff(as_of, parse_date("birth_date", lenient=True)) / _DAYS_PER_YEAR,
        years_left=datediff(parse_date("contract_end", lenient=True), as_of)
        / _DAYS_PER_YEAR,
    )
    features = with_durations.selectExpr(
        "*", *(f"double({sql}) AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items())
    )
    hasher = FeatureHasher(
        inputCols=["poste", *_FEATURE_EXPRESSIONS],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(features).select(*players.columns, "features")


@dataclass(frozen=True)
class ValueModel:
    """A fitted regression, its club effects, and the min, median and max of the training values."""

    regression: LinearRegressionModel | None
    club_effects: DataFrame | None
    lowest: float
    median: float
    highest: float

    @classmethod
    def fit(cls, players: DataFrame) -> "ValueModel":
        """Fit on materialized `with_value_features` output. market_value must be positive."""
        quantiles = (
            players.approxQuantile("market_value", [0.0, 0.5, 1.0], 1e-4) or [1.0] * 3
        )
        if quantiles[0] == quantiles[-1]:
            return cls(None, None, *quantiles)
        labelled = players.withColumn("label", log("market_value"))
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            labelled
        )
        club_effects = aggregate(
            regression.transform(labelled),
            ["club"],
            club_effect=f"sum(label - prediction) / (count(*) + {_CLUB_SHRINKAGE})",
        )
        return cls(regression, club_effects, *quantiles)

    def estimate(self, players: DataFrame) -> DataFrame:
        """Add estimated_value, in millions, clipped to the range of the training values."""
        if self.regression is None:
            return players.withColumn("estimated_value", lit(self.median))
        with_club_effects = lookup_join(
            players, self.club_effects, ["club"], ["candidate_id"]
        )
        estimate_sql = "exp(prediction + coalesce(club_effect, 0))"
        return self.regression.transform(with_club_effects).selectExpr(
            *players.columns,
            f"least(greatest({estimate_sql}, {self.lowest}D), {self.highest}D) AS estimated_value",
        )
