"""Jobs that train the models and evaluate them on holdout data."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, size, sort_array, xxhash64

from rosterlink.functions.dates import to_utc
from rosterlink.functions.names import match_key
from rosterlink.functions.text import tokens
from rosterlink.learning.market_values import ValueModel, with_value_features
from rosterlink.learning.match_classifier import MatchClassifier
from rosterlink.learning.surname_tagger import (
    SurnameTagger,
    resolve_surname_labels,
    format_tagged_names,
    extract_token_features,
)
from rosterlink.learning.surnames import count_surname_votes
from rosterlink.operators.catalog import with_market_values
from rosterlink.plans.delivery import JobResult, finish_job
from rosterlink.schemas import ACTIVE
from rosterlink.sources.scratch import materialize, materialize_with_metrics
from rosterlink.sources.tables import write_table

# Entries with a known value (by ID) and labeled names (by hash) are held out for evaluation when
# that ID or hash is a multiple of this modulus.
HOLDOUT_MODULUS = 5


def train_match_classifier(
    verdicts: DataFrame, output: str, cutoff: datetime
) -> JobResult:
    """Train on verdicts before `cutoff`, save `<output>/model`, and predict on the later rows.

    Reports accuracy on those rows alongside the fixed-threshold baseline.
    """
    is_training = col("reviewed_at") < lit(to_utc(cutoff))
    model = MatchClassifier.fit(verdicts.where(is_training))
    model.save(verdicts.sparkSession, f"{output}/model")
    predictions, metrics = materialize_with_metrics(
        model.predict(verdicts.where(~is_training)),
        judged="count(is_match)",
        accuracy="avg(int(predicted_match = is_match))",
        threshold_accuracy="avg(int(passes_threshold = is_match))",
        squared_error="avg(pow(match_probability - int(is_match), 2))",
    )
    return finish_job("training", output, predictions, metrics)


def estimate_missing_values(catalog: DataFrame, output: str, today: date) -> JobResult:
    """Estimate market values for active players missing one, and for a holdout with known values.

    Writes `<output>/estimates`, and reports the holdout's mean absolute error on a log scale
    alongside the training-median baseline.
    """
    active = with_market_values(catalog).where(col("player_status") == ACTIVE)
    players = with_value_features(active, today).selectExpr(
        "candidate_id",
        "club",
        "features",
        "market_value",
        f"""CASE WHEN market_value = 0 THEN 'unknown'
                 WHEN candidate_id % {HOLDOUT_MODULUS} = 0 THEN 'holdout'
                 ELSE 'training' END AS row_role""",
    )
    players = materialize(players)
    model = ValueModel.fit(players.where("row_role = 'training'"))

    def build_holdout_error_sql(estimate_sql: str) -> str:
        return f"avg(if(row_role = 'holdout', abs(ln({estimate_sql}) - ln(market_value)), NULL))"

    estimates, metrics = materialize_with_metrics(
        model.estimate(players.where("row_role <> 'training'")).drop("features"),
        holdout_entries="count_if(row_role = 'holdout')",
        holdout_error=build_holdout_error_sql("estimated_value"),
        median_error=build_holdout_error_sql(f"{model.median}D"),
    )
    write_table(estimates, f"{output}/estimates")
    return finish_job("training", output, estimates, metrics)


def is_held_out_name() -> Column:
    """Return whether `nom` is in the holdout set, ignoring token order, case and accents."""
    return (
        pmod(xxhash64(sort_array(tokens(match_key("nom")))), lit(HOLDOUT_MODULUS)) == 0
    )


def tag_surnames(
    roster: DataFrame, catalog: DataFrame, verdicts: DataFrame, output: str
) -> JobResult:
    """Tag the surname in each distinct roster name that has tokens, using verdicts or the model.

    Writes `<output>/surnames` and `<output>/surname_weights`. Reports exact-match accuracy against
    reviewer labels on held-out roster names, alongside a baseline rule that takes the last tokens.
    """
    labels = materialize(resolve_surname_labels(verdicts))
    roster_names = materialize(roster.select("nom").distinct())
    names = roster_names.union(labels.select("nom"))
    features = materialize(
        extract_token_features(
            names, count_surname_votes(roster_names, catalog), labels
        )
    )
    tagger = SurnameTagger.fit(features.where(~is_held_out_name()))
    write_table(tagger.weights.coalesce(1), f"{output}/surname_weights")

    tagged = tagger.tag(features).join(roster_names, "nom", "left_semi")
    baseline_sql = "sequence(greatest(size(words) - 2, least(size(words) - 1, 1)), size(words) - 1)"
    tagged, metrics = materialize_with_metrics(
        tagged.withColumn("held_out", (size("reviewed") > 0) & is_held_out_name()),
        names="count(*)",
        judged_names="count_if(size(reviewed) > 0)",
        holdout_names="count_if(held_out)",
        holdout_accuracy="avg(if(held_out, int(predicted = reviewed), NULL))",
        rule_accuracy=f"avg(if(held_out, int({baseline_sql} = reviewed), NULL))",
    )
    surnames = format_tagged_names(tagged)
    write_table(surnames, f"{output}/surnames")
    return finish_job("surnames", output, surnames, metrics)
