"""Queries that train and apply models on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.learning.match_weights import count_agreement_patterns, fit_weights
from rosterlink.learning.surnames import split_surnames, count_surname_votes
from rosterlink.plans.training import (
    estimate_missing_values,
    tag_surnames,
    train_match_classifier,
)
from rosterlink.queries.settings import RUN_TIME, TRAINING_CUTOFF
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, read_tables


def estimate_match_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate match weights for agreement on name, club and position from unlabelled data."""
    patterns = count_agreement_patterns(
        *read_tables(spark, sf_dir, "rosters", "player_catalog")
    )
    return spark.createDataFrame(fit_weights(patterns))


def learned_match_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict match probabilities for recent pairs with a classifier trained on earlier labels."""
    labels_df = read_table(spark, sf_dir, "reviewed_pairs")
    result = train_match_classifier(
        labels_df, new_scratch_path(spark, "train"), TRAINING_CUTOFF
    )
    return result.rows.select("review_id", "match_probability", "predicted_match")


def learned_value_estimates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate market values for active players that lack one and for a validation holdout."""
    catalog_df = read_table(spark, sf_dir, "player_catalog")
    result = estimate_missing_values(
        catalog_df, new_scratch_path(spark, "train"), RUN_TIME.date()
    )
    return result.rows.select("candidate_id", "row_role", "estimated_value")


def learned_surname_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split roster names into family and given names, learning from casing and word order."""
    roster_df, catalog_df = read_tables(spark, sf_dir, "rosters", "player_catalog")
    return split_surnames(roster_df, count_surname_votes(roster_df, catalog_df))


def surnames_from_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each roster name's surname, in any position, using labels or a model trained on them."""
    inputs = read_tables(
        spark, sf_dir, "rosters", "player_catalog", "reviewed_surnames"
    )
    return tag_surnames(*inputs, new_scratch_path(spark, "train")).rows
