"""Evaluate similarity scores against manual review verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from rosterlink.operators.frames import aggregate
from rosterlink.operators.scoring import SCORES, score_names

SCORE_COLUMNS = (*SCORES, "score")


def score_verdicts(verdicts: DataFrame) -> DataFrame:
    """Add the `SCORE_COLUMNS` to each pair submitted for manual review."""
    return score_names(verdicts, "input_name", "candidate_name")


def threshold_sweep(verdicts: DataFrame, min_threshold: int = 50) -> DataFrame:
    """Compute errors, precision and recall per scorer and integer threshold, up to 100."""
    scored = score_verdicts(
        verdicts.dropna(subset=["is_match", "input_name", "candidate_name"])
    )
    scores = scored.unpivot("is_match", list(SCORE_COLUMNS), "scorer", "value")

    # Thresholds are applied to a histogram of at most 101 rows per scorer, not to the pairs. An
    # empty bin for each scorer ensures that it is reported even when there are no verdicts.
    bins = aggregate(
        scores,
        ["scorer", floor("value").alias("level")],
        same="count_if(is_match)",
        different="count_if(NOT is_match)",
    )
    empty_bins = ", ".join(f"('{scorer}', 0L, 0L, 0L)" for scorer in SCORE_COLUMNS)
    histogram = bins.union(verdicts.sparkSession.sql(f"VALUES {empty_bins}"))
    return aggregate(
        histogram.selectExpr(
            "*", f"explode(sequence({min_threshold}, 100)) AS threshold"
        ),
        ["scorer", "threshold"],
        true_accepts="sum(if(level >= threshold, same, 0))",
        false_accepts="sum(if(level >= threshold, different, 0))",
        false_rejects="sum(if(level < threshold, same, 0))",
    ).selectExpr(
        "*",
        "try_divide(true_accepts, true_accepts + false_accepts) AS match_precision",
        "try_divide(true_accepts, true_accepts + false_rejects) AS match_recall",
    )
