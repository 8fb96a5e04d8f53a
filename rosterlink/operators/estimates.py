"""Approximate statistics using fixed-size sketches to avoid shuffling all names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, trunc

from rosterlink.functions.dates import completed_years, utc_day
from rosterlink.functions.names import match_key
from rosterlink.functions.text import has_token
from rosterlink.operators.frames import aggregate, compute_once
from rosterlink.operators.history import observations
from rosterlink.sources.tables import repartition_if_needed

# 2 ** 14 buckets give a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (25, 50, 90, 99)


def _with_valid_match_key(df: DataFrame) -> DataFrame:
    return compute_once(repartition_if_needed(df), match_key=match_key("nom")).where(
        has_token("match_key")
    )


def approx_distinct_names_by_month(reports: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct name counts by the month reports were received."""
    monthly = aggregate(
        _with_valid_match_key(reports),
        [trunc(utc_day("received_at"), "month").alias("month_start")],
        row_count="count(*)",
        sketch=f"hll_sketch_agg(match_key, {_SKETCH_BITS})",
    )
    # The unpartitioned window holds only one sketch per month.
    cumulative = monthly.selectExpr(
        "*", "hll_union_agg(sketch) OVER (ORDER BY month_start) AS so_far"
    )
    # A sketch's estimate depends on insertion order. Unioning the sketch with itself makes the
    # estimate depend only on the set of names.
    return cumulative.selectExpr(
        "month_start",
        "row_count",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS month_names",
        "hll_sketch_estimate(hll_union(so_far, so_far)) AS names_so_far",
    )


def approx_value_quantiles_by_age(reports: DataFrame) -> DataFrame:
    """Estimate quantiles of known market values by player age at the time of the report."""
    known_values = observations(reports).where("market_value > 0")
    valid_rows = compute_once(known_values, born=col("birth_date")).where(
        "born <= run_day"
    )
    probabilities = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    return aggregate(
        valid_rows,
        [completed_years("born", "run_day").alias("age")],
        observations="count(*)",
        spread=f"percentile_approx(market_value, array({probabilities}), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "age",
        "observations",
        *(
            f"spread[{index}] AS p{percentile}"
            for index, percentile in enumerate(_PERCENTILES)
        ),
    )


def find_frequent_names(roster: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the match keys that make up at least `min_support` of the roster rows, with counts.

    The first pass keeps `2 / min_support` counters, which are guaranteed to include every such key.
    This bounds the candidate list broadcast to the second pass, which counts each candidate
    separately and all other keys as one group.
    """
    keys = _with_valid_match_key(roster).select("match_key")
    frequent_items = keys.stat.freqItems(["match_key"], min_support / 2).toDF("keys")
    candidates = broadcast(frequent_items.selectExpr("explode(keys) AS contender"))
    joined = keys.join(candidates, expr("match_key = contender"), "left")
    counts = aggregate(joined, ["contender"], estimated_rows="count(*)").selectExpr(
        "contender AS match_key",
        "estimated_rows",
        "sum(estimated_rows) OVER () AS total_rows",
    )
    return counts.where(
        f"match_key IS NOT NULL AND estimated_rows >= {min_support}D * total_rows"
    )
