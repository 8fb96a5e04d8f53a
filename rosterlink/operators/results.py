"""Build result records, aggregate the lookup log, and maintain the result store."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, unix_micros, when

from rosterlink.functions.dates import to_utc
from rosterlink.functions.names import match_key
from rosterlink.operators.catalog import (
    get_matchable_entries,
    normalize_contract_end,
    contract_end_or_retired,
)
from rosterlink.operators.frames import aggregate, keep_max_by
from rosterlink.operators.joins import (
    SizedTable,
    semi_join,
    lookup_join,
    materialize_with_size,
)
from rosterlink.operators.matching import find_best_matches
from rosterlink.operators.names import get_distinct_names
from rosterlink.operators.running import with_previous_row
from rosterlink.schemas import (
    ACTIVE,
    INCOMPLETE_MESSAGE,
    MATCH_THRESHOLD,
    NEEDS_REVIEW,
    NO_MATCH_MESSAGE,
    NO_NAME_MESSAGE,
    ORIGIN_COLUMNS,
    RESULT_FIELDS,
    UNKNOWN_STATUS,
    UNKNOWN_VALUE,
    VALUE_TOLERANCE,
)
from rosterlink.sources.scratch import materialize

TIME_TO_LIVE = timedelta(hours=1)

# Columns copied from a catalog entry into a result, in addition to market_value.
RESULT_DETAILS = (
    "player_name",
    "player_status",
    "contract_end",
    "birth_date",
    "failure",
)

RESULT_ORDER = "resolved_at, result_id"
IS_MATCHED = "review IS NULL AND matched_name <> ''"
OUTCOME_FLAGS = {
    "matched": IS_MATCHED,
    "to_review": f"review = '{NEEDS_REVIEW}'",
    "with_error": "error_text <> ''",
}
_IS_UPDATED = f"market_value > 0 OR player_status <> '{UNKNOWN_STATUS}'"
_IS_FAILED = f"{OUTCOME_FLAGS['with_error']} OR NOT ({_IS_UPDATED})"
# Reconstructs the outcome assigned by `build_result_records` from a record's stored fields.
STORED_OUTCOME = f"""
    CASE WHEN review IS NULL THEN 'matched' WHEN error_text IS NULL THEN 'short'
         WHEN startswith(error_text, '{NO_MATCH_MESSAGE}') THEN 'no_match'
         ELSE 'no_profile' END"""


def build_result_records(
    names: DataFrame, best_matches: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a result record, including its outcome, for each name from `get_distinct_names`.

    `best_matches` contains nom, market_value and `RESULT_DETAILS`, where `failure` holds an error
    message if the other details were unavailable. Names with no usable match are flagged for review.
    """
    best_matches = best_matches.withColumn(
        "contract_end", contract_end_or_retired("contract_end")
    )
    classified = names.join(best_matches, "nom", "left").selectExpr(
        "*",
        """CASE WHEN too_short THEN 'short'
                WHEN player_name IS NULL THEN 'no_match'
                WHEN failure IS NOT NULL THEN 'no_profile'
                ELSE 'matched' END AS outcome""",
        "outcome = 'matched' AS found",
    )
    return classified.withColumn("resolved_at", lit(to_utc(run_time))).selectExpr(
        "nom AS input_name",
        "if(found, player_name, nom) AS matched_name",
        f"if(found, market_value, {UNKNOWN_VALUE}D) AS market_value",
        f"if(found, player_status, '{ACTIVE}') AS player_status",
        "if(found, contract_end, '') AS contract_end",
        "if(found, birth_date, '') AS birth_date",
        f"if(found, NULL, '{NEEDS_REVIEW}') AS review",
        f"if(outcome = 'no_match', '{NO_MATCH_MESSAGE}' || nom, failure) AS error_text",
        "resolved_at",
        "outcome",
    )


def resolve_in_catalog(
    names: DataFrame,
    entries: DataFrame,
    run_time: datetime | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Resolve `get_distinct_names` output to result records. `entries` needs `RESULT_DETAILS`."""
    best_matches = find_best_matches(names, entries, threshold)
    best_matches = best_matches.withColumn(
        "contract_end", normalize_contract_end("contract_end")
    )
    return build_result_records(
        names, best_matches, run_time or datetime.now(timezone.utc)
    )


def build_lookup_log(
    roster: DataFrame, results: DataFrame | SizedTable, run_time: datetime
) -> DataFrame:
    """Build one lookup per roster row from per-name results and outcomes, with one run per file.

    Rows with a null name get the outcome no_name. result_id is nondeterministic and assigned during
    evaluation, so write the log before reusing it.
    """
    roster_rows = roster.selectExpr(*ORIGIN_COLUMNS, "nom AS input_name")
    no_name_defaults = {
        "market_value": UNKNOWN_VALUE,
        "player_status": ACTIVE,
        "contract_end": "",
        "birth_date": "",
        "review": NEEDS_REVIEW,
        "error_text": NO_NAME_MESSAGE,
        "resolved_at": to_utc(run_time),
        "outcome": "no_name",
    }
    filled_columns = {
        field: when(isnull("input_name"), value).otherwise(col(field))
        for field, value in no_name_defaults.items()
    }
    lookups = lookup_join(
        roster_rows, results, ["input_name"], ORIGIN_COLUMNS
    ).withColumns(filled_columns)
    return lookups.selectExpr(
        *ORIGIN_COLUMNS,
        "monotonically_increasing_id() AS result_id",
        "xxhash64(source_file) AS run_id",
        *RESULT_FIELDS,
        "outcome",
        f"({_IS_FAILED}) IS TRUE AS failed",
    )


def latest_results(log: DataFrame) -> DataFrame:
    """Return the latest completed lookup per name, with its result_id. Supports streaming input."""
    named_lookups = log.where("input_name IS NOT NULL").select(
        *RESULT_FIELDS, "result_id"
    )
    return keep_max_by(named_lookups, ["input_name"], RESULT_ORDER)


def get_latest_results_with_counts(log: DataFrame) -> DataFrame:
    """Return the rows of `latest_results` with the distinct lookup count for each name."""
    lookups = (
        log.where("input_name IS NOT NULL")
        .select(*RESULT_FIELDS, "result_id")
        .distinct()
    )
    return keep_max_by(lookups, ["input_name"], RESULT_ORDER, lookups="count(*)")


def freshness_cutoff(
    run_time: datetime, time_to_live: timedelta = TIME_TO_LIVE
) -> Column:
    """Return the earliest resolved_at timestamp that is still within the TTL."""
    return lit(to_utc(run_time) - time_to_live)


def is_fresh(run_time: datetime, time_to_live: timedelta = TIME_TO_LIVE) -> Column:
    """Check whether a result is within the TTL. Future timestamps count as fresh."""
    return col("resolved_at") >= freshness_cutoff(run_time, time_to_live)


def classify_stored_results(
    roster: DataFrame,
    store: DataFrame,
    run_time: datetime,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Return each roster name's stored result, classified as fresh, stale or missing.

    To limit the data shuffled, results for other names are filtered out on read, and stale results
    carry only their age.
    """
    names = materialize_with_size(
        roster.select("nom").where("nom IS NOT NULL").distinct()
    )
    fresh = is_fresh(run_time, time_to_live)
    age_micros = unix_micros(lit(to_utc(run_time))) - unix_micros("resolved_at")
    result_columns = ("matched_name", "market_value", "review")
    states = semi_join(
        store.withColumnRenamed("input_name", "nom"), names, "nom"
    ).select(
        "nom",
        when(fresh, "fresh").when(~fresh, "stale").alias("store_state"),
        (age_micros / 1e6).alias("age_seconds"),
        *(when(fresh, col(column)).alias(column) for column in result_columns),
    )
    return names.rows.join(states, "nom", "left").fillna({"store_state": "missing"})


def find_outdated_results(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return stored results that now resolve differently in the catalog, with the change type."""
    names = materialize(get_distinct_names(store.selectExpr("input_name AS nom")))
    current = resolve_in_catalog(names, get_matchable_entries(catalog, *RESULT_DETAILS))

    def select_matches(results: DataFrame, prefix: str) -> DataFrame:
        return results.where(IS_MATCHED).select(
            "input_name",
            col("matched_name").alias(f"{prefix}_name"),
            col("market_value").alias(f"{prefix}_value"),
            match_key("matched_name").alias(f"{prefix}_key"),
        )

    joined = select_matches(store, "stored").join(
        select_matches(current, "current"), "input_name", "full"
    )
    return joined.selectExpr(
        "input_name",
        f"""CASE WHEN stored_name IS NULL THEN 'now_matched'
                 WHEN current_name IS NULL THEN 'now_unmatched'
                 WHEN stored_key <> current_key THEN 'other_player'
                 WHEN abs(stored_value - current_value) > {VALUE_TOLERANCE}D THEN 'other_value'
                 END AS change""",
        "stored_name",
        "current_name",
        "stored_value",
        "current_value",
    ).where("change IS NOT NULL")


def find_failed_lookups(log: DataFrame) -> DataFrame:
    """Return the distinct lookups that ended in an error or returned no data."""
    failed = log.where(_IS_FAILED)
    error_expr = (
        f"coalesce(nullif(error_text, ''), '{INCOMPLETE_MESSAGE}') AS error_text"
    )
    return failed.selectExpr("result_id", "run_id", "input_name", error_expr).distinct()


def summarize_runs(log: DataFrame) -> DataFrame:
    """Count the lookups per run that were processed, updated, matched, sent to review or failed."""
    flags = {"updated": _IS_UPDATED, **OUTCOME_FLAGS}
    lookups = log.selectExpr(
        "result_id",
        "run_id",
        "input_name",
        "resolved_at",
        *(f"{condition} AS is_{name}" for name, condition in flags.items()),
    ).distinct()
    return aggregate(
        lookups,
        ["run_id"],
        processed="count(*)",
        distinct_names="count(DISTINCT input_name)",
        updated="count_if(is_updated)",
        unprocessed="count(*) - count_if(is_updated)",
        **{name: f"count_if(is_{name})" for name in OUTCOME_FLAGS},
        first_at="min(resolved_at)",
        last_at="max(resolved_at)",
    )


def find_match_changes(log: DataFrame) -> DataFrame:
    """Return lookups whose normalized player name differs from the input name's previous match."""
    matched = log.where(f"input_name IS NOT NULL AND {IS_MATCHED}")
    lookups = matched.select(
        "result_id", "input_name", "resolved_at", "matched_name"
    ).distinct()
    lookups = materialize(lookups.withColumn("matched_key", match_key("matched_name")))
    lagged = with_previous_row(
        lookups,
        ["input_name"],
        ["resolved_at", "result_id"],
        ["matched_name", "matched_key"],
    )
    return lagged.where("matched_key <> previous.matched_key").selectExpr(
        "result_id",
        "input_name",
        "resolved_at",
        "previous.matched_name AS old_name",
        "matched_name AS new_name",
    )
