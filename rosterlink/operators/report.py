"""Build the eight-column report, its review queue and its column widths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from rosterlink.functions.names import capitals_first, reversed_tokens, surname_first
from rosterlink.operators.frames import aggregate, quoted
from rosterlink.operators.joins import lookup_join
from rosterlink.schemas import (
    COLUMN_PADDING,
    MAX_COLUMN_WIDTH,
    NEEDS_REVIEW,
    ORIGIN_COLUMNS,
    REPORT_HEADERS,
    UNKNOWN_VALUE,
)

IS_FLAGGED = f"controle <=> '{NEEDS_REVIEW}'"


def _select_report_fields(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each result to the report fields, passing `extra_columns` through."""
    has_match = col("matched_name") != ""
    display_name = when(has_match, col("matched_name")).otherwise(col("input_name"))
    sort_name = when(has_match, surname_first("matched_name")).otherwise(
        capitals_first("input_name")
    )
    with_name_forms = results.withColumns(
        {
            "flagged": col("review").eqNullSafe(NEEDS_REVIEW),
            "shown": display_name,
            "backwards": reversed_tokens(display_name),
            "filed": sort_name,
        }
    )
    return with_name_forms.selectExpr(
        "input_name",
        "if(flagged, input_name, shown) AS nom",
        "if(flagged, '', backwards) AS nom_inverse",
        "if(flagged, '', coalesce(birth_date, '')) AS dob",
        "if(flagged, NULL, market_value) AS valeur",
        "if(flagged, '', filed) AS nom2",
        "if(flagged, '', coalesce(contract_end, '')) AS fin_contrat",
        "review AS controle",
        *extra_columns,
    )


def build_report_from_lookups(
    lookup_log: DataFrame, run_date: Column, *extra_columns: str
) -> DataFrame:
    """Build one report row per `build_lookup_log` row, appending the log's `extra_columns`."""
    report = _select_report_fields(
        lookup_log, *ORIGIN_COLUMNS, *extra_columns
    ).withColumn("run_date", run_date)
    return report.select(*ORIGIN_COLUMNS, *REPORT_HEADERS, *extra_columns)


def _join_results_to_roster(
    roster: DataFrame,
    results: DataFrame,
    run_date: Column,
    null_name_defaults: Mapping[str, str],
) -> DataFrame:
    roster_rows = roster.select(
        *ORIGIN_COLUMNS, col("nom").alias("input_name"), run_date.alias("run_date")
    )
    joined = lookup_join(
        roster_rows, _select_report_fields(results), ["input_name"], ORIGIN_COLUMNS
    )
    defaults = {
        "nom_inverse": "''",
        "dob": "''",
        "fin_contrat": "''",
        **null_name_defaults,
    }
    field_exprs = (
        (
            f"if(input_name IS NULL, {defaults[field]}, {field}) AS {field}"
            if field in defaults
            else field
        )
        for field in REPORT_HEADERS
    )
    return joined.selectExpr(*ORIGIN_COLUMNS, *field_exprs)


def build_report(roster: DataFrame, results: DataFrame, run_date: Column) -> DataFrame:
    """Build one report row per roster row, flagging rows with a null name for review.

    `results` must cover every name. `run_date` is a string expression over the roster's columns.
    """
    null_name_defaults = {"nom2": "''", "controle": f"'{NEEDS_REVIEW}'"}
    return _join_results_to_roster(roster, results, run_date, null_name_defaults)


def build_report_from_store(
    roster: DataFrame, store: DataFrame, run_date: Column
) -> DataFrame:
    """Build one report row per roster row from the stored results.

    A name without a result has not been looked up, so it is not flagged: it keeps its spelling and
    its value defaults to 0.
    """
    names = roster.selectExpr("nom AS input_name").distinct()
    results = names.join(store, "input_name", "left").withColumns(
        {
            "review": expr("if(resolved_at IS NULL, '', review)"),
            "market_value": coalesce("market_value", lit(UNKNOWN_VALUE)),
        }
    )
    return _join_results_to_roster(
        roster, results, run_date, {"valeur": f"{UNKNOWN_VALUE}D", "controle": "''"}
    )


def review_queue(reports: DataFrame) -> DataFrame:
    """Return the flagged rows with each name's flag count and the time it was first flagged."""
    # Wrap the join key in a struct so that null names compare equal and form their own group.
    flagged = reports.where(IS_FLAGGED).selectExpr(
        *ORIGIN_COLUMNS, "struct(nom) AS name", "run_date", "received_at"
    )
    flag_stats = aggregate(
        flagged, ["name"], times_flagged="count(*)", first_flagged_at="min(received_at)"
    )
    return lookup_join(flagged, flag_stats, ["name"], ORIGIN_COLUMNS).select(
        *ORIGIN_COLUMNS, "name.nom", "run_date", "times_flagged", "first_flagged_at"
    )


def compute_column_widths(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Compute each column's maximum text length, including its header, and the width to fit it."""
    length_exprs = [
        struct(
            lit(header).alias("header"),
            expr(f"greatest(max(length({quoted(column)})), {len(header)}) AS longest"),
        )
        for column, header in headers.items()
        if column in df.columns
    ]
    max_lengths = df.agg(array(*length_exprs).alias("measures")).select(
        inline("measures")
    )
    return max_lengths.selectExpr(
        "*",
        f"longest + {COLUMN_PADDING} AS width",
        f"least(width, {MAX_COLUMN_WIDTH}) AS capped_width",
    )
