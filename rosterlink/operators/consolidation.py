"""Consolidate reports into one deduplicated table and audit the resulting data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, struct

from rosterlink.functions.amounts import plain_decimal, plain_number
from rosterlink.functions.dates import format_french_date, parse_date
from rosterlink.functions.names import match_key
from rosterlink.functions.text import has_token
from rosterlink.operators.frames import (
    aggregate,
    compute_once,
    hash_prefixed_keys,
    require_columns,
)
from rosterlink.operators.joins import SizedTable
from rosterlink.operators.report import IS_FLAGGED
from rosterlink.schemas import CONSOLIDATED_COLUMNS, ORIGIN_COLUMNS
from rosterlink.sources.tables import repartition_if_needed


def with_birth_dates(reports: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse dob into birth_date and French-formatted standard_dob; both are null if unparseable."""
    parsed = compute_once(
        repartition_if_needed(reports), birth_date=parse_date("dob", lenient)
    )
    return parsed.withColumn("standard_dob", format_french_date("birth_date"))


def _standardize_birth_dates(reports: DataFrame, lenient: bool) -> DataFrame:
    parsed = with_birth_dates(reports, lenient)
    return parsed.withColumn("dob", col("standard_dob")).drop(
        "birth_date", "standard_dob"
    )


def _deduplicate_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    first_sql = f"min(struct({', '.join(order_by)}))"
    groups = aggregate(
        df, hash_prefixed_keys(CONSOLIDATED_COLUMNS), first=first_sql, copies="count(*)"
    )
    return groups.select(*CONSOLIDATED_COLUMNS, "first.*", "copies")


def consolidate(reports: DataFrame, lenient: bool = False) -> DataFrame:
    """Standardize birth dates and deduplicate, keeping each row's first origin and copy count.

    Rows are compared exactly on `CONSOLIDATED_COLUMNS`. These include the run date, so a player is
    kept once for each day reported.
    """
    standardized = _standardize_birth_dates(
        require_columns(reports, [*CONSOLIDATED_COLUMNS, *ORIGIN_COLUMNS]), lenient
    )
    return _deduplicate_rows(standardized, ORIGIN_COLUMNS)


def exclude_existing(consolidated: SizedTable, existing: DataFrame) -> DataFrame:
    """Anti-join consolidated rows against the existing distinct rows on `CONSOLIDATED_COLUMNS`.

    A small batch is broadcast to prefilter the existing table, so neither side is shuffled.
    """
    condition = expr(
        " AND ".join(f"new.{name} <=> old.{name}" for name in CONSOLIDATED_COLUMNS)
    )
    new = consolidated.rows.alias("new")
    old = existing.alias("old")
    if consolidated.is_small:
        old = broadcast(old.join(broadcast(new), condition, "left_semi"))
    return new.join(old, condition, "left_anti")


def to_workbook_values(report: DataFrame) -> DataFrame:
    """Format a report's consolidated columns as if read from a workbook: strings, blanks null."""
    formatted = report.withColumn("valeur", plain_decimal("valeur"))
    return formatted.selectExpr(
        *(f"nullif({column}, '') AS {column}" for column in CONSOLIDATED_COLUMNS),
        *ORIGIN_COLUMNS,
    )


def add_to_history(
    history: DataFrame, report: DataFrame, lenient: bool = False
) -> DataFrame:
    """Consolidate the history with a new report; is_new flags rows found only in the new report."""
    old_rows = require_columns(history, [*CONSOLIDATED_COLUMNS, *ORIGIN_COLUMNS])
    new_rows = to_workbook_values(report).selectExpr("*", "true")
    combined = _standardize_birth_dates(
        old_rows.selectExpr("*", "false AS is_new").union(new_rows), lenient
    )
    return _deduplicate_rows(combined, ["is_new", *ORIGIN_COLUMNS]).drop("copies")


def classify_date_formats(reports: DataFrame) -> DataFrame:
    """Parse each distinct dob string and classify it as strict, lenient or unreadable."""
    dob_counts = aggregate(
        reports.where("dob IS NOT NULL"), ["dob"], row_count="count(*)"
    )
    parsed = compute_once(dob_counts, strict=parse_date("dob"))
    parsed = compute_once(
        parsed, birth_date=coalesce("strict", parse_date("dob", lenient=True))
    )
    return parsed.selectExpr(
        "dob",
        "birth_date",
        """CASE WHEN strict IS NOT NULL THEN 'strict'
                WHEN birth_date IS NOT NULL THEN 'lenient'
                ELSE 'unreadable' END AS reading""",
        "row_count",
    )


def find_conflicting_birth_dates(reports: DataFrame) -> DataFrame:
    """List conflicting birth dates per name, flagging the most frequent and its day-month swap."""
    spellings = aggregate(reports, ["nom", "dob"], copies="count(*)")
    parsed = compute_once(
        spellings,
        match_key=match_key("nom"),
        birth_date=parse_date("dob", lenient=True),
    ).where(has_token("match_key") & col("birth_date").isNotNull())
    date_counts = aggregate(
        parsed, ["match_key", "birth_date"], row_count="sum(copies)"
    )

    # Each window partition has at most one row per date, however often the name was reported.
    window = Window.partitionBy("match_key")
    mode_date = expr("min_by(birth_date, struct(-row_count, birth_date))")
    date_stats = date_counts.withColumns(
        {"dates": count("*").over(window), "usual": mode_date.over(window)}
    )
    return date_stats.where("dates > 1").selectExpr(
        "match_key",
        "birth_date",
        "row_count",
        "birth_date = usual AS is_majority",
        """birth_date <> usual AND year(birth_date) = year(usual)
           AND month(birth_date) = day(usual) AND day(birth_date) = month(usual)
           AS looks_swapped""",
    )


def report_quality(reports: DataFrame) -> DataFrame:
    """Count flagged rows, unparseable birth dates, invalid values and duplicates per file."""
    checked = with_birth_dates(reports).select(
        "source_file",
        col("source_file").alias("file"),
        struct("nom", "standard_dob", "run_date", "valeur", "nom2").alias("values"),
        expr(IS_FLAGGED).alias("is_flagged"),
        (has_token("dob") & col("birth_date").isNull()).alias("is_lost"),
        ((col("valeur") != "") & plain_number("valeur").isNull()).alias("is_bad"),
    )
    metrics = {"row_count": "true", "review_rows": "is_flagged"}
    metrics |= {"lost_dates": "is_lost", "bad_values": "is_bad"}
    # One scan yields both the per-file counts and the file in which each row first occurs.
    groups = checked.groupingSets([["file"], ["values"]], "file", "values").agg(
        F.min("source_file").alias("source_file"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in metrics.items()
        ),
    )
    return aggregate(
        groups,
        ["source_file"],
        **{name: f"sum({name}) FILTER (WHERE values IS NULL)" for name in metrics},
        kept_rows="count(values)",
    ).selectExpr("*", "row_count - kept_rows AS duplicate_rows")
