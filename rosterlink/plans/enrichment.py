"""Jobs that enrich rosters with each player's market value, birth date and contract end date.

Every job writes `<output>/report`, one row per roster row in input order, and `<output>/review`,
the rows that need manual review. Jobs that look up names also write `<output>/lookups`, with each
lookup's outcome and reason. Jobs that persist results write them to `<output>/store`.
"""

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from rosterlink.functions.dates import to_utc, format_report_date
from rosterlink.functions.names import match_key
from rosterlink.functions.text import tokens
from rosterlink.functions.urls import Site
from rosterlink.functions.variants import exceeds_expansion_limit
from rosterlink.operators.catalog import get_matchable_entries
from rosterlink.operators.frames import sort_by_input_order, require_columns
from rosterlink.operators.joins import SizedTable, materialize_with_size
from rosterlink.operators.names import get_distinct_names
from rosterlink.operators.page_lookup import resolve_on_pages
from rosterlink.operators.report import (
    IS_FLAGGED,
    build_report_from_store,
    build_report_from_lookups,
)
from rosterlink.operators.results import (
    RESULT_DETAILS,
    STORED_OUTCOME,
    TIME_TO_LIVE,
    find_failed_lookups,
    is_fresh,
    build_lookup_log,
    resolve_in_catalog,
    summarize_runs,
)
from rosterlink.plans.delivery import (
    Metrics,
    JobResult,
    deliver,
    finish_job,
    quarantine,
)
from rosterlink.plans.store import read_fresh_results, result_store, initialize_store
from rosterlink.schemas import (
    REPORT_HEADERS_WITH_ORIGIN,
    MATCH_THRESHOLD,
    NEEDS_REVIEW,
    ORIGIN_COLUMNS,
    REPORT_HEADERS,
    RESULT_FIELDS,
    ROSTER_HEADERS,
)
from rosterlink.sources.scratch import materialize, materialize_with_counts
from rosterlink.sources.tables import read_parquet, write_with_counts, write_table
from rosterlink.sources.workbooks import Workbooks, read_workbooks

REASON_COLUMNS = ("outcome", "error_text")


@dataclass(frozen=True)
class Run:
    """Output path, logical run time and options for an enrichment run."""

    output: str
    time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    file_format: str = "parquet"
    threshold: float = MATCH_THRESHOLD
    workbook_name: str | None = None

    def date_text(self) -> Column:
        return format_report_date(lit(to_utc(self.time).date()))


def _load_roster_rows(
    roster: DataFrame | Workbooks, run: Run
) -> tuple[DataFrame, Metrics]:
    """Load roster names and origins. Workbooks are decoded, quarantined if invalid, and counted."""
    if isinstance(roster, Workbooks):
        workbooks, file_counts = quarantine(roster, run.output)
        return workbooks.rows(), file_counts
    return require_columns(roster, [*ORIGIN_COLUMNS, "nom"]), {}


def _count_conditions(flag_column: str) -> dict[str, str]:
    return {
        "rows": "true",
        "matched": f"{flag_column} IS NULL",
        "to_review": f"{flag_column} = '{NEEDS_REVIEW}'",
    }


def _write_outputs(sorted_report: DataFrame, run: Run, *reason_columns: str) -> Metrics:
    write_options = {"file_format": run.file_format, "workbook_name": run.workbook_name}
    review_headers = REPORT_HEADERS_WITH_ORIGIN | dict(
        zip(reason_columns, reason_columns)
    )
    report_metrics = deliver(
        sorted_report, REPORT_HEADERS, f"{run.output}/report", **write_options
    )
    review_metrics = deliver(
        sorted_report.where(IS_FLAGGED),
        review_headers,
        f"{run.output}/review",
        **write_options,
    )
    return report_metrics | review_metrics


def write_lookup_log(
    rows: DataFrame, results: DataFrame | SizedTable, run: Run
) -> tuple[DataFrame, Metrics]:
    """Write one lookup per roster row to `<output>/lookups` and return the log and its counts."""
    log = build_lookup_log(rows, results, run.time)
    return write_with_counts(
        log, f"{run.output}/lookups", **_count_conditions("review")
    )


def _publish(
    rows: DataFrame,
    results: DataFrame | SizedTable,
    run: Run,
    metrics: Metrics,
    *extra_columns: str,
) -> JobResult:
    """Log one lookup per row, then derive the report and review outputs from the written log."""
    log, counts = write_lookup_log(rows, results, run)
    sorted_report = build_report_from_lookups(
        sort_by_input_order(log), run.date_text(), *REASON_COLUMNS
    )
    metrics = metrics | counts | _write_outputs(sorted_report, run, *REASON_COLUMNS)
    log = log.withColumn("from_store", col("outcome") == "reused")
    report = build_report_from_lookups(log, run.date_text(), *extra_columns)
    return finish_job("enrichment", run.output, report, metrics)


def enrich_from_catalog(
    roster: DataFrame | Workbooks, catalog: DataFrame, run: Run
) -> JobResult:
    """Enrich a roster using each name's best fuzzy match in the catalog."""
    rows, metrics = _load_roster_rows(roster, run)
    names = materialize(get_distinct_names(rows))
    entries = get_matchable_entries(catalog, *RESULT_DETAILS)
    results = resolve_in_catalog(names, entries, run.time, run.threshold)
    return _publish(rows, results, run, metrics)


def resolve_and_upsert_names(
    roster: DataFrame,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    site: Site,
    run: Run,
    reusable: DataFrame | None = None,
) -> tuple[SizedTable, Metrics]:
    """Resolve each distinct name from the `reusable` results, falling back to captured pages.

    New results are upserted into the store. The reduced_names metric counts the names that had too
    many tokens to search every permutation.
    """
    names = get_distinct_names(roster)
    if reusable is not None:
        join_condition = col("nom") == col("input_name")
        reused = require_columns(reusable, RESULT_FIELDS).join(
            names, join_condition, "left_semi"
        )
        names = names.join(reusable, join_condition, "left_anti")
    results = resolve_on_pages(
        names, search_pages, profile_pages, site, run.time, run.threshold
    )
    if reusable is not None:
        results = results.union(reused.selectExpr("*", "'reused'"))

    is_new = col("outcome") != "reused"
    observation = Observation()
    exceeds_limit = exceeds_expansion_limit(
        tokens(match_key("input_name")), site.max_expanded_tokens
    )
    is_reduced = is_new & exceeds_limit & lit(not site.every_ordering)
    count_exprs = count_if(is_new).alias("new"), count_if(is_reduced).alias("reduced")
    results = materialize_with_size(results.observe(observation, *count_exprs))
    store = result_store(roster.sparkSession, run.output)
    store.upsert(results.rows.where(is_new), observation.get["new"])
    return results, {"reduced_names": observation.get["reduced"]}


def enrich_from_pages(
    roster: DataFrame | Workbooks,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    site: Site,
    run: Run,
    stored: DataFrame | None = None,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> JobResult:
    """Enrich a roster from captured pages. Names with a fresh `stored` result are not looked up."""
    rows, metrics = _load_roster_rows(roster, run)
    fresh_results = (
        None if stored is None else stored.where(is_fresh(run.time, time_to_live))
    )
    results, search_metrics = resolve_and_upsert_names(
        rows, search_pages, profile_pages, site, run, fresh_results
    )
    return _publish(rows, results, run, metrics | search_metrics)


def enrich_workbooks(
    files: DataFrame | str,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    site: Site,
    run: Run,
) -> JobResult:
    """Run `enrich_from_pages` on a folder or file table of rosters, quarantining invalid files."""
    rosters = read_workbooks(files, ROSTER_HEADERS)
    return enrich_from_pages(rosters, search_pages, profile_pages, site, run)


def _load_reusable_results(
    spark: SparkSession, stored: DataFrame | None, run: Run, time_to_live: timedelta
) -> DataFrame:
    """Merge `stored` into the run's store and return the fresh results with their outcomes."""
    store = result_store(spark, run.output)
    if stored is None:
        return read_fresh_results(store, run.time, time_to_live).withColumn(
            "outcome", lit("reused")
        )
    provided = require_columns(stored, RESULT_FIELDS).where(
        is_fresh(run.time, time_to_live)
    )
    reused = provided.withColumn("outcome", lit("reused"))
    if initialize_store(store, stored):
        return reused
    existing = materialize(read_fresh_results(store, run.time, time_to_live))
    if not (updates := materialize(provided.subtract(existing))).isEmpty():
        store.upsert(updates)
    store_only = existing.join(provided, "input_name", "left_anti")
    return reused.unionByName(store_only.withColumn("outcome", expr(STORED_OUTCOME)))


def enrich_incrementally(
    roster: DataFrame | Workbooks,
    catalog: DataFrame,
    stored: DataFrame | None,
    run: Run,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> JobResult:
    """Enrich a roster, matching only the names that have no fresh result.

    from_store marks rows resolved from `stored`, or from the run's own store if `stored` is None.
    A missing store is initialized with a copy of `stored`. After that, only fresh results are read
    and only new ones are written. The store is updated before the report is written, so a restarted
    run reuses those results instead of matching the names again.
    """
    rows, metrics = _load_roster_rows(roster, run)
    reusable = _load_reusable_results(rows.sparkSession, stored, run, time_to_live)
    resolved_names = reusable.selectExpr("input_name AS nom")
    pending_names = materialize(
        get_distinct_names(rows).join(resolved_names, "nom", "left_anti")
    )
    entries = get_matchable_entries(catalog, *RESULT_DETAILS)
    new_results = resolve_in_catalog(pending_names, entries, run.time, run.threshold)
    combined = new_results.selectExpr("*", "true AS is_new").union(
        reusable.selectExpr("*", "false")
    )
    results = materialize_with_size(combined)
    result_store(rows.sparkSession, run.output).upsert(results.rows.where("is_new"))
    return _publish(rows, results, run, metrics, "from_store")


def enrich_from_store(
    roster: DataFrame | Workbooks, stored: DataFrame, run: Run
) -> JobResult:
    """Write the report from stored results of any age, without running any matching."""
    rows, metrics = _load_roster_rows(roster, run)
    report = sort_by_input_order(build_report_from_store(rows, stored, run.date_text()))
    report, counts = materialize_with_counts(report, **_count_conditions("controle"))
    return finish_job(
        "enrichment", run.output, report, metrics | counts | _write_outputs(report, run)
    )


def write_lookup_summaries(spark: SparkSession, output: str) -> DataFrame:
    """Write `failures` and `summaries` under `output` from its lookup log, and return the log."""
    log = read_parquet(spark, f"{output}/lookups")
    write_table(find_failed_lookups(log), f"{output}/failures")
    write_table(summarize_runs(log), f"{output}/summaries")
    return log
