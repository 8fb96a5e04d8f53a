"""Jobs that write reports to a results folder shared across runs and merge it into a workbook.

The folder holds one report workbook per roster enriched by any run, plus any manually added files.
A run replaces the reports for its own rosters one file at a time, so even an interrupted run leaves
exactly one version of each.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.functions.urls import Site
from rosterlink.operators.report import build_report_from_lookups
from rosterlink.plans.consolidation import consolidate_workbooks
from rosterlink.plans.delivery import JobResult, finish_job, publish_reports, quarantine
from rosterlink.plans.enrichment import Run, write_lookup_log, resolve_and_upsert_names
from rosterlink.schemas import ROSTER_HEADERS
from rosterlink.sources.filesystem import qualify_path
from rosterlink.sources.tables import write_table
from rosterlink.sources.workbooks import read_workbooks


class OutputInsideInputError(ValueError):
    """Raised when a job's output path is inside the input folder that its next run would read."""


def enrich_into_folder(
    files: DataFrame | str,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    site: Site,
    run: Run,
    folder: str,
) -> JobResult:
    """Enrich a folder or file table of rosters, and write one report per roster to `folder`.

    The quarantine, lookups and store are written under the run's output path, along with the
    result: a `manifest` listing each roster's report with its path and counts.
    """
    rosters, file_counts = quarantine(read_workbooks(files, ROSTER_HEADERS), run.output)
    results, search_metrics = resolve_and_upsert_names(
        rosters.rows(), search_pages, profile_pages, site, run
    )
    log, counts = write_lookup_log(rosters.rows(), results, run)
    valid_files = rosters.status().where("ok").selectExpr("file_path AS source_file")
    manifest = publish_reports(
        build_report_from_lookups(log, run.date_text()), valid_files, folder
    )
    write_table(manifest, f"{run.output}/manifest")
    return finish_job(
        "enrichment", run.output, manifest, file_counts | search_metrics | counts
    )


def merge_folder(
    folder: str, output: str, lenient: bool = False, workbook_name: str | None = None
) -> JobResult:
    """Consolidate all current workbooks in the folder into a workbook under `output`.

    `output` must be outside `folder`, or later merges would re-ingest rows from replaced reports.
    """
    output_path, folder_path = (
        qualify_path(SparkSession.active(), path) for path in (output, folder)
    )
    if f"{output_path}/".startswith(f"{folder_path}/"):
        raise OutputInsideInputError(
            f"The merge of {folder} must be written outside it"
        )
    return consolidate_workbooks(folder, output, "xlsx", lenient, workbook_name)
