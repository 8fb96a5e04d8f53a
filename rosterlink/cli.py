"""The command line: `python -m rosterlink <command> --help`."""

import argparse
import json
import time
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlink.functions.urls import Site
from rosterlink.learning.match_classifier import MatchClassifier
from rosterlink.operators.frames import MissingColumnsError
from rosterlink.operators.results import TIME_TO_LIVE
from rosterlink.plans import (
    consolidation,
    delivery,
    enrichment,
    reordering,
    repair,
    reruns,
    results_folder,
    store,
    training,
)
from rosterlink.plans.delivery import FILE_FORMATS, JobResult
from rosterlink.plans.results_folder import OutputInsideInputError
from rosterlink.queries.index import get_queries_by_name
from rosterlink.queries.settings import SITE
from rosterlink.schemas import MATCH_THRESHOLD, ROSTER_HEADERS
from rosterlink.session import build_session
from rosterlink.sources.filesystem import qualify_path
from rosterlink.sources.replacement import SUPERSEDED_SETTING
from rosterlink.sources.tables import read_parquet, read_rows, write_table
from rosterlink.sources.workbooks import read_workbooks
from rosterlink.streaming.consolidation import WorkbookConsolidation
from rosterlink.streaming.enrichment import RosterEnrichment
from rosterlink.streaming.lookups import LookupProgress, ResultUpserts
from rosterlink.streaming.players import ProfileDetails, ValueHistory

Options = argparse.Namespace

STREAMING_JOBS = {
    "enrich": RosterEnrichment,
    "consolidate": WorkbookConsolidation,
    "upsert": ResultUpserts,
    "progress": LookupProgress,
    "profiles": ProfileDetails,
    "values": ValueHistory,
}


class UsageError(ValueError):
    """The options do not add up to a job."""


def _build_site(options: Options) -> Site:
    searches = options.search_path, options.max_expanded_tokens, options.every_ordering
    return Site(options.site_root.rstrip("/"), *searches)


def _pages(spark: SparkSession, options: Options) -> list[DataFrame]:
    if not (options.search_pages and options.profile_pages):
        raise UsageError("give both --search-pages and --profile-pages")
    return [
        read_parquet(spark, path)
        for path in (options.search_pages, options.profile_pages)
    ]


def _read_optional_parquet(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_parquet(spark, path) if path else None


def _read_results(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Stored results from a plain table, or from the output folder of an earlier job."""
    if path and (earlier := store.result_store(spark, path)).exists():
        return earlier.read()
    return _read_optional_parquet(spark, path)


def _build_run(options: Options) -> enrichment.Run:
    how = options.format, options.threshold, options.workbook_name
    return enrichment.Run(options.output, options.run_time, *how)


def enrich(spark: SparkSession, options: Options) -> JobResult:
    """Attach value, birth date and contract end to every name of a roster."""
    on_pages = bool(options.search_pages or options.profile_pages)
    if (
        on_pages
        and options.catalog
        or not (on_pages or options.catalog or options.results)
    ):
        raise UsageError(
            "give captured pages or --catalog, but not both, or at least --results"
        )
    catalog = _read_optional_parquet(spark, options.catalog)
    stored = _read_results(spark, options.results)
    if options.workbooks:
        roster = read_workbooks(options.workbooks, ROSTER_HEADERS)
    else:
        roster = read_rows(spark, options.table)

    run = _build_run(options)
    time_to_live = timedelta(seconds=options.time_to_live)
    if on_pages:
        lookup = *_pages(spark, options), _build_site(options)
        if (
            options.results
            and (earlier := store.result_store(spark, options.results)).exists()
        ):
            stored = store.read_fresh_results(earlier, run.time, time_to_live)
        done = enrichment.enrich_from_pages(roster, *lookup, run, stored, time_to_live)
    elif catalog is None:
        return enrichment.enrich_from_store(roster, stored, run)
    elif stored is None:
        done = enrichment.enrich_from_catalog(roster, catalog, run)
    else:
        if qualify_path(spark, options.results) == qualify_path(spark, run.output):
            stored = None
        done = enrichment.enrich_incrementally(
            roster, catalog, stored, run, time_to_live
        )
    enrichment.write_lookup_summaries(spark, run.output)
    return done


def enrich_folder(spark: SparkSession, options: Options) -> JobResult:
    """Put a report workbook for each roster into a results folder, in place of its earlier one."""
    lookup = *_pages(spark, options), _build_site(options)
    run = enrichment.Run(options.output, options.run_time, threshold=options.threshold)
    return results_folder.enrich_into_folder(
        options.workbooks, *lookup, run, options.folder
    )


def merge_folder(spark: SparkSession, options: Options) -> JobResult:
    """Merge the current workbooks of a results folder into the final workbook."""
    how = options.lenient, options.workbook_name
    return results_folder.merge_folder(options.folder, options.output, *how)


def consolidate(spark: SparkSession, options: Options) -> JobResult:
    """Merge reports into one table with standard birth dates and no duplicates."""
    how = options.output, options.format, options.lenient, options.workbook_name
    if options.workbooks:
        return consolidation.consolidate_workbooks(options.workbooks, *how)
    tables = [read_rows(spark, path) for path in options.table]
    return consolidation.consolidate_tables(tables, *how)


def merge_load(spark: SparkSession, options: Options) -> None:
    """Add newly arrived report rows to a consolidated table."""
    consolidation.merge_load(
        read_rows(spark, options.table), options.output, options.load
    )


def refresh(spark: SparkSession, options: Options) -> JobResult:
    """Enrich today's rosters and consolidate their report with the earlier ones."""
    roster, history = (
        read_rows(spark, path) for path in (options.table, options.reports)
    )
    catalog = read_parquet(spark, options.catalog)
    return consolidation.refresh_history(roster, catalog, history, _build_run(options))


def reorder(spark: SparkSession, options: Options) -> JobResult:
    """Add the "FAMILY Given" form of every name, or write only that form."""
    if options.workbooks and options.names_only:
        return reordering.reorder_names_only(
            options.workbooks, options.output, options.format
        )
    if options.workbooks and options.copy_name:
        name = expr(options.copy_name)
        return reordering.export_workbook_copies(
            options.workbooks, options.output, name=name
        )
    if options.workbooks:
        return reordering.add_reordered_name_to_workbooks(
            options.workbooks, options.output
        )
    if options.names_only:
        raise UsageError("--names-only goes with --workbooks")
    columns = options.name_column, options.new_column
    table = read_parquet(spark, options.table)
    return reordering.add_reordered_name_to_table(
        table, options.output, *columns, options.format
    )


def upsert(spark: SparkSession, options: Options) -> JobResult | None:
    """Merge finished lookups into the result store."""
    log = read_parquet(spark, options.log)
    initial = _read_results(spark, options.results)
    if options.realign:
        return store.merge_realigned_log(
            log, options.output, initial, options.threshold
        )
    store.merge_log(log, options.output, initial)
    return None


def compare(spark: SparkSession, options: Options) -> JobResult:
    """List the rows that a rerun added to or removed from one of a job's Parquet tables."""
    return reruns.compare_with_previous_version(
        spark, options.output, options.name, options.back
    )


def restore(spark: SparkSession, options: Options) -> None:
    """Put back the version of one of a job's tables that a rerun replaced."""
    reruns.restore_previous_version(spark, options.output, options.name, options.back)


def build_catalog(spark: SparkSession, options: Options) -> None:
    """Turn captured pages into a catalogue that rosters can be matched against."""
    store.build_catalog(*_pages(spark, options), _build_site(options), options.output)


def refresh_catalog(spark: SparkSession, options: Options) -> None:
    """Bring a catalogue up to date from captured pages."""
    catalog = read_parquet(spark, options.catalog)
    store.refresh_catalog(
        catalog, *_pages(spark, options), _build_site(options), options.output
    )


def repair_reports(spark: SparkSession, options: Options) -> JobResult:
    """Fill in the flagged rows of past reports from verdicts and the catalogue."""
    catalog, verdicts = (
        read_parquet(spark, path) for path in (options.catalog, options.verdicts)
    )
    reports = read_rows(spark, options.reports)
    return repair.repair_reports(reports, catalog, verdicts, options.output)


def export(spark: SparkSession, options: Options) -> None:
    """Deliver report rows as CSV, or as one workbook per report."""
    write = (
        delivery.export_csv if options.format == "csv" else delivery.export_workbooks
    )
    write(read_rows(spark, options.table), options.output)


def train(spark: SparkSession, options: Options) -> JobResult:
    """Learn from people's verdicts which pairs of names are one player."""
    verdicts = read_parquet(spark, options.verdicts)
    return training.train_match_classifier(verdicts, options.output, options.cutoff)


def predict(spark: SparkSession, options: Options) -> None:
    """Score pairs of input_name and candidate_name with a trained model."""
    model = MatchClassifier.load(spark, options.model)
    write_table(
        model.predict(read_parquet(spark, options.table)),
        f"{options.output}/predictions",
    )


def surnames(spark: SparkSession, options: Options) -> JobResult:
    """Find each roster name's family name, from people's verdicts and a model trained on them."""
    paths = options.table, options.catalog, options.verdicts
    return training.tag_surnames(
        *(read_parquet(spark, path) for path in paths), options.output
    )


def stream(spark: SparkSession, options: Options) -> None:
    """Keep a table up to date from the files that land in a folder."""
    fixed = {}
    if options.job == "enrich":
        if not options.catalog:
            raise UsageError("this stream needs --catalog")
        fixed = {"catalog": read_parquet(spark, options.catalog)}
    elif options.job == "upsert":
        fixed = {"initial": _read_results(spark, options.results)}
    job = STREAMING_JOBS[options.job](spark, options.output, **fixed)
    if options.inbox:
        arrivals = job.watch(options.inbox, options.files_per_batch)
        job.start(arrivals, options.every).awaitTermination()
    elif isinstance(job, WorkbookConsolidation):
        job.catch_up_on_workbooks(options.workbooks, options.files_per_batch)
        while options.every:
            time.sleep(pd.Timedelta(options.every).total_seconds())
            job.catch_up_on_workbooks(options.workbooks, options.files_per_batch)
    else:
        raise UsageError("only the consolidate stream takes --workbooks")


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query over a folder of the standard tables."""
    result = get_queries_by_name()[options.name](spark, options.tables)
    write_table(result, f"{options.output}/{options.name}", options.format)


_TIMESTAMP_ARG_SPEC = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
_OPTIONS = {
    "--back": {"type": int, "default": 1, "help": "how many replacements to go back"},
    "--catalog": {"help": "Parquet table of players"},
    "--copy-name": {"help": "SQL over source_file that gives the path of each copy"},
    "--cutoff": {
        **_TIMESTAMP_ARG_SPEC,
        "help": "verdicts from this moment on are held out",
    },
    "--every": {
        "help": "keep running at an interval like '1 minute' instead of stopping"
    },
    "--every-ordering": {
        "action": "store_true",
        "help": "use the captured searches for all orderings of a name, however long it is",
    },
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--folder": {"help": "results folder that runs and people share"},
    "--format": {"choices": FILE_FORMATS, "default": "parquet"},
    "--lenient": {
        "action": "store_true",
        "help": "also read abbreviated months and date cells",
    },
    "--load": {"type": int, "help": "number to mark the added rows with"},
    "--log": {"help": "Parquet table of finished lookups"},
    "--max-expanded-tokens": {
        "type": int,
        "default": SITE.max_expanded_tokens,
        "help": "longer names are searched by their single tokens and pairs only",
    },
    "--model": {"help": "the model that `train` wrote"},
    "--name": {"help": "a table inside the output folder, such as report"},
    "--name-column": {"default": "nom"},
    "--names-only": {"action": "store_true", "help": "write the single column NOM"},
    "--new-column": {"default": "nom_inverse"},
    "--output": {"help": "folder to write the job's tables into"},
    "--profile-pages": {"help": "Parquet table of captured profile pages"},
    "--realign": {
        "action": "store_true",
        "help": "first put back results that slipped by a row",
    },
    "--reports": {"help": "Parquet table of earlier report rows"},
    "--results": {
        "help": "Parquet table of stored results, or an earlier job's output folder"
    },
    "--run-time": {**_TIMESTAMP_ARG_SPEC, "help": "default: now; without a zone, UTC"},
    "--search-pages": {"help": "Parquet table of captured search pages"},
    "--search-path": {"default": SITE.search_path},
    "--site-root": {"default": SITE.root},
    "--table": {"help": "Parquet table to work on"},
    "--tables": {"help": "folder that holds <table>.parquet for each standard table"},
    "--threshold": {
        "type": float,
        "default": MATCH_THRESHOLD,
        "help": "lowest score of a match",
    },
    "--time-to-live": {
        "type": float,
        "default": TIME_TO_LIVE.total_seconds(),
        "help": "seconds",
    },
    "--verdicts": {
        "help": "Parquet table of the pairs or family names that people have judged"
    },
    "--workbook-name": {"help": "file name of the result in the xlsx format"},
    "--workbooks": {"help": "a workbook, or a folder searched at any depth"},
}
_PAGE_OPTIONS = "--search-pages --profile-pages"
_SITE_OPTIONS = "--site-root --search-path --max-expanded-tokens --every-ordering"
_FORMAT_OPTIONS = "--format --workbook-name"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlink")
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--superseded", help="folder that keeps the outputs which a rerun replaces"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, required: str = "", optional: str = ""
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for option in (*required.split(), "--output"):
            sub.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            sub.add_argument(option, **_OPTIONS[option])
        sub.set_defaults(run=run, run_time=datetime.now(timezone.utc))
        return sub

    def from_workbooks_or_table(sub: argparse.ArgumentParser, **table: str) -> None:
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--workbooks", **_OPTIONS["--workbooks"])
        source.add_argument("--table", **_OPTIONS["--table"], **table)

    sources = f"--catalog --results --time-to-live --threshold {_PAGE_OPTIONS} {_SITE_OPTIONS}"
    from_workbooks_or_table(
        command(enrich, optional=f"{sources} --run-time {_FORMAT_OPTIONS}")
    )
    from_workbooks_or_table(
        command(consolidate, optional=f"--lenient {_FORMAT_OPTIONS}"), nargs="+"
    )
    from_workbooks_or_table(
        command(
            reorder,
            optional="--names-only --name-column --new-column --copy-name --format",
        )
    )
    command(
        enrich_folder,
        f"--workbooks {_PAGE_OPTIONS} --folder",
        f"{_SITE_OPTIONS} --run-time --threshold",
    )
    command(merge_folder, "--folder", "--lenient --workbook-name")
    command(merge_load, "--table --load")
    command(
        refresh,
        "--table --catalog --reports",
        f"--run-time --threshold {_FORMAT_OPTIONS}",
    )
    command(upsert, "--log", "--results --realign --threshold")
    command(compare, "--name", "--back")
    command(restore, "--name", "--back")
    command(build_catalog, _PAGE_OPTIONS, _SITE_OPTIONS)
    command(refresh_catalog, f"--catalog {_PAGE_OPTIONS}", _SITE_OPTIONS)
    command(repair_reports, "--reports --catalog --verdicts")
    command(export, "--table").add_argument(
        "--format", choices=("csv", "xlsx"), default="xlsx"
    )
    command(train, "--verdicts --cutoff")
    command(predict, "--model --table")
    command(surnames, "--table --catalog --verdicts")
    streaming = command(
        stream, optional="--catalog --results --files-per-batch --every"
    )
    streaming.add_argument("job", choices=STREAMING_JOBS)
    landing = streaming.add_mutually_exclusive_group(required=True)
    landing.add_argument("--inbox", help="folder in which Parquet files land")
    landing.add_argument("--workbooks", help="folder in which report workbooks land")
    querying = command(query, "--tables")
    querying.add_argument("name", choices=sorted(get_queries_by_name()), metavar="name")
    querying.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print the figures that it reports as JSON."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.superseded:
        spark.conf.set(SUPERSEDED_SETTING, options.superseded)
    try:
        result = options.run(spark, options)
    except (
        UsageError,
        MissingColumnsError,
        OutputInsideInputError,
        FileNotFoundError,
    ) as error:
        parser.error(str(error))
    if result is not None:
        print(json.dumps(result.figures))
