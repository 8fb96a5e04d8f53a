"""Tables persisted across runs: the result store, the captured catalog and corrected links."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType

from rosterlink.functions.urls import Site
from rosterlink.operators.captures import catalog_from_pages, with_candidate_ids
from rosterlink.operators.catalog import upsert_captured_entries
from rosterlink.operators.frames import require_columns
from rosterlink.operators.joins import materialize_with_size
from rosterlink.operators.linking import apply_verdicts
from rosterlink.operators.results import TIME_TO_LIVE, freshness_cutoff, latest_results
from rosterlink.operators.slips import realign_lookups, find_misaligned_lookups
from rosterlink.plans.delivery import JobResult, finish_job
from rosterlink.schemas import MATCH_THRESHOLD, RESULT_SCHEMA, RESULT_FIELDS
from rosterlink.sources.layout import PartitionLayout
from rosterlink.sources.tables import write_with_counts, write_table
from rosterlink.sources.versioned import VersionedTable


def result_store(
    spark: SparkSession, output: str, *extra_fields: StructField
) -> VersionedTable:
    """Return the store at `<output>/store`: one result per input name, readable during writes.

    It is partitioned by name hash and by the month of resolved_at.
    """
    schema = StructType([*RESULT_SCHEMA, *extra_fields])
    key = ["input_name"]
    return VersionedTable(
        spark, f"{output}/store", schema, key, PartitionLayout(key, "resolved_at")
    )


def initialize_store(store: VersionedTable, initial: DataFrame | None) -> bool:
    """Seed a missing store with `initial` (one result per name). Return whether it was seeded."""
    should_initialize = initial is not None and not store.exists()
    if should_initialize:
        store.replace(
            require_columns(initial, RESULT_FIELDS).where("input_name IS NOT NULL")
        )
    return should_initialize


def read_fresh_results(
    store: VersionedTable, run_time: datetime, time_to_live: timedelta = TIME_TO_LIVE
) -> DataFrame:
    """Read the results still within their TTL, pruning partitions from earlier months."""
    return store.since(freshness_cutoff(run_time, time_to_live))


def merge_log(
    log: DataFrame, output: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert completed lookups into the store, and return it with each row's merge_action.

    Only the latest lookup per logged name is written, so the cost scales with the size of the log.
    A missing store is seeded with the `initial` results if provided, and otherwise starts empty.
    """
    store = result_store(log.sparkSession, output)
    initialize_store(store, initial)
    latest, can_broadcast = materialize_with_size(latest_results(log), "input_name")
    existing = store.lookup(latest).selectExpr(
        "input_name", "'replaced' AS merge_action"
    )
    store.upsert(latest)

    def with_merge_action(
        df: DataFrame, known_actions: DataFrame, default_action: str
    ) -> DataFrame:
        joined = df.join(
            known_actions.hint("broadcast" if can_broadcast else "merge"),
            "input_name",
            "left",
        )
        return joined.withColumn(
            "merge_action", coalesce("merge_action", lit(default_action))
        )

    actions = with_merge_action(latest.select("input_name"), existing, "inserted")
    return with_merge_action(store.read(), actions, "kept")


def merge_realigned_log(
    log: DataFrame,
    output: str,
    initial: DataFrame | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> JobResult:
    """Realign players logged against the wrong name, then run `merge_log`.

    Misaligned lookups are written to `<output>/slips`. A lookup whose correct player cannot be
    recovered is excluded from the merge, so its name keeps its previous result.
    """
    conditions = {"realigned": "donor_id IS NOT NULL", "held_back": "donor_id IS NULL"}
    misaligned, counts = write_with_counts(
        find_misaligned_lookups(log, threshold), f"{output}/slips", **conditions
    )
    return finish_job(
        "upsert",
        output,
        merge_log(realign_lookups(log, misaligned), output, initial),
        counts,
    )


def _replace(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_catalog(
    search_pages: DataFrame, profile_pages: DataFrame, site: Site, output: str
) -> DataFrame:
    """Write the players from all captured pages, with candidate IDs, to `<output>/catalog`."""
    captured = catalog_from_pages(search_pages, profile_pages, site)
    return _replace(with_candidate_ids(captured), f"{output}/catalog")


def refresh_catalog(
    catalog: DataFrame,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    site: Site,
    output: str,
) -> DataFrame:
    """Upsert entries from captured pages into the catalog and write it to `<output>/refreshed`."""
    captured = catalog_from_pages(search_pages, profile_pages, site)
    return _replace(
        upsert_captured_entries(catalog, captured, site), f"{output}/refreshed"
    )


def correct_links(
    roster: DataFrame, catalog: DataFrame, verdicts: DataFrame, output: str
) -> DataFrame:
    """Write each name's catalog entry, with review verdicts applied, to `<output>/links`."""
    return _replace(apply_verdicts(roster, catalog, verdicts), f"{output}/links")
