"""Streaming enrichment of roster rows."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from rosterlink.functions.dates import format_report_date, utc_day
from rosterlink.functions.text import tokens
from rosterlink.operators.catalog import get_matchable_entries
from rosterlink.operators.names import get_distinct_names
from rosterlink.operators.report import IS_FLAGGED, build_report
from rosterlink.operators.results import RESULT_DETAILS, resolve_in_catalog
from rosterlink.schemas import REPORT_SCHEMA
from rosterlink.sources.layout import PartitionLayout
from rosterlink.sources.scratch import (
    new_scratch_path,
    materialize,
    materialize_with_counts,
)
from rosterlink.sources.versioned import VersionedTable
from rosterlink.streaming.job import StreamingJob

# Batches with fewer distinct names than this fraction of the catalog size use the token index to
# avoid a full catalog scan.
SMALL_BATCH_SHARE = 0.05


class RosterEnrichment(StreamingJob):
    """Appends enriched roster rows, dated by arrival time, to the report and review tables."""

    source = "rosters"
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, catalog: DataFrame):
        super().__init__(spark, output)
        self.table = VersionedTable(spark, f"{output}/report", REPORT_SCHEMA)
        self.review = VersionedTable(spark, f"{output}/review", REPORT_SCHEMA)
        self.entries = get_matchable_entries(catalog, *RESULT_DETAILS)
        self.entry_count = self.entries.count()

    @cached_property
    def token_index(self) -> VersionedTable:
        """Inverted index from token to catalog entries, built lazily for the first small batch."""
        by_token = self.entries.withColumn("token", explode(tokens("candidate_key")))
        path = new_scratch_path(self.spark, "token-index")
        index = VersionedTable(
            self.spark, path, by_token.schema, layout=PartitionLayout(["token"])
        )
        index.replace(by_token)
        return index

    def save(self, batch: DataFrame, batch_id: int) -> None:
        names, counts = materialize_with_counts(get_distinct_names(batch), names="true")
        entries = self.entries
        if counts["names"] < SMALL_BATCH_SHARE * self.entry_count:
            lookup_keys = names.select(explode(tokens("match_key")).alias("token"))
            entries = materialize(
                self.token_index.lookup(lookup_keys).drop("token").distinct()
            )
        results = resolve_in_catalog(names, entries)
        report = build_report(
            batch, results, format_report_date(utc_day("received_at"))
        )
        appended = self.table.append(report, batch_id)
        self.review.append(appended.where(IS_FLAGGED), batch_id)
