"""Streaming consolidation of report workbooks."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators.consolidation import consolidate
from rosterlink.plans.consolidation import HISTORY_LAYOUT, find_new_rows
from rosterlink.schemas import CONSOLIDATED_COLUMNS, CONSOLIDATED_HEADERS, FILES_SCHEMA
from rosterlink.sources.filesystem import list_child_names
from rosterlink.sources.folders import Listing, list_folder
from rosterlink.sources.scratch import materialize
from rosterlink.sources.tables import text_schema
from rosterlink.sources.versioned import VersionedTable
from rosterlink.sources.workbooks import QUARANTINE_COLUMNS, is_workbook, read_workbooks
from rosterlink.streaming.job import StreamingJob


class WorkbookConsolidation(StreamingJob):
    """Appends the new rows of each workbook and quarantines bad files.

    Rows are deduplicated against the output table itself, so duplicates are detected no matter how
    late they arrive.
    """

    source = "report_files"
    arrival_column = "modified_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = text_schema(CONSOLIDATED_COLUMNS)
        quarantine_schema = text_schema(QUARANTINE_COLUMNS)
        self.table = VersionedTable(
            spark, f"{output}/consolidated", schema, layout=HISTORY_LAYOUT
        )
        self.quarantine = VersionedTable(
            spark, f"{output}/quarantine", quarantine_schema
        )

    def catch_up_on_workbooks(
        self, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Run `catch_up` on a directory of raw workbooks, including hidden and empty ones.

        New and modified workbooks are first staged in `<output>/inbox` as a file table, and
        `files_per_batch` counts that table's Parquet files. A partially uploaded workbook is
        therefore quarantined, then reprocessed once the upload completes.
        """
        root, files = list_folder(self.spark, folder)
        inbox = f"{self.output}/inbox"
        new_files = files.where(is_workbook())
        has_inbox = bool(list_child_names(self.spark, inbox))
        if has_inbox:
            staged = self.spark.read.schema(FILES_SCHEMA).parquet(
                inbox, recursiveFileLookup=True
            )
            new_files = materialize(
                new_files.join(staged, ["file_path", "modified_at"], "left_anti")
            )
        if not (has_inbox and new_files.isEmpty()):
            Listing(root, new_files).load().write.parquet(f"{inbox}/{uuid.uuid4().hex}")
        return self.catch_up(f"{inbox}/*", files_per_batch)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        workbooks, counts = read_workbooks(batch, CONSOLIDATED_HEADERS).materialized()
        if counts["files_failed"]:
            self.quarantine.append(workbooks.quarantine(), batch_id)
        self.table.append(
            find_new_rows(self.table, consolidate(workbooks.rows())), batch_id
        )
