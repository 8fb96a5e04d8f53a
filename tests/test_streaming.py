"""Streaming jobs match batch results for any arrival order and recover from a mid-batch crash."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlink.sources.tables import read_table
from rosterlink.streaming.consolidation import WorkbookConsolidation
from rosterlink.streaming.enrichment import RosterEnrichment
from rosterlink.streaming.lookups import LookupProgress, ResultUpserts
from rosterlink.streaming.players import ProfileDetails, ValueHistory
from rosterlink.streaming.replay import replay
from tests.builders import arrow_table
from tests.model import Model
from tests.odd_tables import build_edge_case_tables, write_tables
from tests.support import assert_rows_equal

JOBS = {
    "stream_enrich_roster": (RosterEnrichment, "player_catalog"),
    "stream_consolidate_workbooks": (WorkbookConsolidation,),
    "stream_upsert_results": (ResultUpserts, "result_store"),
    "stream_lookup_progress": (LookupProgress,),
    "stream_profile_details": (ProfileDetails,),
    "stream_value_history": (ValueHistory,),
}


@pytest.fixture(scope="module")
def model(tmp_path_factory):
    return Model(
        write_tables(tmp_path_factory.mktemp("tables"), build_edge_case_tables())
    )


def run_with_a_crash(spark, model, folder, kind, *fixed):
    """Stream randomly ordered rows in three files, crash after writing the second, then restart."""

    class CrashingJob(kind):
        def save(self, batch_df, batch_id):
            super().save(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up crash before the progress is saved")

    rows = arrow_table(kind.source, build_edge_case_tables()[kind.source])
    arrival_order = random.Random(7).sample(range(len(rows)), len(rows))
    (folder / "inbox").mkdir()
    for file_index in range(3):
        pq.write_table(
            rows.take(arrival_order[file_index::3]),
            folder / f"inbox/{file_index}.parquet",
        )

    job_args = (
        spark,
        f"{folder}/output",
        *(read_table(spark, model.folder, name) for name in fixed),
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(*job_args).catch_up(f"{folder}/inbox", files_per_batch=1)
    job = kind(*job_args)
    assert not job.table.read().isEmpty()
    job.catch_up(f"{folder}/inbox", files_per_batch=1)
    return job


@pytest.fixture(scope="module")
def recovered(cluster_like, model, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_a_crash,
                cluster_like,
                model,
                tmp_path_factory.mktemp(name),
                *job_spec,
            )
            for name, job_spec in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_recovery_does_not_lose_or_duplicate_rows(recovered, model, name):
    assert_rows_equal(recovered[name].result().table.read(), getattr(model, name)())


def test_flagged_rows_are_written_to_review_table_exactly_once(recovered, model):
    review_df = recovered["stream_enrich_roster"].result().review.read()
    assert_rows_equal(
        review_df, [row for row in model.stream_enrich_roster() if row[-1]]
    )


def test_invalid_files_are_quarantined_exactly_once(recovered, model):
    quarantine_df = recovered["stream_consolidate_workbooks"].result().quarantine.read()
    expected = [
        (path, reason)
        for path, ok, reason, *_ in model.quarantine_workbooks()
        if not ok
    ]
    assert_rows_equal(quarantine_df.select("file_path", "reason"), expected)


def test_replay_is_idempotent(cluster_like, model, tmp_path):
    pages_df = read_table(cluster_like, model.folder, "profile_pages")
    for _ in range(2):
        details_df = replay(
            ProfileDetails(cluster_like, str(tmp_path)), pages_df, batches=2
        )
    assert_rows_equal(details_df, model.stream_profile_details())


def test_small_batch_is_matched_against_pruned_catalog(spark, data_folder, tmp_path):
    model = Model(f"{data_folder}/sf0.01")
    rows = pq.read_table(f"{model.folder}/rosters.parquet").slice(0, 30)
    job = RosterEnrichment(
        spark, str(tmp_path), read_table(spark, model.folder, "player_catalog")
    )
    job.save(spark.createDataFrame(rows), batch_id=0)
    assert_rows_equal(job.table.read(), list(model.stream_enrich_roster())[:30])
