"""Backfill by replaying a stored table through a streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, unix_seconds

from rosterlink.session import compute_partitions
from rosterlink.sources.filesystem import exists
from rosterlink.sources.tables import write_table
from rosterlink.streaming.job import StreamingJob

# Every state store partition writes files in every micro-batch, however few rows it has.
ROWS_PER_STATE_PARTITION = 200_000


def replay(job: StreamingJob, df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay `df` in batches covering equal time intervals, and return the job's table.

    The job stops after each batch and restarts from its checkpoint. An interrupted replay is safe
    to rerun: batches that were already written are reused.
    """
    arrival_ts = unix_seconds(job.arrival_column)
    stats = df.agg(F.min(arrival_ts), F.max(arrival_ts), count("*")).first()
    min_ts, max_ts, row_count = (value or 0 for value in stats)
    partitions = compute_partitions(
        job.spark, needed=row_count // ROWS_PER_STATE_PARTITION
    )
    batch_index = floor((arrival_ts - min_ts) * batches / (max_ts - min_ts + 1))
    inbox = f"{job.output}/inbox"
    for index in range(batches):
        batch_path = f"{inbox}/{index:05d}"
        if not exists(job.spark, f"{batch_path}/_SUCCESS"):
            write_table(df.where(batch_index == index), batch_path)
        job.start(job.watch(f"{inbox}/*", partitions=partitions)).awaitTermination()
    return job.table.read()
