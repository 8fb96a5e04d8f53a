"""Base class for the streaming jobs.

Results must not depend on how late a row arrives, so no job sets a watermark and state never
expires. Each micro-batch writes only the keys it changed. On restart, Spark replays the uncommitted
batch with the same rows, so every `save` must be idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlink.schemas import TABLE_SCHEMAS
from rosterlink.session import with_shuffle_partitions
from rosterlink.sources.versioned import VersionedTable


class StreamingJob:
    """Maintains `table` and the query's checkpoint under the `output` directory."""

    # Name of the source table in `TABLE_SCHEMAS`, and its arrival timestamp column.
    source: str
    arrival_column = "received_at"

    output_mode = "update"
    table: VersionedTable

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `save`."""
        return stream

    def save(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently."""
        self.table.upsert(batch)

    def watch(
        self,
        folder: str,
        files_per_batch: int | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Read a directory of Parquet files as a stream.

        The number of state store partitions is fixed by `partitions` on the first run, and defaults
        to the session's shuffle partition count.
        """
        spark = (
            with_shuffle_partitions(self.spark, partitions)
            if partitions
            else self.spark
        )
        reader = spark.readStream.schema(TABLE_SCHEMAS[self.source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and run every `interval` ("1 minute"), or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.save)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, folder: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files added to `folder` since the last run, stop, and return the table."""
        self.start(self.watch(folder, files_per_batch)).awaitTermination()
        return self.table.read()
