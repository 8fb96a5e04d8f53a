"""Streaming jobs over the lookup log: result store upserts and hourly progress metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from rosterlink.functions.dates import utc_hour
from rosterlink.operators.frames import aggregate
from rosterlink.operators.results import OUTCOME_FLAGS, latest_results
from rosterlink.plans.store import result_store
from rosterlink.sources.versioned import VersionedTable
from rosterlink.streaming.job import StreamingJob

_FLAGS = {
    **OUTCOME_FLAGS,
    "arrived_late": "received_at > resolved_at + INTERVAL 1 HOUR",
}


class ResultUpserts(StreamingJob):
    """Upserts each name's latest completed lookup into the store, regardless of arrival order.

    If the store does not exist yet, it is seeded with the `initial` results.
    """

    source = "result_log"

    def __init__(
        self, spark: SparkSession, output: str, initial: DataFrame | None = None
    ):
        super().__init__(spark, output)
        self.table = result_store(spark, output, StructField("result_id", LongType()))
        if initial is not None and not self.table.exists():
            self.table.replace(initial.selectExpr("*", "bigint(NULL) AS result_id"))

    def changes(self, stream: DataFrame) -> DataFrame:
        return latest_results(stream)


class LookupProgress(StreamingJob):
    """Counts lookups and their outcomes by run and completion hour."""

    source = "result_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        count_fields = ", ".join(f"{name} bigint" for name in ("processed", *_FLAGS))
        schema = f"run_id bigint, hour_start timestamp, {count_fields}"
        self.table = VersionedTable(
            spark, f"{output}/hours", schema, key=["run_id", "hour_start"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        events = stream.withColumn("hour_start", utc_hour("resolved_at")).selectExpr(
            "result_id",
            "run_id",
            "hour_start",
            *(f"{condition} AS is_{name}" for name, condition in _FLAGS.items()),
        )
        return aggregate(
            events.dropDuplicates(["result_id"]),
            ["run_id", "hour_start"],
            processed="count(*)",
            **{name: f"count_if(is_{name})" for name in _FLAGS},
        )
