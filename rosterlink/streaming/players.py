"""Streaming jobs for players' last known details and market value history."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators.captures import get_last_known_details
from rosterlink.operators.history import get_daily_values, build_value_periods
from rosterlink.sources.layout import PartitionLayout
from rosterlink.sources.versioned import VersionedTable
from rosterlink.streaming.job import StreamingJob

_DETAILS_SCHEMA = "url string, birth_date string, contract_end string, captures bigint, last_fetched_at timestamp"
_DAILY_VALUES_SCHEMA = "player_key string, run_day date, market_value double"
_PERIODS_SCHEMA = (
    "player_key string, valid_from date, valid_to date, market_value double"
)


class ProfileDetails(StreamingJob):
    """Maintains the last known birth date and contract end date for each profile."""

    source = "profile_pages"
    arrival_column = "fetched_at"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = VersionedTable(
            spark, f"{output}/details", _DETAILS_SCHEMA, key=["url"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_last_known_details(stream)


class ValueHistory(StreamingJob):
    """Maintains each player's market value history as validity periods (SCD Type 2).

    A late-arriving report can split, merge or shift periods, so daily values are stored too. All
    periods of each player in a batch are recomputed from them and replaced together.
    """

    source = "report_rows"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.days = VersionedTable(
            spark,
            f"{output}/days",
            _DAILY_VALUES_SCHEMA,
            ["player_key", "run_day"],
            PartitionLayout(["player_key"]),
        )
        self.table = VersionedTable(
            spark, f"{output}/history", _PERIODS_SCHEMA, key=["player_key"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_daily_values(stream).select(*self.days.schema.names)

    def save(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            build_value_periods(self.days.lookup(self.days.upsert(batch)))
        )
