"""Job that applies review verdicts to backfill the flagged rows of historical reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterlink.functions.amounts import plain_decimal
from rosterlink.functions.names import surname_first
from rosterlink.operators.frames import sort_by_input_order
from rosterlink.operators.history import get_daily_values, with_value_as_of
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.linking import apply_verdicts
from rosterlink.operators.report import IS_FLAGGED
from rosterlink.plans.delivery import JobResult, finish_job
from rosterlink.schemas import ORIGIN_COLUMNS
from rosterlink.sources.scratch import materialize, materialize_with_counts
from rosterlink.sources.tables import write_table

_REPAIR_COLUMNS = (
    "candidate_id link_source player_name birth_date value_day market_value repaired"
)


def repair_reports(
    reports: DataFrame, catalog: DataFrame, verdicts: DataFrame, output: str
) -> JobResult:
    """Resolve flagged names from verdicts and the catalog, and backfill their point-in-time values.

    Values come from other report rows of the same day or earlier, never from the catalog.
    `<output>/repaired` contains all report rows in input order, and `<output>/review` those still
    flagged, with their link_source. The result holds the repair details for each flagged row.
    """
    flagged = reports.where(IS_FLAGGED)
    links = materialize(apply_verdicts(flagged, catalog, verdicts))
    players = catalog.select("candidate_id", "player_name", "birth_date")
    links = lookup_join(links, players, ["candidate_id"], ["nom"])
    linked = lookup_join(flagged, links, ["nom"], ORIGIN_COLUMNS).fillna(
        {"link_source": "unmatched"}
    )
    with_values = with_value_as_of(linked, get_daily_values(reports))
    repairs, counts = materialize_with_counts(
        with_values.selectExpr("*", "value_day IS NOT NULL AS repaired"),
        flagged="true",
        repaired="repaired",
    )

    column_updates = {
        "nom": col("player_name"),
        "dob": col("birth_date"),
        "valeur": plain_decimal("market_value"),
        "nom2": surname_first("player_name"),
        "controle": lit(None),
    }
    repaired = repairs.where("repaired").withColumns(column_updates)
    unresolved = repairs.where("NOT repaired")
    rows = reports.where(f"NOT {IS_FLAGGED}").union(repaired[reports.columns])
    write_table(
        sort_by_input_order(rows.union(unresolved[reports.columns])),
        f"{output}/repaired",
    )
    write_table(
        sort_by_input_order(unresolved[*reports.columns, "link_source"]),
        f"{output}/review",
    )
    return finish_job(
        "repair",
        output,
        repairs.select(*ORIGIN_COLUMNS, "nom", *_REPAIR_COLUMNS.split()),
        counts,
    )
