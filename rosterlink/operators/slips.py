"""Detect and realign lookups whose results were recorded under an adjacent input name.

A misaligned run assigns each name the player of the previous or next name. These results look valid
and are reused once stored. Two conditions together distinguish them from ordinary false matches:
the result does not match its own input name, and it does match that of an adjacent mismatched
lookup in the same run.
"""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from rosterlink.functions.names import match_key
from rosterlink.functions.text import has_token
from rosterlink.operators.frames import compute_once, keep_max_by
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.results import IS_MATCHED
from rosterlink.operators.running import with_previous_row
from rosterlink.operators.scoring import with_score
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize

# Result fields that describe the player and are reassigned together during realignment.
PLAYER_FIELDS = (
    "matched_name",
    "market_value",
    "player_status",
    "contract_end",
    "birth_date",
)

_NAME_COLUMNS = ("input_name", "matched_name", "match_key", "candidate_key")


def _find_mismatches(log: DataFrame, threshold: float) -> DataFrame:
    """Return distinct matched lookups whose player scores below `threshold` against input_name."""
    matched = log.where(IS_MATCHED).select(
        "run_id", "result_id", "input_name", "matched_name"
    )
    keys = {
        "match_key": match_key("input_name"),
        "candidate_key": match_key("matched_name"),
    }
    keyed = compute_once(matched, **keys).where("match_key <> candidate_key")
    scored = with_score(
        keyed.where(has_token("match_key") & has_token("candidate_key"))
    )
    return scored.where(col("score") < threshold).drop("score").distinct()


def _find_neighbour_matches(mismatches: DataFrame, threshold: float) -> DataFrame:
    """Return adjacent pairs (run_id, taker, giver, score) where giver's player matches taker's name."""
    lagged = with_previous_row(mismatches, ["run_id"], ["result_id"], _NAME_COLUMNS)
    current = struct("result_id", *_NAME_COLUMNS)
    previous = col("previous")
    pair_structs = (
        struct(a.alias("taker"), b.alias("giver"))
        for a, b in permutations((current, previous))
    )
    pairs = lagged.where(previous.isNotNull()).select(
        "run_id", inline(array(*pair_structs))
    )
    scored = with_score(pairs.select("*", "taker.match_key", "giver.candidate_key"))
    return scored.where(col("score") >= threshold)


def find_misaligned_lookups(
    log: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return one row per lookup that has a neighbour's player or whose player is on a neighbour.

    Neighbours are consecutive mismatches within a run, ordered by result_id; valid lookups and those
    flagged for review may lie between them. donor_id and right_name identify the neighbour with this
    lookup's correct player, chosen by highest score and then lowest result_id. Both are null if
    neither neighbour has it. Names without a match key cannot be scored and are excluded. Runs of
    any size are distributed across tasks.
    """
    neighbour_matches = _find_neighbour_matches(
        materialize(_find_mismatches(log, threshold)), threshold
    )
    explode_pair_expr = """inline(array(
        named_struct('lookup', taker, 'donor', giver, 'fit', score),
        named_struct('lookup', giver, 'donor', NULL, 'fit', NULL)))"""
    candidates = neighbour_matches.selectExpr("run_id", explode_pair_expr).selectExpr(
        *("lookup.result_id", "run_id", "lookup.input_name", "lookup.matched_name"),
        *("donor.result_id AS donor_id", "donor.matched_name AS right_name", "fit"),
    )
    return keep_max_by(candidates, ["result_id"], "fit, ~donor_id").drop("fit")


def realign_lookups(log: DataFrame, misaligned: DataFrame) -> DataFrame:
    """Correct each log row from `find_misaligned_lookups` with the player fields of its donor_id.

    Misaligned lookups with no donor_id are dropped, since their player belongs to another lookup
    and the correct one is unknown.
    """
    players = log.selectExpr(
        "result_id AS donor_id", f"struct({', '.join(PLAYER_FIELDS)}) AS own"
    )
    id_mapping = misaligned.select("result_id", "donor_id")
    replacements = lookup_join(
        players, id_mapping.dropna(), ["donor_id"], ["own"], "inner"
    ).distinct()
    changes = replacements.unionByName(
        id_mapping.where("donor_id IS NULL"), allowMissingColumns=True
    )
    changes = changes.selectExpr("result_id", "own AS _own", "true AS _slipped")
    joined = lookup_join(log, changes, ["result_id"], ["input_name"])
    corrected = {
        field: when(col("_slipped"), col(f"_own.{field}")).otherwise(col(field))
        for field in PLAYER_FIELDS
    }
    return joined.where("_slipped IS NULL OR _own IS NOT NULL").withColumns(corrected)[
        log.columns
    ]
