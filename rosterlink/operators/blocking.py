"""Generate candidate pairs within blocks, with no false negatives at any block size.

A block holds the names and entries that share a blocking key, such as a token or a birth date. In
most blocks, every pair goes through the cheap prefilter in `screening`. Skewed blocks have too many
pairs even for that, so their names are joined on `fragments` instead, at a cost proportional to the
number of names and near matches.

A name without fragments is still screened against its whole block. This applies to names longer
than about 25 words, and to names with little besides the blocking token, such as an initial. Even
large blocks have few such keys, and the token on its own matches every entry in the block.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from rosterlink.functions import fragments
from rosterlink.operators.frames import compute_once
from rosterlink.operators.joins import (
    MIN_TILE_SIDE,
    JoinStats,
    Side,
    block_join,
    lookup_join,
    estimate_join_stats,
)
from rosterlink.operators.screening import could_match, max_unaligned_fraction
from rosterlink.session import compute_partitions
from rosterlink.sources.scratch import materialize

# Above this many pairs per member, a block counts as skewed and joining on fragments is cheaper.
MAX_PAIRS_PER_MEMBER = 2_000


def _find_skewed_blocks(stats: JoinStats) -> list[int]:
    return [
        block.key_hash
        for block in stats.heavy
        if math.prod(block.sizes) > MAX_PAIRS_PER_MEMBER * sum(block.sizes)
    ]


def _key_hash_in(hashes: Sequence[int], *columns: str) -> str:
    literals = ", ".join(f"{value}L" for value in hashes)
    return f"xxhash64({', '.join(columns)}) IN ({literals})" if hashes else "false"


def _build_fragment_signatures(
    key: str, word_choices: Column, threshold: float
) -> Column:
    """Compute a key's probe (`asked`) and index (`offered`) fragments.

    Uses the first usable word list in `word_choices`, and returns null if there is none.
    """
    max_unaligned = max_unaligned_fraction(threshold)

    def compute_fragments(keys: pa.Array, choices: pa.Array) -> pa.Array:
        return fragments.compute_key_fragments(keys, choices, max_unaligned)

    return arrow_udf(compute_fragments, from_arrow_type(fragments.FRAGMENTS_TYPE))(
        key, word_choices
    )


def _signed(
    side: Side,
    key: str,
    other_key: str,
    on: str,
    common_hashes: Sequence[int],
    threshold: float,
) -> DataFrame:
    """Add a row id and hashed fragments (`_signatures`) to the rows of skewed blocks."""
    # Words that are frequent within a block would match the whole block, so they are a fallback.
    rare_words = (
        f"filter({key}_words, word -> NOT {_key_hash_in(common_hashes, on, 'word')})"
    )
    fallback_words = f"array_remove({key}_words, string({on}))"
    choices = expr(f"array({rare_words}, {fallback_words})")
    num_partitions = compute_partitions(side.rows.sparkSession)
    df = side.rows.repartition(num_partitions, *side.identity)

    def hash_expr(field: str, probe_key: str) -> str:
        return f"transform(_fragments.{field}, piece -> xxhash64({on}, '{probe_key}', piece))"

    return materialize(
        compute_once(
            df, _fragments=_build_fragment_signatures(key, choices, threshold)
        ).selectExpr(
            *df.columns,
            f"monotonically_increasing_id() AS _{key}_number",
            f"concat({hash_expr('asked', key)}, {hash_expr('offered', other_key)}) AS _signatures",
        )
    )


def _join_on_fragments(names: DataFrame, entries: DataFrame, on: str) -> DataFrame:
    """Return pairs of `_signed` rows that share a fragment, using ids to avoid shuffling names."""
    name_id = ["_match_key_number"]
    entry_id = ["_candidate_key_number"]

    def explode_signatures(df: DataFrame, id_columns: Sequence[str]) -> Side:
        return Side(
            df.selectExpr(*id_columns, on, "explode(_signatures) AS _signature"),
            id_columns,
        )

    joined = block_join(
        explode_signatures(names, name_id),
        explode_signatures(entries, entry_id),
        ["_signature", on],
    )
    pairs = materialize(joined.select(*name_id, *entry_id).distinct())
    with_names = lookup_join(
        pairs, names.drop("_signatures"), name_id, entry_id, "inner"
    )
    return lookup_join(
        with_names, entries.drop("_signatures", on), entry_id, name_id, "inner"
    )


def generate_candidate_pairs(
    names: Side, entries: Side, on: str, threshold: float
) -> DataFrame:
    """Return unique candidate pairs blocked by `on`, including all that reach the threshold.

    Both sides must have `with_summary` applied to their key (match_key and candidate_key).
    """
    prefilter = could_match("match_key", "candidate_key", threshold)
    # One set of join statistics identifies both the blocks to tile and those to join on fragments.
    min_pairs = min(MIN_TILE_SIDE, MAX_PAIRS_PER_MEMBER) ** 2
    stats = estimate_join_stats([names, entries], [on], min_pairs)
    if not (skewed_hashes := _find_skewed_blocks(stats)):
        return block_join(names, entries, [on], prefilter, stats)

    is_skewed = _key_hash_in(skewed_hashes, on)
    skewed = [side.where(is_skewed) for side in (names, entries)]
    keys = ("match_key", "candidate_key")
    by_word = [
        side.adding(f"explode({key}_words) AS word") for side, key in zip(skewed, keys)
    ]
    common_hashes = _find_skewed_blocks(
        estimate_join_stats(by_word, [on, "word"], min_pairs)
    )
    name_signatures = _signed(skewed[0], *keys, on, common_hashes, threshold)
    entry_signatures = _signed(skewed[1], *reversed(keys), on, common_hashes, threshold)

    # `_lane` is a secondary join key. In skewed blocks, 0 pairs names without fragments with all
    # entries, and 1 pairs the remaining names with entries without fragments.
    def with_lane_key(side: Side, signatures: DataFrame, lanes_expr: str) -> Side:
        non_skewed = side.where(f"NOT {is_skewed}").adding("0 AS _lane").rows
        df = non_skewed.union(
            signatures.selectExpr(*side.rows.columns, f"explode({lanes_expr})")
        )
        return Side(df, side.identity)

    screened = block_join(
        with_lane_key(
            names, name_signatures, "if(_signatures IS NULL, array(0), array(1))"
        ),
        with_lane_key(
            entries, entry_signatures, "if(_signatures IS NULL, array(0, 1), array(0))"
        ),
        [on, "_lane"],
        prefilter,
    ).drop("_lane")
    fragment_pairs = _join_on_fragments(name_signatures, entry_signatures, on)
    return screened.union(fragment_pairs.where(prefilter).select(*screened.columns))
