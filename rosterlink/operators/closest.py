"""Generate top-k match candidates for each name in skewed blocks, with no minimum score.

There is no global threshold to prune with, so each name uses its k-th best lower bound as a cutoff.
Blocks are split into tiles, and each tile emits only the pairs whose upper bound reaches the name's
cutoff within that tile. Most of those are pruned in turn once the tile results are merged.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, nth_value
from pyspark.sql.types import StructType

from rosterlink.functions.bounds import find_top_candidates
from rosterlink.operators.joins import Block, Side, salt_skewed_blocks
from rosterlink.session import compute_partitions

MIN_TILE_SIDE = 1_000


def generate_top_k_candidates(
    names: Side,
    entries: Side,
    skewed_blocks: Sequence[Block],
    count: int,
    dedup_condition: str,
) -> DataFrame:
    """Return pairs that share a skewed token and could be among a name's top `count` matches.

    Each side has one row per key and skewed `token`. Ties are broken by the entries' market_value
    and candidate_id. `dedup_condition` keeps each pair under only one of its shared tokens.
    """
    left_df, right_df, tile_keys = salt_skewed_blocks(
        names, entries, ["token"], skewed_blocks, MIN_TILE_SIDE
    )
    name_cols = names.rows.columns
    entry_cols = entries.rows.drop("token").columns

    def prune_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by(
            [("market_value", "ascending"), ("candidate_id", "descending")]
        )
        name_idx, entry_idx, lower, upper = (
            pa.array([], dtype) for dtype in ("i8", "i8", "f8", "f8")
        )
        if len(left) and len(right):
            keys = left["match_key"].to_pylist(), right["candidate_key"].to_pylist()
            name_idx, entry_idx, lower, upper = find_top_candidates(
                *keys, left["token"][0].as_py(), count
            )
        columns = (
            left.select(name_cols).take(name_idx).columns
            + right.select(entry_cols).take(entry_idx).columns
        )
        return pa.table(
            [*columns, lower, upper], [*name_cols, *entry_cols, "lower", "upper"]
        )

    num_partitions = compute_partitions(left_df.sparkSession)
    left_groups, right_groups = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (left_df, right_df)
    )
    schema = StructType([*left_df[name_cols].schema, *right_df[entry_cols].schema])
    output_schema = schema.add("lower", "double").add("upper", "double")
    pairs = left_groups.cogroup(right_groups).applyInArrow(prune_tile, output_schema)

    def sort_key(bound: str) -> str:
        return f"struct({bound} AS bound, market_value, ~candidate_id AS earliness)"

    name_window = Window.partitionBy(*names.identity).orderBy(
        expr(sort_key("lower")).desc()
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff = nth_value(expr(sort_key("lower")), count).over(full_window)
    with_cutoff = pairs.where(dedup_condition).withColumn("floor", cutoff)
    return with_cutoff.where(f"floor IS NULL OR {sort_key('upper')} >= floor")[
        [*name_cols, *entry_cols]
    ]
