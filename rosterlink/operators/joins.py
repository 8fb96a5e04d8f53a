"""Equi-joins that handle key skew.

The joins estimate their hot keys and salt them across several tasks. The estimate only affects
partitioning: no rows are dropped, and the result is the same as for a plain join. Broadcast
decisions never rely on Spark's size estimates, which are far too low after an `explode`.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from rosterlink.session import get_broadcast_threshold, compute_partitions
from rosterlink.sources.scratch import materialize_sized

# The list of salted keys is collected and broadcast, so it is capped at this many rows of three
# numbers each. Any key beyond the cap accounts for less than 1/MAX_SALTED_KEYS of the work.
MAX_SALTED_KEYS = 50_000
ROWS_PER_TASK = 20_000
MIN_TILE_SIDE = 200

# Key sizes are estimated from one row in this many, sampled by hash to be deterministic.
_ESTIMATE_STEP = 16
# Splitting a key further would only replicate more rows without balancing the tasks better.
_SPLITS_PER_PARTITION = 16
_BLOOM_FILTER_WORDS = 2**20


class SizedTable(NamedTuple):
    """A materialized table, and whether its measured size is small enough to broadcast."""

    rows: DataFrame
    is_small: bool


class Side(NamedTuple):
    """The rows on one side of a join, and the columns that distinguish rows with the same key."""

    rows: DataFrame
    identity: Sequence[str]

    def row_hash(self) -> str:
        """Return a SQL expression for a non-negative hash of the identity columns."""
        return f"shiftrightunsigned(xxhash64({', '.join(self.identity)}), 1)"

    def where(self, condition: str) -> "Side":
        return Side(self.rows.where(condition), self.identity)

    def adding(self, column_sql: str) -> "Side":
        """Return a copy with an extra column defined by a SQL expression."""
        return Side(self.rows.selectExpr("*", column_sql), self.identity)


class Block(NamedTuple):
    """The hash of a join key and its estimated row count on each side."""

    key_hash: int
    sizes: Sequence[int]


class JoinStats(NamedTuple):
    """The estimated row count across all sides of a join, and its most skewed blocks."""

    rows: int
    heavy: Sequence[Block]


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)}) AS _key_hash"


def estimate_join_stats(
    sides: Sequence[Side], on: Sequence[str], skew_threshold: float
) -> JoinStats:
    """Estimate a join's size. A block is skewed if its size product exceeds `skew_threshold`."""

    def sample_keys(side_index: int, side: Side) -> DataFrame:
        sampled = side.rows.where(f"({side.row_hash()} >> 32) % {_ESTIMATE_STEP} = 0")
        return sampled.selectExpr(_key_hash(on), f"{side_index} AS side")

    sizes = [
        f"greatest(count_if(side = {n}) * {_ESTIMATE_STEP}, 1)"
        for n in range(len(sides))
    ]
    blocks = (
        reduce(DataFrame.union, starmap(sample_keys, enumerate(sides)))
        .rollup("_key_hash")
        .agg(
            expr(f"array({', '.join(sizes)})"),
            expr(f"1D * {' * '.join(sizes)} AS work"),
        )
        .where(col("work") > skew_threshold)
    )
    largest_blocks = blocks.orderBy(desc("work")).limit(MAX_SALTED_KEYS).collect()
    sizes_by_key = {key_hash: sizes for key_hash, sizes, _ in largest_blocks}
    grand_total = sizes_by_key.pop(None, [0])
    return JoinStats(sum(grand_total), list(starmap(Block, sizes_by_key.items())))


def _salt_by_grid(
    left: Side,
    right: Side,
    on: Sequence[str],
    blocks: Sequence[Block],
    grids: Sequence[tuple],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt each block over a (rows, columns) grid, returning both sides and the new join keys.

    Each left record is replicated across one grid row and each right record across one grid column,
    so every pair is joined exactly once.
    """
    if not blocks:
        return left.rows, right.rows, list(on)
    grid_rows, grid_columns = zip(*grids)
    hashes = [block.key_hash for block in blocks]
    grid_lookup = pa.table(
        {"_key_hash": hashes, "_lines": grid_rows, "_columns": grid_columns}
    )
    grid_lookup = broadcast(left.rows.sparkSession.createDataFrame(grid_lookup))

    def add_salts(side: Side, hashed_axis: str, replicated_axis: str) -> DataFrame:
        joined = side.adding(_key_hash(on)).rows.join(grid_lookup, "_key_hash", "left")
        return joined.selectExpr(
            *side.rows.columns,
            f"{side.row_hash()} % coalesce({hashed_axis}s, 1) AS {hashed_axis}",
            f"explode(sequence(0L, coalesce({replicated_axis}s, 1) - 1)) AS {replicated_axis}",
        )

    join_keys = [*on, "_line", "_column"]
    return (
        add_salts(left, "_line", "_column"),
        add_salts(right, "_column", "_line"),
        join_keys,
    )


def materialize_with_size(df: DataFrame, *columns: str) -> SizedTable:
    """Materialize `df` and record whether it, or the given columns, can be broadcast."""
    df, size = materialize_sized(df, *columns)
    return SizedTable(df, size <= get_broadcast_threshold(df.sparkSession))


def bloom_filter_rows(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose `on` value may be in `keys`, without shuffling `df`.

    Uses a fixed-size Bloom filter, whose false positive rate rises beyond about ten million keys.
    """
    word_index = f"pmod(xxhash64({on}) >> 18, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int((xxhash64({on}) >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def semi_join(df: DataFrame, keys: SizedTable, on: str) -> DataFrame:
    """Keep the rows whose `on` value is in `keys`, prefiltering before any shuffle."""
    key_values = keys.rows.select(on)
    if keys.is_small:
        return df.join(broadcast(key_values), on, "left_semi")
    return bloom_filter_rows(df, key_values, on).join(
        key_values.hint("merge"), on, "left_semi"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    on: Sequence[str],
    id_columns: Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left or inner join `df` to a `lookup` table with one or a few rows per key.

    The lookup goes through `materialize_with_size` unless it is already a `SizedTable`. A small one
    is broadcast, so `df` is not shuffled. Otherwise rows with a hot key are salted by `id_columns`
    and the lookup rows are replicated for each salt; the keys of `df` are then read twice.
    """
    lookup, is_small = (
        lookup if isinstance(lookup, SizedTable) else materialize_with_size(lookup)
    )
    if is_small:
        return df.join(broadcast(lookup), list(on), how)

    side = Side(df, id_columns)
    skewed_blocks = estimate_join_stats([side], on, rows_per_task).heavy
    max_splits = _SPLITS_PER_PARTITION * compute_partitions(df.sparkSession)
    grids = [
        (min(math.ceil(block.sizes[0] / rows_per_task), max_splits), 1)
        for block in skewed_blocks
    ]
    salted, replicated, join_keys = _salt_by_grid(
        side, Side(lookup, on), on, skewed_blocks, grids
    )
    return salted.join(replicated.hint("merge"), join_keys, how).drop(
        "_line", "_column"
    )


def salt_skewed_blocks(
    left: Side,
    right: Side,
    on: Sequence[str],
    skewed_blocks: Sequence[Block],
    min_tile_side: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split skewed blocks into square tiles, returning both salted sides and their join keys."""
    max_splits = _SPLITS_PER_PARTITION * compute_partitions(left.rows.sparkSession)

    def compute_grid(block: Block) -> tuple:
        tile_side = max(min_tile_side, math.sqrt(math.prod(block.sizes) / max_splits))
        return tuple(
            min(math.ceil(size / tile_side), max_splits) for size in block.sizes
        )

    return _salt_by_grid(
        left, right, on, skewed_blocks, list(map(compute_grid, skewed_blocks))
    )


def block_join(
    left: Side,
    right: Side,
    on: Sequence[str],
    condition: Column | str = "true",
    census: JoinStats | None = None,
    min_tile_side: int = MIN_TILE_SIDE,
) -> DataFrame:
    """Run a many-to-many join on the `on` columns, keeping the pairs that satisfy `condition`.

    Large blocks are split into tiles that are processed by different tasks. The condition is
    evaluated inside the join, so failing pairs are never produced. Unless precomputed stats are
    passed as `census`, both sides are read twice and should be cheap or materialized.
    """
    spark = left.rows.sparkSession
    row_count, skewed_blocks = census or estimate_join_stats(
        [left, right], on, min_tile_side**2
    )
    num_partitions = compute_partitions(spark)
    left_df, right_df, join_keys = salt_skewed_blocks(
        left, right, on, skewed_blocks, min_tile_side
    )
    # If the join is far too small for that many tasks, leave partitioning to adaptive execution.
    cost = row_count + sum(math.prod(block.sizes) for block in skewed_blocks)
    if num_partitions <= 4 * compute_partitions(spark, needed=cost // ROWS_PER_TASK):
        left_df, right_df = (
            df.repartition(num_partitions, *join_keys) for df in (left_df, right_df)
        )
    return (
        left_df.join(right_df.hint("merge"), join_keys)
        .where(condition)
        .drop("_line", "_column")
    )
