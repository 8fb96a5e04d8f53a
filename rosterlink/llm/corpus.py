"""Shared helpers for document operators: input columns, text UDFs and filtering.

A document table has an integer `doc_id` column and a `text` column. Operators read only these two,
so additional columns cannot collide with internal ones, and filters pass them through unchanged.
"""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from rosterlink.llm.texts import SLICE_BYTES, iter_slices
from rosterlink.operators.frames import aggregate
from rosterlink.sources.scratch import materialize_with_counts

# Maximum number of row keys to broadcast (about 30 MB), checked against an actual count.
MAX_BROADCAST_KEYS = 500_000


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def row_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate IDs."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("row_key")


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"working_{uuid.uuid4().hex}"


def make_text_udf(
    kernel: Callable[..., pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from a kernel that maps an Arrow array of texts to one result per text.

    The kernel receives size-bounded slices, along with the matching rows of any extra columns.
    """

    def apply_in_slices(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        slices = iter_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [kernel(*(c[rows] for c in (texts, *extra_cols))) for rows in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def with_join_hint(
    keys: DataFrame, count: int, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Hint a broadcast join for few narrow rows, else a shuffle hash join to avoid sorting texts."""
    return keys.hint("broadcast" if count <= limit else "shuffle_hash")


def deduplicate_by_marks(
    df: DataFrame,
    key: Column,
    keep_flags: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row of `df` for each value of `key` that is flagged as kept.

    `keep_flags` contains (key, kept) for every row, and keys must be small and fixed-width. `df` is
    semi-joined with the keys to keep or anti-joined with the keys to drop, whichever set is
    smaller. That join shuffles `df` only if the smaller set is too large to broadcast.
    """
    key_stats = aggregate(
        keep_flags.toDF("key", "kept"), ["key"], kept="bool_or(kept)", n="count(*)"
    )
    predicates = {
        "single": "kept AND n = 1",
        "other": "NOT kept OR n > 1",
        "repeated": "kept AND n > 1",
    }
    key_stats, counts = materialize_with_counts(key_stats, **predicates)
    key_col = temp_column_name()

    def join_keys(category: str, how: str) -> DataFrame:
        keys = key_stats.where(predicates[category]).select(col("key").alias(key_col))
        keys = with_join_hint(keys, counts[category], max_broadcast_keys)
        return df.join(keys, key == col(key_col), how)

    use_semi_join = counts["single"] < counts["other"]
    deduplicated = (
        join_keys("single", "left_semi")
        if use_semi_join
        else join_keys("other", "left_anti")
    )
    if counts["repeated"]:
        duplicates = join_keys("repeated", "left_semi").withColumn(key_col, key)
        deduplicated = deduplicated.union(
            duplicates.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated
