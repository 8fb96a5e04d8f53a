"""DataFrame helpers for column selection, unions, aggregation and deduplication."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, struct, xxhash64

from rosterlink.schemas import ORIGIN_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def quoted(column: str) -> str:
    """Quote a column name for use in SQL, including names with dots or hyphens."""
    return "`" + column.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns by exact name, failing fast if any is missing."""
    if missing := [column for column in columns if column not in df.columns]:
        raise MissingColumnsError(
            f"Missing column(s) {', '.join(missing)}; the table has {', '.join(df.columns)}"
        )
    return df.selectExpr(*map(quoted, columns))


def conform_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, filling missing ones with empty strings."""
    present = set(df.columns)
    return df.selectExpr(
        *(
            quoted(name) if name in present else f"'' AS {quoted(name)}"
            for name in columns
        )
    )


def union_tables(tables: Iterable[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Union the given columns of all tables by name, keeping duplicates."""
    return reduce(
        DataFrame.union, (require_columns(table, columns) for table in tables)
    )


def sort_by_input_order(df: DataFrame) -> DataFrame:
    """Sort rows by source file and position, regardless of task completion order."""
    return df.orderBy(*ORIGIN_COLUMNS)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a plain projection copies the expression into the filter, and joins
    add such filters implicitly. Spark does not push them below a generator.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def aggregate(df: DataFrame, keys: Sequence[Column | str], **aggs: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggs.items())
    )


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to grouping keys. String aggregates are sort-based, and hashes sort faster."""
    return [xxhash64(*keys).alias("_hash"), *keys]


def max_group_size(df: DataFrame, key: str) -> int:
    """Return the row count of the most frequent key, or 0 for an empty table."""
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def _keep_one_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: str, aggs: dict
) -> DataFrame:
    fields = ", ".join(
        quoted(column) for column in df.columns if column not in (*keys, *aggs)
    )
    grouped = aggregate(
        df, keys, _row=f"{agg_func}(struct({fields}), struct({order_by}))", **aggs
    )
    return grouped.selectExpr(*keys, "_row.*", *aggs)


def keep_max_by(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggs: str
) -> DataFrame:
    """Keep the row that maximizes the `order_by` SQL expressions per key, and add SQL aggregates.

    Each partition is reduced before the shuffle, so a hot key costs one row per partition.
    """
    return _keep_one_per_key("max_by", df, keys, order_by, aggs)


def keep_least(
    df: DataFrame, keys: Sequence[str], order_by: str, **aggs: str
) -> DataFrame:
    """Like `keep_max_by`, but keep the row that minimizes `order_by`."""
    return _keep_one_per_key("min_by", df, keys, order_by, aggs)
