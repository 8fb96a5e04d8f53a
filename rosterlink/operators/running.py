"""Running aggregates and lag values for skewed keys that may be too large for one task.

A standard window sends all rows for a key to one task. Here, rows are first range-partitioned
evenly by the key and ordering columns. Windows run within each partition, seeded with the aggregate
of the preceding partitions, which requires one row per key and partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from rosterlink.sources.scratch import materialize


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add `agg_func` (`F.sum`, `F.min` or `F.max`) of `value` over each key's preceding rows.

    The aggregate is null for the first row of each key. Rows are sorted ascending by `order_by`,
    and the order of ties is undefined.
    """
    partitioned = df.withColumn("_value", value).repartitionByRange(*keys, *order_by)
    tagged = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice", "1 AS _is_row")
    )

    def aggregate_preceding(
        partition_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    partial_aggs = tagged.groupBy(*keys, "_slice").agg(
        agg_func("_value").alias("_value")
    )
    seeds = partial_aggs.withColumn(
        "_value", aggregate_preceding(keys, ["_slice"])
    ).where("_value IS NOT NULL")
    seeded = tagged.unionByName(
        seeds.selectExpr("*", "0 AS _is_row"), allowMissingColumns=True
    )
    return (
        seeded.withColumn(
            output_column,
            aggregate_preceding([*keys, "_slice"], ["_is_row", *order_by]),
        )
        .where("_is_row = 1")
        .drop("_value", "_slice", "_is_row")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, or null if none."""
    return with_preceding_aggregate(
        df, keys, order_by, F.max, struct(*order_by, *columns), "previous"
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number within each key, sorted by `order_by`."""
    numbered = with_preceding_aggregate(
        df, keys, order_by, F.sum, lit(1).cast("bigint"), output_column
    )
    return numbered.fillna({output_column: 0})
