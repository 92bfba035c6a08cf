"""Skew-tolerant row_number, lag and lead for groups of any size.

A window partitioned by a key sorts each group in a single task. These helpers first split each
group into blocks: bounded ranges of consecutive rows. Windows run per block, and only block
counts or boundary rows are processed across the whole group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from hamgam.sources.folders import materialize

BLOCK_COLUMN = "_block"
ID_BLOCK_BITS = 20


def with_id_blocks(
    rows: DataFrame, id_column: str = "idd", bits: int = ID_BLOCK_BITS
) -> DataFrame:
    """Assign blocks of at most 2**bits rows for ordering by a unique integer, without a shuffle.

    Intended for sequential ids. Ids spread over all 64 bits would each get their own block; use
    `with_range_blocks` for those.
    """
    return rows.withColumn(BLOCK_COLUMN, shiftright(id_column, bits))


def with_range_blocks(
    rows: DataFrame, group_by: list[str], order_by: list[Column | str]
) -> DataFrame:
    """Assign blocks for any sort order by range partitioning. Boundaries are sampled, so the result is materialized."""
    return materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
    )


def with_row_number_from_blocks(
    blocks_df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    output_column: str,
) -> DataFrame:
    """Add the 1-based row number within each group as `output_column`. Grouping columns must not be null."""
    block_keys = [*group_by, BLOCK_COLUMN]
    preceding_blocks_window = (
        Window.partitionBy(*group_by)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys, F.sum("count").over(preceding_blocks_window).alias("_offset")
        )
        .filter(col("_offset") > 0)
    )
    return (
        blocks_df.withColumn(
            output_column,
            row_number().over(Window.partitionBy(*block_keys).orderBy(*order_by)),
        )
        .join(offsets_df, block_keys, "left")
        .withColumn(output_column, col(output_column) + coalesce("_offset", lit(0)))
        .drop(BLOCK_COLUMN, "_offset")
    )


def with_row_number(
    rows: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    output_column: str,
) -> DataFrame:
    """Add the row number within each group as `output_column`, for any total order."""
    return with_row_number_from_blocks(
        with_range_blocks(rows, group_by, order_by), group_by, order_by, output_column
    )


def with_lag(
    blocks_df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's value as `output_column` (null for a group's first row). Values must not be null."""
    return _with_neighbour(
        blocks_df, group_by, order_by, lag(value_column), output_column
    )


def with_lead(
    blocks_df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the next row's value as `output_column` (null for a group's last row). Values must not be null."""
    return _with_neighbour(
        blocks_df, group_by, order_by, lead(value_column), output_column
    )


def _with_neighbour(
    blocks_df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    offset_expr: Column,
    output_column: str,
) -> DataFrame:
    block_window = Window.partitionBy(*group_by, BLOCK_COLUMN).orderBy(*order_by)
    is_boundary = (
        lag(BLOCK_COLUMN).over(block_window).isNull()
        | lead(BLOCK_COLUMN).over(block_window).isNull()
    )
    windowed_df = blocks_df.withColumns(
        {output_column: offset_expr.over(block_window), "_on_border": is_boundary}
    )

    cross_block_value = offset_expr.over(
        Window.partitionBy(*group_by).orderBy(*order_by)
    )
    boundary_df = windowed_df.filter("_on_border").withColumn(
        output_column, coalesce(output_column, cross_block_value)
    )
    return (
        windowed_df.filter(~col("_on_border"))
        .unionByName(boundary_df)
        .drop(BLOCK_COLUMN, "_on_border")
    )
