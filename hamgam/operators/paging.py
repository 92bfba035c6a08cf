"""Paginate sorted results and add row and page counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import call_function, col, count, lit, row_number

from hamgam.errors import InvalidRequestError
from hamgam.operators.joins import join_dimension
from hamgam.operators.ordering import with_row_number


@dataclass(frozen=True)
class PageRange:
    """An inclusive, 1-based range of pages from `first` to `last`, with `size` rows per page."""

    size: int
    first: int = 1
    last: int = 2

    def __post_init__(self):
        if self.size < 1 or not 1 <= self.first <= self.last:
            raise InvalidRequestError(f"No such pages: {self}")


def top_n_per_group(
    rows: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_column`.

    Up to Spark's window group limit threshold, each task applies the limit before the shuffle.
    Above the threshold that optimization is disabled, so block-based row numbering is used instead.
    """
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            rank_column,
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked_df = with_row_number(rows, group_by, order_by, rank_column)
    return ranked_df.filter(col(rank_column) <= n).withColumn(
        rank_column, col(rank_column).cast("bigint")
    )


def paginate(
    rows: DataFrame, group_by: list[str], order_by: list[Column | str], pages: PageRange
) -> DataFrame:
    """Return the requested pages of each group, with `list_number`, `page`, `total` and `pages` columns.

    If `group_by` is empty, all rows are paginated as a single group.
    """
    top_n_df = top_n_per_group(
        rows, group_by, order_by, pages.last * pages.size, "list_number"
    )
    page_df = top_n_df.filter(col("list_number") > (pages.first - 1) * pages.size)
    return with_page_numbers(page_df, rows, group_by, pages.size)


def with_page_numbers(
    page_df: DataFrame, full_df: DataFrame, group_by: list[str], page_size: int
) -> DataFrame:
    """Add `page`, `total` and `pages` to rows that have a `list_number`."""
    total = count("*").alias("total")
    if group_by:
        page_df = join_dimension(
            page_df, full_df.groupBy(*group_by).agg(total), group_by
        )
    else:
        page_df = page_df.withColumn("total", full_df.agg(total).scalar())
    return page_df.withColumns(
        {
            "page": _page_number("list_number", page_size),
            "pages": _page_number("total", page_size),
        }
    )


def _page_number(position_column: str, page_size: int) -> Column:
    return call_function("div", col(position_column) + (page_size - 1), lit(page_size))
