"""Filter rows by column conditions and substring patterns."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit


@dataclass(frozen=True)
class Not:
    """A condition that matches non-null values other than `value`."""

    value: object


def flag_is_unset(column: str, count_false: bool = False) -> Column:
    """Check whether a flag is unset. The source stores unset flags as null, so false only counts with `count_false`."""
    return ~col(column).eqNullSafe(True) if count_false else col(column).isNull()


def build_predicate(conditions: dict[str, object], count_false: bool = False) -> Column:
    """Combine conditions, keyed by column name, with AND.

    A scalar tests for equality, `None` for null, `False` for an unset flag, a list for
    membership, and `Not(value)` for inequality.
    """

    def build_condition(column: str, expected: object) -> Column:
        match expected:
            case None:
                return col(column).isNull()
            case False:
                return flag_is_unset(column, count_false)
            case Not(value):
                return col(column) != value
            case list() | tuple() | set():
                return col(column).isin(list(expected))
            case _:
                return col(column) == expected

    return reduce(
        operator.and_,
        (build_condition(*condition) for condition in conditions.items()),
        lit(True),
    )


def query_rows(
    rows: DataFrame,
    conditions: dict[str, object],
    order_by: Sequence[Column | str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return the rows matching all conditions, with optional ordering and `limit`."""
    filtered_df = rows.filter(build_predicate(conditions))
    if order_by:
        filtered_df = filtered_df.orderBy(*order_by)
    return filtered_df if limit is None else filtered_df.limit(limit)


def find_latest_record(rows: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Return the latest version matching the conditions (e.g. a record key), or no rows if none match."""
    return query_rows(rows, conditions, [desc("idd")], limit=1)


def contains_pattern(
    column: str, pattern: str, literal: bool = False, ignore_case: bool = False
) -> Column:
    """Check whether a column, cast to string, contains the pattern.

    Unless `literal` is set, SQL LIKE wildcards apply: '_' matches one character and '%' matches zero or more.
    """
    escaped = re.sub(r"[\\%_]" if literal else r"\\", r"\\\g<0>", pattern)
    text = col(column).cast("string")
    return text.ilike(f"%{escaped}%") if ignore_case else text.like(f"%{escaped}%")
