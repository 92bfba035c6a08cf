"""Monetary amounts in the CRM's format: integers of up to 38 digits, truncated toward zero."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    floor,
    greatest,
    lit,
    try_multiply,
    try_sum,
    when,
)

from hamgam.functions.text import as_column, null_if_zero

WHOLE_AMOUNT_TYPE = "decimal(38,0)"


def whole(amount: Column | str) -> Column:
    """Truncate toward zero, treating null as 0."""
    amount = coalesce(as_column(amount), lit(0))
    return (
        when(amount < 0, ceil(amount)).otherwise(floor(amount)).cast(WHOLE_AMOUNT_TYPE)
    )


def truncate_non_negative(amount: Column | str) -> Column:
    """Truncate toward zero, treating null and negative amounts as 0. Used for discounts and tax."""
    return greatest(whole(amount), lit(0).cast(WHOLE_AMOUNT_TYPE))


def count_or_one(quantity: Column | str) -> Column:
    """Default a null or zero quantity to 1."""
    return coalesce(null_if_zero(quantity), lit(1))


def multiply_price(price: Column | str, quantity: Column | str) -> Column:
    """Multiply the truncated price by a quantity, returning null if the result exceeds 38 digits."""
    return try_multiply(whole(price), as_column(quantity).cast(WHOLE_AMOUNT_TYPE))


def exact_sum(value: Column | str) -> Column:
    """Sum the values in a group, returning null on overflow or if any input is null (e.g. from an earlier overflow)."""
    return when(count(value) == count("*"), try_sum(value))
