"""Validation rules that determine a work unit's outcome.

A rule is a column that is null if the unit passes, and otherwise a struct of `outcome`,
a short `reason` and an operator-facing `message`. The first matching rule takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from hamgam.functions.json_values import build_struct
from hamgam.tables import WAITING


def build_verdict(
    outcome: str,
    reason: Column | str | None = None,
    message: Column | str | None = None,
) -> Column:
    return build_struct(
        {
            "outcome": outcome,
            "reason": _string_literal(reason),
            "message": _string_literal(message),
        }
    )


def build_rule(
    condition: Column,
    outcome: str,
    reason: Column | str,
    message: Column | str | None = None,
) -> Column:
    return when(condition, build_verdict(outcome, reason, message))


def coalesce_rules(*rules: Column) -> Column:
    return coalesce(*rules)


def is_waiting_for(*call_types: str) -> Column:
    """Check whether an evaluated work unit is only waiting for a response to one of `call_types`."""
    return (col("outcome") == WAITING) & col("reason").isin(*call_types)


def _string_literal(value: Column | str | None) -> Column:
    return lit(None).cast("string") if value is None else lit(value)
