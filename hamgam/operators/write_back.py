"""Compute a table's next state by applying sync outcomes and operator actions to the affected rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from hamgam.errors import InvalidRequestError
from hamgam.operators.joins import join_dimension
from hamgam.tables import (
    FAILED,
    IGNORED,
    SKIPPED,
    STATE_COLUMNS,
    SUPERSEDED,
    SYNCED,
    SourceTable,
)

SUPERSEDED_MESSAGE = "Superseded by a newer entry"


def apply_outcomes(
    rows: DataFrame, outcomes_df: DataFrame, table: SourceTable, in_scope: Column
) -> DataFrame:
    """Apply work unit outcomes to a table, adding `effect` (processed, superseded or none) and `changed`.

    The outcome is written to every version with the unit's record key. SYNCED and FAILED are
    terminal for the group: those versions also get the target id, and its other in-scope rows are
    superseded. Rows inserted after the unit was selected, or with no record key, are left unchanged.
    """
    unit_outcomes_df = outcomes_df.filter(
        col("outcome").isin(SYNCED, FAILED, SKIPPED)
    ).select(
        col("group_key").alias(table.group_key),
        struct("record_key", "newest_idd", "outcome", "message", "target_id").alias(
            "unit"
        ),
    )
    record_key = col(table.record_key)
    in_snapshot = record_key.isNotNull() & (col("idd") <= col("unit.newest_idd"))
    is_terminal = col("unit.outcome") != SKIPPED
    effect = (
        when(in_snapshot & (record_key == col("unit.record_key")), "processed")
        .when(in_snapshot & is_terminal & in_scope, "superseded")
        .otherwise("none")
    )
    is_processed = col("effect") == "processed"
    is_superseded = col("effect") == "superseded"

    def build_update(
        column: str, processed_column: str, superseded_value: str
    ) -> Column:
        return (
            when(is_processed, col(processed_column))
            .when(is_superseded, superseded_value)
            .otherwise(col(column))
        )

    updates = {
        "fetch_status": build_update("fetch_status", "unit.outcome", SUPERSEDED),
        "fetch_message": build_update(
            "fetch_message", "unit.message", SUPERSEDED_MESSAGE
        ),
        "target_id": when(is_processed & is_terminal, col("unit.target_id")).otherwise(
            col("target_id")
        ),
    }
    joined_df = join_dimension(rows, unit_outcomes_df, table.group_key).withColumn(
        "effect", effect
    )
    is_changed = struct(
        *(value.alias(name) for name, value in updates.items())
    ) != struct(*updates)
    return joined_df.withColumns(updates | {"changed": is_changed}).select(
        *rows.columns, "effect", "changed"
    )


def get_changed_states(state_df: DataFrame) -> DataFrame:
    """Return the id and state columns of `changed` rows, without reading or shuffling business columns."""
    return state_df.filter("changed").select("idd", *STATE_COLUMNS)


@dataclass(frozen=True)
class OperatorAction:
    """A manual status transition that an operator can apply to rows in `from_status`."""

    name: str
    from_status: str
    to_status: str | None
    message_for_one: str
    message_for_all: str


RETRY_ACTION = OperatorAction(
    "retry",
    FAILED,
    None,
    "Retrying as per user request",
    "Retrying all as per user request",
)
IGNORE_ACTION = OperatorAction(
    "ignore",
    SKIPPED,
    IGNORED,
    "Manually ignored by user",
    "Manually ignored all by user",
)
ACTIONS = {action.name: action for action in (RETRY_ACTION, IGNORE_ACTION)}


def get_action(name: str) -> OperatorAction:
    if name not in ACTIONS:
        raise InvalidRequestError(
            f"{name!r} is not an action; choose from {list(ACTIONS)}"
        )
    return ACTIONS[name]


def apply_to_all(rows: DataFrame, action: OperatorAction) -> DataFrame:
    """Apply an action to every row in its `from_status`, adding a `changed` flag."""
    return _apply_status_transition(
        rows, _build_status_transition(action, lit(True), action.message_for_all)
    )


def apply_to_record(
    rows: DataFrame, action: OperatorAction, table: SourceTable, key: str
) -> DataFrame:
    """Apply an action to the rows of a single record, adding a `changed` flag."""
    return _apply_status_transition(
        rows,
        _build_status_transition(
            action, col(table.record_key) == key, action.message_for_one
        ),
    )


def apply_to_records(
    rows: DataFrame, requests_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Apply per-record action requests (`request_type`, `record_key`), adding a `changed` flag."""
    request_flags_df = requests_df.groupBy(
        col("record_key").alias(table.record_key)
    ).agg(
        struct(
            *(bool_or(col("request_type") == name).alias(name) for name in ACTIONS)
        ).alias("asked")
    )
    transitions = (
        _build_status_transition(action, col("asked")[name], action.message_for_one)
        for name, action in ACTIONS.items()
    )
    return _apply_status_transition(
        join_dimension(rows, request_flags_df, table.record_key), coalesce(*transitions)
    ).select(*rows.columns, "changed")


def _build_status_transition(
    action: OperatorAction, is_requested: Column, message: str
) -> Column:
    target_state = struct(
        lit(action.to_status).cast("string").alias("status"),
        lit(message).alias("message"),
    )
    return when(
        is_requested & (col("fetch_status") == action.from_status), target_state
    )


def _apply_status_transition(rows: DataFrame, transition: Column) -> DataFrame:
    is_changed = transition.isNotNull()
    return rows.withColumns(
        {
            "changed": is_changed,
            "fetch_status": when(is_changed, transition["status"]).otherwise(
                col("fetch_status")
            ),
            "fetch_message": when(is_changed, transition["message"]).otherwise(
                col("fetch_message")
            ),
        }
    )
