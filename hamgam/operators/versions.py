"""Derive current state and pending work from versioned records.

Aggregations are used instead of window functions so that each task reduces a record with many
versions to one row before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from hamgam.errors import InvalidRequestError
from hamgam.operators.paging import top_n_per_group
from hamgam.tables import SKIPPED, SourceTable

# Values the source stores in `target_id` until the CRM assigns an id.
PLACEHOLDER_IDS = (0, 1)
DEFAULT_BATCH_SIZE = 200
MAX_BROADCAST_BATCH = 100_000


def is_pending() -> Column:
    """Check whether a row still needs syncing: it is new, or was skipped and may now be unblocked. Never null."""
    status = col("fetch_status")
    return status.isNull() | (status == SKIPPED)


def has_crm_id() -> Column:
    """Check whether a row has a CRM-assigned id. Never null."""
    target_id = col("target_id")
    return target_id.isNotNull() & ~target_id.isin(*PLACEHOLDER_IDS)


def newest(value: Column | str, among: Column | None = None) -> Column:
    """Aggregate to the value from the row with the highest `idd`, optionally limited to rows matching `among`."""
    return max_by(value, "idd" if among is None else when(among, col("idd")))


def get_key_columns(table: SourceTable) -> list[Column]:
    """Return `source_table`, `group_key` and `record_key`, the common key columns used to union tables."""
    return [
        lit(table.name).alias("source_table"),
        col(table.group_key).alias("group_key"),
        col(table.record_key).alias("record_key"),
    ]


def get_latest_records(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return the latest row for each non-null key, plus `aggregates` computed over all rows with that key."""
    value_columns = [column for column in rows.columns if column != key]
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            newest(struct(*value_columns)).alias("_row"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        .select(key, "_row.*", *aggregates)
    )


def get_stored_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return the `target_id` of the latest row for each non-null `key`, regardless of status."""
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(newest("target_id").alias("target_id"))
    )


def get_current_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return the ids from `get_stored_ids` that other records may reference, excluding null and 0."""
    return get_stored_ids(rows, key).filter(col("target_id") != 0)


def units(
    rows: DataFrame,
    table: SourceTable,
    extra_columns: Sequence[str] = (),
    pending: Column | None = None,
) -> DataFrame:
    """Build one work unit for each group that has a pending row. Also supports streaming DataFrames.

    `idd`, `record_key` and `extra_columns` come from the latest pending row. `known_id` is the
    group's latest CRM-assigned id, `newest_idd` its highest version id, and `versions` its row
    count. Override `pending` to exclude, for example, deleted or skipped rows.
    """
    pending = is_pending() if pending is None else pending
    value_columns = [
        column
        for column in dict.fromkeys([table.record_key, *extra_columns])
        if column != table.group_key
    ]
    # Null out the values of non-pending rows before the sort and shuffle. With no value columns,
    # all aggregates are fixed-width and Spark uses hash aggregation instead of sorting.
    projected_df = rows.filter(col(table.group_key).isNotNull()).select(
        table.group_key,
        "idd",
        "target_id",
        when(pending, col("idd")).alias("_pending_idd"),
        when(pending, struct(*value_columns)).alias("_values"),
    )
    aggregated_df = projected_df.groupBy(table.group_key).agg(
        F.max("_pending_idd").alias("_unit_idd"),
        max_by("_values", "_pending_idd").alias("_values"),
        newest("target_id", among=has_crm_id()).alias("known_id"),
        F.max("idd").alias("newest_idd"),
        count("*").alias("versions"),
    )
    summary_columns = ["known_id", "newest_idd", "versions"]
    return (
        aggregated_df.filter(col("_unit_idd").isNotNull())
        .select(
            table.group_key,
            col("_unit_idd").alias("idd"),
            *summary_columns,
            "_values.*",
        )
        .select(*get_key_columns(table), "idd", *summary_columns, *extra_columns)
    )


def sync_action() -> Column:
    """Return a work unit's CRM operation: CREATE if it has no known id, otherwise UPDATE."""
    return when(col("known_id").isNull(), "CREATE").otherwise("UPDATE")


def select_next_batch(
    rows: DataFrame,
    group_key: str,
    in_scope: Column,
    batch_size: int = DEFAULT_BATCH_SIZE,
    pending: Column | None = None,
) -> DataFrame:
    """Return the in-scope rows of the first `batch_size` groups with pending work, adding `slot` and `is_unit`.

    A group whose pending rows are all out of scope still occupies a slot but has no work unit.
    """
    if batch_size < 1:
        raise InvalidRequestError(f"A batch holds at least one group, not {batch_size}")
    pending = is_pending() if pending is None else pending
    eligible_df = (
        rows.filter(col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(
            (bool_or(pending) & bool_or(in_scope)).alias("is_eligible"),
            F.max(when(pending & in_scope, col("idd"))).alias("_unit_idd"),
        )
        .filter("is_eligible")
        .drop("is_eligible")
    )
    slots_df = top_n_per_group(eligible_df, [], [group_key], batch_size, "slot")
    batch_df = rows.filter(in_scope).join(
        broadcast(slots_df) if batch_size <= MAX_BROADCAST_BATCH else slots_df,
        group_key,
    )
    return batch_df.withColumn("is_unit", col("idd").eqNullSafe(col("_unit_idd"))).drop(
        "_unit_idd"
    )
