"""Detect and merge changes in the next source database extract: new versions and rows corrected in place."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from hamgam.functions.json_values import build_struct
from hamgam.operators.corrections import CORRECTED, UNCHANGED
from hamgam.operators.joins import join_dimension, union_all
from hamgam.operators.versions import has_crm_id, is_pending, get_key_columns, newest
from hamgam.plans.work import (
    RECORD_KEY_COLUMNS,
    RECORD_RESPONSE_LOG,
    CONSUMED_RESPONSE_SCHEMA,
    VERSION_RESPONSE_LOG,
    get_consumed_responses_dataset,
)
from hamgam.session import map_in_parallel
from hamgam.sources.blocks import RowUpdates
from hamgam.sources.folders import materialize
from hamgam.sources.merging import find_changes, merge_changes
from hamgam.sources.store import Store
from hamgam.tables import (
    INVOICE_HEADERS,
    INVOICE_ITEMS,
    RECEIPTS,
    SOURCE_TABLES,
    STATE_COLUMNS,
    SYNCED,
    SYNCED_TABLES,
    SourceTable,
)

LINE_EVENTS = ("lines_added", "lines_removed", "lines_corrected")
REOPENED_MESSAGE = "Reopened after a change in the source"


def get_source_changes(store: Store, table: SourceTable) -> DataFrame:
    """Return a table's changes from `next_rows`, deduplicated to the latest read of each row."""
    incoming_rows = store.table("next_rows").filter(
        (col("source_table") == table.name) & col(table.name).isNotNull()
    )
    latest_rows = (
        incoming_rows.groupBy("idd")
        .agg(max_by(table.name, "read_id").alias("row"))
        .select("idd", "row.*")
    )
    return find_changes(store, table.name, latest_rows)


def merge_next_rows(store: Store) -> DataFrame:
    """Merge `next_rows` into the six source tables in parallel and return every row with its change type."""

    def merge_table(table: SourceTable) -> DataFrame:
        stored = store.table(table.name)
        changes = get_source_changes(store, table)
        merge_changes(store, table.name, changes)
        return _merged(stored, changes, table)

    return union_all(map_in_parallel(store.spark, merge_table, SOURCE_TABLES))


def merge_source_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert the next source extract into the stored tables and return each row as inserted, corrected or unchanged.

    A corrected row takes the new values and keeps its sync state, so a retry sends the corrected data.
    The merge is idempotent and never deletes rows.
    """
    merged_rows = merge_next_rows(Store(spark, data_dir, state_dir))
    change_columns = [
        "source_table",
        "idd",
        "record_key",
        "change_type",
        "changed_columns",
    ]
    return merged_rows.select(
        *change_columns, "target_id", "fetch_status", "fetch_message"
    )


def unsent_source_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the synced records that the next source extract makes stale in the CRM and that no run would resend.

    These are records whose latest row is corrected in place, and store invoices with added, removed or corrected
    lines, unless they also have pending work. This function is read-only; run it before `merge_source_changes`.
    """
    return _get_outdated_records(Store(spark, data_dir, state_dir)).drop("record_key")


def resend_outdated_records(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Merge the next source extract and reopen the records from `unsent_source_changes` so the next run edits them.

    Returns each of those records with a `reopened` flag. Receipts and rows without a valid CRM id or a record key
    aren't reopened: the CRM can't edit them, so resending would create duplicates. They are appended to
    `reports/to_mend_by_hand`. The merge runs last, because outdated records can't be detected after it.
    """
    store = Store(spark, data_dir, state_dir)
    is_editable = (
        (col("source_table") != RECEIPTS.name)
        & has_crm_id()
        & col("record_key").isNotNull()
    )
    outdated = materialize(
        _get_outdated_records(store).withColumn("reopened", is_editable)
    )
    store.dataset("reports/to_mend_by_hand").append(
        outdated.filter(~col("reopened")).drop("reopened")
    )
    editable_tables = [table for table in SYNCED_TABLES if table != RECEIPTS]
    map_in_parallel(
        spark,
        lambda table: _reopen_records(store, table, outdated.filter("reopened")),
        editable_tables,
    )
    merge_next_rows(store)
    return outdated.select("source_table", "group_key", "idd", "target_id", "reopened")


def _reopen_records(store: Store, table: SourceTable, records: DataFrame) -> None:
    """Reset the table's `records` to pending, first consuming old responses that would otherwise finalize them again."""
    records = records.filter(col("source_table") == table.name)
    pending_state = {
        "fetch_status": lit(None).cast("string"),
        "fetch_message": lit(REOPENED_MESSAGE),
    }
    updates = RowUpdates(records.select("idd").withColumns(pending_state))
    if not updates.count:
        return
    for log in (RECORD_RESPONSE_LOG, VERSION_RESPONSE_LOG):
        responses = store.rows_with(log, "record_key", records.select("record_key"))
        latest_offsets = (
            responses.filter(col("source_table") == table.name)
            .groupBy(*RECORD_KEY_COLUMNS)
            .max("response_id")
        )
        get_consumed_responses_dataset(store, table, log).append(
            latest_offsets.join(records, RECORD_KEY_COLUMNS, "left_semi").toDF(
                *CONSUMED_RESPONSE_SCHEMA.names
            )
        )
    store.change_table(table.name, updates)


def _get_outdated_records(store: Store) -> DataFrame:
    """Return the rows of `unsent_source_changes`, including `record_key`."""

    def find_outdated(table: SourceTable) -> DataFrame:
        changes = get_source_changes(store, table)
        is_corrected = col("change_type") == CORRECTED
        events = (
            changes.filter(is_corrected)
            .select(table.group_key, lit("row"))
            .toDF("group_key", "event")
        )
        if table == INVOICE_HEADERS:
            events = union_all(
                [events, _build_line_events(get_source_changes(store, INVOICE_ITEMS))]
            )
        changed_groups = events.groupBy("group_key").agg(
            *(count_if(col("event") == e).alias(e) for e in LINE_EVENTS)
        )

        stored = store.rows_with(
            table.name, table.group_key, changed_groups.select("group_key")
        )
        merged_rows = join_dimension(
            _merged(stored, changes, table), changed_groups, "group_key", "inner"
        )
        latest_row = newest(
            struct(
                "record_key",
                "idd",
                "target_id",
                is_corrected.alias("row_corrected"),
                "fetch_status",
            )
        )
        grouped = merged_rows.filter(store.settings.in_scope(table)).groupBy(
            "source_table", "group_key", *LINE_EVENTS
        )
        return (
            grouped.agg(
                latest_row.alias("last"), bool_or(is_pending()).alias("has_unit")
            )
            .filter((col("last.fetch_status") == SYNCED) & ~col("has_unit"))
            .select("source_table", "group_key", "last.*", *LINE_EVENTS)
            .drop("fetch_status")
            .filter(col("row_corrected") | (greatest(*LINE_EVENTS) > 0))
        )

    return union_all(map_in_parallel(store.spark, find_outdated, SYNCED_TABLES))


def _merged(stored: DataFrame, changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return the keys, change type and sync state of each row after the merge."""
    change_defaults = {
        "change_type": lit(UNCHANGED),
        "changed_columns": array().cast("array<string>"),
    }
    unchanged = stored.join(changes.select("idd"), "idd", "left_anti").withColumns(
        change_defaults
    )
    source_table, *keys = get_key_columns(table)
    return union_all(
        df.select(source_table, "idd", *keys, *change_defaults, *STATE_COLUMNS)
        for df in (unchanged, changes)
    )


def _build_line_events(changes: DataFrame) -> DataFrame:
    """Return one `event` for each line added to, removed from or corrected in an invoice (`group_key`)."""
    old_invoice_vid = when(col("before.is_delete").isNull(), col("before.invoice_vid"))
    new_invoice_vid = when(col("is_delete").isNull(), col("invoice_vid"))
    is_same_invoice = old_invoice_vid.eqNullSafe(new_invoice_vid)

    def build_event(name: str, invoice_vid: Column) -> Column:
        return build_struct({"group_key": invoice_vid, "event": name})

    events = map(
        build_event,
        LINE_EVENTS,
        [
            when(~is_same_invoice, new_invoice_vid),
            when(~is_same_invoice, old_invoice_vid),
            when(is_same_invoice, new_invoice_vid),
        ],
    )
    return changes.select(inline(array(*events))).dropna()
