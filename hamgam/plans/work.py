"""Load the inputs shared by jobs and reports: pending work units and their CRM responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from hamgam.errors import InvalidRequestError
from hamgam.operators.answers import (
    response_column_name,
    get_call_response,
    pivot_responses,
    parse_responses,
)
from hamgam.operators.bloom import BlockedBloom
from hamgam.operators.dependencies import filter_active_lines
from hamgam.operators.focus import NO_FOCUS, Focus
from hamgam.operators.joins import join_dimension, union_all
from hamgam.operators.predicates import flag_is_unset
from hamgam.operators.versions import (
    is_pending,
    get_key_columns,
    select_next_batch,
    units,
)
from hamgam.sources.datasets import Dataset
from hamgam.sources.folders import materialize
from hamgam.sources.schemas import LONG, SCHEMAS, STRING, build_schema
from hamgam.sources.store import Store
from hamgam.tables import (
    INVOICE_HEADERS,
    MONEY_TABLES,
    SYNCED_TABLES,
    SourceTable,
    names,
)

RECORD_KEY_COLUMNS = ["source_table", "record_key"]
GROUP_KEY_COLUMNS = ["source_table", "group_key"]

# Response logs: one keyed by record, the other by record and version.
RECORD_RESPONSE_LOG = "api_responses"
VERSION_RESPONSE_LOG = "next_responses"

CONSUMED_RESPONSE_SCHEMA = build_schema(
    source_table=STRING, spent_key=STRING, spent_through=LONG
)
IN_FLIGHT_SCHEMA = build_schema(
    group_key=STRING,
    record_key=STRING,
    idd=LONG,
    call_type=STRING,
    inherited_id=LONG,
    after_response_id=LONG,
    sent_through=LONG,
)
HOLD_BACK_OPTIONS = ("deleted", "skipped")


@dataclass(frozen=True)
class WorkSelection:
    """The subset of pending work that a run processes; all of it by default.

    `batch_size` limits the run to that many groups. `hold_back` lists the pending rows to
    exclude: "deleted" invoices and receipts, or "skipped" rows such as flagged duplicates.
    """

    batch_size: int | None = None
    hold_back: Sequence[str] = ()

    def __post_init__(self):
        if unknown_options := sorted(set(self.hold_back) - set(HOLD_BACK_OPTIONS)):
            raise InvalidRequestError(
                f"{unknown_options} can't be held back; choose from {HOLD_BACK_OPTIONS}"
            )

    def pending(self, table: SourceTable) -> Column:
        condition = (
            col("fetch_status").isNull()
            if "skipped" in self.hold_back
            else is_pending()
        )
        if "deleted" in self.hold_back and table in MONEY_TABLES:
            condition &= flag_is_unset("is_delete", count_false=True)
        return condition


ALL_WORK = WorkSelection()


def union_tables(
    store: Store,
    columns: Sequence[str],
    tables: tuple[SourceTable, ...] = SYNCED_TABLES,
) -> DataFrame:
    """Union all rows of the given tables, using common key column names."""
    return union_all(
        store.table(table.name).select(*get_key_columns(table), *columns)
        for table in tables
    )


def build_pending_focus(store: Store, table: SourceTable) -> Focus:
    """Build a `Focus` on the records, persons and products referenced by pending rows, usually few in a nightly run."""
    if not store.is_large(table.name):
        return NO_FOCUS
    pending = store.table(table.name).filter(
        store.settings.in_scope(table) & is_pending()
    )
    foreign_keys = [
        column
        for column in ("person_ref", "product_vid")
        if column in SCHEMAS[table.name].names
    ]
    return Focus.on(
        pending.select(*get_key_columns(table), *foreign_keys).drop("source_table")
    )


def get_open_units(
    store: Store,
    table: SourceTable,
    extra_columns: Sequence[str] = (),
    selection: WorkSelection = ALL_WORK,
    focus: Focus = NO_FOCUS,
    overtaking: bool = False,
) -> DataFrame:
    """Return a table's open work units from its configured start point onward.

    A group with requests in flight keeps its current unit. Unless `overtaking` is set, later
    versions wait until that unit is finalized; otherwise they would consume its response or
    create a duplicate record.
    """
    rows = store.table(table.name)
    in_scope = store.settings.in_scope(table)
    pending_filter = selection.pending(table)
    if selection.batch_size is None:
        rows = focus.narrow(rows, table.group_key, "group_key")
    if (
        not overtaking
        and (in_flight_dataset := get_in_flight_dataset(store, table)).current()
    ):
        watermarks = in_flight_dataset.read(IN_FLIGHT_SCHEMA).select(
            col("group_key").alias(table.group_key), "sent_through"
        )
        rows = join_dimension(rows, watermarks, table.group_key).filter(
            col("idd") <= coalesce("sent_through", "idd")
        )
    if selection.batch_size is None:
        return units(rows.filter(in_scope), table, extra_columns, pending_filter)
    return units(
        select_next_batch(
            rows, table.group_key, in_scope, selection.batch_size, pending_filter
        ),
        table,
        extra_columns,
        pending_filter,
    )


def get_open_invoice_keys(store: Store) -> DataFrame:
    """Return the `invoice_vid` of each open store invoice, reading only pending headers."""
    is_open = store.settings.in_scope(INVOICE_HEADERS) & is_pending()
    return (
        store.table(INVOICE_HEADERS.name)
        .filter(is_open)
        .select("invoice_vid")
        .distinct()
    )


def get_open_lines(store: Store, invoices: DataFrame | None = None) -> DataFrame:
    """Return the active lines of open store invoices, or of those in the single-column `invoices` DataFrame."""
    invoice_keys = (
        get_open_invoice_keys(store)
        if invoices is None
        else invoices.toDF("invoice_vid")
    )
    return join_dimension(
        filter_active_lines(store.table("invoice_items")),
        invoice_keys,
        "invoice_vid",
        "left_semi",
    )


def get_lines_in_focus(store: Store, focus: Focus) -> DataFrame:
    """Return a superset of the lines of the open store invoices in `focus`.

    A large table is never shuffled, regardless of the number of invoices.
    """
    lines = filter_active_lines(store.table("invoice_items"))
    if focus.has("group_key"):
        return focus.narrow(lines, "invoice_vid", "group_key")
    if not store.is_large("invoice_items"):
        return get_open_lines(store)
    key_hash = xxhash64("invoice_vid")
    return BlockedBloom.of(
        materialize(get_open_invoice_keys(store)), key_hash
    ).possible_hits(lines, key_hash)


def get_in_flight_dataset(store: Store, table: SourceTable) -> Dataset:
    """Return the dataset of waiting units. For a sent unit, `sent_through` is its group's latest id at send time."""
    return store.dataset(f"in_flight/{table.name}")


def get_consumed_responses_dataset(
    store: Store, table: SourceTable, log: str = RECORD_RESPONSE_LOG
) -> Dataset:
    """Return the dataset of consumed offsets: the last response in `log` that each run used to finalize each record."""
    return store.dataset(
        f"spent_answers/{table.name}"
        if log == RECORD_RESPONSE_LOG
        else f"spent_answers/{log}/{table.name}"
    )


def read_responses(
    store: Store,
    tables: tuple[SourceTable, ...],
    focus: Focus,
    log: str = RECORD_RESPONSE_LOG,
) -> DataFrame:
    """Read the raw responses for the given tables, filtered to the records in `focus`."""
    responses = focus.narrow(store.rows_about(log, tables), "record_key", "record_key")
    # Spark drops constants from sort and shuffle keys, so one table's responses join its units without an extra shuffle.
    return (
        responses.withColumn("source_table", lit(tables[0].name))
        if len(tables) == 1
        else responses
    )


def with_consumed_offsets(
    responses: DataFrame,
    store: Store,
    tables: tuple[SourceTable, ...],
    focus: Focus,
    log: str = RECORD_RESPONSE_LOG,
) -> DataFrame:
    """Add `after_response_id`, the last response used to finalize each record, to the output of `pivot_responses`."""
    offset_dfs = [
        dataset.read(CONSUMED_RESPONSE_SCHEMA)
        for table in tables
        if (dataset := get_consumed_responses_dataset(store, table, log)).current()
    ]
    if not offset_dfs:
        return responses.withColumn("after_response_id", lit(None).cast("bigint"))
    offsets = focus.narrow(union_all(offset_dfs), "spent_key", "record_key")
    latest_offsets = offsets.groupBy("source_table", "spent_key").max("spent_through")
    return responses.join(
        latest_offsets.toDF(*RECORD_KEY_COLUMNS, "after_response_id"),
        RECORD_KEY_COLUMNS,
        "left",
    )


def drop_consumed_responses(
    responses: DataFrame, call_types: Sequence[str]
) -> DataFrame:
    """Set responses at or before `after_response_id` to null."""

    def null_if_consumed(call_type: str) -> Column:
        is_consumed = get_call_response(call_type)["response_id"] <= col(
            "after_response_id"
        )
        return when(~is_consumed.eqNullSafe(True), get_call_response(call_type))

    return responses.withColumns(
        {
            response_column_name(call_type): null_if_consumed(call_type)
            for call_type in call_types
        }
    )


def get_unconsumed_responses(
    store: Store,
    tables: tuple[SourceTable, ...],
    call_types: Sequence[str],
    fields: Sequence[str] = (),
    focus: Focus = NO_FOCUS,
    log: str = RECORD_RESPONSE_LOG,
) -> DataFrame:
    """Return the tables' pivoted responses that no earlier run has consumed.

    A response is consumed once it finalizes a unit. Otherwise a retry or the record's next version would appear
    to have a response without ever being sent. `after_response_id` is the record's last consumed response.
    """
    responses = pivot_responses(
        parse_responses(read_responses(store, tables, focus, log)), call_types, fields
    )
    return drop_consumed_responses(
        with_consumed_offsets(responses, store, tables, focus, log), call_types
    )


def join_responses(
    rows: DataFrame, responses: DataFrame, table: SourceTable
) -> DataFrame:
    """Left join `responses` to `rows` on `record_key`."""
    if table.record_key == table.group_key:
        # There is one unit per key, and the rows are already partitioned by the join key.
        return rows.join(responses.drop("source_table"), "record_key", "left")
    return join_dimension(rows, responses.drop("source_table"), "record_key")


def with_responses(
    rows: DataFrame,
    store: Store,
    table: SourceTable,
    call_types: Sequence[str],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Add the unconsumed responses for each row's `record_key`."""
    return join_responses(
        rows, get_unconsumed_responses(store, (table,), call_types, fields), table
    )
