"""Record-level reports: open work units, the next batch, latest versions and filtered queries."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, desc, lit

from hamgam.functions.text import null_if_zero
from hamgam.operators.joins import union_all
from hamgam.operators.predicates import Not, query_rows, find_latest_record
from hamgam.operators.versions import (
    DEFAULT_BATCH_SIZE,
    has_crm_id,
    get_key_columns,
    get_latest_records,
    select_next_batch,
    sync_action,
)
from hamgam.plans.work import GROUP_KEY_COLUMNS, get_open_units
from hamgam.session import map_in_parallel
from hamgam.sources.store import Store
from hamgam.tables import (
    INVOICE_HEADERS,
    INVOICE_ITEMS,
    MEMBERSHIPS,
    RECEIPTS,
    SERVICES,
    SOURCE_TABLES,
    SYNCED_TABLES,
    SourceTable,
    source_table,
)


class RecordQuery(NamedTuple):
    """A named query with `conditions` in `build_predicate` format; `newest` limits it to the latest N rows."""

    name: str
    table: SourceTable
    conditions: dict[str, object]
    newest: int | None = None


SAVED_QUERIES = (
    RecordQuery(
        "live_lines",
        INVOICE_ITEMS,
        {"is_delete": False, "unit_ref": [2, 3], "product_type": Not(1)},
    ),
    RecordQuery(
        "deleted_receipts", RECEIPTS, {"is_delete": True, "fetch_status": None}
    ),
    RecordQuery(
        "last_failures", INVOICE_HEADERS, {"fetch_status": "FAILED"}, newest=100
    ),
    RecordQuery("no_types", SERVICES, {"product_type": []}),
    RecordQuery(
        "unsynced_members", MEMBERSHIPS, {"gender": 1, "fetch_status": Not("SYNCED")}
    ),
)


def work_units(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return all open work units: each group's latest pending row, and whether it creates or updates a CRM record."""
    store = Store(spark, data_dir, state_dir)
    units = union_all(get_open_units(store, table) for table in SYNCED_TABLES)
    return units.select(
        *GROUP_KEY_COLUMNS,
        "idd",
        "record_key",
        "known_id",
        sync_action().alias("sync_action"),
        "versions",
    )


def next_work_batch(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Return the rows of the groups a throttled run would process from each table, flagging each group's work unit."""
    store = Store(spark, data_dir, state_dir)

    def get_batch(table: SourceTable) -> DataFrame:
        batch_df = select_next_batch(
            store.table(table.name),
            table.group_key,
            store.settings.in_scope(table),
            batch_size,
        )
        return batch_df.select(
            *get_key_columns(table),
            col("slot").cast("int"),
            "idd",
            "fetch_status",
            "is_unit",
        )

    return union_all(map(get_batch, SYNCED_TABLES)).drop("record_key")


def latest_records(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each record to `current/<table>`, and return one summary row per record.

    `hides_id` flags records for which dependency lookups find no CRM ID although an older version has one.
    """
    store = Store(spark, data_dir, state_dir)

    def write_snapshot(table: SourceTable) -> DataFrame:
        latest_df = get_latest_records(
            store.table(table.name),
            table.record_key,
            versions=count("*"),
            had_id=bool_or(has_crm_id()),
        )
        snapshot_df = latest_df.withColumn(
            "hides_id", null_if_zero("target_id").isNull() & col("had_id")
        ).drop("had_id")
        stored_df = store.dataset(f"current/{table.name}").replace(snapshot_df)
        return stored_df.select(
            *get_key_columns(table),
            "idd",
            "target_id",
            "fetch_status",
            "versions",
            "hides_id",
        )

    return union_all(map_in_parallel(spark, write_snapshot, SOURCE_TABLES)).drop(
        "group_key"
    )


def filtered_record_fetch(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    fetches: Sequence[RecordQuery] = SAVED_QUERIES,
) -> DataFrame:
    """Return the rows matching each saved query. Predicates are pushed down to the scan."""
    store = Store(spark, data_dir, state_dir)

    def run_query(query: RecordQuery) -> DataFrame:
        order_by = [] if query.newest is None else [desc("idd")]
        matched_df = query_rows(
            store.table(query.table.name), query.conditions, order_by, query.newest
        )
        return matched_df.select(lit(query.name), "idd", query.table.record_key).toDF(
            "fetch_name", "idd", "record_key"
        )

    return union_all(map(run_query, fetches))


def find_record(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    table: str,
    key: str,
    history: bool = False,
) -> DataFrame:
    """Return the latest version of a record, or all its versions (newest first) if `history` is set."""
    df = Store(spark, data_dir, state_dir).table(source_table(table).name)
    key_filter = {source_table(table).record_key: key}
    return (
        query_rows(df, key_filter, [desc("idd")])
        if history
        else find_latest_record(df, key_filter)
    )
