"""Pre-run reports on unmet dependencies, retry candidates and work units that are risky to sync."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from hamgam.functions.text import null_if_zero
from hamgam.operators.dependencies import (
    require_line_product,
    filter_active_lines,
    needs_contact,
    require_lines,
    require_product,
    with_contact_id,
    with_line_verdict,
    with_product_id,
)
from hamgam.operators.joins import union_all
from hamgam.operators.verdicts import coalesce_rules
from hamgam.operators.versions import has_crm_id, is_pending, newest, units
from hamgam.plans.work import (
    GROUP_KEY_COLUMNS,
    RECORD_KEY_COLUMNS,
    get_open_lines,
    get_open_units,
)
from hamgam.sources.store import Store
from hamgam.tables import (
    FAILED,
    INVOICE_HEADERS,
    MEMBERSHIPS,
    MONEY_TABLES,
    RECEIPTS,
    SERVICE_INVOICES,
    SERVICES,
    SKIPPED,
    SYNCED_TABLES,
    SourceTable,
)

# Maps the message prefix of each transient failure to its cause.
TRANSIENT_FAILURES = {
    "Dependency not met": "dependency",
    "Invoice has no items": "lines",
    "API Error (5": "server",
}
DUPLICATE_MESSAGE_PREFIX = "Skipped: Marked as a duplicate"


def get_reference_columns(table: SourceTable) -> list[str]:
    """Return the columns of an invoice or receipt table that directly reference a person or product."""
    return (
        ["person_ref", "product_vid"] if table == SERVICE_INVOICES else ["person_ref"]
    )


def with_dependency_verdict(
    store: Store, table: SourceTable, records: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add `obstacle`, the verdict for each record's first unmet dependency, using the same rules as the sync jobs."""
    person_key = store.settings.person_key(table)
    services = store.table("services")
    rules = [needs_contact(table, person_key)]
    if table == INVOICE_HEADERS:
        records = with_line_verdict(
            records, with_product_id(lines, services), require_line_product()
        )
        rules = [require_lines(), *rules, col("line_verdict")]
    elif table == SERVICE_INVOICES:
        records = with_product_id(records, services)
        rules.append(require_product())
    return with_contact_id(records, store.table("memberships"), person_key).withColumn(
        "obstacle", coalesce_rules(*rules)
    )


def dependency_errors(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the error for each open invoice or receipt that would fail on missing lines, contact or product."""
    store = Store(spark, data_dir, state_dir)
    lines = get_open_lines(store)

    def find_errors(table: SourceTable) -> DataFrame:
        checked_df = with_dependency_verdict(
            store,
            table,
            get_open_units(store, table, get_reference_columns(table)),
            lines,
        )
        return checked_df.filter(col("obstacle").isNotNull()).select(
            *RECORD_KEY_COLUMNS, "obstacle.message"
        )

    return union_all(map(find_errors, MONEY_TABLES))


def retry_candidates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the invoices and receipts that had a transient failure and whose dependencies are now met."""
    store = Store(spark, data_dir, state_dir)
    causes = (
        when(col("fetch_message").startswith(prefix), cause)
        for prefix, cause in TRANSIENT_FAILURES.items()
    )
    cause = when(col("fetch_status") == FAILED, coalesce(*causes))
    is_transient = col("cause").isNotNull()

    def read_in_scope(table: SourceTable) -> DataFrame:
        return (
            store.table(table.name)
            .filter(store.settings.in_scope(table))
            .withColumn("cause", cause)
        )

    lines = get_open_lines(
        store,
        read_in_scope(INVOICE_HEADERS)
        .filter(is_transient)
        .select("invoice_vid")
        .distinct(),
    )

    def find_candidates(table: SourceTable) -> DataFrame:
        latest_failures = units(
            read_in_scope(table),
            table,
            [*get_reference_columns(table), "cause"],
            pending=is_transient,
        )
        checked_df = with_dependency_verdict(
            store, table, latest_failures.filter(col("idd") == col("newest_idd")), lines
        )
        return checked_df.filter(col("obstacle").isNull()).select(
            *RECORD_KEY_COLUMNS, "idd", "cause"
        )

    return union_all(map(find_candidates, MONEY_TABLES))


def blocking_dependencies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the members and services that block open invoices and receipts, with the blocked count and cause.

    The cause is 'unknown' if the source has no such record, 'hidden' if the latest version lacks
    the CRM ID that an older one has, and otherwise 'unsynced'.
    """
    store = Store(spark, data_dir, state_dir)
    join_keys = ["key_column", "key_value"]

    def build_key_struct(key_column: str, value_column: str) -> Column:
        return struct(
            lit(key_column).alias("key_column"), col(value_column).alias("key_value")
        )

    def get_references(table: SourceTable) -> DataFrame:
        lookup_keys = {
            "person_ref": store.settings.person_key(table),
            "product_vid": SERVICES.record_key,
        }
        key_structs = array(
            *(
                build_key_struct(lookup_keys[column], column)
                for column in get_reference_columns(table)
            )
        )
        return get_open_units(store, table, get_reference_columns(table)).select(
            inline(key_structs)
        )

    def get_versions_by_key(table: SourceTable, key_column: str) -> DataFrame:
        df = store.table(table.name).withColumn(
            "key", build_key_struct(key_column, key_column)
        )
        return df.select("key.*", "idd", "target_id", "fetch_status")

    line_products = (
        get_open_lines(store).select("invoice_vid", "product_vid").distinct()
    )
    line_references = line_products.select(
        build_key_struct(SERVICES.record_key, "product_vid").alias("key")
    ).select("key.*")
    references = union_all(
        [*map(get_references, MONEY_TABLES), line_references]
    ).dropna()
    reference_counts = references.groupBy(*join_keys).agg(
        count("*").alias("blocked_units")
    )

    person_keys = sorted({store.settings.person_key(table) for table in MONEY_TABLES})
    member_versions = (
        get_versions_by_key(MEMBERSHIPS, column) for column in person_keys
    )
    records = (
        union_all(
            [get_versions_by_key(SERVICES, SERVICES.record_key), *member_versions]
        )
        .groupBy(*join_keys)
        .agg(
            newest("target_id").alias("target_id"),
            newest("fetch_status").alias("newest_status"),
            when(bool_or(has_crm_id()), "hidden").otherwise("unsynced").alias("cause"),
        )
    )
    blockers = reference_counts.join(records, join_keys, "left").filter(
        null_if_zero("target_id").isNull()
    )
    return blockers.fillna("unknown", ["cause"]).select(
        *join_keys, "blocked_units", "cause", "newest_status"
    )


def risky_units(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return open work units that would be synced despite suspect data, one row per unit and risk.

    A unit is flagged if it is older than its group's latest row, is deleted, would book an income
    twice, is marked as a duplicate member, or has duplicate lines.
    """
    store = Store(spark, data_dir, state_dir)
    duplicate_line_invoices = (
        filter_active_lines(store.table("invoice_items"))
        .filter(col("item_vid").isNotNull())
        .groupBy(col("invoice_vid").alias("group_key"), "item_vid")
        .agg((count("*") > 1).alias("repeats_a_line"))
        .filter("repeats_a_line")
        .drop("item_vid")
        .distinct()
    )

    def find_risks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        checks = {"stale": col("newest_idd") > col("idd")} | checks
        risk_column = explode(
            array(*(when(condition, risk) for risk, condition in checks.items()))
        )
        return df.select(*GROUP_KEY_COLUMNS, risk_column.alias("risk"), "idd").filter(
            col("risk").isNotNull()
        )

    deleted_check = {"deleted": col("is_delete")}
    is_duplicate = (col("fetch_status") == SKIPPED) & col("fetch_message").startswith(
        DUPLICATE_MESSAGE_PREFIX
    )
    headers = get_open_units(store, INVOICE_HEADERS, ["is_delete"]).join(
        duplicate_line_invoices, "group_key", "left"
    )
    return union_all(
        [
            find_risks(
                get_open_units(store, MEMBERSHIPS, ["fetch_status", "fetch_message"]),
                {"duplicate": is_duplicate},
            ),
            find_risks(get_open_units(store, SERVICES), {}),
            find_risks(
                headers, deleted_check | {"repeated line": col("repeats_a_line")}
            ),
            find_risks(
                get_open_units(store, SERVICE_INVOICES, ["is_delete"]), deleted_check
            ),
            find_risks(
                get_open_units(store, RECEIPTS, ["is_delete"]),
                deleted_check | {"second income": isnotnull("known_id")},
            ),
        ]
    )


def start_point_report(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Report whether each table's start point is active, and how many rows and entire pending groups it excludes."""
    store = Store(spark, data_dir, state_dir)
    settings = store.settings

    def summarize_start_point(table: SourceTable) -> DataFrame:
        if settings.start_point(table) is not None:
            setting_status = "active"
        else:
            setting_status = "invalid" if settings.start_point_text(table) else "unset"
        is_below_start = ~settings.in_scope(table)
        # Non-pending rows only need counting, so a null key lets partial aggregation combine them before the shuffle.
        groups = (
            store.table(table.name)
            .groupBy(when(is_pending(), col(table.group_key)).alias("pending_group"))
            .agg(
                count_if(is_below_start).alias("below"),
                count_if(is_below_start & is_pending()).alias("pending_below"),
                bool_or(~is_below_start).alias("is_open"),
            )
        )
        return groups.agg(
            lit(table.name).alias("source_table"),
            lit(setting_status).alias("setting"),
            F.sum("below").alias("rows_below"),
            F.sum("pending_below").alias("pending_below"),
            count_if(isnotnull("pending_group") & col("is_open")).alias("open_groups"),
            count_if(isnotnull("pending_group") & ~col("is_open")).alias("lost_groups"),
        )

    return union_all(map(summarize_start_point, SYNCED_TABLES)).fillna(0)
