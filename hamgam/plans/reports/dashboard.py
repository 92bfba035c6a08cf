"""Operator dashboard: sync progress and failures per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    regexp_replace,
    when,
)

from hamgam.operators.joins import union_all
from hamgam.operators.ordering import with_row_number
from hamgam.operators.paging import PageRange, paginate
from hamgam.operators.versions import newest
from hamgam.plans.work import union_tables
from hamgam.sources.store import Store
from hamgam.tables import (
    FAILED,
    PROBLEM_STATUSES,
    SKIPPED,
    SUPERSEDED,
    SYNCED,
    SYNCED_TABLE_NAMES,
    SYNCED_TABLES,
    SourceTable,
    problem_status,
    synced_table,
)

PAGE_SIZE = 15
PROBLEM_GROUP_COLUMNS = ["source_table", "fetch_status"]
QUOTED_VALUE_PATTERN = "'[^']*'"


def get_problem_rows(
    store: Store,
    tables: Sequence[str] = SYNCED_TABLE_NAMES,
    statuses: Sequence[str] = PROBLEM_STATUSES,
) -> DataFrame:
    """Return all failed or skipped rows of synced tables. Other tables and statuses are rejected."""
    validated_statuses = [problem_status(status) for status in statuses]
    rows = union_tables(
        store,
        ["idd", "fetch_status", "fetch_message"],
        tuple(map(synced_table, tables)),
    )
    return rows.filter(col("fetch_status").isin(validated_statuses))


def sync_status_dashboard(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count each table's records by the status of their latest row, along with its superseded rows.

    Rows with a null key count as one extra record under their status, but are excluded from the total.
    """
    store = Store(spark, data_dir, state_dir)
    status = col("fetch_status")
    statuses = {"synced": SYNCED, "pending": None, "failed": FAILED, "skipped": SKIPPED}
    # Encode the status as a fixed-width integer so that Spark can use hash rather than sort aggregation.
    status_code = coalesce(
        *(
            when(status.eqNullSafe(value), code)
            for code, value in enumerate(statuses.values())
        )
    )

    def count_by_status(table: SourceTable) -> DataFrame:
        groups = (
            store.table(table.name)
            .groupBy(table.group_key)
            .agg(
                newest(status_code).alias("status_number"),
                count_if(status == SUPERSEDED).alias("superseded"),
            )
        )
        return groups.agg(
            lit(table.name).alias("source_table"),
            count(table.group_key).alias("total"),
            *(
                count_if(col("status_number") == code).alias(name)
                for code, name in enumerate(statuses)
            ),
            coalesce(F.sum("superseded"), lit(0)).alias("superseded"),
        )

    return union_all(map(count_by_status, SYNCED_TABLES))


def problem_record_pages(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    tables: Sequence[str] = SYNCED_TABLE_NAMES,
    statuses: Sequence[str] = PROBLEM_STATUSES,
    first_page: int = 1,
    last_page: int = 2,
    page_size: int = PAGE_SIZE,
    before_idd: int | None = None,
) -> DataFrame:
    """Paginate failed and skipped rows per table and status, newest first, with the total count of each list.

    For deep pagination, pass the last `idd` seen as the `before_idd` cursor: only lower ids are then listed.
    """
    rows = get_problem_rows(Store(spark, data_dir, state_dir), tables, statuses)
    if before_idd is not None:
        rows = rows.filter(col("idd") < before_idd)
    return paginate(
        rows,
        PROBLEM_GROUP_COLUMNS,
        [desc("idd")],
        PageRange(page_size, first_page, last_page),
    ).select(
        *PROBLEM_GROUP_COLUMNS,
        "idd",
        "record_key",
        "fetch_message",
        "list_number",
        "page",
        "total",
        "pages",
    )


def failure_reason_ranking(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rank failure and skip reasons by descending frequency within each table and status.

    A reason is a message with its quoted values masked, so that similar failures are grouped together.
    """
    reason = regexp_replace(
        coalesce("fetch_message", lit("")), QUOTED_VALUE_PATTERN, "?"
    )
    reason_counts = (
        get_problem_rows(Store(spark, data_dir, state_dir))
        .groupBy(*PROBLEM_GROUP_COLUMNS, reason.alias("reason"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_key").alias("records"),
            F.max("idd").alias("newest_idd"),
        )
    )
    return with_row_number(
        reason_counts,
        PROBLEM_GROUP_COLUMNS,
        [desc("row_count"), "reason"],
        "reason_rank",
    )
