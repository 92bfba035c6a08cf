"""Export failed and skipped rows to CSV for operator review."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, monotonically_increasing_id

from hamgam.operators.joins import union_all
from hamgam.operators.ordering import BLOCK_COLUMN, with_row_number_from_blocks
from hamgam.operators.versions import get_key_columns
from hamgam.session import map_in_parallel
from hamgam.sources.csv_export import read_csv, write_csv
from hamgam.sources.folders import materialize
from hamgam.sources.store import Store
from hamgam.tables import (
    PROBLEM_STATUSES,
    SYNCED_TABLE_NAMES,
    SourceTable,
    problem_status,
    synced_table,
)

logger = logging.getLogger(__name__)


def export_rows(
    store: Store, table: SourceTable, status: str, rows: DataFrame
) -> DataFrame:
    """Export the `rows` with the given status to `exports/<table>/<status>` and return them as read back from CSV.

    Rows are sorted from newest to oldest across the files, taken in file name order.
    """
    sorted_df = rows.filter(col("fetch_status") == status).orderBy(desc("idd"))
    export = store.dataset(f"exports/{table.name}/{status.lower()}").commit(
        lambda path: write_csv(sorted_df, path)
    )
    logger.info("The %s rows of %s are in %s", status, table.name, export.path)
    return read_csv(store.spark, [export.path], rows.schema)


def export_problem_records(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    tables: Sequence[str] = SYNCED_TABLE_NAMES,
    statuses: Sequence[str] = PROBLEM_STATUSES,
) -> DataFrame:
    """Export each table's failed and skipped rows to CSV and return each row's line number within its export."""
    selected_tables = dict.fromkeys(map(synced_table, tables))
    selected_statuses = dict.fromkeys(map(problem_status, statuses))
    store = Store(spark, data_dir, state_dir)

    def export_table(table: SourceTable) -> DataFrame:
        # Each sort scans its input twice, so materialize the small filtered subset first.
        problems_df = materialize(
            store.table(table.name).filter(col("fetch_status").isin(*selected_statuses))
        )
        return union_all(
            export_df.select(
                *get_key_columns(table),
                *("fetch_status", "idd", "fetch_message"),
                col("_metadata.file_name").alias(BLOCK_COLUMN),
                monotonically_increasing_id().alias("reading_order"),
            )
            for export_df in map_in_parallel(
                spark,
                partial(export_rows, store, table, rows=problems_df),
                selected_statuses,
            )
        )

    all_exports_df = union_all(map_in_parallel(spark, export_table, selected_tables))
    return with_row_number_from_blocks(
        all_exports_df,
        ["source_table", "fetch_status"],
        ["reading_order"],
        "line_number",
    ).select(
        "source_table",
        "fetch_status",
        "idd",
        "record_key",
        "fetch_message",
        "line_number",
    )
