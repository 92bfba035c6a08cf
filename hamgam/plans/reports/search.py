"""Substring search over the tables and the product list."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from hamgam.errors import InvalidRequestError
from hamgam.functions.text import ascii_lower
from hamgam.operators.joins import union_all
from hamgam.operators.paging import PageRange, paginate
from hamgam.operators.predicates import contains_pattern
from hamgam.operators.versions import has_crm_id, get_latest_records
from hamgam.session import create_literal_df
from hamgam.sources.store import Store

PAGE_SIZE = 20

# Allowlist of the tables and columns that users may search.
SEARCHABLE_COLUMNS = {
    "memberships": "person_vid member_vid first_name last_name national_code mobile fetch_status recognition_method",
    "services": "service_vid title product_code service_group fetch_status",
    "invoice_headers": "invoice_vid person_ref creator_vid organization_vid title fetch_status",
    "invoice_items": "item_vid invoice_vid product_vid title fetch_status",
    "service_invoices": "invoice_vid person_ref product_vid creator_vid title service_title fetch_status",
    "receipts": "receipt_vid person_ref full_name pay_method bank_name cheque_number fetch_status",
    "sync_log": "job_id run_status message details",
    "id_mappings": "map_type source_id source_name target_value",
}


class Search(NamedTuple):
    table: str
    column: str
    pattern: str


SAVED_SEARCHES = (
    Search("memberships", "mobile", "1_4"),
    Search("services", "title", "zu"),
    Search("services", "product_code", "10"),
    Search("invoice_items", "product_vid", "A%-4F"),
    Search("receipts", "pay_method", "چک"),
    Search("sync_log", "details", "API Error (5"),
    Search("id_mappings", "map_type", "Unit"),
)
SAVED_PRODUCT_SEARCHES = ("", "vor")


def get_searchable_tables() -> list[str]:
    return sorted(SEARCHABLE_COLUMNS)


def get_searchable_columns(table: str) -> list[str]:
    if table not in SEARCHABLE_COLUMNS:
        raise InvalidRequestError(
            f"Table {table!r} can't be searched; choose from {get_searchable_tables()}"
        )
    return sorted(SEARCHABLE_COLUMNS[table].split())


def find_matching_rows(
    store: Store, search: Search, literal: bool = False, ignore_case: bool = False
) -> DataFrame:
    """Return the full rows matching a search. Empty patterns and searches outside the allowlist are rejected.

    A log entry also matches on its items' details, in which case `details` comes from one matching item.
    """
    table, column, pattern = search
    if column not in (allowed_columns := get_searchable_columns(table)):
        raise InvalidRequestError(
            f"Column {column!r} of {table} can't be searched; choose from {allowed_columns}"
        )
    if not pattern:
        raise InvalidRequestError("A search needs a pattern")
    df = store.table(table)
    predicate = contains_pattern(column, pattern, literal, ignore_case)
    if (table, column) == ("sync_log", "details"):
        items = (
            store.table("sync_log_details")
            .filter(predicate)
            .groupBy("log_id")
            .agg(F.min("details").alias("item"))
        )
        df = (
            df.join(items, "log_id", "left")
            .withColumn("details", coalesce("item", "details"))
            .drop("item")
        )
    return df.filter(predicate)


def list_searchable_columns(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the searchable tables and columns in sorted order."""
    rows = [
        {"source_table": table, "column_names": get_searchable_columns(table)}
        for table in get_searchable_tables()
    ]
    return create_literal_df(
        spark, rows, "source_table string, column_names array<string>"
    )


def search_table(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    table: str,
    column: str,
    pattern: str,
    literal: bool = False,
    ignore_case: bool = False,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of search results with all of the table's columns, ordered by row ID."""
    matched_df = find_matching_rows(
        Store(spark, data_dir, state_dir),
        Search(table, column, pattern),
        literal,
        ignore_case,
    )
    return paginate(
        matched_df, [], matched_df.columns[:1], PageRange(page_size, page, page)
    )


def explorer_search(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    searches: Sequence[Search] = SAVED_SEARCHES,
    literal: bool = False,
    first_page: int = 1,
    last_page: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return paginated results for each search, ordered by row ID, with totals.

    Unless `literal` is set, '_' in a pattern matches any single character and '%' any sequence of characters.
    """
    store = Store(spark, data_dir, state_dir)

    def run_search(index: int, search: Search) -> DataFrame:
        matched_df = find_matching_rows(store, search, literal)
        return matched_df.select(
            lit(index).alias("search"),
            lit(search.table).alias("source_table"),
            lit(search.column).alias("column_name"),
            col(matched_df.columns[0]).alias("row_id"),
            col(search.column).cast("string").alias("cell_text"),
        )

    results_df = union_all(
        run_search(index, Search(*search)) for index, search in enumerate(searches)
    )
    return paginate(
        results_df, ["search"], ["row_id"], PageRange(page_size, first_page, last_page)
    ).select(
        "source_table", "column_name", "row_id", "cell_text", "page", "total", "pages"
    )


def product_search(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    texts: Sequence[str] = SAVED_PRODUCT_SEARCHES,
    first_page: int = 1,
    last_page: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate the CRM products whose title contains each search text, ignoring ASCII case, and flag deal triggers.

    An empty string matches all products. Each product's attributes come from the latest service row with its ID.
    """
    store = Store(spark, data_dir, state_dir)
    versions = (
        store.table("services")
        .filter(has_crm_id())
        .withColumnRenamed("target_id", "product_id")
    )
    products = get_latest_records(
        versions.select("product_id", "idd", "title", "service_group"), "product_id"
    )
    search_text = col("search_text")
    matched_df = products.withColumn(
        "search_text", explode(lit(list(dict.fromkeys(texts))))
    ).filter(
        (search_text == "") | ascii_lower("title").contains(ascii_lower(search_text))
    )
    triggers = store.table("deal_triggers").select(
        "product_id", lit(True).alias("is_trigger")
    )
    return (
        paginate(
            matched_df,
            ["search_text"],
            ["product_id"],
            PageRange(page_size, first_page, last_page),
        )
        .join(triggers, "product_id", "left")
        .fillna(False, ["is_trigger"])
        .withColumnRenamed("service_group", "category")
        .select(
            "search_text",
            "product_id",
            "title",
            "category",
            "is_trigger",
            "page",
            "total",
            "pages",
        )
    )
