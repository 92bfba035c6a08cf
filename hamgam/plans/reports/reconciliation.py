"""Reconcile CRM responses with the source tables to find possibly orphaned CRM records and missing deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, when

from hamgam.operators.answers import CREATE, DEAL, get_call_response, parse_responses
from hamgam.operators.joins import join_dimension, union_all
from hamgam.operators.versions import has_crm_id, is_pending
from hamgam.plans.sync.deals import (
    SALE_KEY,
    get_active_triggers,
    get_trigger_sales,
    unlinked,
)
from hamgam.plans.work import RECORD_KEY_COLUMNS, get_unconsumed_responses, union_tables
from hamgam.sources.store import Store
from hamgam.tables import (
    INVOICE_HEADERS,
    INVOICE_ITEMS,
    RECEIPTS,
    SERVICE_INVOICES,
    SYNCED,
    SYNCED_TABLE_NAMES,
)

# Maps each line item table to the table that holds its invoices.
INVOICE_TABLE_BY_ITEM_TABLE = {
    INVOICE_ITEMS: INVOICE_HEADERS,
    SERVICE_INVOICES: SERVICE_INVOICES,
}


def stray_crm_records(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the create calls that may have left an orphaned CRM record, one that no source row references.

    The `finding` is 'unrecorded id' if the CRM returned an ID that no row of the table holds,
    'no id' if it accepted the call without returning one, and 'timed out' if the outcome is unknown.
    Retrying such a record would create a duplicate. If it `is_pending`, the next run may still record the ID.
    """
    store = Store(spark, data_dir, state_dir)
    is_create = col("source_table").isin(*SYNCED_TABLE_NAMES) & (
        col("call_type") == CREATE
    )
    created_id = when(col("source_table") == RECEIPTS.name, col("income_id")).otherwise(
        col("returned_id")
    )
    finding = (
        when(col("created_id").isNotNull(), "unrecorded id")
        .when(col("ok") & col("business_error").isNull(), "no id")
        .when(
            col("status_code").isNull() & (col("net_error") == "timeout"), "timed out"
        )
    )
    create_calls = (
        parse_responses(store.table("api_responses").filter(is_create))
        .withColumn("created_id", created_id)
        .groupBy("response_id", *RECORD_KEY_COLUMNS, "created_id")
        .agg(F.max(finding).alias("finding"))
        .filter(col("finding").isNotNull())
    )
    source_df = union_tables(store, ["target_id", "fetch_status"])
    recorded_ids = (
        source_df.filter(has_crm_id())
        .select("source_table", col("target_id").alias("created_id"))
        .distinct()
    )
    pending_keys = (
        source_df.filter(is_pending())
        .select(*RECORD_KEY_COLUMNS, lit(True).alias("is_pending"))
        .distinct()
    )
    unmatched_df = join_dimension(
        create_calls, recorded_ids, ["source_table", "created_id"], "left_anti"
    )
    return (
        join_dimension(unmatched_df, pending_keys, RECORD_KEY_COLUMNS)
        .fillna(False)
        .select(*create_calls.columns, "is_pending")
    )


def missed_deals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return sales of active trigger products on synced invoices that have no deal in the link log.

    A failed deal never fails its invoice, so these are not reported anywhere else. The `cause` is
    'link missing' (fixed by `append_deal_links`), 'refused', 'no price' or 'never sent'.
    """
    store = Store(spark, data_dir, state_dir)
    sales = (
        get_trigger_sales(store, get_active_triggers(store))
        .groupBy("source_table", *SALE_KEY)
        .agg(
            min_by("product_id", "idd").alias("product_id"),
            bool_or("is_priced").alias("is_priced"),
        )
    )
    synced_invoices = union_all(
        store.table(invoice_table.name)
        .filter(col("fetch_status") == SYNCED)
        .select(lit(item_table.name).alias("source_table"), "invoice_vid")
        for item_table, invoice_table in INVOICE_TABLE_BY_ITEM_TABLE.items()
    )
    unlinked_sales = join_dimension(
        unlinked(sales, store),
        synced_invoices.distinct(),
        synced_invoices.columns,
        "left_semi",
    )

    deal_responses = get_unconsumed_responses(
        store, tuple(INVOICE_TABLE_BY_ITEM_TABLE), [DEAL], ["deal_id"]
    ).withColumnRenamed("record_key", "item_key")
    cause = (
        when(get_call_response(DEAL)["deal_id"].isNotNull(), "link missing")
        .when(get_call_response(DEAL).isNotNull(), "refused")
        .when(~col("is_priced"), "no price")
        .otherwise("never sent")
    )
    return join_dimension(
        unlinked_sales, deal_responses, ["source_table", "item_key"]
    ).select("source_table", *SALE_KEY, "product_id", cause.alias("cause"))
