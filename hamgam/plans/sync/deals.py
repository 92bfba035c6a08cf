"""Create one CRM sales deal for each invoice line that sells a trigger product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hamgam.functions.json_values import to_json_object
from hamgam.functions.money import multiply_price
from hamgam.functions.text import null_if_empty, format_message
from hamgam.operators.answers import DEAL, get_call_response
from hamgam.operators.dependencies import filter_active_lines
from hamgam.operators.focus import NO_FOCUS, Focus
from hamgam.operators.joins import join_dimension, union_all, generate_surrogate_id
from hamgam.operators.ordering import with_row_number
from hamgam.operators.versions import get_latest_records, get_stored_ids
from hamgam.plans.sync.outboxes import enqueue_requests
from hamgam.plans.sync.replies import get_response_matcher
from hamgam.session import run_in_parallel
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import ApiCall, to_outbox_requests
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_ITEMS, SERVICE_INVOICES, SourceTable

DEAL_CALL = ApiCall(DEAL, "POST", "Negotiation/AddNew")
SALE_KEY = ["invoice_vid", "item_key"]
DEAL_ID_COLUMNS = ["funnel_level_id", "contact_id", "product_id", "owner_id"]
DEAL_COLUMNS = [*SALE_KEY, "title", "amount", *DEAL_ID_COLUMNS, "deal_id"]

# Deal text templates, and default titles for an untitled line ("unknown") and an untitled invoice ("services").
TITLE_TEMPLATE = "فرصت فروش برای محصول: {} - از فاکتور شماره: {}"
DESCRIPTION_TEMPLATE = "Automatically generated from source invoice VID: {}"
UNTITLED_ITEM = "نامشخص"
UNTITLED_INVOICE = "خدمات"
# List fields that the CRM requires in a deal payload but that have no source data.
EMPTY_LIST_FIELDS = (
    "productCategoryIDs companyContectIDs failureReasonIDs successReasonIDs "
    "companyPartnerIDs personPartnerIDs customFields relatedNegotiationIDs"
).split()


def is_active_trigger(store: Store) -> Column:
    """Check that deals are enabled and the `deal_triggers` row has a funnel level. Never null."""
    return lit(store.settings.deals_enabled) & (
        coalesce("funnel_level_id", lit(0)) != 0
    )


def get_active_triggers(store: Store) -> DataFrame:
    """Return `product_id` and `funnel_level_id` for active triggers, excluding the placeholder product ID 0."""
    triggers = store.dimension("deal_triggers")
    return triggers.filter(is_active_trigger(store) & (col("product_id") != 0)).select(
        "product_id", "funnel_level_id"
    )


def get_trigger_services(store: Store, triggers: DataFrame) -> DataFrame:
    """Join triggers to their source `product_vid` values, so sales can be filtered before any shuffle."""
    products = get_stored_ids(store.table("services"), "service_vid").toDF(
        "product_vid", "product_id"
    )
    return products.join(triggers, "product_id")


def get_trigger_sales(store: Store, triggers: DataFrame) -> DataFrame:
    """Return all versions of store invoice lines and service invoices that sell a trigger product, pending or not."""

    def select_sale_columns(table: SourceTable, df: DataFrame) -> DataFrame:
        key_columns = (
            lit(table.name).alias("source_table"),
            "invoice_vid",
            col(table.record_key).alias("item_key"),
        )
        is_priced = isnotnull("unit_price") & isnotnull("quantity")
        return df.select(
            *key_columns, "idd", "product_vid", is_priced.alias("is_priced")
        )

    lines = select_sale_columns(
        INVOICE_ITEMS, filter_active_lines(store.table("invoice_items"))
    )
    sales = union_all(
        [lines, select_sale_columns(SERVICE_INVOICES, store.table("service_invoices"))]
    ).dropna()
    return join_dimension(
        sales, get_trigger_services(store, triggers), "product_vid", "inner"
    )


def unlinked(sales: DataFrame, store: Store) -> DataFrame:
    """Return the sales that have no match in `deal_links`."""
    links = store.rows_with("deal_links", "item_key", sales.select("item_key"))
    return join_dimension(sales, links.select(*SALE_KEY), SALE_KEY, "left_anti")


def get_deal_responses(
    store: Store, *tables: SourceTable, focus: Focus = NO_FOCUS
) -> DataFrame:
    """Return `deal_id`, `created_on` and `response_id` for each `source_table` and `item_key` with a created deal."""
    response = get_call_response(DEAL)
    return (
        get_response_matcher(store)
        .shared_answers(tables, DEAL, ["deal_id", "answered_at"], focus)
        .filter(response["deal_id"].isNotNull())
        .select(
            "source_table",
            "record_key",
            response["deal_id"],
            response["answered_at"],
            response["response_id"],
        )
        .toDF("source_table", "item_key", "deal_id", "created_on", "response_id")
    )


def select_deals(sales: DataFrame, store: Store, item_table: SourceTable) -> DataFrame:
    """Return one deal per unlinked sale of an active trigger product, using the line's earliest priced version."""
    title = format_message(
        TITLE_TEMPLATE,
        coalesce(null_if_empty("item_title"), lit(UNTITLED_ITEM)),
        coalesce(null_if_empty("invoice_title"), lit(UNTITLED_INVOICE)),
    )
    amount = multiply_price("unit_price", "quantity")
    deal = struct(
        title.alias("title"), amount.alias("amount"), *DEAL_ID_COLUMNS, "invoice_reply"
    )
    trigger_sales = sales.dropna(subset=["item_key", "unit_price", "quantity"]).join(
        get_active_triggers(store), "product_id"
    )
    first_versions = (
        trigger_sales.groupBy(*SALE_KEY)
        .agg(min_by(deal, "idd").alias("deal"))
        .select(*SALE_KEY, "deal.*")
    )
    first_versions = materialize(first_versions)
    focus = store.focus(
        "api_responses",
        first_versions.select(col("item_key").alias("record_key")),
        stored=True,
    )
    created_deals = get_deal_responses(store, item_table, focus=focus).select(
        "item_key", "deal_id", "created_on"
    )
    return join_dimension(unlinked(first_versions, store), created_deals, "item_key")


def build_deal_requests(deals: DataFrame, item_table: SourceTable) -> DataFrame:
    """Build one request per deal. Rejections older than the invoice's latest successful response are ignored."""
    fields = {
        "title": col("title"),
        "amount": col("amount"),
        "funnelLevelID": col("funnel_level_id"),
        "personContectIDs": array("contact_id"),
        "productIDs": array("product_id"),
        "ownerUserID": col("owner_id"),
        "description": format_message(DESCRIPTION_TEMPLATE, "invoice_vid"),
    }
    key_columns = {
        "source_table": lit(item_table.name),
        "group_key": col("invoice_vid"),
        "record_key": col("item_key"),
    }
    response_cutoff = {
        "after_response_id": when(col("deal_id").isNull(), col("invoice_reply"))
    }
    body = to_json_object(fields | dict.fromkeys(EMPTY_LIST_FIELDS, []))
    return to_outbox_requests(
        deals.withColumns(key_columns | response_cutoff), DEAL_CALL.with_body(body)
    )


def append_links(
    store: Store, created_deals: DataFrame, tag: str | None = None
) -> DataFrame:
    """Append created deals (one row per sale) to `deal_links`, skipping linked sales, and return the new links."""
    link_id = generate_surrogate_id(store.table("deal_links"), "link_id")
    return store.append_to_table(
        "deal_links", unlinked(created_deals, store).withColumn("link_id", link_id), tag
    )


def open_deals(
    store: Store, sales: DataFrame, item_table: SourceTable, tag: str | None = None
) -> DataFrame:
    """Enqueue deals for newly synced sales, link those already created in the CRM, and return them all.

    Delivery skips requests that already have a response. Deal outcomes are not written back to
    invoices, so a rejected deal cannot fail its invoice.
    """
    deals = store.dataset(f"deals/{item_table.name}").append(
        select_deals(sales, store, item_table), tag
    )
    run_in_parallel(
        store.spark,
        lambda: enqueue_requests(
            store,
            f"deals_of_{item_table.name}",
            build_deal_requests(deals, item_table),
            tag,
        ),
        lambda: append_links(store, deals.filter(col("deal_id").isNotNull()), tag),
    )
    return deals.select(*DEAL_COLUMNS)


def link_created_deals(store: Store) -> DataFrame:
    """Link deals that the CRM created after their invoice was synced, and return the new links.

    Responses are processed incrementally, so lines and links are read only for deals that are new since the last call.
    """
    processed_ids = store.dataset("linked_deal_replies")
    responses = get_deal_responses(store, SERVICE_INVOICES, INVOICE_ITEMS)
    responses = materialize(
        responses.join(
            processed_ids.read(responses.select("response_id").schema),
            "response_id",
            "left_anti",
        )
    )
    is_item_response = col("source_table") == INVOICE_ITEMS.name
    service_responses = responses.filter(~is_item_response).withColumn(
        "invoice_vid", col("item_key")
    )
    item_responses = responses.filter(is_item_response)
    items = store.rows_with(
        "invoice_items", "item_vid", item_responses.select("item_key")
    )
    items = items.select(col("item_vid").alias("item_key"), "invoice_vid", "idd")
    matched_items = join_dimension(
        items, item_responses.select("item_key"), "item_key", "left_semi"
    )
    sale_keys = get_latest_records(matched_items, "item_key").select(*SALE_KEY).dropna()
    matched_responses = materialize(
        union_all([service_responses, item_responses.join(sale_keys, "item_key")])
    )
    latest_values = (
        max_by(column, "response_id").alias(column)
        for column in ("deal_id", "created_on")
    )
    links = append_links(
        store, matched_responses.groupBy(*SALE_KEY).agg(*latest_values)
    )
    processed_ids.append(matched_responses.select("response_id"))
    return links


def append_deal_links(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update `deal_links` from the CRM's deal responses and return all links, with new ones flagged.

    The table prevents duplicate deals for the same sale. Existing links are never overwritten.
    """
    store = Store(spark, data_dir, state_dir)
    existing_links = store.table("deal_links").withColumn("is_new", lit(False))
    new_links = link_created_deals(store).withColumn("is_new", lit(True))
    return union_all([existing_links, new_links]).drop("link_id")


def deal_trigger_usage(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the triggers numbered in title order, with counts of each product's sales and of those without a deal."""
    store = Store(spark, data_dir, state_dir)
    triggers = store.table("deal_triggers").withColumn(
        "is_active", is_active_trigger(store)
    )
    sales = get_trigger_sales(
        store, store.dimension("deal_triggers").select("product_id")
    )
    links = (
        store.table("deal_links")
        .select(*SALE_KEY, lit(True).alias("is_linked"))
        .distinct()
    )
    usage = (
        join_dimension(
            sales.select("product_id", *SALE_KEY).distinct(), links, SALE_KEY
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("sold"),
            count_if(col("is_linked").isNull()).alias("unlinked"),
        )
    )
    return (
        with_row_number(triggers, [], ["product_title", "product_id"], "list_number")
        .join(usage, "product_id", "left")
        .select(
            "product_id",
            "product_title",
            "list_number",
            "is_active",
            "sold",
            "unlinked",
        )
        .fillna(0, ["sold", "unlinked"])
    )
