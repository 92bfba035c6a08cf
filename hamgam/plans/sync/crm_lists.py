"""Replicate CRM-managed reference data (product categories and bank accounts) into `id_mappings`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from hamgam.functions.json_values import to_json_object
from hamgam.operators.joins import union_all, generate_surrogate_id
from hamgam.operators.lookups import (
    BANK_ACCOUNT_LOOKUP,
    CATEGORIES_LOOKUP,
    get_bank_accounts,
    get_latest_category_response,
    parse_categories,
)
from hamgam.operators.mappings import (
    BANK_ACCOUNT,
    LISTED_CATEGORY,
    MAPPING_KEY,
    ORGANIZATION,
    compute_mapping_changes,
    get_latest_mappings,
    translate,
)
from hamgam.plans.sync.delivery import deliver
from hamgam.plans.sync.outboxes import enqueue_requests
from hamgam.plans.sync.products import ROOT_CATEGORY_ID
from hamgam.plans.work import get_open_units
from hamgam.sources.crm import CrmConfig
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import ApiCall, to_outbox_requests
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_TABLES

CATEGORY_LIST_CALL = ApiCall(CATEGORIES_LOOKUP, "GET", "ProductCategory/getList")
BANK_ACCOUNT_CALL = ApiCall(
    BANK_ACCOUNT_LOOKUP, "GET", "InvoiceSetting/getByOrganizationID"
)
OUTBOX = "crm_lists"


def get_invoicing_organizations(store: Store) -> DataFrame:
    """Return each `organization_id` that open invoices map to, with its `branches` and `open_invoices` counts."""
    invoices = union_all(
        get_open_units(store, table, [ORGANIZATION.source]) for table in INVOICE_TABLES
    )
    return (
        translate(
            invoices.groupBy(ORGANIZATION.source).count(), store.mappings, ORGANIZATION
        )
        .filter(col(ORGANIZATION.target).isNotNull())
        .groupBy(ORGANIZATION.target)
        .agg(count("*").alias("branches"), F.sum("count").alias("open_invoices"))
    )


def build_lookup_requests(store: Store) -> DataFrame:
    """Build one category lookup, plus a bank account lookup per invoicing organization, ignoring earlier responses."""
    max_response_id = store.table("api_responses").agg(F.max("response_id")).scalar()

    def build_requests(
        df: DataFrame, call: ApiCall, parameter: str, value: Column
    ) -> DataFrame:
        key = value.cast("string")
        key_columns = {
            "source_table": lit("id_mappings"),
            "group_key": key,
            "record_key": key,
        }
        keyed_rows = df.withColumns(
            key_columns | {"after_response_id": max_response_id}
        )
        return to_outbox_requests(
            keyed_rows, call.with_body(to_json_object({parameter: value}))
        )

    category_requests = build_requests(
        store.spark.range(1), CATEGORY_LIST_CALL, "parentID", lit(ROOT_CATEGORY_ID)
    )
    account_requests = build_requests(
        get_invoicing_organizations(store),
        BANK_ACCOUNT_CALL,
        "organizationID",
        col(ORGANIZATION.target),
    )
    return union_all([category_requests, account_requests])


def build_mapping_edits(
    lookup_responses: DataFrame, id_mappings: DataFrame
) -> DataFrame:
    """Build the edits that reconcile the stored mappings with the lookup responses.

    A category response replaces all stored categories. An organization's response upserts or deletes its bank account.
    """
    mappings = get_latest_mappings(id_mappings)
    category_response = materialize(get_latest_category_response(lookup_responses))
    titles = mappings.filter(
        (col("map_type") == LISTED_CATEGORY.map_type) & category_response.exists()
    ).select("source_id")
    categories = parse_categories(category_response).join(
        titles.toDF("title"), "title", "full"
    )
    desired_mappings = union_all(
        [
            categories.select(*LISTED_CATEGORY.entry(col("title"), col("id"))),
            get_bank_accounts(lookup_responses).select(
                *BANK_ACCOUNT.entry(col("organization_id").cast("string"), col("id"))
            ),
        ]
    )
    existing_mappings = mappings.select(
        *MAPPING_KEY, struct("source_name", "target_value").alias("saved")
    )
    source_name = when(col("saved").isNull(), col("source_name")).otherwise(
        col("saved.source_name")
    )
    is_changed = ~col("target_value").eqNullSafe(col("saved.target_value"))
    return (
        desired_mappings.join(existing_mappings, MAPPING_KEY, "left")
        .filter(is_changed)
        .withColumn("source_name", source_name)
    )


def fetch_lists(store: Store, crm: CrmConfig) -> None:
    """Fetch categories and bank accounts from the CRM and append the responses to `lookup_responses`."""
    enqueue_requests(store, OUTBOX, build_lookup_requests(store))
    lookup_columns = {
        "lookup_id": generate_surrogate_id(
            store.table("lookup_responses"), "lookup_id"
        ),
        "lookup_type": col("call_type"),
        "organization_id": when(
            col("call_type") == BANK_ACCOUNT_LOOKUP, col("record_key").cast("long")
        ),
    }
    store.append_to_table(
        "lookup_responses", deliver(store, crm, [OUTBOX]).withColumns(lookup_columns)
    )


def refresh_lists(store: Store, crm: CrmConfig | None = None) -> DataFrame:
    """Merge stored lookup responses into `id_mappings` and return the changes, fetching first if `crm` is given."""
    if crm:
        fetch_lists(store, crm)
    mappings = store.table("id_mappings")
    changes = materialize(
        compute_mapping_changes(
            mappings, build_mapping_edits(store.table("lookup_responses"), mappings)
        )
    )
    store.replace_table("id_mappings", changes.filter(col("change_type") != "deleted"))
    return changes


def refresh_crm_lists(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    crm: CrmConfig | None = None,
) -> DataFrame:
    """Copy the CRM's product categories and its organizations' bank accounts into the mappings.

    Uses the latest parseable response to each lookup, so a failed lookup changes nothing. If `crm` is given, both lists
    are fetched first. Returns every mapping, labelled as kept, inserted, updated or deleted.
    """
    changes = refresh_lists(Store(spark, data_dir, state_dir), crm)
    return changes.select(*MAPPING_KEY, "target_value", "change_type")


def organization_bank_accounts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the bank account that each CRM organization's open invoices would use.

    If it is null, all of those invoices fail until an account exists in the CRM and `refresh_crm_lists` has fetched it.
    """
    store = Store(spark, data_dir, state_dir)
    organization_accounts = translate(
        get_invoicing_organizations(store), store.mappings, BANK_ACCOUNT
    )
    return organization_accounts.select(
        "organization_id", "branches", "open_invoices", "bank_account_id"
    )
