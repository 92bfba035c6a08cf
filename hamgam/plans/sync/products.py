"""Sync goods and services to the CRM as products, creating any missing categories first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from hamgam.functions.json_values import to_json_object
from hamgam.functions.text import is_non_empty, null_if_zero
from hamgam.operators.answers import (
    CATEGORY,
    CREATE,
    EDIT,
    response_column_name,
    get_call_response,
    require_success_response,
    require_returned_id,
)
from hamgam.operators.joins import join_dimension
from hamgam.operators.mappings import (
    LISTED_CATEGORY,
    PRODUCT_TYPE,
    PRODUCT_UNIT,
    merge_mappings,
    translate,
)
from hamgam.operators.verdicts import coalesce_rules, build_rule, is_waiting_for
from hamgam.plans.sync.job import OUTCOME_OUTPUT_COLUMNS, SyncJob
from hamgam.plans.sync.outboxes import enqueue_requests
from hamgam.plans.sync.replies import get_response_matcher
from hamgam.plans.sync.runner import run_job
from hamgam.plans.work import WorkSelection, get_open_units
from hamgam.session import run_in_parallel
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import ApiCall, to_outbox_requests
from hamgam.sources.store import Store
from hamgam.tables import FAILED, SERVICES, WAITING

CATEGORY_CALL = ApiCall(CATEGORY, "POST", "ProductCategory/addNew")
ROOT_CATEGORY_ID = 0
NO_CATEGORY_MESSAGE = "Could not resolve or create a category ID."
# The source system has no purchase price or cost price.
UNKNOWN_PRICE = 0


class ProductSync(SyncJob):
    """Sync one product per service. An edit falls back to a create if the product is missing from the CRM."""

    job_id = "sync_products"
    table = SERVICES
    subject = "services"
    item_name = "Product"
    columns = (
        "title",
        "service_group",
        "product_type",
        "unit_ref",
        "price",
        "product_code",
    )
    create_call = ApiCall(CREATE, "POST", "Product/addNew")
    edit_call = ApiCall(EDIT, "PUT", "Product/edit")

    def resolve(self, units: DataFrame) -> DataFrame:
        return translate(
            with_category(units, self.store),
            self.store.mappings,
            PRODUCT_TYPE,
            PRODUCT_UNIT,
        )

    def checks(self) -> Column:
        is_missing = col("category_id").isNull()
        return coalesce_rules(
            build_rule(
                ~is_non_empty("service_group"), FAILED, CATEGORY, NO_CATEGORY_MESSAGE
            ),
            build_rule(
                is_missing & get_call_response(CATEGORY).isNull(), WAITING, CATEGORY
            ),
            build_rule(is_missing, FAILED, CATEGORY, NO_CATEGORY_MESSAGE),
            PRODUCT_TYPE.if_absent(),
            PRODUCT_UNIT.if_absent(),
            PRODUCT_TYPE.if_garbled("value"),
            PRODUCT_UNIT.if_garbled("value"),
        )

    def answer_rules(self) -> Column:
        return coalesce_rules(
            require_success_response(), require_returned_id(col("answer.returned_id"))
        )

    def outcomes(self) -> DataFrame:
        """Return the outcomes, marking category rejections as consumed so a retry requests the category again."""
        is_category_failure = (col("outcome") == FAILED) & (col("reason") == CATEGORY)
        category_response_id = get_call_response(CATEGORY)["response_id"]
        consumed_columns = {
            "spent_key": when(is_category_failure, col("service_group")).otherwise(
                col("spent_key")
            ),
            "spent_through": when(is_category_failure, category_response_id).otherwise(
                col("spent_through")
            ),
        }
        return super().outcomes().withColumns(consumed_columns)

    def with_contents(self, units: DataFrame) -> DataFrame:
        return units.withColumn(
            "short_code", null_if_zero("product_code").cast("string")
        )

    def document(self, is_edit: bool) -> Column:
        product = {
            "title": col("title"),
            "categoryID": col("category_id"),
            "type": col("type_id"),
            "unitID": col("unit_id"),
            "sellPrice": col("price"),
            "abbreviationCode": col("short_code"),
            "initialBuyPrice": UNKNOWN_PRICE,
            "endPrice": UNKNOWN_PRICE,
        }
        return to_json_object({"id": col("known_id")} | product if is_edit else product)

    def follow_ups(self, outcomes: DataFrame) -> list[DataFrame]:
        awaiting_category = outcomes.filter(is_waiting_for(CATEGORY))
        return [
            build_category_requests(
                awaiting_category.select(
                    "service_group", "category_asked_after"
                ).distinct()
            )
        ]


def with_category(rows: DataFrame, store: Store) -> DataFrame:
    """Add `category_id` for `service_group` from the CRM's category list, falling back to the create response."""
    category_responses = (
        get_response_matcher(store)
        .shared_answers((SERVICES,), CATEGORY, ["returned_id"])
        .select(
            col("record_key").alias("service_group"),
            response_column_name(CATEGORY),
            col("after_response_id").alias("category_asked_after"),
        )
    )
    joined = join_dimension(
        translate(rows, store.mappings, LISTED_CATEGORY),
        category_responses,
        "service_group",
    )
    return joined.withColumn(
        "category_id",
        coalesce(LISTED_CATEGORY.target, get_call_response(CATEGORY)["returned_id"]),
    )


def build_category_requests(categories: DataFrame) -> DataFrame:
    """Build one create request per row. Responses are keyed by category title."""
    title = col("service_group")
    keys = {
        "source_table": lit(SERVICES.name),
        "group_key": title,
        "record_key": title,
        "after_response_id": col("category_asked_after"),
    }
    body = to_json_object({"title": title, "parentID": ROOT_CATEGORY_ID})
    return to_outbox_requests(
        categories.withColumns(keys), CATEGORY_CALL.with_body(body)
    )


def sync_products(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_size: int | None = None,
    hold_back: Sequence[str] = (),
) -> DataFrame:
    """Upsert the CRM product for every open service and return one outcome row per service."""
    job = ProductSync(
        Store(spark, data_dir, state_dir),
        selection=WorkSelection(batch_size, hold_back),
    )
    return run_job(job).select(
        col("group_key").alias("service_vid"), *OUTCOME_OUTPUT_COLUMNS
    )


def product_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Preview the payload for each open service whose category, type and unit resolve to CRM ids."""
    job = ProductSync(Store(spark, data_dir, state_dir))
    unknown_price = lit(UNKNOWN_PRICE).cast("bigint")
    return job.write_documents("products", job.sendable()).select(
        col("group_key").alias("service_vid"),
        col("known_id").alias("product_id"),
        *("title", "category_id", "type_id", "unit_id"),
        col("price").alias("sell_price"),
        "short_code",
        unknown_price.alias("buy_price"),
        unknown_price.alias("end_price"),
    )


def resolve_product_categories(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Classify each category used by open services as existing, created, to create, or failed.

    Each missing category is queued once, however many services share it. Created categories are
    merged into `id_mappings` so that later runs can look them up.
    """
    store = Store(spark, data_dir, state_dir)
    services = get_open_units(store, SERVICES, ["service_group"]).filter(
        is_non_empty("service_group")
    )
    resolution = (
        when(col(LISTED_CATEGORY.target).isNotNull(), "existing")
        .when(col("category_id").isNotNull(), "created")
        .when(get_call_response(CATEGORY).isNull(), "to create")
        .otherwise("failed")
    )
    service_counts = services.groupBy("service_group").agg(count("*").alias("units"))
    categories = materialize(
        with_category(service_counts, store).withColumn("resolution", resolution)
    )

    mapping_columns = LISTED_CATEGORY.entry(col("service_group"), col("category_id"))
    new_mappings = categories.filter(col("resolution") == "created").select(
        *mapping_columns
    )
    run_in_parallel(
        spark,
        lambda: enqueue_requests(
            store,
            "categories",
            build_category_requests(
                categories.filter(col("resolution") == "to create")
            ),
        ),
        lambda: store.replace_table(
            "id_mappings", merge_mappings(store.table("id_mappings"), new_mappings)
        ),
    )
    return categories.select(
        col("service_group").alias("title"), "units", "resolution", "category_id"
    )
