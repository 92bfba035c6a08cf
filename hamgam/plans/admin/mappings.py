"""Maintain `id_mappings`: discover source values that need a mapping, list them, and save edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    get,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from hamgam.functions.json_values import (
    is_json_object,
    json_list,
    parse_json_object,
    quote_json_numbers,
)
from hamgam.functions.text import null_if_empty, is_non_empty, to_integer
from hamgam.operators.joins import union_all
from hamgam.operators.mappings import (
    BANK_ACCOUNT,
    LISTED_CATEGORY,
    MAPPING_KEY,
    ORGANIZATION,
    compute_mapping_changes,
    merge_mappings,
    get_latest_mappings,
)
from hamgam.operators.ordering import with_row_number_from_blocks, with_range_blocks
from hamgam.operators.paging import with_page_numbers
from hamgam.session import create_literal_df, run_in_parallel
from hamgam.settings import (
    CITY,
    DEALS_ENABLED,
    DEFAULTS,
    MANUAL_SETTINGS,
    PERSON_LOOKUP_KEY,
    RECEIPT_ACCOUNT,
    START_POINT,
    WAREHOUSE,
)
from hamgam.sources.folders import materialize
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_HEADERS, SYNCED_TABLES

PAGE_SIZE = 20

# Columns whose values need a mapping, as {table: {column: map type}}.
MAPPED_COLUMNS = {
    "invoice_headers": {
        "organization_vid": "Organization",
        "creator_vid": "CreatorUser",
    },
    "service_invoices": {
        "organization_vid": "Organization",
        "creator_vid": "CreatorUser",
        "unit_ref": "ProductUnit",
    },
    "invoice_items": {"unit_ref": "ProductUnit"},
    "memberships": {"recognition_method": "RecognitionMethods"},
    "receipts": dict.fromkeys(
        ["bank_account", "bank_name", "receive_type"], "ReceiptAccount"
    ),
}
DISCOVERED_TYPES = sorted(
    {map_type for columns in MAPPED_COLUMNS.values() for map_type in columns.values()}
)
EDITABLE_TYPES = (
    sorted({setting.map_type for setting in MANUAL_SETTINGS}) + DISCOVERED_TYPES
)
# Columns that jobs also map, but whose values are excluded from the mapping review.
ADDITIONAL_MAPPED_COLUMNS = {
    "memberships": {"gender": "Gender"},
    "services": {
        "product_type": "ProductType",
        "unit_ref": "ProductUnit",
        "service_group": "ProductCategory",
    },
}
# The default setting that each table's rows may need.
DEFAULTS_BY_TABLE = {
    "memberships": CITY,
    "invoice_headers": WAREHOUSE,
    "service_invoices": WAREHOUSE,
    "receipts": RECEIPT_ACCOUNT,
}
CRM_LIST_TYPES = [LISTED_CATEGORY.map_type, BANK_ACCOUNT.map_type]
INTEGER_TYPES = [*DISCOVERED_TYPES, "Gender", "ProductType", DEFAULTS, *CRM_LIST_TYPES]


def count_source_values(
    store: Store, mapped_columns: dict[str, dict[str, str]] = MAPPED_COLUMNS
) -> DataFrame:
    """Count `occurrences` per `map_type` and `source_id`, with one scan per table and a shuffle of distinct values."""

    def unpivot_columns(table: str, columns: dict[str, str]) -> DataFrame:
        pairs = (
            struct(
                lit(map_type).alias("map_type"),
                col(column).cast("string").alias("source_id"),
            )
            for column, map_type in columns.items()
        )
        return store.table(table).select(inline(array(*pairs)))

    values = union_all(
        unpivot_columns(*source) for source in mapped_columns.items()
    ).filter(col("source_id").isNotNull())
    return values.groupBy(*MAPPING_KEY).agg(count("*").alias("occurrences"))


def count_mapping_usage(store: Store) -> DataFrame:
    """Count `occurrences` of every `map_type` and `source_id` that any job would look up for a source row."""
    value_counts = materialize(
        union_all(
            count_source_values(store, columns)
            for columns in (MAPPED_COLUMNS, ADDITIONAL_MAPPED_COLUMNS)
        )
    )
    branch_counts = value_counts.filter(col("map_type") == ORGANIZATION.map_type)
    account_counts = branch_counts.join(
        get_latest_mappings(store.mappings), MAPPING_KEY
    ).select(
        lit(BANK_ACCOUNT.map_type),
        to_integer("target_value").cast("string"),
        "occurrences",
    )
    default_counts = (
        store.table(table).agg(lit(DEFAULTS), lit(name), count("*"))
        for table, name in DEFAULTS_BY_TABLE.items()
    )
    usage_counts = union_all(
        df.toDF(*value_counts.columns)
        for df in (value_counts, account_counts, *default_counts)
    )
    return usage_counts.groupBy(*MAPPING_KEY).agg(
        F.sum("occurrences").alias("occurrences")
    )


def get_manual_settings(store: Store) -> DataFrame:
    """Return each manual setting with its `label`, `default`, `choices` and saved `target_value`, if any."""
    schema = "map_type string, source_id string, label string, default string, choices array<string>"
    settings = create_literal_df(
        store.spark, [setting._asdict() for setting in MANUAL_SETTINGS], schema
    )
    return settings.join(
        get_latest_mappings(store.table("id_mappings", missing_ok=True)),
        MAPPING_KEY,
        "left",
    )


def discover_mapping_values(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count the occurrences of every branch, cashier, unit, recognition method and account in the source."""
    return count_source_values(Store(spark, data_dir, state_dir))


def mapping_review(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """List the discovered and saved values of each map type, sorted by name and paginated.

    An empty `target_value` marks a value that still needs a mapping.
    """
    store = Store(spark, data_dir, state_dir)
    saved_mappings = get_latest_mappings(store.table("id_mappings")).filter(
        col("map_type").isin(DISCOVERED_TYPES)
    )
    is_saved = col("mapping_id").isNotNull()
    entries = (
        count_source_values(store)
        .join(saved_mappings, MAPPING_KEY, "full")
        .select(
            *MAPPING_KEY,
            when(is_saved, col("source_name"))
            .otherwise(col("source_id"))
            .alias("source_name"),
            coalesce("target_value", lit("")).alias("target_value"),
            lower(coalesce(null_if_empty("source_name"), "source_id")).alias(
                "sort_name"
            ),
        )
    )
    order_by = ["sort_name", "source_id"]
    blocks = with_range_blocks(entries, ["map_type"], order_by)
    numbered_entries = with_row_number_from_blocks(
        blocks, ["map_type"], order_by, "list_number"
    )
    return with_page_numbers(numbered_entries, blocks, ["map_type"], page_size).select(
        *MAPPING_KEY,
        "source_name",
        "target_value",
        "list_number",
        "page",
        "total",
        "pages",
    )


def faulty_mappings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return invalid or unused saved mappings with their occurrence counts in the source.

    `fault` is 'empty', 'not an integer' or 'unused'. The first two appear as saved in every list
    and only surface when a run fails on them; the last is often a mistyped source id. Every map
    type that a job reads as an integer is checked. Unused entries are expected in the CRM's own lists.
    """
    store = Store(spark, data_dir, state_dir)
    saved_mappings = get_latest_mappings(store.table("id_mappings")).filter(
        col("map_type").isin(INTEGER_TYPES)
    )
    fault = (
        when(col("target_value") == "", "empty")
        .when(to_integer("target_value").isNull(), "not an integer")
        .when(
            (col("occurrences") == 0) & ~col("map_type").isin(CRM_LIST_TYPES), "unused"
        )
    )
    mapping_usage = saved_mappings.join(
        count_mapping_usage(store), MAPPING_KEY, "left"
    ).fillna(0, ["occurrences"])
    return mapping_usage.select(
        *MAPPING_KEY, "target_value", "occurrences", fault.alias("fault")
    ).dropna(subset="fault")


def effective_settings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each manual setting's value as shown to operators and as used by the jobs.

    The two differ when a default is shown but was never saved, or a saved value has no effect.
    """
    store = Store(spark, data_dir, state_dir)
    settings = store.settings
    creates_deals = lit(settings.deals_enabled) & store.table("deal_triggers").exists()
    tables_without_start = [
        table.name for table in SYNCED_TABLES if settings.start_point(table) is None
    ]
    source_id = col("source_id")
    effective_value = (
        when(source_id == PERSON_LOOKUP_KEY, settings.person_key(INVOICE_HEADERS))
        .when(source_id == DEALS_ENABLED, when(creates_deals, "1").otherwise("0"))
        .when(
            (col("map_type") == START_POINT) & source_id.isin(tables_without_start),
            None,
        )
        .otherwise(col("target_value"))
    )
    return get_manual_settings(store).select(
        *MAPPING_KEY,
        coalesce("target_value", "default").alias("shown_value"),
        effective_value.alias("used_value"),
    )


def setting_choices(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each manual setting's label, default, allowed choices and saved value for the settings form."""
    settings = get_manual_settings(Store(spark, data_dir, state_dir))
    return settings.select(*MAPPING_KEY, "label", "default", "choices", "target_value")


def seed_default_mappings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Insert defaults for missing manual settings and return all mappings with a `seeded` flag."""
    store = Store(spark, data_dir, state_dir)
    missing = get_manual_settings(store).filter(col("mapping_id").isNull())
    defaults = missing.select(
        *MAPPING_KEY,
        col("label").alias("source_name"),
        col("default").alias("target_value"),
    )
    mappings = materialize(
        merge_mappings(store.table("id_mappings", missing_ok=True), defaults)
    )
    store.replace_table("id_mappings", mappings)
    return mappings.select(
        *MAPPING_KEY, "target_value", (col("change_type") == "inserted").alias("seeded")
    )


def save_mappings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Apply operators' mapping edits and return the resulting mappings, marked kept, inserted or updated.

    The latest edit per mapping key is upserted; an empty target value deletes the mapping. Invalid
    requests are written to the `refused_mapping_requests` report, and change counts to `mapping_changes`.
    """
    store = Store(spark, data_dir, state_dir)
    validation_error = when(
        ~col("subject").isin(EDITABLE_TYPES).eqNullSafe(True), "unknown map type"
    ).when(
        col("entries").isNull(), "the body is no JSON object with a list of mappings"
    )
    requests = (
        store.table("operator_requests")
        .filter(col("request_type") == "save_mappings")
        .withColumn("entries", json_list(parse_json_object("body"), "$.mappings"))
        .withColumn("problem", validation_error)
    )
    edits = _get_latest_edits(requests.filter(col("problem").isNull()))
    changes = materialize(compute_mapping_changes(store.table("id_mappings"), edits))
    mappings = changes.filter(col("change_type") != "deleted")
    rejected_requests = requests.filter(col("problem").isNotNull()).select(
        "request_id", "subject", "problem"
    )
    run_in_parallel(
        spark,
        lambda: store.replace_table("id_mappings", mappings),
        lambda: store.report("refused_mapping_requests", rejected_requests),
        lambda: store.report(
            "mapping_changes",
            changes.groupBy("change_type").agg(count("*").alias("mappings")),
        ),
    )
    return mappings.drop("mapping_id")


def _get_latest_edits(requests: DataFrame) -> DataFrame:
    raw_entries = from_json(quote_json_numbers("body"), "mappings array<string>")[
        "mappings"
    ]
    entry = from_json(
        "text", "source_id string, source_name string, target_value string"
    )
    return (
        requests.withColumn(
            "are_objects", transform("entries", lambda value: is_json_object(value))
        )
        .select(
            "request_id",
            "subject",
            "are_objects",
            posexplode(raw_entries).alias("place", "text"),
        )
        .filter(get("are_objects", "place"))
        .withColumn("entry", entry)
        .filter(is_non_empty("entry.source_id"))
        .groupBy(
            col("subject").alias("map_type"), col("entry.source_id").alias("source_id")
        )
        .agg(max_by("entry", struct("request_id", "place")).alias("last"))
        .select(
            *MAPPING_KEY,
            "last.source_name",
            null_if_empty("last.target_value").alias("target_value"),
        )
    )
