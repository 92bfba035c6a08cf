"""Map source values to CRM ids using `id_mappings`."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hamgam.functions.text import null_if_empty, format_message, to_integer
from hamgam.operators.joins import generate_surrogate_id
from hamgam.operators.verdicts import coalesce_rules, build_rule
from hamgam.settings import CITY, DEFAULTS, RECEIPT_ACCOUNT, WAREHOUSE, Settings
from hamgam.tables import FAILED, SKIPPED

# Operator-facing messages for missing or malformed mappings.
MISSING_MAPPING_MESSAGE = "No mapping found for type '{}' with source ID '{}'."
NULL_SOURCE_MESSAGE = "Cannot get mapping for type '{}' with a NULL source ID."
NON_INTEGER_MESSAGE = "Mapping of type '{}' for source ID '{}' is not an integer: '{}'."


@dataclass(frozen=True)
class MappingLookup:
    """A lookup that maps the `source` column to the integer `target` column using mappings of `map_type`.

    The raw mapping text is kept in a separate column to distinguish missing mappings from malformed ones.
    """

    map_type: str
    source: str
    target: str
    skip_empty: bool = False
    names_null: bool = False

    @property
    def source_id(self) -> Column:
        text = col(self.source).cast("string")
        return null_if_empty(text) if self.skip_empty else text

    @property
    def text_column(self) -> str:
        return f"{self.target}_text"

    @property
    def text(self) -> Column:
        return col(self.text_column)

    def entry(self, source_id: Column, target_id: Column) -> list[Column]:
        """Return the columns for an edit that upserts one mapping of this type."""
        return [
            lit(self.map_type).alias("map_type"),
            source_id.alias("source_id"),
            source_id.alias("source_name"),
            target_id.cast("string").alias("target_value"),
        ]

    def absent_message(self, source_id: Column) -> Column:
        message = format_message(MISSING_MAPPING_MESSAGE, lit(self.map_type), source_id)
        if self.names_null:
            return when(
                source_id.isNull(), NULL_SOURCE_MESSAGE.format(self.map_type)
            ).otherwise(message)
        return message

    @property
    def reason(self) -> str:
        return self.map_type

    def if_absent(self) -> Column:
        """Build a rule that skips a work unit until an operator adds the missing mapping."""
        return build_rule(
            self.text.isNull(),
            SKIPPED,
            self.reason,
            self.absent_message(self.source_id),
        )

    def if_garbled(self, reason: str | None = None) -> Column:
        """Build a rule that fails a work unit whose mapping is not an integer. Optional mappings may be empty."""
        text = null_if_empty(self.text) if self.skip_empty else self.text
        message = format_message(
            NON_INTEGER_MESSAGE, lit(self.map_type), self.source_id, self.text
        )
        return build_rule(
            text.isNotNull() & col(self.target).isNull(),
            FAILED,
            reason or self.reason,
            message,
        )

    def required(self) -> Column:
        """Build a rule that requires the mapping to exist and be an integer."""
        return coalesce_rules(self.if_absent(), self.if_garbled())


@dataclass(frozen=True)
class DefaultLookup(MappingLookup):
    """A lookup that resolves to the saved default named `source` for every row."""

    @property
    def source_id(self) -> Column:
        return lit(self.source)

    @property
    def reason(self) -> str:
        return self.source


GENDER = MappingLookup("Gender", "gender", "gender_id")
ACQUAINTANCE = MappingLookup(
    "RecognitionMethods", "recognition_method", "acquaintance_id", skip_empty=True
)
PRODUCT_TYPE = MappingLookup("ProductType", "product_type", "type_id")
PRODUCT_UNIT = MappingLookup("ProductUnit", "unit_ref", "unit_id")
LISTED_CATEGORY = MappingLookup(
    "ProductCategory", "service_group", "listed_category_id", skip_empty=True
)
ORGANIZATION = MappingLookup(
    "Organization", "organization_vid", "organization_id", names_null=True
)
CREATOR = MappingLookup("CreatorUser", "creator_vid", "owner_id", names_null=True)
BANK_ACCOUNT = MappingLookup("BankAccount", "organization_id", "bank_account_id")
ROUTED_ACCOUNT = MappingLookup(
    "ReceiptAccount", "route_value", "routed_account_id", skip_empty=True
)

DEFAULT_CITY = DefaultLookup(DEFAULTS, CITY, "city_id")
DEFAULT_WAREHOUSE = DefaultLookup(DEFAULTS, WAREHOUSE, "warehouse_id")
DEFAULT_ACCOUNT = DefaultLookup(
    DEFAULTS, RECEIPT_ACCOUNT, "default_account_id", skip_empty=True
)

MAPPING_KEY = ["map_type", "source_id"]


def get_latest_mappings(mappings_df: DataFrame) -> DataFrame:
    """Deduplicate mappings by type and source id, keeping the latest row."""
    row = struct("mapping_id", "source_name", "target_value")
    return (
        mappings_df.groupBy(*MAPPING_KEY)
        .agg(F.max(row).alias("row"))
        .select(*MAPPING_KEY, "row.*")
    )


def translate(
    rows: DataFrame, mappings_df: DataFrame, *lookups: MappingLookup
) -> DataFrame:
    """Apply each lookup in order, adding its integer and text columns. Both are null if no mapping matches.

    All joins share the same right side and join key, so Spark reuses a single exchange for the
    mappings and parses each integer only once.
    """
    dimension_df = get_latest_mappings(mappings_df).select(
        struct(*MAPPING_KEY).alias("key"), "target_value", to_integer("target_value")
    )
    for lookup in lookups:
        join_key = struct(
            lit(lookup.map_type).alias("map_type"), lookup.source_id.alias("source_id")
        )
        renamed_df = dimension_df.toDF("_mapping", lookup.text_column, lookup.target)
        rows = rows.join(renamed_df, join_key == col("_mapping"), "left").drop(
            "_mapping"
        )
    return rows


def with_default(
    rows: DataFrame, settings: Settings, lookup: DefaultLookup
) -> DataFrame:
    """Add a saved default's integer and text columns, like `translate`, but as constants."""
    text = settings.default(lookup.source)
    return rows.withColumns({lookup.text_column: text, lookup.target: to_integer(text)})


def compute_mapping_changes(mappings_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return every existing or edited mapping with its `change_type`: kept, inserted, updated or deleted.

    `edits_df` must have one row per type and source id. An edit with a null `target_value` deletes the mapping.
    """
    edit = struct("source_name", "target_value").alias("edit")
    is_edited = col("edit").isNotNull()
    is_existing = col("mapping_id").isNotNull()
    has_value = col("edit.target_value").isNotNull()
    change_type = (
        when(~is_edited, "kept")
        .when(~has_value, "deleted")
        .when(is_existing, "updated")
        .otherwise("inserted")
    )
    return (
        get_latest_mappings(mappings_df)
        .join(edits_df.select(*MAPPING_KEY, edit), MAPPING_KEY, "full")
        .filter(is_existing | has_value)
        .select(
            coalesce(
                "mapping_id", generate_surrogate_id(mappings_df, "mapping_id")
            ).alias("mapping_id"),
            *MAPPING_KEY,
            when(is_edited, col("edit.source_name"))
            .otherwise(col("source_name"))
            .alias("source_name"),
            when(is_edited, col("edit.target_value"))
            .otherwise(col("target_value"))
            .alias("target_value"),
            change_type.alias("change_type"),
        )
    )


def merge_mappings(mappings_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return the mappings after applying the upserts and deletes in `edits_df`."""
    return compute_mapping_changes(mappings_df, edits_df).filter(
        col("change_type") != "deleted"
    )
