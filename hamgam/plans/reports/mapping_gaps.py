"""Pre-run reports on missing ID mappings required by open work units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from hamgam.operators.dependencies import filter_active_lines
from hamgam.operators.joins import union_all
from hamgam.operators.mappings import (
    CREATOR,
    GENDER,
    MAPPING_KEY,
    ORGANIZATION,
    PRODUCT_TYPE,
    PRODUCT_UNIT,
    MappingLookup,
)
from hamgam.operators.ordering import with_row_number
from hamgam.plans.work import GROUP_KEY_COLUMNS, get_open_invoice_keys, get_open_units
from hamgam.sources.folders import materialize
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_HEADERS, MEMBERSHIPS, SERVICE_INVOICES, SERVICES

# Mappings required to sync a work unit. Shop invoices also need a unit of measure per line.
REQUIRED_MAPPINGS = {
    MEMBERSHIPS: (GENDER,),
    SERVICES: (PRODUCT_TYPE, PRODUCT_UNIT),
    INVOICE_HEADERS: (ORGANIZATION, CREATOR),
    SERVICE_INVOICES: (ORGANIZATION, CREATOR, PRODUCT_UNIT),
}


def find_mapping_gaps(store: Store) -> DataFrame:
    """Return one row per work unit and missing mapping; `source_id` is null if the source value is null."""
    mapping_keys = store.mappings.select(*MAPPING_KEY)

    def find_unmapped_values(
        df: DataFrame, lookups: tuple[MappingLookup, ...]
    ) -> DataFrame:
        required_keys = (
            struct(
                lit(lookup.map_type).alias("map_type"),
                lookup.source_id.alias("source_id"),
            )
            for lookup in lookups
        )
        return df.select(*GROUP_KEY_COLUMNS, inline(array(*required_keys))).join(
            mapping_keys, MAPPING_KEY, "left_anti"
        )

    unit_gaps = [
        find_unmapped_values(
            get_open_units(store, table, [lookup.source for lookup in lookups]), lookups
        )
        for table, lookups in REQUIRED_MAPPINGS.items()
    ]

    # Nearly all lines are mapped, so filter them at the scan, before the join with their headers.
    header_key_columns = {
        "source_table": lit(INVOICE_HEADERS.name),
        "group_key": col("invoice_vid"),
    }
    lines = filter_active_lines(store.table("invoice_items")).withColumns(
        header_key_columns
    )
    line_gaps = (
        find_unmapped_values(lines, (PRODUCT_UNIT,))
        .distinct()
        .join(get_open_invoice_keys(store).toDF("group_key"), "group_key")
    )
    return union_all([*unit_gaps, line_gaps])


def required_mapping_errors(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the sync error message for every missing mapping of each work unit; a run reports only the first."""
    lookups_by_type = {
        lookup.map_type: lookup
        for lookups in REQUIRED_MAPPINGS.values()
        for lookup in lookups
    }
    messages = (
        when(col("map_type") == map_type, lookup.absent_message(col("source_id")))
        for map_type, lookup in lookups_by_type.items()
    )
    gaps = find_mapping_gaps(Store(spark, data_dir, state_dir))
    return gaps.select(
        *GROUP_KEY_COLUMNS, "map_type", coalesce(*messages).alias("message")
    )


def missing_mapping_impact(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rank missing mappings by most work units blocked, also counting the units that lack no other mapping."""
    gaps = materialize(find_mapping_gaps(Store(spark, data_dir, state_dir)))
    single_gap_units = (
        gaps.groupBy(*GROUP_KEY_COLUMNS).count().filter(col("count") == 1)
    )
    impact = (
        gaps.filter(col("source_id").isNotNull())
        .join(single_gap_units, GROUP_KEY_COLUMNS, "left")
        .groupBy(*MAPPING_KEY)
        .agg(count("*").alias("blocked_units"), count("count").alias("released_units"))
    )
    return with_row_number(
        impact, [], [desc("blocked_units"), *MAPPING_KEY], "impact_rank"
    )
