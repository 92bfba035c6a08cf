"""Source data audits for orphaned foreign keys and CRM ids that don't map one-to-one to records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from hamgam.operators.joins import join_dimension, union_all
from hamgam.operators.versions import has_crm_id
from hamgam.plans.work import GROUP_KEY_COLUMNS, union_tables
from hamgam.sources.folders import materialize
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_TABLES, names


class ForeignKey(NamedTuple):
    """A reference from `table.column` to `parent.key`. `mistaken_key` is the parent column sometimes used by mistake."""

    table: str
    column: str
    parent: str
    key: str
    mistaken_key: str | None = None


FOREIGN_KEYS = (
    ForeignKey(
        "invoice_headers", "person_ref", "memberships", "member_vid", "person_vid"
    ),
    ForeignKey(
        "service_invoices", "person_ref", "memberships", "member_vid", "person_vid"
    ),
    ForeignKey("receipts", "person_ref", "memberships", "person_vid", "member_vid"),
    ForeignKey("invoice_items", "product_vid", "services", "service_vid"),
    ForeignKey("service_invoices", "product_vid", "services", "service_vid"),
    ForeignKey("invoice_items", "invoice_vid", "invoice_headers", "invoice_vid"),
)


def orphan_references(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """For each foreign key, count the rows that are null, orphaned, or use the wrong kind of person id.

    Rows are pre-aggregated by value, so frequent values don't skew the joins.
    """
    store = Store(spark, data_dir, state_dir)

    def get_distinct_keys(table: str, column: str, flag_column: str) -> DataFrame:
        return (
            store.table(table)
            .select(col(column).alias("value"))
            .distinct()
            .withColumn(flag_column, lit(True))
        )

    def audit_foreign_key(fk: ForeignKey) -> DataFrame:
        values = (
            store.table(fk.table)
            .groupBy(col(fk.column).alias("value"))
            .agg(count("*").alias("rows"))
        )
        values = values.join(
            get_distinct_keys(fk.parent, fk.key, "is_known"), "value", "left"
        )
        if fk.mistaken_key:
            values = values.join(
                get_distinct_keys(fk.parent, fk.mistaken_key, "is_other_key"),
                "value",
                "left",
            )
        else:
            values = values.withColumn("is_other_key", lit(False))
        row_count = col("rows")
        is_null = col("value").isNull()
        is_orphan = ~is_null & col("is_known").isNull()
        return values.agg(
            lit(fk.table).alias("source_table"),
            lit(fk.column).alias("column_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
            F.sum(when(is_orphan & col("is_other_key"), row_count)).alias(
                "other_key_rows"
            ),
        )

    return union_all(map(audit_foreign_key, FOREIGN_KEYS)).fillna(0)


def target_id_conflicts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Find records that have had multiple CRM ids and ids shared by multiple records, one row per record and id.

    The CRM uses one id sequence for both invoice types, so they are checked against each other.
    """
    rows = union_tables(Store(spark, data_dir, state_dir), ["target_id"])
    table = col("source_table")
    id_assignments = materialize(
        rows.filter(col("group_key").isNotNull() & has_crm_id())
        .select(*GROUP_KEY_COLUMNS, "target_id")
        .distinct()
        .withColumn(
            "id_space",
            when(table.isin(names(INVOICE_TABLES)), "invoices").otherwise(table),
        )
    )
    count_keys = {
        "ids_of_group": GROUP_KEY_COLUMNS,
        "groups_on_id": ["id_space", "target_id"],
    }
    conflicts = id_assignments
    for name, keys in count_keys.items():
        duplicate_counts = (
            id_assignments.groupBy(*keys)
            .agg(count("*").alias(name))
            .filter(col(name) > 1)
        )
        conflicts = join_dimension(conflicts, duplicate_counts, keys)
    return (
        conflicts.dropna("all", subset=list(count_keys))
        .fillna(1, list(count_keys))
        .select(*GROUP_KEY_COLUMNS, "target_id", *count_keys)
    )
