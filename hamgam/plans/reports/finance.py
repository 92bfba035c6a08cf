"""Reports on amounts not yet synced to the CRM. Values are gross: no discounts, tax or adjustments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from hamgam.functions.jalali import jalali_month
from hamgam.functions.money import (
    WHOLE_AMOUNT_TYPE,
    count_or_one,
    exact_sum,
    multiply_price,
    whole,
)
from hamgam.operators.dependencies import filter_active_lines, with_contact_id
from hamgam.operators.joins import union_all
from hamgam.operators.predicates import flag_is_unset
from hamgam.operators.versions import get_latest_records
from hamgam.plans.work import get_open_units
from hamgam.sources.store import Store
from hamgam.tables import (
    BUSINESS_DATES,
    INVOICE_HEADERS,
    MONEY_TABLES,
    RECEIPTS,
    SERVICE_INVOICES,
    SYNCED,
    SourceTable,
)

# The columns used to compute a record's value, per table. Shop invoices are valued from their line items.
VALUE_COLUMNS = {
    INVOICE_HEADERS: [],
    SERVICE_INVOICES: ["quantity", "unit_price"],
    RECEIPTS: ["amount"],
}


def with_value(store: Store, table: SourceTable, records: DataFrame) -> DataFrame:
    """Add `value` to `records` (one row per `record_key`). The value is null only if it overflows 38 digits."""
    line_value = multiply_price("unit_price", count_or_one("quantity"))
    if table != INVOICE_HEADERS:
        return records.withColumn(
            "value", whole("amount") if table == RECEIPTS else line_value
        )
    totals = (
        filter_active_lines(store.table("invoice_items"))
        .select(col("invoice_vid").alias("record_key"), line_value.alias("value"))
        .groupBy("record_key")
        .agg(exact_sum("value").alias("value"), lit(True).alias("has_lines"))
    )
    return records.join(totals, "record_key", "left").withColumn(
        "value", _value_or_zero(col("has_lines"))
    )


def backlog_by_jalali_month(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Summarize open invoices and receipts per Jalali month: total count, count with a CRM id, and gross amount."""
    store = Store(spark, data_dir, state_dir)

    def get_backlog_values(table: SourceTable) -> DataFrame:
        date_column = BUSINESS_DATES[table]
        units = with_value(
            store,
            table,
            get_open_units(store, table, [date_column, *VALUE_COLUMNS[table]]),
        )
        return units.select(
            "source_table", to_date(date_column).alias("day"), "known_id", "value"
        )

    return (
        union_all(map(get_backlog_values, MONEY_TABLES))
        .groupBy(
            "source_table",
            coalesce(jalali_month("day"), lit("unknown")).alias("jalali_month"),
        )
        .agg(
            count("*").alias("units"),
            count("known_id").alias("with_known_id"),
            exact_sum("value").alias("gross_amount"),
        )
    )


def contact_balance_gaps(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sum the invoiced and received amounts per contact, split into synced and missing from the CRM.

    If the two missing totals differ, the CRM shows an incorrect balance for that contact.
    """
    store = Store(spark, data_dir, state_dir)
    is_synced = col("fetch_status").eqNullSafe(SYNCED)

    def get_contact_totals(table: SourceTable) -> DataFrame:
        versions = store.table(table.name).select(
            col(table.record_key).alias("record_key"),
            *("idd", "person_ref", "is_delete", *VALUE_COLUMNS[table]),
            is_synced.alias("is_synced"),
        )
        active_records = get_latest_records(versions, "record_key").filter(
            flag_is_unset("is_delete", count_false=True)
        )
        record_values = with_value(store, table, active_records)
        # Pre-aggregate per person to avoid join skew: the walk-in customer is reduced to two rows.
        person_totals = record_values.groupBy("person_ref", "is_synced").agg(
            exact_sum("value").alias("value")
        )
        contact_totals = with_contact_id(
            person_totals, store.table("memberships"), store.settings.person_key(table)
        )
        return contact_totals.select(
            "contact_id",
            lit(table == RECEIPTS).alias("is_receipt"),
            "is_synced",
            "value",
        )

    synced = col("is_synced")
    received = col("is_receipt")
    conditions = {
        "invoiced_synced": ~received & synced,
        "invoiced_missing": ~received & ~synced,
        "received_synced": received & synced,
        "received_missing": received & ~synced,
    }
    return (
        union_all(map(get_contact_totals, MONEY_TABLES))
        .filter(col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(
            *(
                exact_sum(_value_or_zero(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _value_or_zero(condition: Column) -> Column:
    return when(condition, col("value")).otherwise(lit(0).cast(WHOLE_AMOUNT_TYPE))
