"""Sync service invoices, which store the header and a single line item in one row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hamgam.functions.jalali import jalali_stamp
from hamgam.functions.json_values import build_struct
from hamgam.functions.money import count_or_one, whole, truncate_non_negative
from hamgam.operators.answers import EDIT
from hamgam.operators.dependencies import require_product, with_product_id
from hamgam.operators.mappings import (
    CREATOR,
    DEFAULT_WAREHOUSE,
    ORGANIZATION,
    PRODUCT_UNIT,
    translate,
)
from hamgam.operators.verdicts import coalesce_rules
from hamgam.plans.sync.invoices import InvoiceSync, serialize_line, require_bank_account
from hamgam.plans.sync.job import OUTCOME_OUTPUT_COLUMNS
from hamgam.plans.sync.runner import run_job
from hamgam.plans.work import WorkSelection
from hamgam.sources.store import Store
from hamgam.tables import SERVICE_INVOICES


class ServiceInvoiceSync(InvoiceSync):
    """Sync job for service invoices. Each has a single line item, so its deal uses the invoice's key."""

    job_id = "sync_service_invoices"
    table = SERVICE_INVOICES
    item_table = SERVICE_INVOICES
    subject = "service invoices"
    item_name = "Service Invoice"
    columns = (
        *InvoiceSync.columns,
        *("service_title", "product_vid", "product_type", "unit_ref"),
        *("quantity", "unit_price", "discount", "line_index"),
    )

    def resolve(self, units: DataFrame) -> DataFrame:
        services = self.focus.narrow(
            self.store.table("services"), "service_vid", "product_vid"
        )
        units = with_product_id(super().resolve(units), services)
        return translate(units, self.store.mappings, PRODUCT_UNIT)

    def checks(self) -> Column:
        return coalesce_rules(
            self.needs_contact(),
            require_product(),
            ORGANIZATION.required(),
            CREATOR.required(),
            PRODUCT_UNIT.required(),
            DEFAULT_WAREHOUSE.required(),
            require_bank_account(),
        )

    def with_contents(self, units: DataFrame) -> DataFrame:
        line_fields = {
            "product_id": col("product_id"),
            "unit_id": col("unit_id"),
            "quantity": count_or_one("quantity"),
            "unit_price": whole("unit_price"),
            "discount": truncate_non_negative("discount"),
            "line_index": count_or_one("line_index"),
            "title": col("service_title"),
            "product_type": col("product_type"),
        }
        return units.withColumn("line", build_struct(line_fields)).withColumn(
            "lines", serialize_line(col("line"))
        )

    def sales(self, synced: DataFrame) -> DataFrame:
        """Add the keys and titles for deals. Service deals always use the placeholder invoice title, not the actual one."""
        keys = {"invoice_vid": col("record_key"), "item_key": col("record_key")}
        titles = {"item_title": col("service_title"), "invoice_title": lit("")}
        return synced.withColumns(keys | titles)


def sync_service_invoices(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_size: int | None = None,
    hold_back: Sequence[str] = (),
) -> DataFrame:
    """Validate, send and confirm every open service invoice, returning one outcome row per invoice."""
    job = ServiceInvoiceSync(
        Store(spark, data_dir, state_dir),
        selection=WorkSelection(batch_size, hold_back),
    )
    return run_job(job).select(
        col("group_key").alias("invoice_vid"), *OUTCOME_OUTPUT_COLUMNS
    )


def create_service_deals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run only the service invoice job's deal step, creating one deal per newly synced sale of a trigger product."""
    job = ServiceInvoiceSync(Store(spark, data_dir, state_dir))
    return job.open_deals(job.outcomes())


def service_invoice_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Preview the payload of each open service invoice that passes validation, with its line item flattened."""
    job = ServiceInvoiceSync(Store(spark, data_dir, state_dir))
    invoices = job.write_documents("service_invoices", job.sendable())
    return invoices.select(
        col("group_key").alias("invoice_vid"),
        col("known_id").alias("invoice_id"),
        "title",
        jalali_stamp("issue_date").alias("invoice_date"),
        *(
            "contact_id",
            "organization_id",
            "owner_id",
            "warehouse_id",
            "bank_account_id",
        ),
        *(
            "product_id",
            "unit_id",
            "service_title",
            "line.quantity",
            "line.unit_price",
            "line.discount",
        ),
        truncate_non_negative("tax_percent").alias("tax_percent"),
        "line.line_index",
        when(col("call_type") == EDIT, "EditedItems")
        .otherwise("items")
        .alias("line_list"),
    )
