"""Sync store invoices, which have a header and any number of line items."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    lit,
    sort_array,
    struct,
)

from hamgam.functions.jalali import jalali_stamp
from hamgam.functions.money import count_or_one, truncate_non_negative
from hamgam.functions.text import null_if_zero
from hamgam.operators.dependencies import (
    require_line_product,
    require_lines,
    with_line_verdict,
    with_product_id,
)
from hamgam.operators.joins import join_dimension
from hamgam.operators.mappings import (
    CREATOR,
    DEFAULT_WAREHOUSE,
    ORGANIZATION,
    PRODUCT_UNIT,
    translate,
    with_default,
)
from hamgam.operators.ordering import with_id_blocks, with_row_number_from_blocks
from hamgam.operators.verdicts import coalesce_rules
from hamgam.plans.sync.deals import get_active_triggers
from hamgam.plans.sync.invoices import (
    InvoiceSync,
    build_discount_fields,
    serialize_line,
    require_bank_account,
)
from hamgam.plans.sync.job import OUTCOME_OUTPUT_COLUMNS
from hamgam.plans.sync.runner import run_job
from hamgam.plans.work import WorkSelection, get_lines_in_focus, get_open_lines
from hamgam.sources.folders import materialize
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_HEADERS, INVOICE_ITEMS

LINE_FIELDS = [
    "product_id",
    "unit_id",
    "quantity",
    "unit_price",
    "discount",
    "line_index",
    "title",
    "product_type",
]
LINES_PER_CHUNK = 10_000
# The serialized line fields that `store_invoice_documents` returns, and their output names.
LINE_PAYLOAD_SCHEMA = "productID long, productUnitID long, count long, unitPrice long, discountAmount string, index long"
LINE_OUTPUT_SCHEMA = "product_id long, unit_id long, quantity long, unit_price long, discount decimal(38,0), line_index long"


class StoreInvoiceSync(InvoiceSync):
    """Sync job for store invoices. One invalid line blocks the entire invoice."""

    job_id = "sync_store_invoices"
    table = INVOICE_HEADERS
    item_table = INVOICE_ITEMS
    subject = "store invoices"
    item_name = "Invoice"
    columns = (*InvoiceSync.columns, "addition_deduction")

    @cached_property
    def lines(self) -> DataFrame:
        """A superset of the open lines with their CRM ids, materialized for reuse by validation, documents and deals."""
        lines = get_lines_in_focus(self.store, self.focus)
        services = self.store.rows_with(
            "services", "service_vid", lines.select("product_vid")
        )
        resolved = translate(
            with_product_id(lines, services), self.store.mappings, PRODUCT_UNIT
        )
        message_columns = ["product_vid", PRODUCT_UNIT.source, PRODUCT_UNIT.text_column]
        return materialize(
            resolved.select(
                "invoice_vid", "item_vid", "idd", *LINE_FIELDS, *message_columns
            )
        )

    def resolve(self, units: DataFrame) -> DataFrame:
        line_rule = coalesce_rules(require_line_product(), PRODUCT_UNIT.required())
        return super().resolve(with_line_verdict(units, self.lines, line_rule))

    def checks(self) -> Column:
        return coalesce_rules(
            require_lines(),
            self.needs_contact(),
            ORGANIZATION.required(),
            CREATOR.required(),
            DEFAULT_WAREHOUSE.required(),
            require_bank_account(),
            col("line_verdict"),
        )

    def passing(self, units: DataFrame) -> DataFrame:
        """Return the valid units, materialized because `with_contents` reads them twice."""
        return materialize(super().passing(units))

    def with_contents(self, units: DataFrame) -> DataFrame:
        """Aggregate each invoice's lines into one row, since an invoice is sent as a single request.

        No other step collects the lines into one row. Numbering, JSON serialization and chunking are distributed
        across tasks, so the final task for an invoice only concatenates its chunks, regardless of invoice size.
        """
        selected_lines = join_dimension(
            self.lines,
            units.select(col("record_key").alias("invoice_vid")),
            "invoice_vid",
            "left_semi",
        )
        lines = with_default(
            number_lines(selected_lines), self.store.settings, DEFAULT_WAREHOUSE
        )
        serialized_lines = lines.select(
            "invoice_vid", "place", serialize_line(struct(*LINE_FIELDS)).alias("lines")
        )
        concat_expr = array_join(
            sort_array(collect_list(struct("place", "lines")))["lines"], ","
        ).alias("lines")
        chunks = serialized_lines.groupBy(
            "invoice_vid", floor(col("place") / LINES_PER_CHUNK).alias("piece")
        ).agg(concat_expr)
        lines_by_invoice = (
            chunks.toDF("record_key", "place", "lines")
            .groupBy("record_key")
            .agg(concat_expr)
        )
        return units.join(lines_by_invoice, "record_key")

    def sales(self, synced: DataFrame) -> DataFrame:
        renamed = synced.withColumnsRenamed(
            {"record_key": "invoice_vid", "title": "invoice_title"}
        )
        invoices = renamed.select(
            "invoice_vid", "invoice_title", "invoice_reply", "contact_id", "owner_id"
        )
        lines = self.lines.withColumnsRenamed(
            {"item_vid": "item_key", "title": "item_title"}
        )
        trigger_lines = lines.join(
            get_active_triggers(self.store), "product_id", "left_semi"
        )
        return join_dimension(trigger_lines, invoices, "invoice_vid", "inner")


def with_line_defaults(lines: DataFrame) -> DataFrame:
    """Apply quantity, price and discount defaults. `line_index` becomes null where the row number should be used."""
    return lines.withColumns(
        {
            "quantity": count_or_one("quantity"),
            "unit_price": coalesce("unit_price", lit(0)),
            "discount": truncate_non_negative("discount"),
            "line_index": null_if_zero("line_index"),
        }
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Apply defaults and add a per-invoice row number (`place`) without shuffling an entire invoice to one task."""
    numbered = with_row_number_from_blocks(
        with_id_blocks(with_line_defaults(lines)), ["invoice_vid"], ["idd"], "place"
    )
    return numbered.withColumn("line_index", coalesce("line_index", "place"))


def sync_store_invoices(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_size: int | None = None,
    hold_back: Sequence[str] = (),
) -> DataFrame:
    """Validate, send and confirm every open store invoice, returning one outcome row per invoice."""
    job = StoreInvoiceSync(
        Store(spark, data_dir, state_dir),
        selection=WorkSelection(batch_size, hold_back),
    )
    return run_job(job).select(
        col("group_key").alias("invoice_vid"), *OUTCOME_OUTPUT_COLUMNS
    )


def create_store_deals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run only the store invoice job's deal step, creating one deal per trigger line of a newly synced invoice."""
    job = StoreInvoiceSync(Store(spark, data_dir, state_dir))
    return job.open_deals(job.outcomes())


def store_invoice_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Preview the payload of each open store invoice that passes validation, with its lines in order."""
    job = StoreInvoiceSync(Store(spark, data_dir, state_dir))
    lines = from_json(
        concat(lit("["), "lines", lit("]")), f"array<struct<{LINE_PAYLOAD_SCHEMA}>>"
    )
    return job.write_documents("store_invoices", job.sendable()).select(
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
        lines.cast(f"array<struct<{LINE_OUTPUT_SCHEMA}>>").alias("line_items"),
    )


def store_invoice_lines(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the lines of all open store invoices in CRM format, with defaults, line numbers and encoded discounts."""
    lines = number_lines(get_open_lines(Store(spark, data_dir, state_dir)))
    discount_type, discount_amount, discount_percent = build_discount_fields(
        col("discount")
    )
    return lines.select(
        *(
            "idd",
            "invoice_vid",
            "title",
            "product_type",
            "quantity",
            "unit_price",
            "line_index",
        ),
        discount_type.alias("discount_type"),
        discount_amount.alias("discount_amount"),
        discount_percent.alias("discount_percent"),
    )
