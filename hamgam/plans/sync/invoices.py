"""Shared sync logic for shop and service invoices: a common payload and a two-step API flow.

The first call creates a draft invoice in the CRM and returns its ID; the second confirms it.
"""

from abc import abstractmethod
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    posexplode,
    to_variant_object,
    transform,
    when,
)

from hamgam.functions.jalali import jalali_stamp
from hamgam.functions.json_values import (
    build_struct,
    to_json_object,
    prepend_array_field,
)
from hamgam.functions.money import whole
from hamgam.functions.text import format_message
from hamgam.operators.answers import (
    CONFIRM,
    CREATE,
    EDIT,
    get_call_response,
    require_success_response,
    require_returned_id,
)
from hamgam.operators.joins import union_all
from hamgam.operators.mappings import (
    BANK_ACCOUNT,
    CREATOR,
    DEFAULT_WAREHOUSE,
    ORGANIZATION,
    translate,
    with_default,
)
from hamgam.operators.verdicts import coalesce_rules, build_rule, is_waiting_for
from hamgam.plans.sync.deals import open_deals
from hamgam.plans.sync.job import TransactionSync
from hamgam.plans.sync.outboxes import enqueue_requests
from hamgam.plans.work import (
    RECORD_KEY_COLUMNS,
    get_unconsumed_responses,
    get_open_units,
)
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import ApiCall, to_outbox_requests
from hamgam.sources.store import Store
from hamgam.tables import (
    FAILED,
    INVOICE_HEADERS,
    INVOICE_TABLES,
    SERVICE_INVOICES,
    SYNCED,
    WAITING,
    SourceTable,
)

CONFIRM_CALL = ApiCall(CONFIRM, "PUT", "Invoice/groupUpdateStatus")
# CRM codes for the sales invoice type and the confirmed status.
SALES_INVOICE = 1
CONFIRMED = 3

NO_BANK_ACCOUNT_MESSAGE = "Could not find a default bank account for organization {}."
NOT_CONFIRMED_MESSAGE = "Invoice {} created, but status update failed: {}"


class Adjustment(NamedTuple):
    """An invoice-level adjustment, applied when the integer value of `column` times `sign` is positive."""

    adjustment_type: int
    title: str
    is_percent: bool
    column: str
    sign: int = 1


# CRM type codes and titles for tax, additions and deductions.
TAX = Adjustment(3, "مالیات", True, "tax_percent")
ADDITION = Adjustment(1, "اضافات", False, "addition_deduction")
DEDUCTION = Adjustment(2, "کسورات", False, "addition_deduction", sign=-1)
ADJUSTMENTS = {INVOICE_HEADERS: (TAX, ADDITION, DEDUCTION), SERVICE_INVOICES: (TAX,)}


class InvoiceSync(TransactionSync):
    """Base job that creates or edits invoices, confirms them, and passes synced invoices to deal creation.

    `with_contents` must add a `lines` column: the comma-separated `serialize_line` output for each line item.
    """

    item_table: SourceTable
    columns = (
        "title",
        "issue_date",
        "person_ref",
        "organization_vid",
        "creator_vid",
        "tax_percent",
    )
    create_call = ApiCall(CREATE, "POST", "Invoice/issue")
    edit_call = ApiCall(EDIT, "PUT", "Invoice/edit")
    call_types = (CREATE, EDIT, CONFIRM)
    answer_fields = (*TransactionSync.answer_fields, "answered_at")

    @abstractmethod
    def sales(self, synced: DataFrame) -> DataFrame:
        """Return synced invoice lines in the schema `select_deals` expects, including all that trigger a deal."""

    def resolve(self, units: DataFrame) -> DataFrame:
        units = translate(
            super().resolve(units),
            self.store.mappings,
            ORGANIZATION,
            CREATOR,
            BANK_ACCOUNT,
        )
        return with_default(units, self.store.settings, DEFAULT_WAREHOUSE)

    def answer_rules(self) -> Column:
        invoice_id = col("answer.returned_id")
        confirm_response = get_call_response(CONFIRM)
        error_message = format_message(
            NOT_CONFIRMED_MESSAGE, invoice_id, confirm_response["error_message"]
        )
        return coalesce_rules(
            require_success_response(),
            require_returned_id(invoice_id),
            build_rule(confirm_response.isNull(), WAITING, CONFIRM),
            build_rule(~confirm_response["ok"], FAILED, CONFIRM, error_message),
        )

    def given_id(self) -> Column:
        """Return the CRM-assigned ID, kept even if confirmation fails so that a retry edits the existing invoice."""
        return when(col("is_sendable"), col("answer.returned_id"))

    def document(self, is_edit: bool) -> Column:
        invoice_fields = {
            "title": col("title"),
            "invoiceType": SALES_INVOICE,
            "date": jalali_stamp("issue_date"),
            "personID": col("contact_id"),
            "organizationID": col("organization_id"),
            "ownerUserID": col("owner_id"),
            "bankAccountID": col("bank_account_id"),
            "additionDeductions": transform(
                build_adjustments(self.table), _build_adjustment_object
            ),
            "onlinePayment": False,
            "companyIDs": [],
        }
        if is_edit:
            edit_payload = to_json_object(
                {"id": col("known_id")}
                | invoice_fields
                | {"NewItems": [], "DeletedItemIDs": []}
            )
            return prepend_array_field(edit_payload, "EditedItems", col("lines"))
        return prepend_array_field(
            to_json_object(invoice_fields | {"personIDs": []}), "items", col("lines")
        )

    def follow_ups(self, outcomes: DataFrame) -> list[DataFrame]:
        accepted_df = outcomes.filter(is_waiting_for(CONFIRM))
        return [
            build_confirmation_requests(with_confirmation(accepted_df, col("answer")))
        ]

    def side_steps(self, outcomes: DataFrame, tag: str) -> list[Callable[[], object]]:
        return (
            [partial(self.open_deals, outcomes, tag)]
            if self.store.settings.deals_enabled
            else []
        )

    def open_deals(self, outcomes: DataFrame, tag: str | None = None) -> DataFrame:
        synced_df = outcomes.filter(col("outcome") == SYNCED).withColumn(
            "invoice_reply", col("answer.response_id")
        )
        return open_deals(self.store, self.sales(synced_df), self.item_table, tag)


def require_bank_account() -> Column:
    """Validate the branch's bank account. A missing account is a failure: it is set in the CRM, not by operators."""
    missing_rule = build_rule(
        BANK_ACCOUNT.text.isNull(),
        FAILED,
        BANK_ACCOUNT.reason,
        format_message(NO_BANK_ACCOUNT_MESSAGE, "organization_id"),
    )
    return coalesce_rules(missing_rule, BANK_ACCOUNT.if_garbled())


def build_adjustments(table: SourceTable) -> Column:
    """Build an invoice's adjustments as an array of (adjustment_type, title, is_percent, figure) structs."""

    def build_entry(adjustment: Adjustment) -> Column:
        value = (
            whole(adjustment.column)
            if adjustment.sign > 0
            else -whole(adjustment.column)
        )
        fields = {
            "adjustment_type": adjustment.adjustment_type,
            "title": adjustment.title,
            "is_percent": adjustment.is_percent,
        }
        return when(value > 0, build_struct(fields | {"figure": value}))

    return array_compact(array(*map(build_entry, ADJUSTMENTS[table])))


def build_discount_fields(discount: Column) -> tuple[Column, Column, Column]:
    """Convert an integer discount to the CRM's type, amount and percent fields. No discount is encoded as 0%."""
    return discount == 0, discount.cast("string"), lit("0")


def with_confirmation(invoices: DataFrame, response: Column) -> DataFrame:
    """Add the confirmation columns. The sale date is the acceptance timestamp, so reruns send the same payload."""
    return invoices.withColumns(
        {
            "invoice_ids": array(response["returned_id"]),
            "invoice_status": lit(CONFIRMED),
            "sell_date": jalali_stamp(response["answered_at"]),
        }
    )


def build_confirmation_requests(invoices: DataFrame) -> DataFrame:
    fields = {
        "invoiceIDs": col("invoice_ids"),
        "status": col("invoice_status"),
        "sellDate": col("sell_date"),
    }
    return to_outbox_requests(invoices, CONFIRM_CALL.with_body(to_json_object(fields)))


def serialize_line(line: Column) -> Column:
    """Serialize a line item struct to JSON using the CRM's field names."""
    discount_type, discount_amount, discount_percent = build_discount_fields(
        line["discount"]
    )
    return to_json_object(
        {
            "index": line["line_index"],
            "title": line["title"],
            "productID": line["product_id"],
            "productType": line["product_type"],
            "productUnitID": line["unit_id"],
            "hostWarehouseID": col("warehouse_id"),
            "count": line["quantity"],
            "unitPrice": line["unit_price"],
            "discountType": discount_type,
            "discountAmount": discount_amount,
            "discountPercent": discount_percent,
        }
    )


def _build_adjustment_object(entry: Column) -> Column:
    def build_variant(value_field: str) -> Column:
        fields = {
            "title": entry["title"],
            "type": entry["adjustment_type"],
            "calcType": entry["is_percent"],
        }
        return to_variant_object(build_struct(fields | {value_field: entry["figure"]}))

    return when(entry["is_percent"], build_variant("percent")).otherwise(
        build_variant("amount")
    )


def invoice_adjustments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the tax, addition and deduction entries for each open invoice, numbered with tax first."""
    store = Store(spark, data_dir, state_dir)

    def explode_adjustments(table: SourceTable) -> DataFrame:
        units = get_open_units(
            store,
            table,
            sorted({adjustment.column for adjustment in ADJUSTMENTS[table]}),
        )
        return units.select(
            *RECORD_KEY_COLUMNS,
            posexplode(build_adjustments(table)).alias("place", "entry"),
        )

    return union_all(map(explode_adjustments, INVOICE_TABLES)).select(
        "source_table",
        col("record_key").alias("invoice_vid"),
        (col("place") + 1).alias("entry_number"),
        "entry.*",
    )


def invoice_confirmations(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return confirmation details for each invoice whose latest create or edit the CRM accepted.

    Enqueues confirmation requests for unconfirmed invoices. The result is derived from API responses
    alone, so it also covers drafts that no sync job would reprocess.
    """
    store = Store(spark, data_dir, state_dir)
    responses_df = get_unconsumed_responses(
        store,
        INVOICE_TABLES,
        InvoiceSync.call_types,
        ["ok", "returned_id", "answered_at"],
    )
    # Response structs are ordered by their first field, the response ID.
    latest_response = greatest(get_call_response(CREATE), get_call_response(EDIT))
    columns = [
        *RECORD_KEY_COLUMNS,
        "invoice_ids",
        "invoice_status",
        "sell_date",
        "is_confirmed",
    ]
    accepted_df = materialize(
        with_confirmation(
            responses_df.filter(latest_response["returned_id"].isNotNull()),
            latest_response,
        )
        .withColumn("is_confirmed", get_call_response(CONFIRM)["ok"].eqNullSafe(True))
        .select(
            *columns,
            col("record_key").alias("group_key"),
            greatest(
                "after_response_id", get_call_response(CONFIRM)["response_id"]
            ).alias("after_response_id"),
        )
    )
    enqueue_requests(
        store,
        "confirmations",
        build_confirmation_requests(accepted_df.filter(~col("is_confirmed"))),
    )
    return accepted_df.select(*columns)
