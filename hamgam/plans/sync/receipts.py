"""Sync payment receipts to CRM accounts as income records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, concat_ws, lit, when

from hamgam.functions.jalali import jalali_stamp
from hamgam.functions.json_values import build_struct, to_json_object
from hamgam.functions.text import null_if_empty, is_non_empty, format_message
from hamgam.functions.words import amount_words
from hamgam.operators.answers import (
    CREATE,
    require_success_response,
    require_returned_id,
)
from hamgam.operators.mappings import (
    DEFAULT_ACCOUNT,
    ROUTED_ACCOUNT,
    translate,
    with_default,
)
from hamgam.operators.verdicts import coalesce_rules, build_rule
from hamgam.plans.sync.job import TransactionSync
from hamgam.plans.sync.runner import run_job
from hamgam.plans.work import WorkSelection
from hamgam.sources.outbox import ApiCall
from hamgam.sources.store import Store
from hamgam.tables import FAILED, RECEIPTS, RETRY, SKIPPED, SYNCED

# Maps each payment method (transfer, cheque, cash) to the column used as its account lookup key.
ROUTING_COLUMN_BY_METHOD = {
    "حواله": "bank_account",
    "چک": "bank_name",
    "نقد": "receive_type",
}

NO_ACCOUNT_MESSAGE = (
    "Could not determine Account ID. No mapping for '{}' and no fallback found."
)
NO_AMOUNT_MESSAGE = "The receipt has no amount."
BUSINESS_ERROR_MESSAGE = "API business logic error: {}"


class ReceiptSync(TransactionSync):
    """Post each receipt as a wallet charge with one cash payment, regardless of payment method."""

    job_id = "sync_receipts"
    table = RECEIPTS
    subject = "receipts"
    item_name = "Receipt"
    columns = (
        *("title", "receipt_date", "person_ref", "amount"),
        *(
            "pay_method",
            *ROUTING_COLUMN_BY_METHOD.values(),
            "cheque_number",
            "cheque_date",
        ),
    )
    create_call = ApiCall(CREATE, "POST", "OperatingIncome/addNew")
    answer_fields = ("ok", "error_message", "business_error", "income_id")

    def resolve(self, units: DataFrame) -> DataFrame:
        return with_account(super().resolve(units), self.store)

    def checks(self) -> Column:
        return coalesce_rules(
            self.needs_contact(),
            build_rule(
                col("route") == "none",
                SKIPPED,
                "account",
                format_message(NO_ACCOUNT_MESSAGE, "route_value"),
            ),
            build_rule(col("amount").isNull(), RETRY, "amount", NO_AMOUNT_MESSAGE),
            ROUTED_ACCOUNT.if_garbled("value"),
            when(col("route") == "default", DEFAULT_ACCOUNT.if_garbled("value")),
        )

    def answer_rules(self) -> Column:
        business_error = col("answer.business_error")
        return coalesce_rules(
            require_success_response(),
            build_rule(
                business_error.isNotNull(),
                FAILED,
                "business",
                format_message(BUSINESS_ERROR_MESSAGE, business_error),
            ),
            require_returned_id(col("answer.income_id")),
        )

    def given_id(self) -> Column:
        return when(col("outcome") == SYNCED, col("answer.income_id"))

    def with_contents(self, units: DataFrame) -> DataFrame:
        return units.withColumns(
            {
                "amount_words": amount_words("amount"),
                "payment_date": jalali_stamp("receipt_date"),
                "payment_text": payment_text(),
            }
        )

    def document(self, is_edit: bool) -> Column:
        payment = {
            "accountID": col("account_id"),
            "amount": col("amount"),
            "amountInWord": col("amount_words"),
            "date": col("payment_date"),
            "description": col("payment_text"),
        }
        return to_json_object(
            {
                "personID": col("contact_id"),
                "description": col("title"),
                "paymentType": True,
                "walletCharge": True,
                "invoices": [],
                "cashPayments": array(build_struct(payment)),
                "checkPayments": [],
            }
        )


def with_account(receipts: DataFrame, store: Store) -> DataFrame:
    """Add `route_value`, `route` (mapped, default or none) and `account_id`.

    A malformed mapping leaves `account_id` null, since falling back would post to the wrong account.
    """
    route_candidates = (
        when(col("pay_method") == method, col(column))
        for method, column in ROUTING_COLUMN_BY_METHOD.items()
    )
    routed = receipts.withColumn("route_value", coalesce(*route_candidates))
    routed = translate(routed, store.mappings, ROUTED_ACCOUNT)
    is_mapped = is_non_empty(ROUTED_ACCOUNT.text)
    return with_default(routed, store.settings, DEFAULT_ACCOUNT).withColumns(
        {
            "route": when(is_mapped, "mapped")
            .when(is_non_empty(DEFAULT_ACCOUNT.text), "default")
            .otherwise("none"),
            "account_id": when(is_mapped, col(ROUTED_ACCOUNT.target)).otherwise(
                col(DEFAULT_ACCOUNT.target)
            ),
        }
    )


def payment_text() -> Column:
    """Build a payment description from its title, method and any cheque details."""
    return concat_ws(
        " | ",
        format_message("Title: {}", "title"),
        format_message(
            "Payment Method: {}", coalesce(null_if_empty("pay_method"), lit("N/A"))
        ),
        concat(lit("Bank: "), null_if_empty("bank_name")),
        concat(lit("Cheque No: "), null_if_empty("cheque_number")),
        concat(lit("Cheque Date: "), col("cheque_date").cast("string")),
    )


def sync_receipts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    batch_size: int | None = None,
    hold_back: Sequence[str] = (),
) -> DataFrame:
    """Post every open receipt as income and return one outcome row per receipt."""
    job = ReceiptSync(
        Store(spark, data_dir, state_dir),
        selection=WorkSelection(batch_size, hold_back),
    )
    return run_job(job).select(
        col("group_key").alias("receipt_vid"), "idd", "outcome", "reason", "target_id"
    )


def receipt_income_documents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Preview the payload for each open receipt that has a contact, an amount and an account."""
    job = ReceiptSync(Store(spark, data_dir, state_dir))
    return job.write_documents("incomes", job.sendable()).select(
        col("group_key").alias("receipt_vid"),
        *(
            "contact_id",
            "account_id",
            "title",
            "amount",
            "amount_words",
            "payment_date",
            "payment_text",
        ),
    )


def route_receipt_accounts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the target account and routing reason for every receipt, open or not, under the current mappings."""
    store = Store(spark, data_dir, state_dir)
    return with_account(store.table("receipts"), store).select(
        "idd", "route_value", "route", "account_id"
    )
