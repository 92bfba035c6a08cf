"""Predict which open service invoices are likely to fail to sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hamgam.functions.text import is_non_empty
from hamgam.operators.focus import NO_FOCUS
from hamgam.operators.scoring import assign_split, signal_flags, train_and_score
from hamgam.operators.versions import PLACEHOLDER_IDS, get_latest_records
from hamgam.plans.sync.service_invoices import ServiceInvoiceSync
from hamgam.sources.store import Store
from hamgam.tables import FAILED, SYNCED

HOLDOUT_START_DATE = "2024-09-01"


def sync_failure_risk(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    held_out_from: str = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict each service invoice's failure probability, training on synced or failed ones before `held_out_from`.

    Features come from the sync job's lookups and the invoice's own values, never from its
    status, message or id. The model is saved under `models/failure_risk`.
    """
    store = Store(spark, data_dir, state_dir)
    job = ServiceInvoiceSync(store, focus=NO_FOCUS)
    versions = store.table("service_invoices").select(
        "invoice_vid", "idd", "fetch_status", "is_delete", *job.columns
    )
    lookup_columns = [
        "contact_id",
        "product_id",
        "organization_id",
        "owner_id",
        "unit_id",
        "bank_account_id",
    ]
    features = [
        *(
            col(column).isNull()
            for column in [*lookup_columns, "issue_date", "quantity", "unit_price"]
        ),
        *(
            col(column).isin(*PLACEHOLDER_IDS)
            for column in ("contact_id", "product_id")
        ),
        *(col(column) <= 0 for column in ("quantity", "unit_price")),
        *(col(column) != 0 for column in ("discount", "tax_percent")),
        *(~is_non_empty(column) for column in ("title", "service_title")),
        col("is_delete"),
    ]
    label = when(col("fetch_status") == FAILED, 1).when(
        col("fetch_status") == SYNCED, 0
    )
    is_holdout = col("issue_date") >= lit(held_out_from).cast("timestamp_ntz")
    examples = job.resolve(get_latest_records(versions, "invoice_vid")).select(
        "invoice_vid",
        label.alias("label"),
        assign_split(label, is_holdout).alias("data_split"),
        signal_flags(features).alias("signals"),
    )
    return train_and_score(examples, store.dataset("models/failure_risk"), "risk").drop(
        "signals"
    )
