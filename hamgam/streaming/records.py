"""Streaming jobs over the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from hamgam.operators.dependencies import filter_active_lines
from hamgam.operators.duplicates import aggregate_buyer_activity
from hamgam.operators.joins import union_all, join_stream_to_dimension
from hamgam.operators.versions import get_latest_records, sync_action, units
from hamgam.plans.sync.deals import get_active_triggers, get_trigger_services, unlinked
from hamgam.session import map_in_parallel
from hamgam.sources.folders import materialize
from hamgam.sources.schemas import LONG, STRING, build_schema
from hamgam.sources.store import Store
from hamgam.streaming.feeds import StreamJob, get_batch_tag, deduplicate_stream
from hamgam.streaming.keyed_table import KeyedTable
from hamgam.tables import INVOICE_TABLES, MEMBERSHIPS, PENDING

STATUS_COUNT_SCHEMA = build_schema(
    organization=STRING, sync_status=STRING, invoices=LONG
)
DEAL_CANDIDATE_SCHEMA = build_schema(
    invoice_vid=STRING, item_vid=STRING, product_id=LONG, funnel_level_id=LONG
)


def stream_work_units(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain each person's open work unit, and append the units changed by each batch to an outbox.

    A late-arriving older version never replaces a newer one, but may supply the CRM id.
    """
    store = Store(spark, data_dir, state_dir)
    job = StreamJob(store, "work_units")
    versions_df = job.arrivals(
        "memberships", ["idd", "person_vid", "member_vid", "target_id", "fetch_status"]
    )
    open_units_df = units(
        versions_df.filter(store.settings.in_scope(MEMBERSHIPS)), MEMBERSHIPS
    ).select(
        col("group_key").alias("person_vid"),
        "idd",
        col("record_key").alias("member_vid"),
        "known_id",
        sync_action().alias("sync_action"),
    )
    table = KeyedTable(job.dataset("units"), ["person_vid"], open_units_df.schema)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = table.upsert(batch_df, batch_id)
        unit_state = struct("idd", "known_id")
        previous_df = table.before(batch_id, batch_df).select(
            "person_vid", unit_state.alias("earlier")
        )
        changed_df = batch_df.join(previous_df, "person_vid", "left").filter(
            ~unit_state.eqNullSafe(col("earlier"))
        )
        job.dataset("outbox").append(
            changed_df.drop("earlier"), get_batch_tag(batch_id)
        )

    job.catch_up(open_units_df, on_batch)
    return table.read()


def stream_status_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain shop invoice counts per branch and status, using the latest version of each invoice.

    Each batch decrements its invoices' previous groups and increments their new ones, avoiding a full recount.
    """
    job = StreamJob(Store(spark, data_dir, state_dir), "status_counts")
    versions_df = job.arrivals(
        "invoice_headers", ["idd", "invoice_vid", "organization_vid", "fetch_status"]
    ).select(
        "invoice_vid",
        "idd",
        coalesce("organization_vid", lit("unknown")).alias("organization"),
        coalesce("fetch_status", lit(PENDING)).alias("sync_status"),
    )
    latest_df = get_latest_records(versions_df, "invoice_vid").drop("idd")
    invoices = KeyedTable(job.dataset("invoices"), ["invoice_vid"], latest_df.schema)
    counts = job.dataset("counts")

    def to_deltas(df: DataFrame, delta: int) -> DataFrame:
        return df.select("organization", "sync_status", lit(delta).alias("invoices"))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = invoices.upsert(batch_df, batch_id)
        count_dfs = [
            counts.read(STATUS_COUNT_SCHEMA),
            to_deltas(invoices.before(batch_id, batch_df), -1),
            to_deltas(batch_df, 1),
        ]
        totals_df = (
            union_all(count_dfs)
            .groupBy("organization", "sync_status")
            .agg(F.sum("invoices").alias("invoices"))
        )
        counts.replace(totals_df.filter(col("invoices") > 0), get_batch_tag(batch_id))

    job.catch_up(latest_df, on_batch)
    return counts.read(STATUS_COUNT_SCHEMA)


def stream_member_activity(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain each buyer's latest invoice time across both invoice streams, for ranking duplicates."""
    job = StreamJob(Store(spark, data_dir, state_dir), "member_activity")
    invoice_dfs = map_in_parallel(
        spark,
        lambda table: job.arrivals(table.name, ["person_ref", "issue_date"]),
        INVOICE_TABLES,
    )
    activity_df = aggregate_buyer_activity(*invoice_dfs)
    table = KeyedTable(job.dataset("activity"), ["person_ref"], activity_df.schema)
    job.catch_up(activity_df, table.upsert)
    return table.read()


def stream_deal_candidates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Flag incoming shop line items that match an active trigger and have no deal, deduplicated across versions."""
    store = Store(spark, data_dir, state_dir)
    job = StreamJob(store, "deal_candidates")
    triggers_df = materialize(get_trigger_services(store, get_active_triggers(store)))
    lines_df = filter_active_lines(
        job.arrivals(
            "invoice_items",
            ["idd", "invoice_vid", "item_vid", "product_vid", "is_delete"],
        )
    )
    sales_df = join_stream_to_dimension(
        lines_df.filter(col("item_vid").isNotNull()),
        triggers_df,
        "product_vid",
        row_id="idd",
    )
    new_sales_df = deduplicate_stream(
        sales_df.select("invoice_vid", "item_vid", "product_id")
    )
    candidates = job.dataset("candidates")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_funnel_level_df = materialize(batch_df).join(
            get_active_triggers(store), "product_id"
        )
        without_deal_df = unlinked(
            with_funnel_level_df.withColumn("item_key", col("item_vid")), store
        )
        candidates.append(
            without_deal_df.select(*DEAL_CANDIDATE_SCHEMA.names),
            get_batch_tag(batch_id),
        )

    job.catch_up(new_sales_df, on_batch)
    return candidates.read(DEAL_CANDIDATE_SCHEMA)
