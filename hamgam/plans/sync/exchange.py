"""Cross-table jobs for outgoing CRM requests, incoming responses and pending calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hamgam.operators.answers import (
    CALL_KEY,
    CONFIRM,
    CREATE,
    EDIT,
    RECREATABLE_TABLES,
    get_call_response,
    is_missing_in_crm,
    parse_responses,
    with_current_call,
)
from hamgam.operators.focus import Focus
from hamgam.operators.joins import union_all
from hamgam.plans.sync.cycle import SYNC_JOBS
from hamgam.plans.sync.job import SyncJob
from hamgam.plans.sync.outboxes import enqueue_requests
from hamgam.plans.work import (
    GROUP_KEY_COLUMNS,
    RECORD_KEY_COLUMNS,
    get_open_units,
    with_responses,
)
from hamgam.session import map_in_parallel
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import Outbox, to_outbox_requests
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_TABLES, SYNCED_TABLES, SourceTable, names


def build_initial_requests(store: Store, owner_id: int | None = None) -> DataFrame:
    """Build the create or edit request for every unit that passes validation, ignoring existing responses."""
    jobs = [job_type(store, owner_id) for job_type in SYNC_JOBS]
    return union_all(
        map_in_parallel(
            store.spark,
            lambda job: job.requests(job.with_contents(job.sendable())),
            jobs,
        )
    )


def write_request_outbox(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    """Write the initial request for every sendable unit to `request_outbox/` and read the result back.

    Unlike the per-job outboxes, this one includes calls that already have a response. It is
    intended for a delivery tool that tracks its own sent requests.
    """
    store = Store(spark, data_dir, state_dir)
    outbox = Outbox(store.dataset("request_outbox"))
    outbox.replace(build_initial_requests(store, owner_id))
    return outbox.read().select(*GROUP_KEY_COLUMNS, "http_method", "endpoint", "body")


def response_intake(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Parse each raw response into a code and an id or error message, and write them to the `replies` table.

    `is_answer` flags the latest attempt of each call, which is the one the sync jobs use.
    """
    store = Store(spark, data_dir, state_dir)
    raw = store.table("api_responses")
    latest_attempts = (
        raw.filter(col("record_key").isNotNull())
        .groupBy(*CALL_KEY)
        .agg(F.max("response_id").alias("response_id"))
        .select("response_id", lit(True).alias("is_answer"))
    )
    parsed = parse_responses(raw).select(
        "response_id", "code", "error_message", "returned_id"
    )
    responses = parsed.distinct().join(latest_attempts, "response_id", "left")
    return store.dataset("replies").replace(responses.fillna(False, ["is_answer"]))


def resume_open_calls(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write each unit's next pending call to the `open_calls` report, for resuming an interrupted run.

    An accepted invoice only needs its confirmation, so it isn't issued twice. Rejected calls aren't retried.
    """
    store = Store(spark, data_dir, state_dir)

    def get_units_with_responses(table: SourceTable) -> DataFrame:
        return with_responses(
            get_open_units(store, table),
            store,
            table,
            [CREATE, EDIT, CONFIRM],
            ["returned_id"],
        )

    invoice_id = col("answer.returned_id")
    has_no_response = col("answer").isNull()
    is_draft = (
        col("source_table").isin(names(INVOICE_TABLES))
        & invoice_id.isNotNull()
        & get_call_response(CONFIRM).isNull()
    )
    pending_calls = (
        with_current_call(union_all(map(get_units_with_responses, SYNCED_TABLES)))
        .filter(has_no_response | is_draft)
        .select(
            *GROUP_KEY_COLUMNS,
            "record_key",
            when(is_draft, CONFIRM).otherwise(col("call_type")).alias("next_call"),
            when(is_draft, invoice_id)
            .when(col("call_type") == EDIT, col("known_id"))
            .alias("target_id"),
        )
    )
    return store.report("open_calls", pending_calls)


def reissue_missing_targets(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track the recreation of products and invoices missing from the CRM, mapping old ids to new ones.

    Pending records are queued as create requests in the `reissued` outbox. A record that fails
    validation is queued without a payload, with the reason in `held_by`, and isn't delivered.
    """
    store = Store(spark, data_dir, state_dir)
    create_response = get_call_response(CREATE)
    progress = (
        when(create_response.isNull(), "to send")
        .when(create_response["returned_id"].isNotNull(), "recreated")
        .otherwise("refused")
    )

    def build_status_and_requests(
        job_type: type[SyncJob],
    ) -> tuple[DataFrame, DataFrame]:
        table = job_type.table
        units = with_responses(
            get_open_units(store, table), store, table, [CREATE, EDIT], ["returned_id"]
        )
        missing = materialize(
            units.filter(is_missing_in_crm()).select(
                *RECORD_KEY_COLUMNS,
                col("known_id").alias("lost_id"),
                create_response["returned_id"].alias("new_id"),
                progress.alias("progress"),
                "after_response_id",
            )
        )
        to_send = missing.filter(col("progress") == "to send").select(
            "record_key", "after_response_id"
        )
        job = job_type(
            store,
            focus=Focus.on(
                to_send.select("record_key", col("record_key").alias("group_key"))
            ),
        )
        resolved = job.resolve(job.units().join(to_send, "record_key"))
        creates = materialize(
            resolved.withColumns(
                {"call_type": lit(CREATE), "held_by": job.checks()["reason"]}
            )
        )
        is_blocked = col("held_by").isNotNull()
        ready_requests = job.requests(job.with_contents(creates.filter(~is_blocked)))
        blocked_requests = to_outbox_requests(
            creates.filter(is_blocked),
            job.create_call.with_body(lit(None).cast("string")),
        )
        status = missing.join(
            creates.select(*RECORD_KEY_COLUMNS, "held_by"), RECORD_KEY_COLUMNS, "left"
        ).drop("after_response_id")
        return status, union_all([ready_requests, blocked_requests])

    job_types = [
        job_type for job_type in SYNC_JOBS if job_type.table in RECREATABLE_TABLES
    ]
    statuses, requests = zip(
        *map_in_parallel(spark, build_status_and_requests, job_types), strict=True
    )
    enqueue_requests(store, "reissued", union_all(requests))
    return union_all(statuses)
