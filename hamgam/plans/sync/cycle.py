"""Orchestrate the nightly sync jobs."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hamgam.errors import InvalidRequestError
from hamgam.operators.joins import union_all
from hamgam.plans.admin.actions import bulk_action
from hamgam.plans.sync.contacts import ContactSync
from hamgam.plans.sync.crm_lists import refresh_lists
from hamgam.plans.sync.deals import link_created_deals
from hamgam.plans.sync.delivery import deliver
from hamgam.plans.sync.duplicates import DEDUPE_JOB, run_duplicate_marking
from hamgam.plans.sync.job import SyncJob
from hamgam.plans.sync.products import ProductSync
from hamgam.plans.sync.receipts import ReceiptSync
from hamgam.plans.sync.runner import run_job
from hamgam.plans.sync.service_invoices import ServiceInvoiceSync
from hamgam.plans.sync.source_changes import merge_next_rows
from hamgam.plans.sync.store_invoices import StoreInvoiceSync
from hamgam.plans.sync.summary import build_item_details, summarise_run
from hamgam.plans.work import (
    ALL_WORK,
    RECORD_RESPONSE_LOG,
    VERSION_RESPONSE_LOG,
    WorkSelection,
    union_tables,
)
from hamgam.session import create_literal_df, map_in_parallel
from hamgam.sources.crm import CrmConfig
from hamgam.sources.folders import materialize
from hamgam.sources.run_log import RunLog, RunSeries
from hamgam.sources.store import Store

SYNC_JOBS = (
    ContactSync,
    ProductSync,
    StoreInvoiceSync,
    ServiceInvoiceSync,
    ReceiptSync,
)
JOB_IDS = (DEDUPE_JOB, *(job.job_id for job in SYNC_JOBS))
CYCLES = "cycle"

_SUMMARY_SCHEMA = "job_id string, successful long, failed long, skipped long, waiting long, run_status string, message string"


def run_cycle(
    store: Store,
    job_ids: Sequence[str] = JOB_IDS,
    crm: CrmConfig | None = None,
    owner_id: int | None = None,
    selection: WorkSelection = ALL_WORK,
) -> None:
    """Run the jobs in JOB_IDS order, each reading the state written by the previous ones.

    When resuming after an interruption, completed jobs are skipped and the interrupted job skips
    the writes it already committed.
    """
    run_log = RunLog(store)
    cycles = RunSeries(store, CYCLES)
    with cycles.next_run() as tag:
        if crm:
            refresh_lists(store, crm)
        if store.versioned_replies and len(job_ids) > 1:
            # Split both response logs up front, because each job reads its subset several times.
            map_in_parallel(
                store.spark,
                store.split_log,
                (RECORD_RESPONSE_LOG, VERSION_RESPONSE_LOG),
            )
        runners = {
            job.job_id: partial(run_job, job(store, owner_id, selection), run_log, crm)
            for job in SYNC_JOBS
        }
        runners[DEDUPE_JOB] = partial(run_duplicate_marking, store, run_log)
        for job_id in JOB_IDS:
            if job_id in job_ids and RunSeries(store, job_id).is_due(
                cycles.folder / tag
            ):
                runners[job_id]()
        if crm:
            deliver(store, crm)
            link_created_deals(store)


def nightly_sync_cycle(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    jobs: Sequence[str] = JOB_IDS,
    crm: CrmConfig | None = None,
    owner_id: int | None = None,
    batch_size: int | None = None,
    hold_back: Sequence[str] = (),
    versioned_replies: bool = False,
) -> DataFrame:
    """Mark duplicates, then sync contacts, products, store and service invoices and receipts, or run only `jobs`.

    Syncing a contact or product unblocks its invoices in the same cycle. With `crm`, each job
    sends its requests and receives the responses before the next starts, and contacts are owned
    by the logged-in user unless `owner_id` is set. Without `crm`, jobs use the stored responses
    (including `next_responses` if `versioned_replies` is set) and leave pending requests in their
    outboxes. Returns the final status and CRM ID of every row in the five tables.
    """
    if unknown := sorted(set(jobs) - set(JOB_IDS)):
        raise InvalidRequestError(f"Unknown jobs {unknown}; choose from {JOB_IDS}")
    if crm and versioned_replies:
        raise InvalidRequestError(
            "Versioned replies come from a delivery tool of your own, and can't be mixed with direct calls"
        )
    selection = WorkSelection(batch_size, hold_back)
    store = (
        Store.lasting(spark, data_dir, state_dir)
        if crm
        else Store(spark, data_dir, state_dir, versioned_replies)
    )
    run_cycle(store, jobs, crm, owner_id or (crm.user_id() if crm else None), selection)
    return _get_final_state(store)


def second_night_cycle(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run a nightly cycle, merge the next source extract, retry all failed units, then run a second cycle.

    The second cycle uses versioned responses, so retried units and new versions are sent again,
    while units that are still waiting do not repeat calls that have a response. An interrupted run
    resumes at the interrupted step. Returns the final status and CRM ID of every row.
    """
    first_store = Store(spark, data_dir, state_dir)
    second_store = Store(
        spark, data_dir, first_store.state.path, versioned_replies=True
    )
    workflow_runs, cycle_runs, merge_runs = (
        RunSeries(first_store, name) for name in ("two_nights", CYCLES, "day")
    )
    with workflow_runs.next_run() as tag:
        checkpoint_dir = workflow_runs.folder / tag
        if cycle_runs.is_due(checkpoint_dir / "first"):
            run_cycle(first_store)
        if merge_runs.is_due(checkpoint_dir):
            with merge_runs.next_run():
                merge_next_rows(first_store)
                bulk_action(first_store, "retry")
        if cycle_runs.is_due(checkpoint_dir / "second"):
            run_cycle(second_store)
    return _get_final_state(second_store)


def summarise_sync_runs(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Evaluate each sync job's units against the current state and log the result without modifying the tables.

    Returns one row per job with its counts, status and summary text.
    """
    store = Store(spark, data_dir, state_dir)
    run_log = RunLog(store)

    def summarise_job(job: SyncJob) -> dict:
        with run_log.run(job.job_id, series=f"summary_of_{job.job_id}") as run:
            items = materialize(job.log_items(job.outcomes()))
            summary = summarise_run(job.job_id, job.subject, items)
            run.log(
                summary.run_status,
                summary.message,
                summary.details,
                run.stage_items(build_item_details(items)),
            )
        return asdict(summary)

    return create_literal_df(
        spark,
        map_in_parallel(spark, summarise_job, [job(store) for job in SYNC_JOBS]),
        _SUMMARY_SCHEMA,
    )


def preview_sync_outcomes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Dry-run each sync job independently and return its unit counts by call type, outcome and reason.

    Nothing is queued, logged or changed.
    """
    store = Store(spark, data_dir, state_dir)

    def count_outcomes(job: SyncJob) -> DataFrame:
        outcomes = job.outcomes().select(
            lit(job.job_id).alias("job_id"), "call_type", "outcome", "reason"
        )
        return outcomes.groupBy(*outcomes.columns).agg(count("*").alias("units"))

    return union_all(
        map_in_parallel(spark, count_outcomes, [job(store) for job in SYNC_JOBS])
    )


def _get_final_state(store: Store) -> DataFrame:
    rows = union_tables(store, ["idd", "fetch_status", "target_id"])
    return rows.select("source_table", "idd", "record_key", "fetch_status", "target_id")
