"""Run a sync job, ordering its writes so that it can be safely interrupted at any point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hamgam.operators.joins import union_all
from hamgam.operators.versions import is_pending
from hamgam.plans.sync.delivery import deliver
from hamgam.plans.sync.job import SyncJob
from hamgam.plans.sync.outboxes import enqueue_requests
from hamgam.plans.sync.summary import build_item_details, summarise_run
from hamgam.plans.work import (
    IN_FLIGHT_SCHEMA,
    CONSUMED_RESPONSE_SCHEMA,
    get_in_flight_dataset,
    get_consumed_responses_dataset,
)
from hamgam.session import run_in_parallel
from hamgam.sources.blocks import RowUpdates
from hamgam.sources.crm import CrmConfig
from hamgam.sources.datasets import PART, Version
from hamgam.sources.folders import materialize
from hamgam.sources.run_log import RunLog
from hamgam.tables import FAILED, SYNCED, WAITING


def run_job(
    job: SyncJob, log: RunLog | None = None, crm: CrmConfig | None = None
) -> DataFrame:
    """Apply the CRM's responses, enqueue outstanding requests, and return the outcomes.

    If `crm` is given, requests are sent first, so that all units are finalized in this run.
    Otherwise, each run after a delivery advances every unit by one step.

    The outcomes are persisted first and everything else is derived from that copy, so a restarted
    run applies the same outcomes. The table is published last: a unit stays pending until all
    its follow-up requests are persisted in an outbox.
    """
    store = job.store
    with (log or RunLog(store)).run(job.job_id) as run:
        outcomes_dataset = store.dataset(f"outcomes/{job.table.name}")
        if crm and not outcomes_dataset.tagged(run.tag):
            send_pending_requests(job, crm)
        outcomes = outcomes_dataset.replace(job.outcomes(), run.tag)
        summary = summarise_run(job.job_id, job.subject, outcomes)
        staged_items, write_back_versions, in_flight_version, *_ = run_in_parallel(
            store.spark,
            lambda: run.stage_items(build_item_details(job.log_items(outcomes))),
            lambda: (
                _stage_write_back(job, outcomes, run.tag) if summary.decided else []
            ),
            lambda: _stage_in_flight(job, outcomes, col("outcome") == WAITING, run.tag),
            lambda: enqueue_requests(
                store, job.job_id, job.owed_requests(outcomes), run.tag
            ),
            *job.side_steps(outcomes, run.tag),
        )
        for version in (*write_back_versions, in_flight_version):
            version.publish()
        run.log(summary.run_status, summary.message, summary.details, staged_items)
    return outcomes


def send_pending_requests(job: SyncJob, crm: CrmConfig) -> None:
    """Send a job's outstanding requests and any follow-up requests until none remain.

    A unit needs at most three sequential calls. The job's table isn't modified here, so the
    subsequent run updates it only once.
    """
    while True:
        outcomes = materialize(job.outcomes())
        _stage_in_flight(job, outcomes, col("is_sendable")).publish()
        enqueue_requests(job.store, job.job_id, job.owed_requests(outcomes))
        if deliver(job.store, crm, [job.job_id]).isEmpty():
            return


def _stage_write_back(job: SyncJob, outcomes: DataFrame, tag: str) -> list[Version]:
    """Stage the table's changed blocks and the consumed response offsets, which must be published in that order."""
    store = job.store
    consumed_offsets = outcomes.select(*CONSUMED_RESPONSE_SCHEMA.names).dropna()
    block_versions, offsets_version = run_in_parallel(
        store.spark,
        lambda: store.stage_changes(
            job.table.name,
            RowUpdates(materialize(job.state_changes(outcomes))),
            tag=tag,
        ),
        lambda: get_consumed_responses_dataset(store, job.table, job.replies.log).stage(
            consumed_offsets.write.parquet, PART, tag
        ),
    )
    return [*block_versions, offsets_version]


def _stage_in_flight(
    job: SyncJob, outcomes: DataFrame, is_waiting: Column, tag: str | None = None
) -> Version:
    """Stage the waiting units. An unsendable unit doesn't block later versions, since it might wait indefinitely.

    An existing entry is kept until its unit is finalized or no longer pending, even if this run didn't evaluate its group.
    """
    dataset = get_in_flight_dataset(job.store, job.table)
    sent_through = when(
        col("is_sendable") & col("record_key").isNotNull(), col("newest_idd")
    )
    in_flight = (
        outcomes.filter(is_waiting)
        .withColumn("sent_through", sent_through)
        .select(*IN_FLIGHT_SCHEMA.names)
    )
    if dataset.current():
        waiting_or_finalized = outcomes.filter(
            is_waiting | col("outcome").isin(SYNCED, FAILED)
        )
        carried_over = dataset.read(IN_FLIGHT_SCHEMA).join(
            waiting_or_finalized, "group_key", "left_anti"
        )
        pending = job.store.table(job.table.name).filter(
            is_pending() & job.store.settings.in_scope(job.table)
        )
        in_flight = union_all(
            [in_flight, carried_over.join(pending, "idd", "left_semi")]
        )
    return dataset.stage(in_flight.write.parquet, tag=tag)
