"""Deliver outbox requests to the CRM without creating duplicate records.

Requests are sent in batches. Each batch's create calls are first recorded in a write-ahead attempt log, and an entry is
removed once its call has a response or is known not to have been sent. A call that remains in the log may have reached
the CRM, so it is reported as in doubt instead of being retried.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    nullif,
    pmod,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hamgam.errors import DeliveryAbortedError, InvalidRequestError
from hamgam.operators.answers import CALL_KEY
from hamgam.operators.joins import join_dimension, union_all, generate_surrogate_id
from hamgam.plans.sync.outboxes import get_outbox, list_outbox_names
from hamgam.plans.sync.replies import get_response_matcher
from hamgam.session import create_empty_df
from hamgam.sources.crm import (
    ANSWERED,
    CREATING_CALLS,
    IN_DOUBT,
    SEND_RESULT_SCHEMA,
    UNAUTHORIZED,
    CrmConfig,
    send_all,
)
from hamgam.sources.datasets import Dataset
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import OWNER, OWNER_FIELD, REQUEST_SCHEMA
from hamgam.sources.schemas import SCHEMAS
from hamgam.sources.store import Store

ATTEMPT_SCHEMA = StructType(
    [REQUEST_SCHEMA[name] for name in (*CALL_KEY, "after_response_id")]
)
# Skip reasons besides `held_by` and IN_DOUBT. In both cases, a response could not be matched to the request.
MISSING_KEY_REASON = "no record key"
DUPLICATE_CALL_REASON = "another request makes the same call"


def owed_requests(store: Store, outboxes: Sequence[str] | None = None) -> DataFrame:
    """Return requests without a response from the given outboxes (default: all), with any skip reason in `obstacle`."""
    outbox_dfs = (
        get_outbox(store, name).read() for name in outboxes or list_outbox_names(store)
    )
    pending = get_response_matcher(store).unanswered(
        union_all([create_empty_df(store.spark, REQUEST_SCHEMA), *outbox_dfs])
    )
    attempt_key = struct(*ATTEMPT_SCHEMA.names).alias("attempt")
    attempts = (
        _get_attempts_dataset(store)
        .read(ATTEMPT_SCHEMA)
        .select(attempt_key, lit(IN_DOUBT).alias("doubt"))
        .distinct()
    )
    skip_reason = coalesce(
        nullif("held_by", lit(OWNER)),
        when(col("record_key").isNull(), MISSING_KEY_REASON),
        "doubt",
    )
    requests = join_dimension(
        pending.select("*", attempt_key), attempts, "attempt"
    ).select(*REQUEST_SCHEMA.names, skip_reason.alias("obstacle"))
    requests = materialize(requests.distinct())

    rank = struct(
        "after_response_id",
        "version_idd",
        sha2("body", 256).alias("body"),
        xxhash64(*REQUEST_SCHEMA.names),
    )
    max_ranks = (
        requests.filter(col("obstacle").isNull())
        .groupBy(*CALL_KEY)
        .agg(F.max(rank).alias("chosen"))
    )
    is_superseded = col("obstacle").isNull() & (rank != col("chosen"))
    return (
        join_dimension(requests, max_ranks, CALL_KEY)
        .filter(~(is_superseded & rank["body"].eqNullSafe(col("chosen.body"))))
        .select(
            *REQUEST_SCHEMA.names,
            coalesce("obstacle", when(is_superseded, DUPLICATE_CALL_REASON)).alias(
                "obstacle"
            ),
        )
    )


def undelivered(store: Store, outboxes: Sequence[str] | None = None) -> DataFrame:
    """Return the sendable requests, deduplicated to one per call that has no CRM response."""
    return (
        owed_requests(store, outboxes).filter(col("obstacle").isNull()).drop("obstacle")
    )


def deliver(
    store: Store,
    crm: CrmConfig,
    outboxes: Sequence[str] | None = None,
    resend_in_doubt: bool = False,
) -> DataFrame:
    """Send pending requests in batches, append the responses to `api_responses`, and return the new responses.

    Skipped requests are written to the `undelivered` report, with the reason in `obstacle`.
    """
    if store.spark.conf.get("spark.speculation", "false").lower() == "true":
        raise InvalidRequestError(
            "Turn spark.speculation off for a delivery: a speculative task would send twice"
        )
    responses = store.table_writes("api_responses")
    initial_version_count = len(responses.versions())
    _commit_last_batch(store)
    if resend_in_doubt:
        _get_attempts_dataset(store).replace(
            create_empty_df(store.spark, ATTEMPT_SCHEMA)
        )

    pending = materialize(owed_requests(store, outboxes))
    store.report(
        "undelivered", pending.filter(col("obstacle").isNotNull()).drop("body")
    )
    for batch in _split_into_batches(
        _with_owner(pending.filter(col("obstacle").isNull()), crm), crm.wave_size
    ):
        _get_attempts_dataset(store).append(
            batch.filter(col("call_type").isin(*CREATING_CALLS)).select(
                *ATTEMPT_SCHEMA.names
            )
        )
        results = _get_batch_results_dataset(store).replace(send_all(batch, crm))
        _commit_last_batch(store)
        if fault_row := results.select("fault").dropna().first():
            raise DeliveryAbortedError(fault_row.fault)
    return responses.read(
        SCHEMAS["api_responses"], responses.versions()[initial_version_count:]
    )


def deliver_requests(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    crm: CrmConfig,
    resend_in_doubt: bool = False,
) -> DataFrame:
    """Send the pending requests from all outboxes and store the responses. Rerunning does not resend them.

    After a crash, check the CRM for the creates that the `undelivered` report lists as in doubt.
    Load a response for each one that exists, and retry the rest with `resend_in_doubt`.
    """
    return deliver(
        Store.lasting(spark, data_dir, state_dir), crm, resend_in_doubt=resend_in_doubt
    )


def _get_attempts_dataset(store: Store) -> Dataset:
    return store.dataset("delivery/attempts")


def _get_batch_results_dataset(store: Store) -> Dataset:
    return store.dataset("delivery/results")


def _commit_last_batch(store: Store) -> None:
    """Store the last batch's responses and remove its resolved calls from the attempt log. Idempotent."""
    for batch in _get_batch_results_dataset(store).current():
        results = _get_batch_results_dataset(store).read(SEND_RESULT_SCHEMA)
        attempts = _get_attempts_dataset(store)
        # A call retried after a 401 has two responses, and the retry's response must get the higher ID.
        responses = results.filter(col("fate") == ANSWERED).repartition(*CALL_KEY)
        responses = responses.sortWithinPartitions(
            desc(col("status_code").eqNullSafe(UNAUTHORIZED)), "answered_at"
        )
        responses = responses.withColumn(
            "response_id",
            generate_surrogate_id(store.table("api_responses"), "response_id"),
        )
        store.append_to_table("api_responses", responses, batch.tag)
        resolved_calls = results.filter(col("fate") != IN_DOUBT)
        attempts.replace(
            attempts.read(ATTEMPT_SCHEMA).join(resolved_calls, CALL_KEY, "left_anti"),
            batch.tag,
        )


def _with_owner(requests: DataFrame, crm: CrmConfig) -> DataFrame:
    """Set the logged-in user as the owner of contacts that were queued without one."""
    is_owner_missing = col("held_by") == OWNER
    if requests.filter(is_owner_missing).isEmpty():
        return requests
    body_with_owner = replace(
        "body",
        lit(f'"{OWNER_FIELD}":null'),
        lit(f'"{OWNER_FIELD}":{int(crm.user_id())}'),
    )
    return requests.withColumn(
        "body", when(is_owner_missing, body_with_owner).otherwise(col("body"))
    )


def _split_into_batches(requests: DataFrame, size: int) -> Iterator[DataFrame]:
    """Hash-partition materialized requests into non-empty batches of about `size` rows, each read from its own files."""
    num_batches = math.ceil(requests.count() / size)
    if num_batches == 1:
        yield requests
    elif num_batches > 1:
        batched_requests = requests.withColumn(
            "wave", pmod(xxhash64(*CALL_KEY), lit(num_batches))
        )
        partitioned_requests = materialize(
            batched_requests.repartition("wave"), partition_by=["wave"]
        )
        batches = (
            partitioned_requests.filter(col("wave") == batch_id)
            for batch_id in range(num_batches)
        )
        yield from (batch for batch in batches if not batch.isEmpty())
