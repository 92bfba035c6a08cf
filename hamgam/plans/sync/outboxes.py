"""Helpers for accessing and writing a store's outboxes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hamgam.operators.answers import ADDRESS, CALL_KEY, CUSTOM_FIELDS, DEAL
from hamgam.operators.joins import union_all
from hamgam.plans.sync.replies import get_response_matcher
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import Outbox
from hamgam.sources.store import Store

# These calls can still be pending after their unit reaches a final state, when they can't be regenerated.
FOLLOW_UP_CALLS = (ADDRESS, CUSTOM_FIELDS, DEAL)


def get_outbox(store: Store, name: str) -> Outbox:
    return Outbox(store.dataset(f"outbox/{name}"))


def list_outbox_names(store: Store) -> list[str]:
    return (store.state / "outbox").glob("*")


def enqueue_requests(
    store: Store, name: str, requests: DataFrame, tag: str | None = None
) -> None:
    """Overwrite the named outbox with `requests`, preserving existing follow-ups that have no response yet."""
    outbox = get_outbox(store, name)
    if outbox.is_written():
        is_follow_up = (
            col("call_type").isin(*FOLLOW_UP_CALLS) & col("record_key").isNotNull()
        )
        existing_follow_ups = materialize(outbox.read().filter(is_follow_up))
        if not existing_follow_ups.isEmpty():
            pending = get_response_matcher(store).unanswered(existing_follow_ups)
            requests = union_all(
                [requests, pending.join(requests, CALL_KEY, "left_anti")]
            )
    outbox.replace(requests, tag)


def write_documents(store: Store, name: str, requests: DataFrame) -> None:
    """Write requests in outbox format under `documents/`, where they aren't picked up for delivery."""
    Outbox(store.dataset(f"documents/{name}")).replace(requests)
