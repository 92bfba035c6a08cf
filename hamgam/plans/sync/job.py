"""What the five sync jobs have in common.

A job states, as DataFrames and columns, what its units need, what is sent for them, and what
the answers mean. It never calls the CRM or changes its table; `run_job` does that.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from hamgam.functions.json_values import build_struct
from hamgam.functions.text import format_message
from hamgam.operators.answers import (
    CREATE,
    EDIT,
    response_column_name,
    initial_call_type,
    with_current_call,
)
from hamgam.operators.dependencies import needs_contact, with_contact_id
from hamgam.operators.focus import Focus
from hamgam.operators.joins import union_all
from hamgam.operators.verdicts import coalesce_rules, build_verdict, is_waiting_for
from hamgam.operators.write_back import apply_outcomes, get_changed_states
from hamgam.plans.sync.outboxes import write_documents
from hamgam.plans.sync.replies import get_response_matcher
from hamgam.plans.work import ALL_WORK, WorkSelection, build_pending_focus
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import ApiCall, to_outbox_requests
from hamgam.sources.store import Store
from hamgam.tables import FAILED, SYNCED, SourceTable

OUTCOME_OUTPUT_COLUMNS = ["idd", "call_type", "outcome", "reason", "target_id"]


class SyncJob(ABC):
    """Carries the `selection` of one table's open work into the CRM; contacts go to the user `owner_id`.

    A subclass names the table's `columns` that it needs, the `call_types` whose answers it
    reads, and the `answer_fields` of `read_replies` that it takes from them. `subject` and
    `item_name` are its words for all records and for one in the run log.
    """

    job_id: str
    table: SourceTable
    subject: str
    item_name: str
    columns: tuple[str, ...]
    create_call: ApiCall
    edit_call: ApiCall | None = None
    call_types: tuple[str, ...] = (CREATE, EDIT)
    answer_fields: tuple[str, ...] = ("ok", "error_message", "returned_id")

    def __init__(
        self,
        store: Store,
        owner_id: int | None = None,
        selection: WorkSelection = ALL_WORK,
        focus: Focus | None = None,
    ):
        self.store = store
        self.owner_id = owner_id
        self.selection = selection
        self.replies = get_response_matcher(store)
        self._focus = focus

    @abstractmethod
    def resolve(self, units: DataFrame) -> DataFrame:
        """Add the CRM ids that the checks and documents need."""

    @abstractmethod
    def checks(self) -> Column:
        """The rules that a resolved unit must pass to be sent."""

    @abstractmethod
    def document(self, is_edit: bool) -> Column:
        """The JSON body of a resolved unit's create or edit."""

    @abstractmethod
    def answer_rules(self) -> Column:
        """The rules that the answers must pass for a unit to be SYNCED."""

    def given_id(self) -> Column:
        """The id that this exchange gave a unit with an `outcome`, if any."""
        return when(col("outcome") == SYNCED, col("answer.returned_id"))

    def label(self) -> Column:
        """How the run log names a unit."""
        return format_message(self.item_name + " '{}' (PK: {})", "title", "record_key")

    def with_contents(self, units: DataFrame) -> DataFrame:
        """Add what only documents need, so that it is gathered for the units to be sent alone."""
        return units

    def follow_ups(self, outcomes: DataFrame) -> list[DataFrame]:
        """The requests owed besides creates and edits."""
        return []

    def side_steps(self, outcomes: DataFrame, tag: str) -> list[Callable[[], object]]:
        """Further writes that must be done before the outcomes are recorded."""
        return []

    @cached_property
    def focus(self) -> Focus:
        """What the job's lookups are cut down to: unless it was given another, what the pending rows name."""
        return self._focus or build_pending_focus(self.store, self.table)

    def units(self) -> DataFrame:
        return self.replies.units(self.table, self.columns, self.selection, self.focus)

    def passing(self, units: DataFrame) -> DataFrame:
        """Those of `units` that pass the checks, resolved."""
        return self.resolve(units).filter(self.checks().isNull())

    def sendable(self) -> DataFrame:
        """All passing units, each with the `call_type` that it starts with, whatever has been answered."""
        return self.passing(self.units()).withColumn("call_type", initial_call_type())

    def outcomes(self) -> DataFrame:
        """The resolved units with `call_type`, `outcome`, `reason`, `message` and `target_id`."""
        answered = self.replies.answered(
            self.units(), self.table, self.call_types, self.answer_fields, self.focus
        )
        checked = self.resolve(with_current_call(answered)).withColumn(
            "_refusal", self.checks()
        )
        decided = checked.select(
            "*",
            col("_refusal").isNull().alias("is_sendable"),
            coalesce_rules(
                col("_refusal"), self.answer_rules(), build_verdict(SYNCED)
            ).alias("_verdict"),
        )
        is_settled_by_answers = col("is_sendable") & col("outcome").isin(SYNCED, FAILED)
        return (
            decided.select("*", "_verdict.*")
            .withColumns(
                {
                    "target_id": coalesce(self.given_id(), "known_id"),
                    "spent_key": col("record_key"),
                    "spent_through": when(is_settled_by_answers, col("last_reply")),
                }
            )
            .drop(
                "_refusal",
                "_verdict",
                response_column_name(CREATE),
                response_column_name(EDIT),
            )
        )

    def requests(self, units: DataFrame) -> DataFrame:
        """One outbox row per unit with its contents: a create or an edit, as its `call_type` says."""
        request = self.create_call.fields(self.document(is_edit=False))
        if self.edit_call:
            # Chosen field by field, so that a plan that asks only for the call writes no document.
            is_edit = col("call_type") == EDIT
            edit = self.edit_call.fields(self.document(is_edit=True))
            request = {
                name: when(is_edit, edit[name]).otherwise(value)
                for name, value in request.items()
            }
        return to_outbox_requests(units, build_struct(request))

    def owed_requests(self, outcomes: DataFrame) -> DataFrame:
        """Every call that the outcomes wait for or lead to. None of them has an answer."""
        unsent = outcomes.filter(is_waiting_for(CREATE, EDIT))
        return union_all(
            [self.requests(self.with_contents(unsent)), *self.follow_ups(outcomes)]
        )

    def write_documents(self, name: str, units: DataFrame) -> DataFrame:
        """Write sendable units as JSON under `documents/`, for a look before sending, and return them."""
        stored = materialize(
            self.with_contents(units).withColumn("call_type", initial_call_type())
        )
        write_documents(self.store, name, self.requests(stored))
        return stored

    def next_state(self, outcomes: DataFrame) -> DataFrame:
        in_scope = self.store.settings.in_scope(self.table)
        return apply_outcomes(
            self.store.table(self.table.name), outcomes, self.table, in_scope
        )

    def rows_of(self, groups: DataFrame) -> DataFrame:
        """At least the table's rows that have a `group_key` of the stored `groups`."""
        return self.store.rows_with(
            self.table.name,
            self.table.group_key,
            groups.select("group_key"),
            stored=True,
        )

    def state_changes(self, outcomes: DataFrame) -> DataFrame:
        """The id and next state of the rows that the outcomes change."""
        in_scope = self.store.settings.in_scope(self.table)
        return get_changed_states(
            apply_outcomes(self.rows_of(outcomes), outcomes, self.table, in_scope)
        )

    def log_items(self, outcomes: DataFrame) -> DataFrame:
        """The outcomes as the run log lists them."""
        action = when(col("call_type") == EDIT, "UPDATE").otherwise("CREATE")
        return outcomes.select(
            "idd",
            self.label().alias("item"),
            action.alias("action"),
            "outcome",
            "message",
        )


class TransactionSync(SyncJob):
    """A job for invoices or receipts, each of which belongs to the contact that its `person_ref` names."""

    @property
    def person_key(self) -> str:
        return self.store.settings.person_key(self.table)

    def resolve(self, units: DataFrame) -> DataFrame:
        members = self.focus.narrow(
            self.store.table("memberships"), self.person_key, "person_ref"
        )
        return with_contact_id(units, members, self.person_key)

    def needs_contact(self) -> Column:
        return needs_contact(self.table, self.person_key)
