"""Match CRM responses to work units.

A response to one version of a record must never finalize another version, or an unsent change would be marked as sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, coalesce, col, lit, struct, when

from hamgam.operators.answers import (
    CALL_KEY,
    CREATE,
    EDIT,
    response_column_name,
    get_call_response,
    pivot_responses,
    parse_responses,
)
from hamgam.operators.focus import NO_FOCUS, Focus
from hamgam.plans.work import (
    IN_FLIGHT_SCHEMA,
    RECORD_KEY_COLUMNS,
    RECORD_RESPONSE_LOG,
    VERSION_RESPONSE_LOG,
    WorkSelection,
    join_responses,
    get_in_flight_dataset,
    get_unconsumed_responses,
    get_open_units,
    read_responses,
    with_consumed_offsets,
    drop_consumed_responses,
)
from hamgam.sources.outbox import unanswered
from hamgam.sources.store import Store
from hamgam.tables import SourceTable


class RecordResponseMatcher:
    """Match responses keyed only by record, using arrival order to distinguish versions.

    A group has one version in flight at a time, and later versions wait until it is finalized.
    """

    log = RECORD_RESPONSE_LOG

    def __init__(self, store: Store):
        self.store = store

    def units(
        self,
        table: SourceTable,
        extra_columns: Sequence[str],
        selection: WorkSelection,
        focus: Focus,
    ) -> DataFrame:
        units = get_open_units(self.store, table, extra_columns, selection, focus)
        return units.withColumn("inherited_id", lit(None).cast("long"))

    def answered(
        self,
        units: DataFrame,
        table: SourceTable,
        call_types: Sequence[str],
        fields: Sequence[str],
        focus: Focus,
    ) -> DataFrame:
        """Add each unit's responses, its `after_response_id` offset and its `last_reply`.

        Responses at or before the offset don't belong to the unit. A waiting unit keeps the offset it had when first
        queued. For a record finalized by an earlier run, that is its latest response at the time of queuing, because
        responses to follow-up calls may have arrived late.
        """
        responses = pivot_responses(
            parse_responses(read_responses(self.store, (table,), focus)),
            call_types,
            fields,
        )
        matched = join_responses(
            units, with_consumed_offsets(responses, self.store, (table,), focus), table
        )
        latest_response_id = _latest_response_id(call_types)
        consumed_offset = col("after_response_id")
        if get_in_flight_dataset(self.store, table).current():
            latest_write_response_id = _latest_response_id(
                [call for call in call_types if call in (CREATE, EDIT)]
            )
            offset = when(
                latest_write_response_id <= consumed_offset, latest_response_id
            ).otherwise(consumed_offset)
            matched = self._with_bound(matched, table, otherwise=offset)
        return drop_consumed_responses(matched, call_types).withColumn(
            "last_reply", latest_response_id
        )

    def shared_answers(
        self,
        tables: tuple[SourceTable, ...],
        call_type: str,
        fields: Sequence[str],
        focus: Focus = NO_FOCUS,
    ) -> DataFrame:
        """Return unconsumed responses to a version-independent call. `fields[0]` is the id that the call requests."""
        return get_unconsumed_responses(self.store, tables, [call_type], fields, focus)

    def unanswered(self, requests: DataFrame) -> DataFrame:
        """Return the stored `requests` that have no response yet."""
        return unanswered(requests, self._replies_to(requests, RECORD_RESPONSE_LOG))

    def _replies_to(self, requests: DataFrame, log: str) -> DataFrame:
        return self.store.rows_with(
            log, "record_key", requests.select("record_key"), stored=True
        )

    def _with_bound(
        self, units: DataFrame, table: SourceTable, otherwise: Column
    ) -> DataFrame:
        in_flight = get_in_flight_dataset(self.store, table).read(IN_FLIGHT_SCHEMA)
        joined = units.join(
            in_flight.select("idd", struct("after_response_id").alias("_mark")),
            "idd",
            "left",
        )
        offset = when(
            col("_mark").isNotNull(), col("_mark.after_response_id")
        ).otherwise(otherwise)
        return joined.withColumn("after_response_id", offset).drop("_mark")


class VersionResponseMatcher(RecordResponseMatcher):
    """Match responses keyed by record and version, so that versions don't block each other.

    A response keyed only by record applies only to a unit left waiting by an earlier run, and only to a call
    that has no versioned response.
    """

    log = VERSION_RESPONSE_LOG

    def units(
        self,
        table: SourceTable,
        extra_columns: Sequence[str],
        selection: WorkSelection,
        focus: Focus,
    ) -> DataFrame:
        """Return the open units. A unit that supersedes an in-flight create edits the record that call created."""
        units = get_open_units(
            self.store, table, extra_columns, selection, focus, overtaking=True
        )
        in_flight = (
            get_in_flight_dataset(self.store, table)
            .read(IN_FLIGHT_SCHEMA)
            .drop("after_response_id")
        )
        is_create = col("call_type") == CREATE
        create_focus = self.store.focus(
            RECORD_RESPONSE_LOG,
            in_flight.filter(is_create).select("record_key"),
            stored=True,
        )
        created_id = when(is_create, get_call_response(CREATE)["returned_id"])
        previous_units = self.answered(
            in_flight, table, [CREATE], ["returned_id"], create_focus
        ).select(
            "group_key",
            struct("idd", created_id.alias("created"), "inherited_id").alias(
                "_earlier"
            ),
        )
        # The id isn't written to the table until a unit is finalized with it, so carry it forward between runs.
        superseded_create_id = when(
            col("_earlier.idd") < col("idd"), col("_earlier.created")
        )
        inherited_id = coalesce(superseded_create_id, "_earlier.inherited_id")
        id_columns = {
            "inherited_id": inherited_id,
            "known_id": coalesce(inherited_id, "known_id"),
        }
        return (
            units.join(previous_units, "group_key", "left")
            .withColumns(id_columns)
            .drop("_earlier")
        )

    def answered(
        self,
        units: DataFrame,
        table: SourceTable,
        call_types: Sequence[str],
        fields: Sequence[str],
        focus: Focus,
    ) -> DataFrame:
        columns = [response_column_name(call_type) for call_type in call_types]
        record_responses = pivot_responses(
            parse_responses(read_responses(self.store, (table,), focus)),
            call_types,
            fields,
        )
        matched = self._with_bound(
            join_responses(units, record_responses, table),
            table,
            otherwise=_latest_response_id(call_types),
        )

        parsed_responses = parse_responses(
            read_responses(self.store, (table,), focus, self.log)
        )
        version_responses = pivot_responses(
            parsed_responses, call_types, fields, per=["version_idd"]
        )
        version_responses = with_consumed_offsets(
            version_responses, self.store, (table,), focus, self.log
        )
        version_responses = drop_consumed_responses(
            version_responses, call_types
        ).select(
            "record_key",
            col("version_idd").alias("idd"),
            struct(*columns).alias("_own"),
            _latest_response_id(call_types).alias("last_reply"),
        )
        joined = drop_consumed_responses(matched, call_types).join(
            version_responses, ["record_key", "idd"], "left"
        )
        return joined.withColumns(
            {name: coalesce(col("_own")[name], name) for name in columns}
        ).drop("_own")

    def shared_answers(
        self,
        tables: tuple[SourceTable, ...],
        call_type: str,
        fields: Sequence[str],
        focus: Focus = NO_FOCUS,
    ) -> DataFrame:
        """Use the record log's response if it contains an id; otherwise use only the version log."""
        response = get_call_response(call_type)
        record_responses = pivot_responses(
            parse_responses(read_responses(self.store, tables, focus)),
            [call_type],
            fields,
        )
        version_responses = get_unconsumed_responses(
            self.store, tables, [call_type], fields, focus, self.log
        )
        joined = record_responses.join(
            version_responses.select(*RECORD_KEY_COLUMNS, response.alias("_later")),
            RECORD_KEY_COLUMNS,
            "full",
        )
        preferred_response = when(response[fields[0]].isNotNull(), response).otherwise(
            col("_later")
        )
        offset = response["response_id"].alias("after_response_id")
        return joined.select(
            *RECORD_KEY_COLUMNS,
            preferred_response.alias(response_column_name(call_type)),
            offset
        )

    def unanswered(self, requests: DataFrame) -> DataFrame:
        call_key = struct(*CALL_KEY, "version_idd").alias("_call")
        completed_calls = (
            self._replies_to(requests, self.log).select(call_key).distinct()
        )
        return (
            super()
            .unanswered(requests)
            .select("*", call_key)
            .join(completed_calls, "_call", "left_anti")
            .drop("_call")
        )


def get_response_matcher(store: Store) -> RecordResponseMatcher:
    return (
        VersionResponseMatcher(store)
        if store.versioned_replies
        else RecordResponseMatcher(store)
    )


def _latest_response_id(call_types: Sequence[str]) -> Column:
    return array_max(
        array(
            *(get_call_response(call_type)["response_id"] for call_type in call_types)
        )
    )
