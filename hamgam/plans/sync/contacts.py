"""Sync membership records to CRM contacts."""

import operator
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    posexplode,
    struct,
    to_variant_object,
    when,
)

from hamgam.functions.jalali import jalali_to_iso
from hamgam.functions.json_values import (
    json_integer,
    parse_json_object,
    build_struct,
    to_json_object,
)
from hamgam.functions.text import null_if_empty, is_non_empty, format_message
from hamgam.operators.answers import (
    ADDRESS,
    CREATE,
    CUSTOM_FIELDS,
    EDIT,
    get_call_response,
    require_success_response,
    require_returned_id,
)
from hamgam.operators.lookups import current_user
from hamgam.operators.mappings import (
    ACQUAINTANCE,
    DEFAULT_CITY,
    GENDER,
    translate,
    with_default,
)
from hamgam.operators.verdicts import coalesce_rules, build_rule
from hamgam.plans.sync.job import OUTCOME_OUTPUT_COLUMNS, SyncJob
from hamgam.plans.sync.outboxes import write_documents
from hamgam.plans.sync.runner import run_job
from hamgam.plans.work import WorkSelection, with_responses
from hamgam.session import create_empty_df
from hamgam.sources.folders import materialize
from hamgam.sources.outbox import (
    OWNER,
    OWNER_FIELD,
    REQUEST_SCHEMA,
    ApiCall,
    Outbox,
    to_outbox_requests,
)
from hamgam.sources.run_log import FAILURE, SUCCESS, RunLog
from hamgam.sources.store import Store
from hamgam.tables import FAILED, MEMBERSHIPS, SYNCED, WAITING

ADDRESS_CALL = ApiCall(ADDRESS, "PUT", "Address/edit")
CUSTOM_FIELDS_CALL = ApiCall(CUSTOM_FIELDS, "PUT", "CustomField/EditCustomFields")
LABEL_PRIORITY = 1

# List fields that the CRM requires in create and edit payloads but that have no source data.
EMPTY_ON_CREATE = "relatedCompanies emails webs faxes companyPartners personPartners workFieldIDs interactionTypeIDs".split()
EMPTY_ON_EDIT = ("interactionTypeIDs", "workFieldIDs")


class FieldType(NamedTuple):
    """A custom field type, with its CRM identifiers and the output column for its values."""

    name: str
    type_tag: str
    value_member: str
    value_column: str


class CustomField(NamedTuple):
    key: str
    caption: str
    field_type: FieldType
    column: str


# Contact custom fields as configured in the CRM, in payload order.
NUMBER = FieldType("LongCustomField", "LongCustomField", "longValue", "long_value")
TEXT = FieldType(
    "StringCustomField", "StringFieldSetting", "stringValue", "string_value"
)
DATE = FieldType(
    "DateTimeCustomField", "DateTimeFieldSetting", "dateValue", "date_value"
)
CUSTOM_FIELD_DEFINITIONS = (
    CustomField("MembershipCode", "کد عضویت", NUMBER, "membership_code"),
    CustomField("FinancialAccountCode", "شناسه حساب مالی", NUMBER, "account_code"),
    CustomField("DebtorAmount", "مانده حساب", NUMBER, "debtor_amount"),
    CustomField("wallet", "موجودی کیف پول", NUMBER, "wallet"),
    CustomField("VSdescription", "توضیحات", TEXT, "description"),
    CustomField("jobpost", "عنوان شغلی", TEXT, "job_post"),
    CustomField("registerationDate", "تاریخ عضویت", DATE, "joined_date"),
)


class ContactSync(SyncJob):
    """Sync one contact per person. Edits never fall back to creates and do not update phone numbers.

    The owner is never guessed, because an edit would reassign the contact to that user.
    """

    job_id = "sync_contacts"
    table = MEMBERSHIPS
    subject = "membership records"
    columns = (
        *(
            "first_name",
            "last_name",
            "national_code",
            "gender",
            "birthday",
            "recognition_method",
        ),
        *("mobile", "landline", "address"),
        *(
            "membership_code",
            "account_code",
            "debtor_amount",
            "wallet",
            "description",
            "job_post",
            "membership_date",
        ),
    )
    create_call = ApiCall(CREATE, "POST", "Person/addLean")
    edit_call = ApiCall(EDIT, "PUT", "Person/editLean")
    call_types = (CREATE, EDIT, ADDRESS, CUSTOM_FIELDS)
    answer_fields = (*SyncJob.answer_fields, "address_id")

    @cached_property
    def owner(self) -> int | None:
        """The configured owner ID, falling back to the logged-in user last reported by the CRM."""
        return self.owner_id or current_user(self.store.table("lookup_responses"))

    def requests(self, units: DataFrame) -> DataFrame:
        """Build the requests. If the owner is unknown, hold them until delivery fills in its logged-in user."""
        return super().requests(
            units if self.owner else units.withColumn("held_by", lit(OWNER))
        )

    def resolve(self, units: DataFrame) -> DataFrame:
        mapped_units = translate(units, self.store.mappings, GENDER, ACQUAINTANCE)
        return with_default(mapped_units, self.store.settings, DEFAULT_CITY)

    def checks(self) -> Column:
        needs_city = col("known_id").isNull() | is_non_empty("address")
        return coalesce_rules(
            GENDER.if_absent(),
            when(needs_city, DEFAULT_CITY.if_absent()),
            GENDER.if_garbled("value"),
            when(needs_city, DEFAULT_CITY.if_garbled("value")),
            ACQUAINTANCE.if_garbled("value"),
        )

    def answer_rules(self) -> Column:
        fields_response = get_call_response(CUSTOM_FIELDS)
        create_rule = require_returned_id(col("answer.returned_id"))
        edit_rule = build_rule(
            ~fields_response["ok"],
            FAILED,
            CUSTOM_FIELDS,
            fields_response["error_message"],
        )
        return coalesce_rules(
            require_success_response(),
            when(col("call_type") == CREATE, create_rule).otherwise(edit_rule),
        )

    def given_id(self) -> Column:
        return when(col("call_type") == CREATE, super().given_id())

    def label(self) -> Column:
        return format_message(
            "'{} {}' (PK: {})", "first_name", "last_name", "record_key"
        )

    def with_contents(self, units: DataFrame) -> DataFrame:
        return with_gregorian_dates(units).withColumns(
            {
                "mobiles": _array_if_present("mobile", col("mobile")),
                "phones": _array_if_present("landline", col("landline")),
                "addresses": _array_if_present("address", struct("city_id", "address")),
            }
        )

    def document(self, is_edit: bool) -> Column:
        common_fields = {
            "name": col("first_name"),
            "lastName": col("last_name"),
            "nationalCode": col("national_code"),
            "genderID": col("gender_id"),
            "acquaintionTypeID": col("acquaintance_id"),
            "birthDate": col("birth_date"),
            OWNER_FIELD: self.owner,
            "introducerName": "",
        }
        if is_edit:
            edit_fields = {
                "contactLabelPriority": LABEL_PRIORITY,
                "supportLevelID": None,
            }
            return to_json_object(
                {"id": col("known_id")}
                | common_fields
                | edit_fields
                | dict.fromkeys(EMPTY_ON_EDIT, [])
            )
        create_fields = {
            "mobiles": col("mobiles"),
            "phones": col("phones"),
            "addresses": col("addresses").cast(
                "array<struct<cityID:bigint,address:string>>"
            ),
            "customFields": _build_custom_field_objects(),
            "isMinData": False,
        }
        return to_json_object(
            common_fields | create_fields | dict.fromkeys(EMPTY_ON_CREATE, [])
        )

    def follow_ups(self, outcomes: DataFrame) -> list[DataFrame]:
        """Build the custom field and address requests for contact edits.

        Custom fields are sent alongside the edit. The address waits for the edit response, which has the address ID.
        """
        edits = outcomes.filter(col("is_sendable") & (col("call_type") == EDIT))
        pending_fields = edits.filter(
            col("outcome").isin(WAITING, SYNCED)
            & get_call_response(CUSTOM_FIELDS).isNull()
        )

        edit_response_id = col("answer.response_id")
        has_address_response = (
            get_call_response(ADDRESS)["response_id"] > edit_response_id
        ).eqNullSafe(True)
        pending_addresses = edits.filter(
            is_non_empty("address") & ~has_address_response
        ).withColumns(
            {
                "address_id": col("answer.address_id"),
                "after_response_id": edit_response_id,
            }
        )
        return [
            build_custom_field_requests(with_gregorian_dates(pending_fields)),
            build_address_requests(pending_addresses),
        ]


def with_gregorian_dates(members: DataFrame) -> DataFrame:
    """Add `birth_date` and `joined_date`: the member's Jalali dates as Gregorian ISO strings, or null."""
    date_columns = {
        "birth_date": jalali_to_iso("birthday"),
        "joined_date": jalali_to_iso("membership_date"),
    }
    return members.withColumns(date_columns)


def build_custom_field_requests(units: DataFrame) -> DataFrame:
    """Build an update request for each unit with an existing contact and at least one non-null custom field."""
    body = to_json_object(
        {
            "entityId": col("known_id"),
            "fieldType": 1,
            "place": 4,
            "customFieldDtos": col("fields"),
        }
    )
    has_field = reduce(
        operator.or_,
        (_get_field_value(field).isNotNull() for field in CUSTOM_FIELD_DEFINITIONS),
    )
    updates = units.filter(col("known_id").isNotNull() & has_field).withColumn(
        "fields", _build_custom_field_objects()
    )
    return to_outbox_requests(updates, CUSTOM_FIELDS_CALL.with_body(body))


def build_address_requests(units: DataFrame) -> DataFrame:
    """Build an address edit request for each unit with a non-null `address_id`."""
    body = to_json_object(
        {"id": col("address_id"), "cityID": col("city_id"), "address": col("address")}
    )
    return to_outbox_requests(
        units.filter(col("address_id").isNotNull()), ADDRESS_CALL.with_body(body)
    )


def _array_if_present(text: str, element: Column) -> Column:
    return when(is_non_empty(text), array(element)).otherwise(array())


def _get_field_value(field: CustomField) -> Column:
    return (
        col(field.column).cast("bigint")
        if field.field_type == NUMBER
        else null_if_empty(field.column)
    )


def _build_custom_field_objects() -> Column:
    """Build an array of the non-null custom fields, as variants because each type has a different value key."""

    def to_variant(field: CustomField) -> Column:
        value = _get_field_value(field)
        properties = {
            "$type": field.field_type.type_tag,
            "customFieldType": field.field_type.name,
            "discriminator": "PersonCustomField",
            "key": field.key,
            "customName": field.caption,
            field.field_type.value_member: value,
            "delete": False,
        }
        return when(value.isNotNull(), to_variant_object(build_struct(properties)))

    return array_compact(array(*map(to_variant, CUSTOM_FIELD_DEFINITIONS)))


def sync_contacts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    owner_id: int | None = None,
    batch_size: int | None = None,
    hold_back: Sequence[str] = (),
) -> DataFrame:
    """Upsert a contact for each person with pending changes and return one outcome row per person."""
    job = ContactSync(
        Store(spark, data_dir, state_dir),
        owner_id,
        WorkSelection(batch_size, hold_back),
    )
    outcomes = run_job(job).withColumnsRenamed(
        {"group_key": "person_vid", "record_key": "member_vid"}
    )
    return outcomes.select("person_vid", "member_vid", *OUTCOME_OUTPUT_COLUMNS)


def assign_contact_owner(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Write each sendable contact's create or edit request to `contact_outbox/`, with the logged-in CRM user as owner.

    Returns each request's contact and owner, read back from the outbox. If the latest CRM response has no user, the
    outbox is cleared and the run is logged as a FAILURE. Unit statuses are never changed.
    """
    store = Store(spark, data_dir, state_dir)
    job = ContactSync(store)
    outbox = Outbox(store.dataset("contact_outbox"))
    with RunLog(store).run("assign_contact_owner") as run:
        if job.owner:
            outbox.replace(job.requests(job.with_contents(job.sendable())))
            run.log(SUCCESS, f"Contacts are owned by CRM user {job.owner}.")
        else:
            outbox.replace(create_empty_df(spark, REQUEST_SCHEMA))
            run.log(FAILURE, "The CRM named no logged-in user, so no contact is sent.")
    payload = parse_json_object("body")
    return outbox.read().select(
        col("group_key").alias("person_vid"),
        col("version_idd").alias("idd"),
        "call_type",
        json_integer(payload, "$.id").alias("contact_id"),
        json_integer(payload, f"$.{OWNER_FIELD}").alias("owner_id"),
    )


def write_back_member_outcomes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Run the contact job and return its `effect` on each membership row: processed, superseded or none.

    Row counts per effect are written to the `member_write_back` report.
    """
    store = Store(spark, data_dir, state_dir)
    job = ContactSync(store)
    # Applying outcomes is idempotent, so reapplying them to the updated table only adds the `effect` column.
    state = job.next_state(run_job(job))
    store.report(
        "member_write_back", state.groupBy("effect").agg(count("*").alias("row_count"))
    )
    return state.select("idd", "fetch_status", "target_id", "effect", "fetch_message")


def contact_create_documents(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    """Preview the create payload for each person who has no contact yet and passes validation."""
    job = ContactSync(Store(spark, data_dir, state_dir), owner_id)
    people = job.write_documents(
        "contact_create", job.sendable().filter(col("known_id").isNull())
    )
    return people.select(
        col("group_key").alias("person_vid"),
        *("first_name", "last_name", "national_code", "gender_id", "acquaintance_id"),
        *("mobiles", "phones", "addresses", "birth_date"),
    )


def contact_edit_documents(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    """Preview the payload that updates the core fields of each changed person with an existing contact.

    The address is updated by a separate API call, so this payload does not require a city.
    """
    job = ContactSync(Store(spark, data_dir, state_dir), owner_id)
    has_valid_mappings = coalesce_rules(
        GENDER.required(), ACQUAINTANCE.if_garbled()
    ).isNull()
    editable_units = job.resolve(job.units()).filter(
        col("known_id").isNotNull() & has_valid_mappings
    )
    people = job.write_documents("contact_edit", editable_units)
    return people.select(
        col("group_key").alias("person_vid"),
        col("known_id").alias("contact_id"),
        *(
            "first_name",
            "last_name",
            "national_code",
            "gender_id",
            "acquaintance_id",
            "birth_date",
        ),
        lit(LABEL_PRIORITY).alias("label_priority"),
    )


def contact_custom_fields(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the typed custom fields of each person with pending changes, one row per non-null field."""

    def to_struct(field: CustomField) -> Column:
        value = _get_field_value(field)
        values = {
            field_type.value_column: None for field_type in (NUMBER, TEXT, DATE)
        } | {field.field_type.value_column: value}
        return when(
            value.isNotNull(),
            build_struct(
                {"field_key": field.key, "field_type": field.field_type.name} | values
            ),
        )

    store = Store(spark, data_dir, state_dir)
    columns = [
        "source_table",
        "group_key",
        "record_key",
        "known_id",
        *(field.column for field in CUSTOM_FIELD_DEFINITIONS),
    ]
    people = materialize(
        with_gregorian_dates(ContactSync(store).units()).select(*columns)
    )
    write_documents(store, "contact_custom_fields", build_custom_field_requests(people))

    exploded_fields = posexplode(
        array_compact(array(*map(to_struct, CUSTOM_FIELD_DEFINITIONS)))
    ).alias("place", "field")
    return people.select("group_key", "known_id", exploded_fields).select(
        col("group_key").alias("person_vid"),
        "field.field_key",
        (col("place") + 1).alias("field_number"),
        *(
            "field.field_type",
            "field.long_value",
            "field.string_value",
            "field.date_value",
        ),
        col("known_id").alias("contact_id"),
    )


def contact_address_updates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the address updates that follow successful contact edits.

    The CRM can only edit an existing address. If the edit response has none, `address_id` is null
    and the update is written to the `unsendable_addresses` report instead of producing a payload.
    """
    store = Store(spark, data_dir, state_dir)
    edits = (
        ContactSync(store)
        .units()
        .filter(col("known_id").isNotNull() & is_non_empty("address"))
    )
    edits_with_responses = with_responses(
        edits, store, MEMBERSHIPS, [EDIT], ["ok", "address_id"]
    )
    updates = materialize(
        with_default(edits_with_responses, store.settings, DEFAULT_CITY)
        .filter(get_call_response(EDIT)["ok"] & col("city_id").isNotNull())
        .withColumn("address_id", get_call_response(EDIT)["address_id"])
        .select(
            "source_table",
            "group_key",
            "record_key",
            "known_id",
            "address_id",
            "city_id",
            "address",
        )
    )
    renamed_updates = updates.withColumnsRenamed(
        {"group_key": "person_vid", "known_id": "contact_id"}
    )
    result = renamed_updates.select(
        "person_vid", "contact_id", "address_id", "city_id", "address"
    )
    write_documents(store, "contact_addresses", build_address_requests(updates))
    store.report("unsendable_addresses", result.filter(col("address_id").isNull()))
    return result
