"""Parsing and validation of CRM API responses.

A call may be retried. Only the response with the largest `response_id` is used,
so duplicate rows and arrival order do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from hamgam.functions.json_values import (
    json_id,
    json_integer,
    json_string,
    parse_json_object,
)
from hamgam.functions.text import null_if_empty, format_message, to_integer
from hamgam.operators.verdicts import coalesce_rules, build_rule
from hamgam.tables import FAILED, INVOICE_TABLES, RECEIPTS, SERVICES, WAITING, names

CREATE = "create"
EDIT = "edit"
CONFIRM = "confirm"
ADDRESS = "address"
CUSTOM_FIELDS = "custom_fields"
CATEGORY = "category"
DEAL = "deal"

NOT_FOUND = 404
# Tables whose records are recreated when their id no longer exists in the CRM.
RECREATABLE_TABLES = (SERVICES, *INVOICE_TABLES)

# Fallback status codes and messages for network failures and for errors without a message.
NETWORK_ERRORS = {
    "timeout": (504, "The request timed out."),
    "connection": (503, "A network connection error occurred."),
}
UNEXPECTED_ERROR = (500, "An unexpected error occurred.")
HTTP_ERROR_MESSAGE = "An HTTP error occurred."
EMPTY_BODY_MESSAGE = "An HTTP error occurred with no response body."
API_ERROR_MESSAGE = "API Error ({}): {}"
MISSING_ID_MESSAGE = "Sync successful but received no target id."
# Maximum length of the response body excerpt in an error message.
MAX_EXCERPT_CHARS = 200

CALL_KEY = ["source_table", "record_key", "call_type"]


def parse_responses(api_responses: DataFrame) -> DataFrame:
    """Add parsed result columns to raw responses. Malformed bodies never raise. Supports streaming DataFrames.

    `ok` and `code` are never null, and `error_message` is null if and only if the call succeeded. Only
    successful responses have a `returned_id` or the endpoint-specific `address_id`, `income_id`,
    `business_error` or `deal_id`. Spark prunes any of these columns that a query doesn't use.
    """
    status, ok = col("status_code"), col("ok")
    fallback_code, fallback_text = (lit(value) for value in UNEXPECTED_ERROR)
    for error_type, (code, text) in NETWORK_ERRORS.items():
        matches_error = col("net_error") == error_type
        fallback_code = when(matches_error, code).otherwise(fallback_code)
        fallback_text = when(matches_error, text).otherwise(fallback_text)

    json_error = coalesce(
        json_string("_json", "$.message"),
        json_string("_json", "$.error"),
        lit(HTTP_ERROR_MESSAGE),
    )
    body_excerpt = coalesce(
        substring(null_if_empty("body"), 1, MAX_EXCERPT_CHARS), lit(EMPTY_BODY_MESSAGE)
    )
    error_text = (
        when(status.isNull(), fallback_text)
        .when(isnotnull("_json"), json_error)
        .otherwise(body_excerpt)
    )
    numeric_body = to_integer("body")

    parsed = api_responses.withColumns(
        {
            "_json": parse_json_object("body"),
            "ok": status.isNotNull() & (status < 300),
            "code": coalesce(status, fallback_code),
        }
    )
    return parsed.withColumns(
        {
            "error_message": when(
                ~ok, format_message(API_ERROR_MESSAGE, "code", error_text)
            ),
            "returned_id": when(ok, json_id("_json", "$.id")),
            "address_id": when(ok, json_integer("_json", "$.addresses[0].id")),
            "income_id": when(ok, json_id("_json", "$.addedIncomes[0].id")),
            "business_error": when(ok, null_if_empty(json_string("_json", "$.error"))),
            "deal_id": when(ok & (numeric_body > 0), numeric_body),
        }
    ).drop("_json")


def response_column_name(call_type: str) -> str:
    return f"{call_type}_answer"


def get_call_response(call_type: str) -> Column:
    """Return the struct column that `pivot_responses` builds for a call type; null if there is no response."""
    return col(response_column_name(call_type))


def pivot_responses(
    responses: DataFrame,
    call_types: Sequence[str],
    fields: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per `source_table`, `record_key` and `per` columns, with each call type's latest response.

    Each response is a struct of `response_id`, `code` and the requested `fields` from `parse_responses`.
    Response bodies are dropped before the shuffle. Supports streaming DataFrames.
    """
    call_type = col("call_type")
    return (
        responses.filter(col("record_key").isNotNull() & call_type.isin(*call_types))
        .select(
            *CALL_KEY,
            *per,
            "response_id",
            struct("response_id", "code", *fields).alias("reply"),
        )
        .groupBy("source_table", "record_key", *per)
        .agg(
            *(
                max_by("reply", when(call_type == call, col("response_id"))).alias(
                    response_column_name(call)
                )
                for call in call_types
            )
        )
    )


def initial_call_type() -> Column:
    """Return a sync unit's first call type. CRM incomes can't be edited, so receipts are always created."""
    is_editable = col("known_id").isNotNull() & (col("source_table") != RECEIPTS.name)
    return when(is_editable, EDIT).otherwise(CREATE)


def is_missing_in_crm() -> Column:
    """Check whether a sync unit's edit returned 404 and the record must be recreated. Never null."""
    return (
        col("source_table").isin(names(RECREATABLE_TABLES))
        & col("known_id").isNotNull()
        & get_call_response(EDIT)["code"].eqNullSafe(NOT_FOUND)
    )


def with_current_call(sync_units: DataFrame) -> DataFrame:
    """Add each sync unit's current `call_type` and that call's response as `answer`."""
    call_type = when(is_missing_in_crm(), CREATE).otherwise(initial_call_type())
    response = when(call_type == EDIT, get_call_response(EDIT)).otherwise(
        get_call_response(CREATE)
    )
    return sync_units.withColumns({"call_type": call_type, "answer": response})


def require_success_response() -> Column:
    """Build a rule that marks a sync unit WAITING if `answer` is null and FAILED if it is an error."""
    return coalesce_rules(
        build_rule(col("answer").isNull(), WAITING, col("call_type")),
        build_rule(~col("answer.ok"), FAILED, "api", col("answer.error_message")),
    )


def require_returned_id(returned_id: Column) -> Column:
    """Build a rule that fails a successful call with no returned id, since it can't be recorded."""
    return build_rule(returned_id.isNull(), FAILED, "no id", MISSING_ID_MESSAGE)
