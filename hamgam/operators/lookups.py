"""Parse CRM lookup responses for reference data and the current user. The latest valid response takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by, posexplode, when

from hamgam.functions.json_values import (
    json_id,
    json_string,
    parse_json_array,
    parse_json_object,
)
from hamgam.functions.text import is_non_empty

CATEGORIES_LOOKUP = "categories"
BANK_ACCOUNT_LOOKUP = "bank_account"
CURRENT_USER_LOOKUP = "current_user"


def current_user(lookups_df: DataFrame) -> int | None:
    """Return the user id from the latest current-user lookup, or None. Never falls back to older responses."""
    latest_lookup_df = (
        lookups_df.filter(col("lookup_type") == CURRENT_USER_LOOKUP)
        .orderBy(desc("lookup_id"))
        .limit(1)
    )
    row = latest_lookup_df.select(
        when(col("status_code") < 300, json_id(parse_json_object("body"), "$.id"))
    ).first()
    return row[0] if row else None


def get_latest_category_response(lookups_df: DataFrame) -> DataFrame:
    """Return the `body` of the latest response containing the full category list, or no rows if there is none."""
    valid_df = _filter_successful_lookups(lookups_df, CATEGORIES_LOOKUP).filter(
        parse_json_array("body").isNotNull()
    )
    return valid_df.orderBy(desc("lookup_id")).limit(1).select("body")


def parse_categories(response_df: DataFrame) -> DataFrame:
    """Parse the output of `get_latest_category_response` into one row per `title`.

    `id` comes from the title's last entry and is null if that entry has no id.
    """
    entries_df = response_df.select(
        posexplode(parse_json_array("body")).alias("place", "entry")
    )
    parsed_df = entries_df.withColumns(
        {"title": json_string("entry", "$.title"), "id": json_id("entry", "$.id")}
    )
    return (
        parsed_df.filter(is_non_empty("title"))
        .groupBy("title")
        .agg(max_by("id", "place").alias("id"))
    )


def get_bank_accounts(lookups_df: DataFrame) -> DataFrame:
    """Return the default bank account `id` (null if none) for each `organization_id` with a valid response."""
    responses_df = _filter_successful_lookups(
        lookups_df, BANK_ACCOUNT_LOOKUP
    ).withColumn("reply", parse_json_object("body"))
    valid_df = responses_df.filter(
        col("organization_id").isNotNull() & col("reply").isNotNull()
    )
    latest_account_id = max_by(json_id("reply", "$.defaultBankAccountID"), "lookup_id")
    return valid_df.groupBy("organization_id").agg(latest_account_id.alias("id"))


def _filter_successful_lookups(lookups_df: DataFrame, lookup_type: str) -> DataFrame:
    return lookups_df.filter(
        (col("lookup_type") == lookup_type) & (col("status_code") < 300)
    )
