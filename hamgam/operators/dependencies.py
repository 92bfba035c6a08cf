"""Dependency checks for the contact, products and lines that an invoice or receipt needs before syncing to the CRM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, min_by, when

from hamgam.functions.text import format_message
from hamgam.operators.joins import join_dimension
from hamgam.operators.predicates import flag_is_unset
from hamgam.operators.verdicts import build_rule
from hamgam.operators.versions import get_current_ids
from hamgam.tables import FAILED, RECEIPTS, SourceTable

# User-facing error messages for unmet dependencies.
MISSING_LINES_MESSAGE = "Invoice has no items, skipping."
MISSING_BUYER_MESSAGE = (
    "Dependency not met: Contact for {} '{}' has not been synced (missing target id)."
)
MISSING_PAYER_MESSAGE = "Dependency not met: Contact for {} '{}' has not been synced or found (missing target id)."
MISSING_PRODUCT_MESSAGE = "Dependency not met: Product for product_vid '{}' has not been synced (missing target id)."
MISSING_LINE_PRODUCT_MESSAGE = "Dependency not met for item '{}': Product for product_vid '{}' has not been synced (missing target id)."


def with_contact_id(
    rows: DataFrame, memberships: DataFrame, person_key: str
) -> DataFrame:
    """Add `contact_id`, the CRM id of the latest membership version matching `person_ref`, or null."""
    return join_dimension(
        rows,
        get_current_ids(memberships, person_key).toDF("person_ref", "contact_id"),
        "person_ref",
    )


def with_product_id(rows: DataFrame, services: DataFrame) -> DataFrame:
    """Add `product_id`, the CRM id of the latest service version matching `product_vid`, or null."""
    return join_dimension(
        rows,
        get_current_ids(services, "service_vid").toDF("product_vid", "product_id"),
        "product_vid",
    )


def filter_active_lines(invoice_items: DataFrame) -> DataFrame:
    """Return every line version that references an invoice and is not soft-deleted."""
    return invoice_items.filter(
        col("invoice_vid").isNotNull() & flag_is_unset("is_delete")
    )


def with_line_verdict(
    headers: DataFrame, lines: DataFrame, line_rule: Column
) -> DataFrame:
    """Add `line_count` (null if there are no lines) and `line_verdict`, from the first line to trigger `line_rule`."""
    line_verdicts = lines.select(
        col("invoice_vid").alias("record_key"), "idd", line_rule.alias("verdict")
    )
    summary = line_verdicts.groupBy("record_key").agg(
        count("*").alias("line_count"),
        min_by("verdict", when(col("verdict").isNotNull(), col("idd"))).alias(
            "line_verdict"
        ),
    )
    return headers.join(summary, "record_key", "left")


def require_lines() -> Column:
    return build_rule(
        col("line_count").isNull(), FAILED, "lines", MISSING_LINES_MESSAGE
    )


def needs_contact(table: SourceTable, person_key: str) -> Column:
    message = format_message(
        MISSING_PAYER_MESSAGE if table == RECEIPTS else MISSING_BUYER_MESSAGE,
        lit(person_key),
        "person_ref",
    )
    return build_rule(col("contact_id").isNull(), FAILED, "contact", message)


def require_product() -> Column:
    return build_rule(
        col("product_id").isNull(),
        FAILED,
        "product",
        format_message(MISSING_PRODUCT_MESSAGE, "product_vid"),
    )


def require_line_product() -> Column:
    return build_rule(
        col("product_id").isNull(),
        FAILED,
        "product",
        format_message(MISSING_LINE_PRODUCT_MESSAGE, "title", "product_vid"),
    )
