"""Choosing one member among those who share a phone number or national code."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count_if, lit, struct, when

from hamgam.functions.text import is_non_empty, format_message
from hamgam.operators.joins import join_dimension, union_all
from hamgam.tables import SKIPPED

# Deduplication key columns, in the order they are applied, mapped to their labels in messages.
IDENTIFIERS = {"mobile": "phone number", "national_code": "national code"}
DUPLICATE_MESSAGE = "Skipped: Marked as a duplicate. A different record with the same {} has more recent invoice activity."


def aggregate_buyer_activity(
    invoice_headers: DataFrame, service_invoices: DataFrame
) -> DataFrame:
    """Compute overall `last_activity` and each invoice table's row count per `person_ref`. Supports streaming."""

    def select_sales(invoices: DataFrame, in_store: bool) -> DataFrame:
        issued_at = col("issue_date").cast("timestamp_ntz")
        return invoices.select(
            "person_ref", issued_at.alias("issued"), lit(in_store).alias("in_store")
        )

    return (
        union_all(
            [select_sales(invoice_headers, True), select_sales(service_invoices, False)]
        )
        .filter(col("person_ref").isNotNull())
        .groupBy("person_ref")
        .agg(
            F.max("issued").alias("last_activity"),
            count_if("in_store").alias("store_rows"),
            count_if(~col("in_store")).alias("service_rows"),
        )
    )


def with_last_activity(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Add the `last_activity` of each row's `member_vid`."""
    return join_dimension(
        members,
        activity.select(col("person_ref").alias("member_vid"), "last_activity"),
        "member_vid",
    )


def select_dedup_candidates(
    memberships: DataFrame, activity: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return unprocessed rows with only the columns needed for ranking, plus `extra_cols`."""
    unprocessed = memberships.filter(col("fetch_status").isNull()).select(
        "idd", "member_vid", *IDENTIFIERS, *extra_cols
    )
    return with_last_activity(unprocessed, activity)


def find_duplicates(rows: DataFrame, collation: str | None = None) -> DataFrame:
    """Return `member_vid` and `duplicate_by` for dedup candidates that duplicate a more recently active row."""
    return union_all(
        _distinct_members(duplicates)
        for duplicates, _ in _iter_dedup_passes(rows, collation)
    )


def explain_duplicates(
    rows: DataFrame, survivor_cols: Sequence[str], collation: str | None = None
) -> DataFrame:
    """Return duplicate candidates with `duplicate_by`, `shared_value` and a `winner` struct for the surviving row."""
    return union_all(
        join_dimension(duplicates, survivors, "shared_value")
        for duplicates, survivors in _iter_dedup_passes(rows, collation, survivor_cols)
    )


def mark_duplicates(memberships: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Mark every version of a duplicate member as SKIPPED and set `duplicate_by` on those rows."""
    is_duplicate = col("duplicate_by").isNotNull()
    message = format_message(DUPLICATE_MESSAGE, "duplicate_by")
    return join_dimension(memberships, duplicates, "member_vid").withColumns(
        {
            "fetch_status": when(is_duplicate, SKIPPED).otherwise(col("fetch_status")),
            "fetch_message": when(is_duplicate, message).otherwise(
                col("fetch_message")
            ),
        }
    )


def _iter_dedup_passes(
    rows: DataFrame, collation: str | None, survivor_cols: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (duplicates, survivors) for each identifier. Duplicate members are excluded from later passes.

    Survivors are chosen by aggregation and duplicates by an anti join on the unique `idd`, so a hot key,
    such as a placeholder number shared by millions of rows, never lands in a single task. Values are
    compared exactly unless `collation` is given.
    """
    for column, label in IDENTIFIERS.items():
        dedup_key = collate(column, collation) if collation else col(column)
        candidates = rows.filter(is_non_empty(column)).withColumns(
            {"duplicate_by": lit(label), "shared_value": dedup_key}
        )
        most_recent = F.max(struct("last_activity", "idd", *survivor_cols))
        survivors = candidates.groupBy("shared_value").agg(most_recent.alias("winner"))
        duplicates = candidates.filter(col("member_vid").isNotNull()).join(
            survivors.select("winner.idd"), "idd", "left_anti"
        )
        yield duplicates, survivors
        rows = join_dimension(
            rows, _distinct_members(duplicates), "member_vid", "left_anti"
        )


def _distinct_members(duplicates: DataFrame) -> DataFrame:
    return duplicates.select("member_vid", "duplicate_by").distinct()
