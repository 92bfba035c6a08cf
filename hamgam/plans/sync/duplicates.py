"""Flag likely duplicate member registrations. This is the first job of the nightly run."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct

from hamgam.operators.duplicates import (
    IDENTIFIERS,
    aggregate_buyer_activity,
    select_dedup_candidates,
    explain_duplicates,
    find_duplicates,
    mark_duplicates,
)
from hamgam.operators.joins import join_dimension
from hamgam.operators.versions import newest
from hamgam.session import run_in_parallel
from hamgam.sources.blocks import RowUpdates
from hamgam.sources.folders import materialize
from hamgam.sources.run_log import SUCCESS, RunLog
from hamgam.sources.store import Store
from hamgam.tables import INVOICE_TABLES, STATE_COLUMNS

DEDUPE_JOB = "dedupe_members"


def run_duplicate_marking(
    store: Store, log: RunLog | None = None, collation: str | None = None
) -> DataFrame:
    """Mark duplicates as SKIPPED and return all memberships, with `duplicate_by` set on the marked rows."""
    with (log or RunLog(store)).run(DEDUPE_JOB) as run:
        duplicates = store.dataset("duplicates").replace(
            find_duplicates(materialize_duplicate_candidates(store), collation), run.tag
        )
        marked = mark_duplicates(store.table("memberships"), duplicates)
        updates = materialize(
            marked.filter(isnotnull("duplicate_by")).select(
                "idd", *STATE_COLUMNS, "duplicate_by"
            )
        )
        counts, _ = run_in_parallel(
            store.spark,
            updates.groupBy("duplicate_by").count().collect,
            lambda: store.change_table(
                "memberships", RowUpdates(updates.drop("duplicate_by")), tag=run.tag
            ),
        )
        counts_by_pass = Counter(dict(counts))
        details = {
            "phone_duplicates_skipped": counts_by_pass[IDENTIFIERS["mobile"]],
            "nat_code_duplicates_skipped": counts_by_pass[IDENTIFIERS["national_code"]],
        }
        message = f"De-duplication pre-processing complete. Total records skipped: {counts_by_pass.total()}."
        run.log(SUCCESS, message, details)
    return marked


def materialize_duplicate_candidates(store: Store, *extra_columns: str) -> DataFrame:
    """Materialize the candidates to avoid rescanning the invoice tables, as each pass reads them twice."""
    members = store.table("memberships")
    focus = store.focus(
        "invoice_headers",
        members.filter(isnull("fetch_status")).select("member_vid"),
        stored=True,
    )
    invoices = (
        focus.narrow(store.table(table.name), "person_ref", "member_vid")
        for table in INVOICE_TABLES
    )
    return materialize(
        select_dedup_candidates(
            members, aggregate_buyer_activity(*invoices), extra_columns
        )
    )


def dedupe_members(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Skip new members who share a mobile number, then a national code, with a more recent buyer.

    Returns every membership row with its next status, and `duplicate_by` where it was marked.
    A `collation` such as UTF8_LCASE_RTRIM compares the values like a case-blind source database.
    """
    marked = run_duplicate_marking(
        Store(spark, data_dir, state_dir), collation=collation
    )
    return marked.select(
        "idd", "member_vid", "fetch_status", "fetch_message", "duplicate_by"
    )


def duplicate_decisions(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    collation: str | None = None,
) -> DataFrame:
    """Preview `dedupe_members`: return each row it would mark, with its current status and the surviving row.

    Operators use this to audit decisions, since the message on a marked row doesn't identify the
    survivor. A row that isn't a duplicate itself is marked along with `losing_idd`, the latest
    duplicate with the same `member_vid`. `is_same_person` distinguishes another version of the
    same person's record from a second registration.
    """
    store = Store(spark, data_dir, state_dir)
    duplicates = explain_duplicates(
        materialize_duplicate_candidates(store, "person_vid"),
        ["member_vid", "person_vid"],
        collation,
    )
    decision = struct(
        col("idd").alias("losing_idd"),
        "last_activity",
        "duplicate_by",
        "shared_value",
        "winner",
    )
    decisions = materialize(
        duplicates.select("idd", "member_vid", decision.alias("own_loss"))
    )
    latest_by_member = decisions.groupBy("member_vid").agg(
        newest("own_loss").alias("members_loss")
    )
    marked = (
        join_dimension(
            store.table("memberships"), latest_by_member, "member_vid", "inner"
        )
        .join(decisions.drop("member_vid"), "idd", "left")
        .withColumn("loss", coalesce("own_loss", "members_loss"))
    )
    return marked.select(
        *("idd", "member_vid", "fetch_status"),
        *(
            f"loss.{field}"
            for field in ("losing_idd", "last_activity", "duplicate_by", "shared_value")
        ),
        *(
            col("loss.winner")[field].alias(f"winner_{field}")
            for field in ("idd", "member_vid", "last_activity")
        ),
        (col("person_vid") == col("loss.winner.person_vid"))
        .eqNullSafe(True)
        .alias("is_same_person"),
    )
