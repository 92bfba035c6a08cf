"""Run log reports. The log has only a few distinct jobs, so no step sorts all of a job's rows in a single task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    date_format,
    desc,
    explode,
    format_string,
    inline,
    lit,
    max_by,
    minute,
    octet_length,
    regexp_extract,
    struct,
    to_date,
    when,
)

from hamgam.functions.json_values import (
    json_integer,
    json_list,
    json_string,
    parse_json_object,
)
from hamgam.functions.text import is_non_empty
from hamgam.operators.joins import broadcast_if_small, join_dimension, union_all
from hamgam.operators.ordering import with_range_blocks, with_lead
from hamgam.operators.paging import PageRange, paginate
from hamgam.sources.folders import materialize
from hamgam.sources.run_log import FAILURE, STARTED, SUCCESS
from hamgam.sources.store import Store

PAGE_SIZE = 15
LOG_ORDER = ["logged_at", "log_id"]
ITEM_LISTS = ["synced_items", "failed_items", "skipped_items"]
LABEL_KEY_PATTERN = r"\(PK: ([0-9A-Fa-f-]{36})\)\z"


def get_log_entry_details(store: Store) -> DataFrame:
    """Return one row per log entry plus one per matching row in `sync_log_details`, with `details` parsed."""
    entries = store.table("sync_log")
    items = join_dimension(
        store.table("sync_log_details"), entries.drop("details"), "log_id", "inner"
    )
    return union_all([entries, items]).withColumn(
        "details", parse_json_object("details")
    )


def shown_time(utc_timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Format a UTC timestamp in the given time zone, e.g. 'Mon, Jan 02, 2023 at 01:05 PM UTC'.

    The time of day is formatted manually because Spark formats through the session time zone,
    which would shift times that fall into a daylight-saving gap in that zone.
    """
    local_time = convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)
    date_text = date_format(to_date(local_time), "EEE, MMM dd, yyyy")
    hour = F.hour(local_time)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    return format_string(
        "%s at %02d:%02d %s %s",
        date_text,
        (hour + 11) % 12 + 1,
        minute(local_time),
        am_pm,
        lit(time_zone),
    )


def run_log_pages(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    first_page: int = 1,
    last_page: int = 2,
    page_size: int = PAGE_SIZE,
    time_zone: str = "UTC",
) -> DataFrame:
    """Paginate the run log, newest first, with timestamps formatted in a time zone such as Asia/Tehran."""
    log_df = Store(spark, data_dir, state_dir).table("sync_log")
    return paginate(
        log_df,
        [],
        [desc(column) for column in LOG_ORDER],
        PageRange(page_size, first_page, last_page),
    ).select(
        *("log_id", "job_id", "run_status", "message"),
        shown_time("logged_at", time_zone).alias("shown_time"),
        *("list_number", "page", "total", "pages"),
    )


def latest_job_status(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return each job's latest log entry, its last success time, and the number of failures since then.

    Both passes use partial aggregation, so only one row per job and task is shuffled.
    """
    log_df = (
        Store(spark, data_dir, state_dir)
        .table("sync_log")
        .withColumn("place", struct(*LOG_ORDER))
    )
    status = col("run_status")
    last_success = col("last_success")
    jobs = materialize(
        log_df.groupBy("job_id").agg(
            max_by(struct("run_status", "logged_at", "message"), "place").alias("last"),
            F.max(when(status == SUCCESS, col("place"))).alias("last_success"),
        )
    )
    successes = broadcast_if_small(
        jobs.select("job_id", "last_success"), octet_length("job_id")
    )
    failures = log_df.filter(status == FAILURE).join(successes, "job_id")
    failure_counts = (
        failures.filter(last_success.isNull() | (col("place") > last_success))
        .groupBy("job_id")
        .count()
    )
    return jobs.join(failure_counts, "job_id", "left").select(
        "job_id",
        "last.*",
        last_success["logged_at"].alias("last_success_at"),
        coalesce("count", lit(0)).alias("failures_since"),
    )


def run_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return one row per run with its start time, its final log entry, and that entry's item counts.

    A start entry followed by another start, or by no entry, is treated as an aborted run and marked UNFINISHED.
    """

    def get_item_count(list_name: str) -> Column:
        items = json_list("details", f"$.{list_name}")
        reported_count = json_integer("details", f"$.item_counts.{list_name}")
        return coalesce(array_size(items), reported_count.try_cast("int")).alias(
            list_name
        )

    log_df = (
        Store(spark, data_dir, state_dir)
        .table("sync_log")
        .withColumn("details", parse_json_object("details"))
    )
    counts_df = log_df.select(
        "log_id",
        "job_id",
        "logged_at",
        "run_status",
        "duration_s",
        *map(get_item_count, ITEM_LISTS),
    )
    entries = counts_df.withColumn(
        "entry", struct("run_status", "logged_at", "duration_s", *ITEM_LISTS)
    )

    entries_with_next = with_lead(
        with_range_blocks(entries, ["job_id"], LOG_ORDER),
        ["job_id"],
        LOG_ORDER,
        "entry",
        "next",
    )
    return (
        entries_with_next.filter(col("run_status") == STARTED)
        .withColumn("end", when(col("next.run_status") != STARTED, col("next")))
        .select(
            "log_id",
            "job_id",
            col("logged_at").alias("started_at"),
            coalesce("end.run_status", lit("UNFINISHED")).alias("outcome"),
            col("end.logged_at").alias("ended_at"),
            *(f"end.{name}" for name in ["duration_s", *ITEM_LISTS]),
        )
    )


def repeat_failures(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the records logged as failed or skipped in at least two runs of the same job."""
    item_lists = (
        struct(
            lit(has_failed).alias("has_failed"),
            json_list("details", f"$.{list_name}").alias("items"),
        )
        for list_name, has_failed in {
            "failed_items": True,
            "skipped_items": False,
        }.items()
    )
    entry_columns = ["job_id", "log_id", "logged_at"]
    logged_items = (
        get_log_entry_details(Store(spark, data_dir, state_dir))
        .select(*entry_columns, inline(array(*item_lists)))
        .select(*entry_columns, "has_failed", explode("items").alias("item"))
        .withColumn(
            "record_key",
            regexp_extract(json_string("item", "$.item"), LABEL_KEY_PATTERN, 1),
        )
        .filter(is_non_empty("record_key"))
    )
    return (
        logged_items.groupBy(*entry_columns, "record_key")
        .agg(
            bool_or("has_failed").alias("has_failed"),
            bool_or(~col("has_failed")).alias("was_skipped"),
        )
        .groupBy("job_id", "record_key")
        .agg(
            count("*").alias("runs"),
            count_if("has_failed").alias("failed_runs"),
            count_if("was_skipped").alias("skipped_runs"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .filter(col("runs") >= 2)
    )
