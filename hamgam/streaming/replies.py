"""Streaming jobs over CRM API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    to_date,
    unix_date,
    when,
)

from hamgam.functions.json_values import build_struct
from hamgam.operators.answers import (
    CALL_KEY,
    CONFIRM,
    CREATE,
    EDIT,
    pivot_responses,
    parse_responses,
    with_current_call,
)
from hamgam.operators.joins import join_dimension, union_all
from hamgam.plans.work import RECORD_KEY_COLUMNS, get_open_units
from hamgam.sources.folders import materialize
from hamgam.sources.schemas import (
    DATE,
    BOOLEAN,
    INT,
    LONG,
    TIMESTAMP,
    STRING,
    build_schema,
)
from hamgam.sources.store import Store
from hamgam.streaming.feeds import StreamJob, deduplicate_stream
from hamgam.streaming.keyed_table import KeyedTable
from hamgam.tables import FAILED, INVOICE_TABLES, SERVICES, SYNCED, names

RESPONSE_COLUMNS = [
    "response_id",
    "answered_at",
    *CALL_KEY,
    "status_code",
    "body",
    "net_error",
]

DAILY_HEALTH_SCHEMA = build_schema(
    call_day=DATE,
    call_type=STRING,
    calls=LONG,
    client_errors=LONG,
    server_errors=LONG,
    network_errors=LONG,
    total_ms=LONG,
    max_ms=INT,
)
CONFIRMATION_SCHEMA = build_schema(
    source_table=STRING, record_key=STRING, answered_at=TIMESTAMP
)
ALERT_SCHEMA = build_schema(
    response_id=LONG,
    source_table=STRING,
    record_key=STRING,
    invoice_id=LONG,
    accepted_at=TIMESTAMP,
    is_open=BOOLEAN,
)
PRODUCT_OUTCOME_SCHEMA = build_schema(
    service_vid=STRING,
    call_type=STRING,
    response_id=LONG,
    fetch_status=STRING,
    target_id=LONG,
)


def stream_product_answers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain the sync outcome of each open service as responses arrive, using the latest attempt."""
    store = Store(spark, data_dir, state_dir)
    job = StreamJob(store, "product_answers")
    open_units_df = materialize(get_open_units(store, SERVICES))
    responses_df = job.arrivals(
        "api_responses", RESPONSE_COLUMNS, col("source_table") == SERVICES.name
    )
    table = KeyedTable(job.dataset("outcomes"), ["service_vid"], PRODUCT_OUTCOME_SCHEMA)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        returned_id = col("answer.returned_id")
        outcomes_df = with_current_call(
            batch_df.join(open_units_df, RECORD_KEY_COLUMNS)
        ).select(
            col("record_key").alias("service_vid"),
            "call_type",
            "answer.response_id",
            when(returned_id.isNotNull(), SYNCED)
            .otherwise(FAILED)
            .alias("fetch_status"),
            coalesce(returned_id, "known_id").alias("target_id"),
        )
        table.upsert(outcomes_df, batch_id)

    job.catch_up(
        pivot_responses(parse_responses(responses_df), [CREATE, EDIT], ["returned_id"]),
        on_batch,
    )
    # A late 404 turns an edit with a response into a create without one; its row then retracts the old outcome.
    return table.read().filter(col("response_id").isNotNull())


def stream_api_health(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain CRM call counts, error counts and latency per day and call type. Duplicate responses count once."""
    job = StreamJob(Store(spark, data_dir, state_dir), "api_health")
    group_keys = ["call_day", "call_type"]
    responses_df = job.arrivals(
        "api_responses",
        ["response_id", "answered_at", "call_type", "status_code", "elapsed_ms"],
    )
    table = KeyedTable(job.dataset("days"), group_keys, DAILY_HEALTH_SCHEMA)
    status = col("status_code")
    additive_aggs = {
        "calls": count("*"),
        "client_errors": count_if(status.between(400, 499)),
        "server_errors": count_if(status >= 500),
        "network_errors": count_if(status.isNull()),
        "total_ms": F.sum("elapsed_ms"),
    }

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics_df = (
            batch_df.withColumn("call_day", to_date("answered_at"))
            .groupBy(*group_keys)
            .agg(
                *(expr.alias(name) for name, expr in additive_aggs.items()),
                F.max("elapsed_ms").alias("max_ms")
            )
        )
        metric_dfs = [
            table.before(batch_id).withColumn("is_new", lit(False)),
            batch_metrics_df.withColumn("is_new", lit(True)),
        ]
        merge_aggs = {name: F.sum(name) for name in additive_aggs} | {
            name: F.max(name) for name in ("max_ms", "is_new")
        }
        daily_df = (
            union_all(metric_dfs)
            .groupBy(*group_keys)
            .agg(*(expr.alias(name) for name, expr in merge_aggs.items()))
        )
        table.upsert(daily_df.filter("is_new"), batch_id)

    job.catch_up(deduplicate_stream(responses_df), on_batch)
    return table.read()


def stream_unconfirmed_invoices(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain a table of invoices accepted by the CRM but not confirmed within one hour.

    An alert opens on acceptance and closes on a confirmation timestamped within that hour, however late it arrives.
    Each batch evaluates only the records for which it contains a successful response.
    """
    job = StreamJob(Store(spark, data_dir, state_dir), "unconfirmed_invoices")
    is_invoice_response = (
        col("source_table").isin(names(INVOICE_TABLES)) & col("record_key").isNotNull()
    )
    responses_df = parse_responses(
        job.arrivals("api_responses", RESPONSE_COLUMNS, is_invoice_response)
    )
    successes_df = responses_df.filter("ok").select(
        "response_id", *CALL_KEY, "returned_id", "answered_at"
    )
    alerts = KeyedTable(
        job.dataset("alerts"),
        ["response_id"],
        ALERT_SCHEMA,
        found_by=RECORD_KEY_COLUMNS,
    )
    confirmations = KeyedTable(
        job.dataset("confirmations"),
        CONFIRMATION_SCHEMA.names,
        CONFIRMATION_SCHEMA,
        found_by=RECORD_KEY_COLUMNS,
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        keys_df = batch_df.select(*RECORD_KEY_COLUMNS).distinct()
        confirmations.upsert(
            batch_df.filter(col("call_type") == CONFIRM)
            .select(*CONFIRMATION_SCHEMA.names)
            .distinct(),
            batch_id,
        )
        accepted_df = batch_df.filter(
            col("call_type").isin(CREATE, EDIT) & col("returned_id").isNotNull()
        )
        new_alerts_df = accepted_df.select(
            "response_id", *RECORD_KEY_COLUMNS, "returned_id", "answered_at", lit(True)
        ).toDF(*ALERT_SCHEMA.names)
        open_alerts_df = union_all(
            [alerts.before(batch_id, keys_df).filter("is_open"), new_alerts_df]
        ).distinct()
        alerts.upsert(
            flag_unconfirmed(open_alerts_df, confirmations.read(keys_df)), batch_id
        )

    job.catch_up(successes_df, on_batch)
    return alerts.read().filter("is_open").drop("is_open")


def aggregate_confirmations_by_hour(confirmations_df: DataFrame) -> DataFrame:
    """Return, per record and clock hour, its latest confirmation (`last`) and the next hour's earliest (`next`)."""
    hour = _epoch_hour("answered_at")
    answered_at = col("answered_at")
    current_hour_entry = build_struct({"hour": hour, "last": answered_at, "next": None})
    previous_hour_entry = build_struct(
        {"hour": hour - 1, "last": None, "next": answered_at}
    )
    return (
        confirmations_df.select(
            *RECORD_KEY_COLUMNS, inline(array(current_hour_entry, previous_hour_entry))
        )
        .groupBy(*RECORD_KEY_COLUMNS, "hour")
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )


def flag_unconfirmed(
    acceptances_df: DataFrame, confirmations_df: DataFrame
) -> DataFrame:
    """Set `is_open` to whether an acceptance has no confirmation between `accepted_at` and one hour later, inclusive.

    The window spans two consecutive clock hours, so one equi-join on the hourly aggregates is enough.
    This avoids a many-to-many join between a record's acceptances and confirmations.
    """
    hourly_df = aggregate_confirmations_by_hour(confirmations_df)
    joined_df = join_dimension(
        acceptances_df.withColumn("hour", _epoch_hour("accepted_at")),
        hourly_df,
        [*RECORD_KEY_COLUMNS, "hour"],
    )
    deadline = col("accepted_at") + F.expr("INTERVAL 1 HOUR")
    is_confirmed = (col("last") >= col("accepted_at")) | (col("next") <= deadline)
    return joined_df.withColumn("is_open", ~is_confirmed.eqNullSafe(True))


def _epoch_hour(timestamp_column: str) -> Column:
    return unix_date(to_date(timestamp_column)) * 24 + F.hour(timestamp_column)
