"""Outboxes that store CRM requests as JSON Lines, partitioned by endpoint and HTTP method."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hamgam.functions.json_values import build_struct
from hamgam.operators.answers import CALL_KEY
from hamgam.operators.joins import join_dimension
from hamgam.session import create_empty_df
from hamgam.sources.datasets import Dataset
from hamgam.sources.schemas import LONG, STRING, build_schema

# `body` is the exact payload to send or, for a GET, the query parameters as a JSON object.
# Responses up to `after_response_id` belong to earlier requests. `version_idd` identifies the request's source row.
# A request with `held_by` set must not be sent as is; the value names what is missing from its body.
REQUEST_SCHEMA = build_schema(
    source_table=STRING,
    group_key=STRING,
    record_key=STRING,
    call_type=STRING,
    after_response_id=LONG,
    version_idd=LONG,
    held_by=STRING,
    body=STRING,
    endpoint=STRING,
    http_method=STRING,
)
# The `held_by` value for a contact with an unknown owner, and the body field that is left null as a result.
OWNER = "owner"
OWNER_FIELD = "ownerUserID"


class ApiCall(NamedTuple):
    """A type of CRM request. `endpoint` is relative to the API base URL."""

    call_type: str
    http_method: str
    endpoint: str

    def fields(self, body: Column) -> dict[str, Column]:
        return {name: lit(value) for name, value in self._asdict().items()} | {
            "body": body
        }

    def with_body(self, body: Column) -> Column:
        return build_struct(self.fields(body))


def to_outbox_requests(rows: DataFrame, request: Column) -> DataFrame:
    """Build outbox rows from the sync unit keys in `rows` and a `request` struct from `ApiCall.with_body`."""

    def get_column_or_null(column: str, alias: str) -> Column:
        return (
            (col(column) if column in rows.columns else lit(None))
            .cast(REQUEST_SCHEMA[alias].dataType)
            .alias(alias)
        )

    optional_columns = {
        "after_response_id": "after_response_id",
        "idd": "version_idd",
        "held_by": "held_by",
    }
    key_columns = ["source_table", "group_key", "record_key"]
    requests_df = rows.select(
        *key_columns,
        *(get_column_or_null(*pair) for pair in optional_columns.items()),
        request.alias("request")
    )
    return requests_df.select(*key_columns, *optional_columns.values(), "request.*")


def unanswered(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the requests that have no CRM response newer than their `after_response_id`."""
    latest_responses_df = responses_df.groupBy(*CALL_KEY).agg(
        F.max("response_id").alias("_last_reply")
    )
    return (
        join_dimension(requests_df, latest_responses_df, CALL_KEY)
        .filter(
            col("_last_reply").isNull()
            | (col("_last_reply") <= col("after_response_id"))
        )
        .drop("_last_reply")
    )


class Outbox:
    """A job's outgoing requests. Each run replaces the entire outbox, so reruns never create duplicates."""

    def __init__(self, dataset: Dataset):
        self.dataset = dataset

    def replace(self, requests_df: DataFrame, tag: str | None = None) -> None:
        writer = requests_df.select(*REQUEST_SCHEMA.names).write.partitionBy(
            "endpoint", "http_method"
        )
        self.dataset.commit(writer.json, tag=tag)

    def is_written(self) -> bool:
        return bool(self.dataset.current())

    def read(self) -> DataFrame:
        """Read the current requests. The result is empty before the first run."""
        versions = self.dataset.current()
        if not versions:
            return create_empty_df(self.dataset.spark, REQUEST_SCHEMA)
        return self.dataset.spark.read.schema(REQUEST_SCHEMA).json(
            versions[-1].path, mode="FAILFAST"
        )
