"""Maintain `deal_triggers`, the list of products whose sale creates a deal."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    size,
    transform,
    when,
)

from hamgam.functions.json_values import (
    json_id,
    json_integer,
    json_list,
    json_string,
    json_text,
    parse_json_object,
)
from hamgam.functions.text import to_integer
from hamgam.sources.store import Store


def parse_trigger_requests(operator_requests: DataFrame) -> DataFrame:
    """Parse submitted trigger lists into `entries`, with any validation error in `problem`."""
    validation_error = (
        when(
            col("entries").isNull(),
            "the body is no JSON object with a list of products",
        )
        .when(
            exists("ids", lambda product_id: product_id.isNull()),
            "a product has no integer id",
        )
        .when(
            exists("entries", lambda entry: json_text(entry, "$.title").isNull()),
            "a product has no title",
        )
        .when(size(array_distinct("ids")) < size("ids"), "a product comes twice")
    )
    return (
        operator_requests.filter(col("request_type") == "save_triggers")
        .withColumn("entries", json_list(parse_json_object("body"), "$.products"))
        .withColumn(
            "ids", transform("entries", lambda entry: json_integer(entry, "$.id"))
        )
        .withColumn("problem", validation_error)
    )


def extract_triggers(requests: DataFrame) -> DataFrame:
    """Explode valid requests from `parse_trigger_requests` into `deal_triggers` rows."""
    return requests.select("requested_at", explode("entries").alias("entry")).select(
        json_integer("entry", "$.id").alias("product_id"),
        json_text("entry", "$.title").alias("product_title"),
        json_text("entry", "$.category.title").alias("product_category"),
        col("requested_at").alias("added_on"),
        _parse_optional_id("entry", "$.funnel_id").alias("funnel_id"),
        _parse_optional_id("entry", "$.funnel_level_id").alias("funnel_level_id"),
    )


def save_deal_triggers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replace the trigger list with the latest valid one that operators submitted, and return it.

    A list is saved in full or not at all; invalid lists are written to the `refused_trigger_requests` report.
    """
    store = Store(spark, data_dir, state_dir)
    requests = parse_trigger_requests(store.table("operator_requests"))
    is_valid = col("problem").isNull()
    # Observe the latest valid request id while writing the report, so that each body is parsed once.
    observation = Observation()
    validation_results = requests.select("request_id", "problem").observe(
        observation, F.max(when(is_valid, col("request_id"))).alias("last_valid")
    )
    store.report("refused_trigger_requests", validation_results.filter(~is_valid))
    if (last_valid_id := observation.get["last_valid"]) is not None:
        store.replace_table(
            "deal_triggers",
            extract_triggers(requests.filter(col("request_id") == last_valid_id)),
        )
    return store.table("deal_triggers").drop("added_on")


def _parse_optional_id(column: str, path: str) -> Column:
    """Parse an id that forms send as either a number or a string. The number 0 means no id."""
    return coalesce(json_id(column, path), to_integer(json_string(column, path)))
