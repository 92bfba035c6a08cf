"""Helpers for selecting text from an input DataFrame and joining results back to its rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from hamgam.llm.columns import text_key, whole_text
from hamgam.operators.joins import join_sparse
from hamgam.sources.folders import materialize

# Join key for per-document results. Duplicate rows share a key; different texts with the same doc_id do not.
DOCUMENT_KEY = ["doc_id", "text_key"]
INPUT_PREFIX = "own_"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the DOCUMENT_KEY columns and the full `text` of each row."""
    return docs.select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        whole_text().alias("text"),
    )


def prefix_columns(rows: DataFrame, *unprefixed_cols: str) -> DataFrame:
    """Add INPUT_PREFIX to all columns to avoid collisions with internal ones, keeping copies of `unprefixed_cols`."""
    return rows.toDF(*(INPUT_PREFIX + name for name in rows.columns)).withColumns(
        {name: col(INPUT_PREFIX + name) for name in unprefixed_cols}
    )


def restore_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Return only the prefixed columns under their original names, adding or replacing `columns` by name."""
    rows = rows.withColumns(
        {INPUT_PREFIX + name: value for name, value in columns.items()}
    )
    rows = rows.drop(
        *(name for name in rows.columns if not name.startswith(INPUT_PREFIX))
    )
    return rows.toDF(*(name.removeprefix(INPUT_PREFIX) for name in rows.columns))


def join_document_results(
    docs: DataFrame, results: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Prefix the columns of `docs` and left join `results`, which must have at most one row per DOCUMENT_KEY."""
    join_key = struct(
        col("own_doc_id").cast("long").alias("doc_id"),
        text_key("own_text").alias("text_key"),
    )
    keyed_results = materialize(results).withColumn("document", struct(*DOCUMENT_KEY))
    return join_sparse(
        prefix_columns(docs).withColumn("document", join_key),
        keyed_results,
        ["document"],
        "left",
        payload_bytes,
    )
