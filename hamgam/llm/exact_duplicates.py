"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: within each task, within each salted group of a digest, and across salts.
The full content is part of the grouping key at every stage, so digests only identify candidates. Rows with a unique
digest cannot have duplicates and skip these stages.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from hamgam.llm.columns import WHITESPACE_PATTERN, whole_text
from hamgam.llm.frames import DOCUMENT_KEY, select_texts
from hamgam.operators.joins import broadcast_if_small, join_sparse, join_dimension
from hamgam.sources.folders import materialize


def without_blanks(text: Column) -> Column:
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def group_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = whole_text,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the binary content `digest` for each row.

    Rows are duplicates if their texts are equal after `normalise`. Each group keeps the row with the longest original
    text, breaking ties by smallest doc_id with nulls last. `kept` is true when `doc_id` equals `keep_id`, so identical
    input rows get the same result and each counts toward `group_size`. Null text is treated as empty, other columns
    are ignored, and empty input produces no rows.
    """
    normalised = select_texts(docs).select(
        struct(*DOCUMENT_KEY).alias("document"),
        length("text").alias("length"),
        normalise(col("text")).alias("content"),
    )
    digests = materialize(
        normalised.select("document", digest(col("content")).alias("digest"))
    )
    duplicate_digests = materialize(
        digests.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    duplicate_digests = broadcast_if_small(duplicate_digests, length("digest"))

    candidate_keys = materialize(
        join_dimension(digests, duplicate_digests, "digest", "left_semi").distinct()
    )
    candidates = join_sparse(
        normalised, candidate_keys, ["document"], payload_bytes=length("digest")
    )
    # Salt by partition ID so duplicates combine within a task. Materialize it because a retry may repartition rows.
    salt = spark_partition_id() % int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidates = materialize(
        candidates.select(
            "document.doc_id", "length", "digest", "content", salt.alias("salt")
        )
    )

    doc_id = col("document.doc_id")
    unique_docs = join_dimension(digests, duplicate_digests, "digest", "left_anti")
    unique_docs = unique_docs.select(
        doc_id,
        doc_id.alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        "digest",
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return unique_docs.unionByName(_merge_salted_groups(candidates)).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def _merge_salted_groups(candidates: DataFrame) -> DataFrame:
    salted_key = ["digest", "salt", "content"]
    sort_key = struct(-col("length"), col("doc_id").isNull(), "doc_id")
    # Spark's map-side partial aggregation provides the per-task stage.
    salted_groups = candidates.groupBy(*salted_key).agg(
        F.min(sort_key).alias("rank"), count("*").alias("copies")
    )

    content_window = Window.partitionBy("digest", "content")
    merged_groups = salted_groups.select(
        *salted_key,
        F.min("rank").over(content_window)["doc_id"].alias("keep_id"),
        F.sum("copies").over(content_window).alias("group_size"),
    )
    return candidates.join(merged_groups, salted_key).select(
        "doc_id", "keep_id", "group_size", "digest"
    )
