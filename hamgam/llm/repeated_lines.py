"""Line-level deduplication of boilerplate such as menus and footers, using only column functions and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from hamgam.llm.columns import WHITESPACE_CHARS, digest, ascii_lower, whole_text
from hamgam.llm.frames import (
    DOCUMENT_KEY,
    select_texts,
    restore_columns,
    join_document_results,
)
from hamgam.llm.line_index import LineIndex
from hamgam.operators.joins import broadcast_if_small
from hamgam.sources.folders import materialize


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Remove common lines from each row's `text`, and add `n_lines` (before removal) and `n_dropped`.

    Text is split on `\\n`, and each line is keyed by its trimmed, ASCII-lowercased content. A key is common if it has
    at least `min_length` characters and occurs in at least `min_docs` documents. Its lines are kept only in the
    document with the largest doc_id that contains it. Documents are added to a LineIndex in `batches` descending id
    ranges; the number of batches does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Rows that share a doc_id count as one document.
    Rows with a null doc_id do not count towards `min_docs` and never retain a common line. Empty input returns no
    rows, and existing `n_lines` and `n_dropped` columns are overwritten.
    """
    lines = materialize(
        _line_hashes(docs, min_length, _batch_number(docs, batches)),
        partition_by=["batch"],
    )
    with LineIndex(docs.sparkSession, min_docs) as index:
        for batch_id in range(batches):
            index.add(lines.filter(col("batch") == batch_id))
        common_lines = materialize(index.common_lines())
    return _remove_common_lines(docs, lines, common_lines)


def drop_repeated_lines_of_batch(
    docs: DataFrame,
    batch_id: int,
    index_dir: str,
    min_length: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Apply `drop_repeated_lines` incrementally, e.g. in `foreachBatch`, without rereading earlier batches.

    Batches are numbered from 0 and must not share a doc_id. The LineIndex is persisted in `index_dir` between calls. A
    key becomes common once it occurs in `min_docs` documents across this and earlier batches. It is retained by a
    document in the first batch that contains it, and earlier output is never revised. Replaying the latest batch after
    a restart is idempotent. Any other out-of-sequence `batch_id` raises ValueError.
    """
    with LineIndex(docs.sparkSession, min_docs, folder=index_dir) as index:
        if batch_id not in (max(index.batches - 1, 0), index.batches):
            raise ValueError(
                f"The index holds {index.batches} batches, so batch {batch_id} can't be next"
            )
        lines = materialize(_line_hashes(docs, min_length, lit(batch_id)))
        if batch_id == index.batches:
            index.add(lines.filter(col("doc_id").isNotNull()))
        common_lines = materialize(index.common_among(lines))
    return _remove_common_lines(docs, lines, common_lines)


def _remove_common_lines(
    docs: DataFrame, lines: DataFrame, common_lines: DataFrame
) -> DataFrame:
    duplicates = lines.join(
        broadcast_if_small(common_lines, length("line_hash")), "line_hash"
    )
    duplicates = duplicates.filter(~col("doc_id").eqNullSafe(col("keeper")))
    removals = duplicates.groupBy(*DOCUMENT_KEY).agg(
        collect_set("number").alias("dropped")
    )
    return _apply_line_removals(
        join_document_results(docs, removals, 4 * size("dropped"))
    )


def _batch_number(docs: DataFrame, batches: int) -> Column:
    """Range-partition doc_ids into batches of roughly equal size, largest ids first. Null ids get a null batch."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        docs.agg(approx_percentile("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    first_batch = when(col("doc_id").isNotNull(), 0)
    return sum(
        ((col("doc_id") <= boundary).cast("int") for boundary in boundaries or []),
        first_batch,
    )


def _line_hashes(docs: DataFrame, min_length: int, batch_id: Column) -> DataFrame:
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS))
    )
    lines = select_texts(docs).select(
        *DOCUMENT_KEY, posexplode(trimmed).alias("number", "line")
    )
    return lines.filter(length("line") >= min_length).select(
        *DOCUMENT_KEY,
        "number",
        digest(ascii_lower(col("line"))).alias("line_hash"),
        batch_id.alias("batch"),
    )


def _apply_line_removals(rows: DataFrame) -> DataFrame:
    lines, dropped = col("lines"), col("dropped")
    remaining = transform(
        array_except(sequence(lit(0), size(lines) - 1), dropped), lambda i: lines[i]
    )
    return restore_columns(
        rows.withColumn("lines", split(whole_text("own_text"), "\n")),
        text=when(dropped.isNull(), col("own_text")).otherwise(
            array_join(remaining, "\n")
        ),
        n_lines=size(lines).cast("long"),
        n_dropped=coalesce(array_size(dropped), lit(0)).cast("long"),
    )
