"""Span-level deduplication: remove passages that already occur in earlier documents.

Repeated paths in the De Bruijn graph provide the candidates. Each is verified against the words at its source, and the
few that fail because of a fingerprint collision are rechecked k-mer by k-mer, so the result is exact.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hamgam.llm.columns import whole_text
from hamgam.llm.de_bruijn import find_repeated_paths
from hamgam.llm.frames import (
    DOCUMENT_KEY,
    select_texts,
    restore_columns,
    join_document_results,
)
from hamgam.llm.words import Utf8, Words, split_batches, iter_text_slices
from hamgam.operators.joins import join_sparse, join_dimension
from hamgam.sources.folders import materialize

SPAN_KEY = ["doc_id", "start", "n_edges"]
SPAN_BYTES = 16
PLACES_PER_ROW = 10_000
SPAN_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_spans(
    docs: DataFrame, k: int = 13, fingerprint_bits: int = 40
) -> DataFrame:
    """Remove repeated spans from each row's `text`, and add `n_words` (before removal), `n_removed` and `removed`.

    A word and its trailing whitespace are removed if it is part of a `k`-word sequence that also occurs in the input
    text of a document with a smaller doc_id. `removed` lists the `start` and `end` word offsets of each removed span.
    Lowering `fingerprint_bits` trades a smaller shuffle for more collisions to resolve, and never changes the result.

    Spans repeated only within one document are kept. Rows that share a doc_id are not deduplicated against each other.
    Rows with a null doc_id keep their text and do not affect other rows. Null text stays null, empty input returns no
    rows, and existing columns with the same names as the added ones are overwritten.
    """
    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    repeats = _verify_paths(
        materialize(find_repeated_paths(texts, k, fingerprint_bits)), texts, k
    )
    repeats = repeats.filter(col("source_id") < col("doc_id"))
    joined = join_document_results(
        docs, _collect_spans(repeats, DOCUMENT_KEY), SPAN_BYTES * F.size("starts")
    )

    def clean_batch(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], starts[chunk], lengths[chunk], k)
                for chunk in iter_text_slices(texts)
            ]
        )

    joined = joined.withColumn(
        "cut",
        arrow_udf(clean_batch, SPAN_REMOVAL_SCHEMA)(
            whole_text("own_text"), "starts", "lengths"
        ),
    )
    text = when(col("own_text").isNotNull(), col("cut.text"))
    return restore_columns(
        joined,
        text=text,
        **{name: col("cut")[name] for name in ("n_words", "n_removed", "removed")},
    )


def _verify_paths(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return DOCUMENT_KEY, `start`, `n_edges` and `source_id` for paths and single edges that match their source."""
    digests = materialize(
        _compute_span_digests(_union_copy_and_source_spans(paths), texts, k)
    )
    sources = digests.select(
        col("doc_id").alias("source_id"),
        col("start").alias("source_start"),
        "digest",
        lit(True).alias("holds"),
    )
    checked = join_dimension(
        paths.join(digests, SPAN_KEY),
        sources.distinct(),
        ["source_id", "source_start", "digest"],
    )
    checked = materialize(checked.drop("digest"))
    columns = [*DOCUMENT_KEY, "start", "n_edges", "source_id"]
    verified = checked.filter("holds").select(*columns)
    failed = checked.filter(col("holds").isNull())
    if failed.isEmpty():
        return verified

    edge_start = explode(sequence("start", col("start") + col("n_edges") - 1)).alias(
        "start"
    )
    edges = _union_copy_and_source_spans(failed).select(
        "doc_id", edge_start, lit(1).cast("long").alias("n_edges")
    )
    edges = materialize(
        _compute_span_digests(edges, texts, k).filter(col("digest").isNotNull())
    )
    edge_sources = edges.groupBy("digest").agg(F.min("doc_id").alias("source_id"))
    return verified.unionByName(
        join_dimension(edges, edge_sources, "digest").select(*columns)
    )


def _union_copy_and_source_spans(paths: DataFrame) -> DataFrame:
    return paths.select(*SPAN_KEY).union(
        paths.select("source_id", "source_start", "n_edges")
    )


def _collect_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    span_list = collect_list(struct("start", "n_edges"))
    return spans.groupBy(*keys).agg(
        span_list["start"].alias("starts"), span_list["n_edges"].alias("lengths")
    )


def _compute_span_digests(spans: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return each SPAN_KEY with `text_key` and the `digest` of its words, which is null if the span overruns the text.

    To limit skew, a source document with many distinct spans is split across several tasks.
    """
    spans = materialize(spans.distinct())
    salt_counts = spans.groupBy("doc_id").agg(
        ceil(count("*") / PLACES_PER_ROW).alias("parts")
    )
    spans = join_dimension(spans, salt_counts, "doc_id").withColumn(
        "part", pmod(xxhash64(*SPAN_KEY), "parts")
    )
    grouped_spans = materialize(_collect_spans(spans, ["doc_id", "part"]))
    arrow_schema = pa.schema(
        {name: pa.int64() for name in (*DOCUMENT_KEY, "start", "n_edges")}
        | {"digest": pa.binary()}
    )

    def hash_spans(row: dict) -> Iterator[dict]:
        words = row["text"].encode().split()
        for start, n_edges in zip(row["starts"], row["lengths"]):
            end = start + n_edges + k - 1
            digest = (
                hashlib.sha256(b" ".join(words[start:end])).digest()
                if end <= len(words)
                else None
            )
            yield {name: row[name] for name in DOCUMENT_KEY} | {
                "start": start,
                "n_edges": n_edges,
                "digest": digest,
            }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [span for row in batch.to_pylist() for span in hash_spans(row)],
                arrow_schema,
            )

    schema = "doc_id long, text_key long, start long, n_edges long, digest binary"
    texts_with_spans = join_sparse(
        texts, grouped_spans, ["doc_id"], payload_bytes=SPAN_BYTES * F.size("starts")
    )
    return texts_with_spans.mapInArrow(process_partition, schema).distinct()


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions covered by any [start, end) range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _repeated_word_mask(
    words: Words, starts: pa.ListArray, lengths: pa.ListArray, k: int
) -> np.ndarray:
    """Return a mask of the words covered by a path edge, or by a later copy of such an edge in the same text."""
    path_starts = (
        np.repeat(words.borders[:-1], starts.value_lengths().fill_null(0).to_numpy())
        + starts.flatten().to_numpy()
    )
    word_rows = words.owners()
    edges = words.window_starts(k)
    edges = edges[starts.is_valid().to_numpy(zero_copy_only=False)[word_rows[edges]]]
    on_path = _coverage_mask(
        len(word_rows), path_starts, path_starts + lengths.flatten().to_numpy()
    )[edges]

    kmer_ids = (
        pa.array(word_rows[edges] << 32 | words.window_ids(edges, k))
        .dictionary_encode()
        .indices.to_numpy()
    )
    edges = edges[np.bincount(kmer_ids, on_path)[kmer_ids] > 0]
    return _coverage_mask(len(word_rows), edges, edges + k)


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, lengths: pa.ListArray, k: int
) -> pa.Array:
    """Return one SPAN_REMOVAL_SCHEMA struct per text, given the starts and lengths of its verified paths."""
    utf8 = Utf8.of(texts)
    words, byte_offsets, _ = utf8.split()
    is_repeated = _repeated_word_mask(words, starts, lengths, k)
    results = []
    for row in range(len(texts)):
        word_slice = slice(*words.borders[row : row + 2])
        begin = utf8.offsets[row]
        end = utf8.offsets[row + 1] - 1
        span_bounds = np.flatnonzero(
            np.diff(is_repeated[word_slice], prepend=False, append=False)
        )
        byte_bounds = [
            begin,
            *np.append(byte_offsets[word_slice], end)[span_bounds],
            end,
        ]
        text = b"".join(
            utf8.data[low:high]
            for low, high in zip(byte_bounds[::2], byte_bounds[1::2])
        )
        results.append(
            (
                text,
                len(is_repeated[word_slice]),
                np.count_nonzero(is_repeated[word_slice]),
                list(zip(span_bounds[::2], span_bounds[1::2])),
            )
        )
    removed_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": removed_type,
    }
    return pa.array(results, pa.struct(fields))
