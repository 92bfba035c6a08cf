"""Find repeated paths in a corpus's De Bruijn graph.

Each k-mer of words is an edge from the node of its first k - 1 words to that of its last k - 1, so a document is a
walk. An edge and its start node are identified by the edge's source: the smallest doc_id containing it and its position
in that document. A walk that repeats an edge stays on a nonbranching path as long as its next edge matches the
source's next edge. The path ends at the node where the two diverge, or where an edge from an earlier source joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    lead,
    lit,
    octet_length,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
)

from hamgam.llm.frames import DOCUMENT_KEY
from hamgam.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    pack_records,
    unpack_records,
)
from hamgam.llm.words import (
    Words,
    mix_hashes,
    split_batches,
    is_run_start,
    window_hashes,
)
from hamgam.sources.folders import materialize

# Identifies a document's walk along one source. `shift` is the source position minus the document position, in words.
WALK_KEY = ["doc_id", "source_id", "shift"]

EDGE_DTYPE = np.dtype(
    [("fingerprint", np.uint64), ("doc_id", np.int64), ("position", np.int32)]
)
# Repeated edges in a 64-position segment of a walk: bit i of `leaving` marks the edge out of node 64 * stretch + i.
SEGMENT_DTYPE = np.dtype(
    [(name, np.int64) for name in (*WALK_KEY, "stretch", "leaving")]
)
BYTES_PER_WORD = 6
# Larger slices catch more duplicates before the shuffle and pack more records into each row.
SLICE_BYTES = 2 * 2**20


def find_repeated_paths(texts: DataFrame, k: int, fingerprint_bits: int) -> DataFrame:
    """Return `doc_id`, `start`, `n_edges`, `source_id` and `source_start` for each path that a document repeats.

    If an edge occurs several times in a document, only its first occurrence is included. Across tasks, edges are
    matched by bucket plus `fingerprint_bits` additional hash bits, so paths are candidates that must be verified.
    """
    num_buckets = bucket_count(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_WORD
    )

    def pack_by_document(segments: np.ndarray) -> pa.RecordBatch:
        return pack_records(
            segments,
            mix_hashes(segments["doc_id"].astype(np.uint64)) % num_buckets,
            "stretches",
        )

    def extract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each distinct edge once per slice, plus segments for the duplicates within that slice."""
        for batch in split_batches(batches, SLICE_BYTES):
            batch = batch.filter(
                is_run_start(*(batch[name].to_numpy() for name in DOCUMENT_KEY))
            )
            words = Words.of(batch["text"])
            row_indices, window_ids, starts = words.distinct_windows(k)
            hashes = window_hashes(words.hashes(), starts, range(k))
            columns = (
                hashes >> (64 - fingerprint_bits),
                batch["doc_id"].to_numpy()[row_indices],
                starts - words.borders[row_indices],
            )
            edges = np.rec.fromarrays(columns, EDGE_DTYPE)

            first_indices = np.flatnonzero(
                is_run_start(np.maximum.accumulate(window_ids))
            )[window_ids]
            is_new = edges["doc_id"] == edges["doc_id"][first_indices]
            new_indices = np.flatnonzero(is_new)
            duplicate_indices = np.flatnonzero(~is_new)
            yield pack_records(
                edges.take(new_indices), hashes[new_indices] % num_buckets, "edges"
            )
            yield pack_by_document(
                _build_segments(
                    edges.take(duplicate_indices),
                    edges.take(first_indices[duplicate_indices]),
                )
            )

    def match_edges(packed: pa.Table) -> pa.Table:
        """Find duplicate edges across slices and pass through the segments already found within slices."""
        segments = pa.table(
            pack_by_document(
                _build_segments(
                    *_find_repeated_edges(unpack_records(packed, EDGE_DTYPE, "edges"))
                )
            )
        )
        return pa.concat_tables(
            [
                segments,
                packed.filter(pc.field("kind") == "stretches").cast(segments.schema),
            ]
        )

    def merge_segments(packed: pa.Table) -> pa.Table:
        segments = unpack_records(packed, SEGMENT_DTYPE, "stretches")
        *keys, outgoing_bits = (segments[name] for name in SEGMENT_DTYPE.names)
        order = np.lexsort(keys[::-1])
        segments = _merged([key[order] for key in keys], outgoing_bits[order])
        return pa.table({name: segments[name] for name in SEGMENT_DTYPE.names})

    # Sort so that a retried task produces the same slices, consistent with the shuffle output already consumed.
    packed = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        extract_edges, PACKED_RECORDS_SCHEMA
    )
    packed = packed.groupBy("bucket").applyInArrow(match_edges, PACKED_RECORDS_SCHEMA)
    schema = ", ".join(f"{name} long" for name in SEGMENT_DTYPE.names)
    return _compact_paths(
        materialize(packed.groupBy("bucket").applyInArrow(merge_segments, schema))
    )


def _find_repeated_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges whose fingerprint occurs earlier in the corpus, and the first occurrence of each."""
    order = np.argsort(edges["fingerprint"].copy())
    is_first = is_run_start(edges["fingerprint"][order])
    edges = edges.take(order[~(is_first & np.roll(is_first, -1))])
    edges = edges.take(
        np.lexsort((edges["position"], edges["doc_id"], edges["fingerprint"]))
    )
    is_first = is_run_start(edges["fingerprint"])
    return edges[~is_first], edges[is_first].take(np.cumsum(is_first)[~is_first] - 1)


def _build_segments(edges: np.ndarray, sources: np.ndarray) -> np.ndarray:
    positions = edges["position"].astype(np.int64)
    keys = [
        edges["doc_id"],
        sources["doc_id"],
        sources["position"] - positions,
        positions >> 6,
    ]
    return _merged(keys, 1 << (positions & 63))


def _merged(keys: list[np.ndarray], outgoing_bits: np.ndarray) -> np.ndarray:
    """Merge consecutive rows with equal keys into one SEGMENT_DTYPE record by ORing their bitmasks."""
    run_starts = np.flatnonzero(is_run_start(*keys))
    return np.rec.fromarrays(
        [
            *(key[run_starts] for key in keys),
            np.bitwise_or.reduceat(outgoing_bits, run_starts),
        ],
        SEGMENT_DTYPE,
    )


def _compact_paths(segments: DataFrame) -> DataFrame:
    """Compact segments into paths by joining each node's incoming and outgoing edges, 64 nodes per row.

    Nodes with both are interior to a path and are dropped. The remaining nodes alternate between path starts and ends.
    """
    last_edge = shiftrightunsigned("leaving", 63).alias("crossing")
    boundary_edges = segments.select(
        *WALK_KEY, (col("stretch") + 1).alias("stretch"), last_edge
    ).filter("crossing = 1")
    nodes = segments.join(boundary_edges, [*WALK_KEY, "stretch"], "full").fillna(
        0, ["leaving", "crossing"]
    )

    incoming_bits = shiftleft("leaving", 1).bitwiseOR(col("crossing"))
    nodes = nodes.select(
        *WALK_KEY, "stretch", incoming_bits.bitwiseXOR(col("leaving")).alias("ends")
    ).filter("ends != 0")
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: bit_get("ends", offset) == 1
    )
    endpoints = nodes.select(
        *WALK_KEY,
        explode(transform(offsets, lambda offset: 64 * col("stretch") + offset)).alias(
            "start"
        ),
    )

    walk_window = Window.partitionBy(*WALK_KEY).orderBy("start")
    paths = endpoints.select(
        "doc_id",
        "start",
        (lead("start").over(walk_window) - col("start")).alias("n_edges"),
        "source_id",
        (col("start") + col("shift")).alias("source_start"),
        (row_number().over(walk_window) % 2 == 1).alias("is_first_node"),
    )
    return paths.filter("is_first_node").drop("is_first_node")
