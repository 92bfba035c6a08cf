"""Exact comparison of document shingle sets, in tiles of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hamgam.llm.frames import DOCUMENT_KEY
from hamgam.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    pack_records,
    unpack_records,
)
from hamgam.llm.words import Words, split_batches, window_hashes
from hamgam.operators.joins import join_dimension

# Target weight per block. A document's weight is its shingle count plus DOCUMENT_WEIGHT, which bounds both the text
# size and the row count of a block.
BLOCK_WEIGHT = 2**18
DOCUMENT_WEIGHT = 200
MATRIX_CELLS = 2**22

OCCURRENCE_DTYPE = np.dtype([("shingle", np.uint64), ("text_id", np.int64)])
MULTIPLE_TEXTS_ID = -1


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, as parallel arrays: text index (`rows`), exact `ids` and `starts`.

    Texts are ASCII-lowercased. A text with fewer than `width` words yields a single shingle of all its words.
    """

    words: Words
    width: int
    rows: np.ndarray
    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts)).padded(width)
        return cls(words, width, *words.distinct_windows(width))

    def sizes(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=len(self.words.counts()))

    def hashes(self) -> np.ndarray:
        return window_hashes(self.words.hashes(), self.starts, range(self.width))

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the shingles that each text in the `left` mask shares with each other text in the `right` mask."""
        left_counts, right_counts = (
            np.bincount(self.ids, side[self.rows]) for side in (left, right)
        )
        is_shared = (left_counts > 0) & (right_counts > 0) & (np.bincount(self.ids) > 1)
        rows = self.rows[is_shared[self.ids]]
        columns = (np.cumsum(is_shared) - 1)[self.ids[is_shared[self.ids]]]
        shared_counts = np.zeros((left.sum(), right.sum()), np.int64)
        chunk_size = MATRIX_CELLS // len(left) + 1
        for offset in range(0, is_shared.sum(), chunk_size):
            in_chunk = (columns >= offset) & (columns < offset + chunk_size)
            incidence = np.zeros(
                (len(left), columns[in_chunk].max() - offset + 1), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - offset] = 1
            shared_counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return shared_counts


def confirmed_links(
    members: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return edges that connect the components of candidate pairs with a Jaccard similarity of at least `threshold`.

    Each row of `members` assigns a DOCUMENT_KEY, with its `n_shingles` and `component`, to a `group`. Members marked
    `probing` are compared with all others in the group, the rest only with probing members. Each task takes two blocks
    of a group, computes their intersection sizes in one matrix product, and emits fewer edges than it has documents.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        left = tile["left"].to_numpy()
        right = tile["right"].to_numpy()
        components, nodes = np.unique(tile["component"].to_numpy(), return_inverse=True)
        shingle_sets = ShingleSets.of(tile["text"].combine_chunks(), width)
        intersection = shingle_sets.intersections(left, right)
        sizes = shingle_sets.sizes()
        union = sizes[left, None] + sizes[None, right] - intersection
        left_idx, right_idx = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        roots = components[
            _find_component_roots(
                len(components), nodes[left][left_idx], nodes[right][right_idx]
            )
        ]
        return pa.table(
            {
                "one": components[roots != components],
                "other": roots[roots != components],
            }
        )

    tiles = _replicate_to_block_pairs(members).join(
        texts.select(*DOCUMENT_KEY, "text"), DOCUMENT_KEY
    )
    return tiles.groupBy("group", "low", "high").applyInArrow(
        compare_tile, "one long, other long"
    )


def count_unshared_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count the shingles unique to each `text_id` as `n_unshared`. `total_shingles` is the count across all `texts`."""
    n_buckets = bucket_count(total_shingles)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], width)
            occurrences = _resolve_shingle_owners(
                shingle_sets.hashes(), batch["text_id"].to_numpy()[shingle_sets.rows]
            )
            yield pack_records(occurrences, occurrences["shingle"] % n_buckets)

    def count_in_bucket(packed: pa.Table) -> pa.Table:
        occurrences = unpack_records(packed, OCCURRENCE_DTYPE)
        text_ids = _resolve_shingle_owners(
            occurrences["shingle"], occurrences["text_id"]
        )["text_id"]
        return pa.table(
            list(
                np.unique(text_ids[text_ids != MULTIPLE_TEXTS_ID], return_counts=True)
            ),
            ["text_id", "count"],
        )

    counts = (
        texts.mapInArrow(pack_occurrences, PACKED_RECORDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(count_in_bucket, "text_id long, count long")
    )
    return counts.groupBy("text_id").agg(F.sum("count").alias("n_unshared"))


def _resolve_shingle_owners(shingles: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    distinct, first_idx, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return np.rec.fromarrays(
        [distinct, np.where(counts == 1, text_ids[first_idx], MULTIPLE_TEXTS_ID)],
        OCCURRENCE_DTYPE,
    )


def _replicate_to_block_pairs(members: DataFrame) -> DataFrame:
    """Replicate each member to every block pair (`low`, `high`) it belongs to. Probing blocks are numbered first."""
    probing = col("probing")
    block = col("block")
    other_block = col("other")
    block_fraction = (col("n_shingles") + DOCUMENT_WEIGHT) / BLOCK_WEIGHT
    groups = members.groupBy("group").agg(
        count_if(probing).alias("probes"),
        ceil(F.sum(when(probing, block_fraction).otherwise(0))).alias("probing_blocks"),
        ceil(F.sum(when(~probing, block_fraction).otherwise(0))).alias(
            "resting_blocks"
        ),
    )
    n_probe_blocks = col("probing_blocks")
    n_non_probe_blocks = col("resting_blocks")
    doc_hash = xxhash64(*DOCUMENT_KEY)
    assigned_block = when(probing, pmod(doc_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(doc_hash, n_non_probe_blocks)
    )
    candidate_blocks = sequence(
        lit(0),
        when(probing, n_probe_blocks + n_non_probe_blocks).otherwise(n_probe_blocks)
        - 1,
    )
    paired = (
        join_dimension(members, groups.filter(col("probes") > 0), "group", "inner")
        .select(
            "*", assigned_block.alias("block"), explode(candidate_blocks).alias("other")
        )
        .filter((block != other_block) | (col("probes") > 1))
    )
    return paired.select(
        "group",
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
        *DOCUMENT_KEY,
        "component",
    )


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node of a small graph to the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
