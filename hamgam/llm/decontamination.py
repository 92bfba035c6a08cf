"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, 2002), allowing for word substitutions.

A seed is the hash of the words at a mask's `#` positions. Benchmark and document seeds are joined, and the words
around each hit are compared. A Bloom filter of the benchmark seeds discards non-matching document seeds before they
are emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from hamgam.llm.frames import (
    DOCUMENT_KEY,
    select_texts,
    restore_columns,
    join_document_results,
)
from hamgam.llm.words import Words, split_batches, window_hashes
from hamgam.operators.bloom import BIT_INDEX_WIDTH, WORDS_PER_BLOCK, BlockedBloom
from hamgam.operators.joins import broadcast_if_small
from hamgam.sources.folders import materialize

SEED_SCHEMA = "doc_id long, text_key long, n_words long, position long, mask int, seed long, context array<long>"
# Pads context positions before a text's first word and after its last.
PADDING_HASH = 0
BITS_PER_SEED = 64
SPAN_BYTES = 48


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


def _check_lossless(
    masks: tuple[str, ...], window_size: int, max_substitutions: int
) -> None:
    placements = [
        {shift + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for shift in range(window_size - len(mask) + 1)
    ]
    for mismatch_positions in combinations(range(window_size), max_substitutions):
        if not any(
            placement.isdisjoint(mismatch_positions) for placement in placements
        ):
            raise ValueError(
                f"No mask finds a window of {window_size} words with substitutions at {mismatch_positions}"
            )


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Matching settings. An overlap is `window` consecutive words matching an item with up to `substitutions` mismatches.

    The masks must be lossless: for any substitution positions, some mask must fit in the window and avoid them all.
    Items shorter than the window must match in full, with up to `short_substitutions` mismatches. They use
    `short_masks`, which must be lossless for `min_words`. Items shorter than `min_words` are ignored as too common.
    """

    masks: tuple[str, ...] = ("#######", "###-#--###", "##--###--##")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    short_masks: tuple[str, ...] = ("######", "##--####", "####--##")
    short_substitutions: int = 1

    def __post_init__(self):
        _check_lossless(self.masks, self.window, self.substitutions)
        _check_lossless(self.short_masks, self.min_words, self.short_substitutions)
        if self.min_words < min(map(len, self.short_masks)) or self.context > 62:
            raise ValueError(
                "A short mask must fit into min_words, and the context of a hit into 62 words"
            )

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of its window, in words."""
        return max(
            self.window - min(map(len, self.masks)),
            self.window - 1 - min(map(len, self.short_masks)),
        )

    @property
    def context(self) -> int:
        return self.lead + self.window


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig = SpacedSeedConfig()
) -> DataFrame:
    """Add a `contaminated` flag and `overlaps`, the text spans that match items in `benchmark` (item_id, text).

    Case and punctuation are ignored when comparing and counting words. Each overlap has `start` and `end` word offsets,
    the smallest matching `item_id` and the minimum `substitutions` across its windows. Results depend only on a row's
    text, so duplicate rows and null IDs get no special treatment. Null or empty text is never flagged, and an empty
    benchmark flags nothing. Existing columns with the same names are replaced.
    """
    joined = join_document_results(
        docs, _find_overlaps(docs, benchmark, config), SPAN_BYTES * size("overlaps")
    )
    return restore_columns(
        joined,
        contaminated=col("overlaps").isNotNull(),
        overlaps=coalesce("overlaps", array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig = SpacedSeedConfig()
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlaps` would flag and return the rest unchanged."""
    joined = join_document_results(
        docs, _find_overlaps(docs, benchmark, config).select(*DOCUMENT_KEY)
    )
    return restore_columns(joined.filter(col("text_key").isNull()))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeedConfig
) -> DataFrame:
    masks = config.masks + config.short_masks
    item_seeds = _extract_seeds(
        benchmark.select(col("item_id").alias("doc_id"), "text"), config, masks
    )
    is_short_item = col("n_words") < config.window
    is_short_mask = col("mask") >= len(config.masks)
    # Deduplicate seeds so that items sharing a template join to a document once rather than once per item.
    item_seeds = materialize(
        item_seeds.filter(
            (col("n_words") >= config.min_words) & (is_short_item == is_short_mask)
        )
        .groupBy(
            "seed",
            col("context").alias("item_context"),
            least("n_words", lit(config.window)).alias("width"),
        )
        .agg(F.min("doc_id").alias("item_id"))
    )
    if item_seeds.filter(col("width") < config.window).isEmpty():
        masks = config.masks
    candidates = _extract_seeds(
        docs,
        config,
        masks,
        _broadcast_bloom_filter(
            BlockedBloom.of(item_seeds, col("seed"), BITS_PER_SEED)
        ),
    )
    hits = candidates.join(broadcast_if_small(item_seeds, 8 * config.context), "seed")
    return _merged(_verify_windows(hits, config))


def _verify_windows(hits: DataFrame, config: SpacedSeedConfig) -> DataFrame:
    """Return the windows around seed hits that are in bounds for both texts and within the substitution limit."""

    def to_bitmask(conditions: Iterator[Column]) -> Column:
        return sum(
            condition.cast("long") * 2**index
            for index, condition in enumerate(conditions)
        )

    hash_pairs = [
        (col("context")[index], col("item_context")[index])
        for index in range(config.context)
    ]
    compared = hits.select(
        *DOCUMENT_KEY,
        "position",
        "item_id",
        "width",
        to_bitmask(doc_hash != item_hash for doc_hash, item_hash in hash_pairs).alias(
            "different"
        ),
        to_bitmask(
            (doc_hash == PADDING_HASH) | (item_hash == PADDING_HASH)
            for doc_hash, item_hash in hash_pairs
        ).alias("outside"),
    ).withColumn("shift", explode(lit(list(range(config.lead + 1)))))

    def count_window_bits(bitmask_col: str) -> Column:
        return bit_count(
            expr(f"shiftright({bitmask_col}, shift) & (shiftleft(1L, int(width)) - 1)")
        )

    max_substitutions = when(
        col("width") == config.window, config.substitutions
    ).otherwise(config.short_substitutions)
    start = col("position") - config.lead + col("shift")
    return (
        compared.filter(
            (count_window_bits("outside") == 0)
            & (count_window_bits("different") <= max_substitutions)
        )
        .groupBy(
            *DOCUMENT_KEY, start.alias("start"), (start + col("width")).alias("end")
        )
        .agg(
            F.min("item_id").alias("item_id"),
            F.min(count_window_bits("different")).alias("substitutions"),
        )
    )


def _merged(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows and collect the spans into `overlaps`."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = windows.withColumn("after_gap", col("start") > max_previous_end)
    numbered = numbered.withColumn("number", count_if("after_gap").over(window_spec))
    overlap = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("item_id").alias("item_id"),
        F.min("substitutions").alias("substitutions"),
    )
    overlaps = numbered.groupBy(*DOCUMENT_KEY, "number").agg(overlap.alias("overlap"))
    return overlaps.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("overlap")).alias("overlaps")
    )


def _broadcast_bloom_filter(bloom: BlockedBloom) -> Broadcast:
    """Broadcast the Bloom filter as a NumPy array of shape (WORDS_PER_BLOCK, blocks)."""
    populated_blocks = bloom.table.toArrow()
    words = np.zeros((bloom.blocks, WORDS_PER_BLOCK), np.int64)
    flat_words = populated_blocks["_words"].combine_chunks().flatten().to_numpy()
    words[populated_blocks["_block"].to_numpy()] = flat_words.reshape(
        -1, WORDS_PER_BLOCK
    )
    return bloom.table.sparkSession.sparkContext.broadcast(words.T.copy())


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    blocks = hashes % bloom.shape[1]
    for word_index, words in enumerate(bloom):
        passed = np.flatnonzero(
            (words[blocks] >> ((hashes >> BIT_INDEX_WIDTH * word_index) & 63)) & 1
        )
        indices = indices[passed]
        blocks = blocks[passed]
        hashes = hashes[passed]
    return indices


def _extract_seeds(
    docs: DataFrame,
    config: SpacedSeedConfig,
    masks: tuple[str, ...],
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Return one SEED_SCHEMA row per mask and position, with the surrounding word hashes. Filter by `bloom` if given."""

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"]).bare()
            word_hashes = words.hashes() | 1
            word_to_row = words.owners()
            for mask_index, mask in enumerate(masks):
                starts = words.window_starts(len(mask))
                seed_hashes = (
                    window_hashes(word_hashes, starts, _mask_offsets(mask)).view(
                        np.int64
                    )
                    ^ mask_index
                )
                selected = (
                    _probe_bloom_filter(bloom.value, seed_hashes)
                    if bloom
                    else slice(None)
                )
                starts = starts[selected]
                seed_hashes = seed_hashes[selected]

                row_indices = word_to_row[starts]
                doc_starts = words.borders[row_indices]
                doc_ends = words.borders[row_indices + 1]
                context_indices = starts[:, None] + np.arange(
                    -config.lead, config.window
                )
                context = word_hashes.view(np.int64).take(context_indices, mode="clip")
                context[
                    (context_indices < doc_starts[:, None])
                    | (context_indices >= doc_ends[:, None])
                ] = PADDING_HASH
                context = pa.FixedSizeListArray.from_arrays(
                    context.ravel(), config.context
                ).cast(pa.list_(pa.int64()))
                seed_columns = {
                    "n_words": doc_ends - doc_starts,
                    "position": starts - doc_starts,
                    "mask": np.full(len(starts), mask_index, np.int32),
                    "seed": seed_hashes,
                    "context": context,
                }
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
                    | seed_columns
                )

    return select_texts(docs).mapInArrow(extract_partition_seeds, SEED_SCHEMA)
