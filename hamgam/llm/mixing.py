"""Mix data sources to target weights using Sainte-Laguë apportionment.

The mix is a sequence of blocks with equal word counts. Each block is allocated to the source with the highest quotient
target / (2 * allocated blocks + 1). This keeps every contiguous range close to the weights, so splitting the sequence
into shards gives each shard an integer quota per source. Each source's documents are then shuffled with a seed, and
each shard reads its quota of blocks in that order, starting a new epoch when the source is exhausted.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hamgam.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, text_key, word_count
from hamgam.llm.frames import prefix_columns, restore_columns
from hamgam.operators.joins import broadcast_if_small
from hamgam.operators.ordering import with_row_number
from hamgam.sources.folders import materialize

BLOCKS_OF_SMALLEST_SOURCE = 200
RANGE_BYTES = 48


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the corpus word count, using each word at most `max_epochs` times.

    If `block_words` is not set, blocks are sized so that the smallest target spans BLOCKS_OF_SMALLEST_SOURCE blocks,
    with a minimum of one word per block.
    """

    share: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    block_words: int | None = None
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add the word counts `size`, `source_size`, `target` (per source) and `taken`, plus the sampled `pieces`.

    Targets are proportional to `weights` (source, weight) and capped at `max_epochs` times the source size; the excess
    is redistributed by weight. Each source ends up within about half a block of its target. A piece is a slice of
    `words` words from `first_word`, assigned to a `shard` and `epoch`. Only documents at a quota boundary are split.

    Null sources and doc_ids are treated as ordinary values. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Rows without words have no pieces, and duplicate rows count separately.
    The result is deterministic. Empty input returns no rows, and existing columns with the added names are replaced.
    """
    keyed_docs = _with_shuffle_keys(docs, config.seed)
    bucket_sizes = materialize(
        keyed_docs.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    )
    sources = bucket_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy(_source_key(col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    targets = _with_targets(materialize(sources), config)
    targets = materialize(
        targets.join(_shard_ranges(targets, config), "source", "left")
    )

    targets = broadcast_if_small(
        targets, octet_length("source") + RANGE_BYTES * config.shards
    )
    plan = (
        _with_offsets(keyed_docs, bucket_sizes)
        .join(targets, "source")
        .withColumn("pieces", _build_epoch_slices(config.max_epochs))
    )
    sampled_words = aggregate(
        "pieces", lit(0).cast("long"), lambda acc, piece: acc + piece["words"]
    )
    return restore_columns(
        plan,
        **{name: col(name) for name in ("size", "source_size", "target", "pieces")},
        taken=sampled_words,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix: one row per piece from `plan_mix`, with its `text`, `shard`, `epoch` and word count (`taken`)."""
    plan = plan_mix(prefix_columns(docs, "doc_id", "text", "source"), weights, config)
    pieces = plan.select("*", inline("pieces"))
    spaced_words = regexp_extract_all(
        "own_text", lit(f"{WORD_PATTERN}(?:{WHITESPACE_PATTERN})?"), 0
    )
    sliced_text = array_join(
        F.slice(
            spaced_words, (col("first_word") + 1).cast("int"), col("words").cast("int")
        ),
        "",
    )
    text = when(col("words") == col("size"), col("own_text")).otherwise(sliced_text)
    return restore_columns(
        pieces, text=text, shard=col("shard"), epoch=col("epoch"), taken=col("words")
    )


def apportion_blocks(targets: DataFrame, n_blocks: int, shards: int) -> DataFrame:
    """Allocate blocks by highest Sainte-Laguë quotient and return the `quota` for each `source` and `shard`.

    `targets` holds a positive `target` and `max_blocks` for each `source`. Ties are broken by source. Each shard
    boundary is bracketed by two divisors. Quotients above both are only counted and those in between are ranked, so the
    cost is proportional to sources times shards, regardless of the number of blocks.
    """
    n_sources, total_target, capacity = targets.agg(
        count("*"), F.sum("target"), F.sum("max_blocks")
    ).first()
    if not (n_blocks and capacity):
        return targets.select(
            "source", lit(0).alias("shard"), lit(0).cast("long").alias("quota")
        ).limit(0)
    boundaries = [
        min((n_blocks * (shard + 1) + shards - 1) // shards, capacity)
        for shard in range(shards)
    ]
    divisor_bounds = zip(
        *_find_divisor_bounds(targets, boundaries, n_sources, total_target)
    )
    upper, lower, remaining_blocks = (
        lit(list(values))[col("shard")] for values in divisor_bounds
    )

    bounds = targets.withColumn("shard", explode(lit(list(range(shards)))))
    bounds = bounds.withColumns(
        {"sure": _blocks_for_divisor(upper), "possible": _blocks_for_divisor(lower)}
    )
    n_allocated = explode(sequence("sure", col("possible") - 1))
    candidates = bounds.filter(col("possible") > col("sure")).withColumn(
        "held", n_allocated
    )
    quotients = candidates.select(
        "source", "shard", _sainte_lague_quotient(col("held")).alias("quotient")
    )
    selected = with_row_number(
        quotients, ["shard"], [desc("quotient"), "source"], "seat"
    ).filter(col("seat") <= remaining_blocks)

    allocations = bounds.select("source", "shard", "sure").union(
        selected.select("source", "shard", lit(1))
    )
    cumulative_blocks = allocations.groupBy("source", "shard").agg(
        F.sum("sure").alias("dealt")
    )
    quota = col("dealt") - lag("dealt", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_blocks.select("source", "shard", quota.alias("quota")).filter(
        col("quota") > 0
    )


def _sainte_lague_quotient(n_allocated: Column) -> Column:
    return col("target") / (2 * n_allocated + 1)


def _blocks_for_divisor(divisor: Column) -> Column:
    """Count a source's quotients that are at least divisor / 2: target / divisor, rounded and capped at `max_blocks`."""
    # Round using the last quotient itself, so counting and ranking agree exactly in floating point.
    full_blocks = floor(least(col("target") / divisor, "max_blocks"))
    return least(
        full_blocks + (_sainte_lague_quotient(full_blocks) >= divisor / 2).cast("long"),
        "max_blocks",
    )


def _find_divisor_bounds(
    targets: DataFrame, boundaries: list[int], n_sources: int, total_target: float
) -> list[tuple[float, float, int]]:
    """For each boundary, return divisors allocating at most and at least that many blocks, and the first's shortfall.

    The two differ by at most about two blocks per source. The divisor total_target / estimate allocates `estimate`
    blocks to within half a block per source, so one pass is enough unless `max_blocks` caps the allocation. In that
    case the estimates are increased and then bisected.
    """

    def to_divisor(estimate: float) -> float:
        return total_target / estimate if estimate > 0 else math.inf

    margin, allocated = n_sources / 2 + 1, {0: 0}
    estimates = {
        boundary + sign * margin for boundary in boundaries for sign in (-1, 1)
    }
    while estimates:
        candidates = targets.withColumn(
            "divisor", explode(lit(list(set(map(to_divisor, estimates)))))
        )
        blocks_by_divisor = dict(
            candidates.groupBy("divisor")
            .agg(F.sum(_blocks_for_divisor(col("divisor"))))
            .collect()
        )
        allocated |= {
            estimate: blocks_by_divisor[to_divisor(estimate)] for estimate in estimates
        }
        estimates, divisor_bounds = set(), []
        for boundary in boundaries:
            low = max(
                estimate for estimate in allocated if allocated[estimate] <= boundary
            )
            high = min(
                (estimate for estimate in allocated if allocated[estimate] >= boundary),
                default=None,
            )
            if high is None:
                estimates.add(boundary + 4 * (low - boundary))
            elif allocated[high] - allocated[low] > 4 * margin:
                estimates.add((low + high) / 2)
            else:
                divisor_bounds.append(
                    (to_divisor(low), to_divisor(high), boundary - allocated[low])
                )
    return divisor_bounds


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of `source`, with nulls last."""
    return coalesce(concat(lit("="), source), lit("~")).alias("source")


def _with_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Add a seeded hash (`draw`) whose leading bits assign each row to a bucket (`stretch`) of about sqrt(n) rows."""
    bucket_bits = max(docs.count().bit_length() // 2, 1)
    shuffle_key = xxhash64(lit(seed), "own_doc_id", text_key("own_text"))
    keyed_docs = prefix_columns(docs).select(
        "*",
        _source_key(col("own_source")),
        word_count("own_text").alias("size"),
        shuffle_key.alias("draw"),
    )
    return keyed_docs.withColumn("stretch", shiftright("draw", 64 - bucket_bits))


def _with_offsets(keyed_docs: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Add each row's word `offset` within its shuffled source. Window partitions hold at most about sqrt(n) rows."""
    bucket_keys = ["source", "stretch"]
    bucket_window = Window.partitionBy("source").orderBy("stretch")
    row_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("draw", "own_doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offsets = bucket_sizes.select(
        *bucket_keys, (F.sum("words").over(bucket_window) - col("words")).alias("start")
    )
    offset = col("start") + F.sum("size").over(row_window) - col("size")
    return keyed_docs.join(bucket_offsets, bucket_keys).withColumn("offset", offset)


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: increase the words per unit of weight until no more sources reach their limit."""
    size = col("source_size")
    weight = col("weight")
    limit = config.max_epochs * size
    level = 0.0
    while True:
        is_capped = limit <= level * weight
        remaining_words = config.share * F.sum(size) - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(level * weight, limit.cast("double"))
            )
        level = next_level


def _shard_ranges(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the `ranges` of each `source`: the word offsets from `low` to `high` covered by each shard's quota."""
    active_targets = targets.filter(col("target") > 0).withColumn(
        "limit", config.max_epochs * col("source_size")
    )
    total_target, min_target = (
        round(value or 0)
        for value in active_targets.agg(F.sum("target"), F.min("target")).first()
    )
    block_words = config.block_words or max(min_target // BLOCKS_OF_SMALLEST_SOURCE, 1)
    active_targets = active_targets.withColumn(
        "max_blocks", ceil(col("limit") / block_words)
    )
    quotas = apportion_blocks(
        active_targets, round(total_target / block_words), config.shards
    ).join(active_targets, "source")

    cumulative_blocks = F.sum("quota").over(
        Window.partitionBy("source").orderBy("shard")
    )
    low = (cumulative_blocks - col("quota")) * block_words
    high = least(cumulative_blocks * block_words, "limit")
    ranges = quotas.select(
        "source", struct("shard", low.alias("low"), high.alias("high")).alias("range")
    )
    return ranges.groupBy("source").agg(
        sort_array(collect_list("range")).alias("ranges")
    )


def _build_epoch_slices(max_epochs: int) -> Column:
    def build_slices(epoch: Column) -> Column:
        start = col("offset") + epoch * col("source_size")

        def overlap_size(shard_range: Column) -> Column:
            return least(shard_range["high"], start + col("size")) - greatest(
                shard_range["low"], start
            )

        def to_slice(shard_range: Column) -> Column:
            return struct(
                shard_range["shard"].alias("shard"),
                epoch.alias("epoch"),
                greatest(shard_range["low"] - start, lit(0)).alias("first_word"),
                overlap_size(shard_range).alias("words"),
            )

        return transform(
            F.filter(
                coalesce("ranges", array()),
                lambda shard_range: overlap_size(shard_range) > 0,
            ),
            to_slice,
        )

    return flatten(transform(lit(list(range(max_epochs))), build_slices))
