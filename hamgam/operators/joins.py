"""Join and union helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from hamgam.operators.bloom import BlockedBloom

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20
ROW_BYTES = 48
NUM_SALTS = 64


def join_dimension(
    rows: DataFrame, dimension_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with possibly skewed keys (e.g. the walk-in buyer) to a dimension with one row per key.

    No join hint is set: Spark broadcasts `dimension_df` if it is small enough, and otherwise
    shuffles and splits the skewed partitions. Skew join optimization requires both sides to come
    directly from a shuffle, which is not the case after aggregating by the join key. Wrapping the
    key in `greatest(key, key)` preserves its value but hides that partitioning from the optimizer.
    """
    join_keys = [on] if isinstance(on, str) else on
    return rows.join(
        dimension_df.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def fits_broadcast(row_count: int, payload_bytes: int = 0) -> bool:
    return row_count * ROW_BYTES + payload_bytes <= MAX_BROADCAST_BYTES


def is_broadcastable(
    materialized_df: DataFrame, payload_bytes: Column | int = 0
) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    `payload_bytes` is the per-row size of array and string data, which file sizes would underestimate.
    """
    row_count, total_payload_bytes = materialized_df.agg(
        count("*"), F.sum(lit(payload_bytes))
    ).first()
    return fits_broadcast(row_count, total_payload_bytes or 0)


def broadcast_if_small(
    materialized_df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    return (
        broadcast(materialized_df)
        if is_broadcastable(materialized_df, payload_bytes)
        else materialized_df
    )


def join_sparse(
    rows: DataFrame,
    materialized_df: DataFrame,
    on: list[str],
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Join wide rows to a materialized table that only some of them match, without shuffling the rest.

    Small tables are broadcast. For larger ones, a broadcast Bloom filter prefilters the rows entering the join.
    """
    if is_broadcastable(materialized_df, payload_bytes):
        return rows.join(broadcast(materialized_df), on, how)
    return join_with_bloom_filter(rows, materialized_df, on, how)


def join_with_bloom_filter(
    rows: DataFrame, materialized_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run an inner join or any left join variant with a Bloom prefilter. Join key types must match on both sides."""
    key_hash = xxhash64(*on)
    bloom_filter = BlockedBloom.of(materialized_df, key_hash)
    joined_df = bloom_filter.possible_hits(rows, key_hash).join(
        materialized_df, on, how
    )
    if how in ("left", "left_anti"):
        return joined_df.unionByName(
            bloom_filter.sure_misses(rows, key_hash), allowMissingColumns=True
        )
    return joined_df


def join_stream_to_dimension(
    stream_df: DataFrame,
    dimension_df: DataFrame,
    on: str,
    row_id: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join a stream to a materialized table of ids.

    Spark does not split skewed partitions in streaming queries, so a dimension too large to
    broadcast is replicated once per salt, and each stream row is salted by hashing its `row_id`.
    """
    if dimension_df.count() <= max_broadcast_rows:
        return stream_df.join(broadcast(dimension_df), on)
    salted_df = stream_df.withColumn("_salt", pmod(F.hash(row_id), lit(NUM_SALTS)))
    return salted_df.join(
        dimension_df.withColumn("_salt", explode(lit(list(range(NUM_SALTS))))),
        [on, "_salt"],
    ).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def generate_surrogate_id(existing_df: DataFrame, id_column: str) -> Column:
    """Generate ids greater than any in `existing_df`. Ids have gaps because tasks assign them independently."""
    max_id = existing_df.agg(coalesce(F.max(id_column), lit(0))).scalar()
    return max_id + 1 + monotonically_increasing_id()
