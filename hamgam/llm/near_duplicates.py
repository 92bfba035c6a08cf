"""Near-duplicate detection using MinHash LSH (Broder, 1997; Leskovec, Rajaraman and Ullman, chapter 3).

Documents whose signatures match on a whole band share a bucket. A bucket may hold a large part of the corpus, so its
pairs are never enumerated:

1. Exact duplicates are linked first, and only one representative is processed further.
2. Each bucket member is compared with two leaders, the smallest id and the smallest shingle set: first by signature,
   then on the full sets. Near-identical texts match the first, and pages dominated by one template match the second.
3. Only buckets that still span multiple connected components are unresolved. In large buckets, documents with too many
   unique shingles to match even the bucket's smallest set are pruned. A subset of the remaining documents that covers
   an endpoint of every missing link is then compared with all the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from hamgam.llm.columns import digest
from hamgam.llm.frames import (
    DOCUMENT_KEY,
    prefix_columns,
    select_texts,
    restore_columns,
)
from hamgam.llm.shingles import ShingleSets, confirmed_links, count_unshared_shingles
from hamgam.llm.star_components import star_components
from hamgam.llm.words import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix_hashes,
    split_batches,
)
from hamgam.operators.joins import broadcast_if_small, join_sparse, join_dimension
from hamgam.sources.folders import materialize

SKETCH_SCHEMA = "doc_id long, text_key long, digest binary, n_shingles long, signature array<tinyint>, buckets array<long>"
CROWDED = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose `width`-word shingle sets have a Jaccard similarity of `threshold` or more.

    The number of bands, each of `rows` MinHash values, is chosen so that a pair exactly at the threshold is missed with
    probability at most `miss_rate`. The signature filter has the same false negative bound. More similar pairs are far
    less likely to be missed.
    """

    width: int = 5
    threshold: float = 0.8
    rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.width > 0
            and self.rows > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def bands(self) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.rows))
        )

    @property
    def min_agreement(self) -> int:
        """The `miss_rate` quantile of the number of matching MinHash values for a pair at the threshold."""
        n, p = self.bands * self.rows, self.ratio
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > self.miss_rate
        )


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` per row.

    Every link is verified on the full shingle sets. Texts without words are never linked. Rows that share a doc_id
    are treated as one document with the links of all its texts. Rows with a null id are never linked and always kept.
    Other columns are ignored, and empty input returns no rows.
    """
    sketches = materialize(_compute_sketches(docs, config))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    grouped_by_text = valid_sketches.groupBy(
        "digest", "text_key", "n_shingles", "signature", "buckets"
    )
    representatives = materialize(
        grouped_by_text.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    duplicate_digests = representatives.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("original")
    )
    exact_links = valid_sketches.join(duplicate_digests, "digest").select(
        "doc_id", "original"
    )

    members = materialize(_bucket_members(representatives))
    candidate_keys = materialize(members.select(*DOCUMENT_KEY).distinct())
    texts = join_sparse(
        select_texts(docs), candidate_keys, DOCUMENT_KEY, "left_semi"
    ).distinct()
    texts = materialize(texts.withColumn("text_id", monotonically_increasing_id()))

    def verify_candidates(groups: DataFrame) -> DataFrame:
        return confirmed_links(materialize(groups), texts, config.width, config.ratio)

    components = star_components(
        exact_links.union(
            verify_candidates(
                _leader_candidate_groups(members, representatives, config)
            )
        )
    )
    merges = star_components(
        verify_candidates(
            _unresolved_candidate_groups(members, components, texts, config)
        )
    )

    rows = sketches.select("doc_id", "n_shingles", col("doc_id").alias("component"))
    rows = _relabel_components(
        _relabel_components(rows, components), merges
    ).withColumnRenamed("component", "component_id")
    return rows.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the input rows that `group_near_duplicates` marks as kept, deduplicated on doc_id and text."""
    duplicate_ids = (
        group_near_duplicates(docs, config).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(duplicate_ids.filter(~col("kept") | (col("count") > 1)))
    rows = prefix_columns(docs).withColumn("doc_id", col("own_doc_id").cast("long"))
    unique_id_rows = join_sparse(rows, duplicate_ids, ["doc_id"], "left_anti")
    repeated_id_rows = join_sparse(
        rows, duplicate_ids.filter("kept"), ["doc_id"], "left_semi"
    )
    return restore_columns(unique_id_rows).union(
        restore_columns(repeated_id_rows).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's sketch (SKETCH_SCHEMA). Signatures keep one byte per MinHash value, enough to count matches."""
    width = config.width
    bands = config.bands
    rows = config.rows
    multipliers, addends = np.random.default_rng(config.seed).integers(
        2**64, size=(2, bands * rows), dtype=np.uint64
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], width)
            minhashes = _compute_minhashes(shingle_sets, multipliers, addends)
            buckets = (
                np.arange(1, bands + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
            )
            for row in range(rows):
                buckets = mix_hashes(buckets + minhashes[row::rows])
            sketch = {
                "n_shingles": shingle_sets.sizes(),
                "signature": _to_list_array(minhashes.astype(np.int8)),
                "buckets": _to_list_array(buckets.view(np.int64)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*DOCUMENT_KEY, "digest")} | sketch
            )

    return (
        select_texts(docs)
        .withColumn("digest", digest(col("text")))
        .mapInArrow(sketch_partition, SKETCH_SCHEMA)
    )


def _compute_minhashes(
    shingle_sets: ShingleSets, multipliers: np.ndarray, addends: np.ndarray
) -> np.ndarray:
    """Compute the (n_hashes, n_texts) MinHash matrix using multiply-add-shift hashes, a strongly universal family."""
    keys = shingle_sets.hashes() >> 32
    sizes = shingle_sets.sizes()
    non_empty = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes)[non_empty]
    minhashes = np.zeros((len(multipliers), len(sizes)), np.uint64)
    hashed = np.empty_like(keys)
    for minhash_row, multiplier, addend in zip(minhashes, multipliers, addends):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        minhash_row[non_empty] = np.minimum.reduceat(hashed, offsets) >> 32
    return minhashes


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix), dtype=np.int32), matrix.T.ravel()
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's size (`population`) and `leaders`."""
    members = representatives.select(
        *DOCUMENT_KEY, "n_shingles", explode("buckets").alias("bucket")
    )
    leaders = array(F.min("doc_id"), F.min(struct("n_shingles", "doc_id"))["doc_id"])
    buckets = members.groupBy("bucket").agg(
        count("*").alias("population"), leaders.alias("leaders")
    )
    return join_dimension(
        members, buckets.filter(col("population") > 1), "bucket", "inner"
    )


def _leader_candidate_groups(
    members: DataFrame, representatives: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Build one candidate group per leader, in which it probes the bucket members that pass the signature filter."""
    pairs = members.select(*DOCUMENT_KEY, explode("leaders").alias("group")).filter(
        col("doc_id") != col("group")
    )
    member = struct(*DOCUMENT_KEY, "n_shingles", col("doc_id").alias("component"))
    followers = representatives.select(
        *DOCUMENT_KEY, col("signature").alias("own"), member.alias("follower")
    )
    leaders = representatives.select(
        col("doc_id").alias("group"), "signature", member.alias("leader")
    )
    n_matches = size(
        array_remove(
            zip_with("own", "signature", lambda left, right: left == right), False
        )
    )
    candidates = (
        pairs.distinct()
        .join(followers, DOCUMENT_KEY)
        .join(leaders, "group")
        .filter(n_matches >= config.min_agreement)
    )
    group_members = candidates.select("group", inline(array("leader", "follower")))
    return group_members.withColumn("probing", col("doc_id") == col("group")).distinct()


def _unresolved_candidate_groups(
    members: DataFrame, components: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Build a candidate group for each bucket that may be missing a link. Buckets with the same members share a group.

    A missing link has an endpoint outside the bucket's largest component, and its smaller endpoint could match a set of
    its own size. Probing from either kind of member is therefore sufficient, so the less frequent kind is used.
    """
    members = (
        members.filter(col("population") > 2)
        .drop("leaders")
        .withColumn("component", col("doc_id"))
    )
    members = _relabel_components(members, broadcast_if_small(components))
    is_unresolved = (F.min("component") != F.max("component")).alias("is_open")
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(is_unresolved, F.min("n_shingles").alias("smallest"))
        .filter("is_open")
    )
    members = materialize(
        join_dimension(members, unresolved_buckets.drop("is_open"), "bucket", "inner")
    )
    members = _with_shared_counts(members, texts, config.width).filter(
        _can_reach_threshold(col("smallest"), config.ratio)
    )
    can_be_smaller_endpoint = _can_reach_threshold(col("n_shingles"), config.ratio)

    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        count_if(can_be_smaller_endpoint).alias("smaller_ends"),
        bit_xor(xxhash64(*DOCUMENT_KEY)).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        is_unresolved,
        F.max(struct("size", "component"))["component"].alias("largest"),
        (F.sum("smaller_ends") < F.sum("size") - F.max("size")).alias(
            "smaller_ends_probe"
        ),
        bit_xor("roster").alias("group"),
    )
    is_probe = when(col("smaller_ends_probe"), can_be_smaller_endpoint).otherwise(
        col("component") != col("largest")
    )
    group_members = join_dimension(
        members, bucket_stats.filter("is_open"), "bucket", "inner"
    )
    return group_members.select(
        "group", *DOCUMENT_KEY, "n_shingles", "component", is_probe.alias("probing")
    ).distinct()


def _with_shared_counts(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add `n_shared`, an upper bound on the shingles a member can share with another member of its bucket.

    In buckets larger than CROWDED, only shingles that also occur in another document from any such bucket are counted.
    In smaller buckets, all shingles are counted.
    """
    is_large_bucket = col("population") > CROWDED
    n_shingles = col("n_shingles")
    large_buckets = members.filter(is_large_bucket)
    small_buckets = members.filter(~is_large_bucket).withColumn("n_shared", n_shingles)
    if large_buckets.isEmpty():
        return small_buckets
    docs = (
        large_buckets.select(*DOCUMENT_KEY, n_shingles)
        .distinct()
        .join(texts, DOCUMENT_KEY)
    )
    unshared = count_unshared_shingles(
        docs.select("text_id", "text"), width, docs.agg(F.sum(n_shingles)).first()[0]
    )
    unshared = materialize(
        texts.join(unshared, "text_id").select(*DOCUMENT_KEY, "n_unshared")
    )
    with_counts = large_buckets.join(unshared, DOCUMENT_KEY, "left").withColumn(
        "n_shared", n_shingles - coalesce("n_unshared", lit(0))
    )
    return small_buckets.unionByName(with_counts.drop("n_unshared"))


def _can_reach_threshold(other_size: Column, threshold: Fraction) -> Column:
    """Check whether a member's `n_shared` shingles can reach the Jaccard threshold with a set of `other_size` or more."""
    n_shared = col("n_shared")
    union_size = col("n_shingles") + greatest(other_size, n_shared) - n_shared
    return n_shared * threshold.denominator >= union_size * threshold.numerator


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    joined = rows.join(components.toDF("component", "part_of"), "component", "left")
    return joined.withColumn("component", coalesce("part_of", "component")).select(
        *rows.columns
    )
