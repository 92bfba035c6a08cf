"""Find all name pairs within edit distance 2, without comparing every pair in a block.

Each name is assigned signatures such that similar names are guaranteed to share one, and only
names sharing a signature are compared. About a dozen segment signatures (Pass-Join; Li, Deng,
Wang and Feng, VLDB 2011) are selective enough for most names. Names in oversized buckets, such as
a common first name with a placeholder birth date, fall back to deletion variants (FastSS; Bocek,
Hunt and Stiller, 2007). These produce about ten times as many signatures but few false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    substring,
    xxhash64,
)

from hamgam.operators.joins import join_dimension, union_all
from hamgam.sources.folders import materialize

MAX_EDITS = 2
# A bucket is oversized when more than this many names share a segment signature.
MAX_BUCKET_SIZE = 12
# Deletion variants grow quadratically with length, so longer names are first rebucketed on their other segments.
LONG_NAME_THRESHOLD = 60


def find_similar_pairs(
    rows: DataFrame,
    crowd: int = MAX_BUCKET_SIZE,
    long_name_threshold: int = LONG_NAME_THRESHOLD,
) -> DataFrame:
    """Return pairs (`id_a` < `id_b`) with similar names in the same block, along with their edit `distance`.

    `rows` (`id`, `block`, `name`) is scanned several times and should be materialized. Identical
    names are deduplicated first, so a common name needs no more signatures than a rare one.
    `crowd` (the maximum bucket size) and `long_name_threshold` affect performance only, not the result.
    """
    hashed_df = rows.withColumn("spelling", xxhash64("block", "name"))
    signatures_df = build_name_signatures(
        _repartition_for_signatures(
            hashed_df.select("spelling", "block", "name")
        ).distinct(),
        crowd,
        long_name_threshold,
    )
    signature_matches_df = (
        signatures_df.toDF("spelling_a", "signature")
        .join(signatures_df.toDF("spelling_b", "signature").hint("merge"), "signature")
        .filter(col("spelling_a") < col("spelling_b"))
        .drop("signature")
    )
    duplicates_df = hashed_df.groupBy("spelling").count().filter(col("count") > 1)
    candidates_df = union_all(
        [
            signature_matches_df,
            duplicates_df.select("spelling", "spelling").toDF(
                "spelling_a", "spelling_b"
            ),
        ]
    ).distinct()

    def suffix_columns(suffix: str) -> DataFrame:
        return hashed_df.toDF(*(f"{column}_{suffix}" for column in hashed_df.columns))

    # Hashes only generate candidates; verify each pair against the actual blocks and full names.
    is_canonical_pair = (col("spelling_a") != col("spelling_b")) | (
        col("id_a") < col("id_b")
    )
    return (
        join_dimension(
            join_dimension(candidates_df, suffix_columns("a"), "spelling_a", "inner"),
            suffix_columns("b"),
            "spelling_b",
            "inner",
        )
        .filter((col("block_a") == col("block_b")) & is_canonical_pair)
        .select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            levenshtein("name_a", "name_b", MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def build_name_signatures(
    names_df: DataFrame,
    crowd: int = MAX_BUCKET_SIZE,
    long_name_threshold: int = LONG_NAME_THRESHOLD,
) -> DataFrame:
    """Build (`spelling`, `signature`) rows such that similar names always share a signature and others rarely do."""
    segments_df = _build_segment_signatures(names_df)
    bucket_stats_df = segments_df.groupBy("signature").agg(
        count("*").alias("count"), F.max("length").alias("longest")
    )
    oversized_df = materialize(bucket_stats_df.filter(col("count") > crowd))
    max_length = oversized_df.agg(F.max("longest")).first()[0]
    if max_length is None:
        return segments_df.select("spelling", "signature")

    joined_df = join_dimension(segments_df, oversized_df, "signature")
    is_oversized = col("count").isNotNull()
    length = col("length")
    # Names just above the length threshold need both signature types to match names on either side of it.
    segment_dfs = [joined_df.filter(~is_oversized)]
    fallback_dfs = [
        joined_df.filter(is_oversized & (length <= long_name_threshold + MAX_EDITS))
    ]
    if max_length > long_name_threshold:
        rebucketed_df = _split_oversized_buckets(
            joined_df.filter(is_oversized & (length > long_name_threshold)),
            crowd,
            long_name_threshold,
        )
        segment_dfs.append(rebucketed_df.filter(~col("is_crowded")))
        fallback_dfs.append(rebucketed_df.filter("is_crowded"))
    fallback_names_df = names_df.join(
        union_all(df.select("spelling") for df in fallback_dfs).distinct(), "spelling"
    )
    return union_all(
        [
            *(df.select("spelling", "signature") for df in segment_dfs),
            _build_deletion_signatures(_repartition_for_signatures(fallback_names_df)),
        ]
    )


def _split_oversized_buckets(
    segments_df: DataFrame, crowd: int, long_name_threshold: int
) -> DataFrame:
    """Rebucket names on the text left after removing their shared segment.

    The remainders of similar names are also within two edits. `is_crowded` flags buckets that are
    still oversized, using a limit that scales with the cost of generating their deletion variants.
    """
    remainders_df = segments_df.select(
        "spelling", col("signature").alias("block"), col("rest").alias("name")
    )
    signatures_df = materialize(_build_segment_signatures(remainders_df).drop("rest"))
    size_limit = crowd * greatest(
        (F.min("length") / max(long_name_threshold, 1)) ** 2, lit(1)
    )
    return join_dimension(
        signatures_df,
        signatures_df.groupBy("signature").agg(
            (count("*") > size_limit).alias("is_crowded")
        ),
        "signature",
    )


def _repartition_for_signatures(names_df: DataFrame) -> DataFrame:
    """Repartition explicitly, since Spark cannot anticipate the signature fan-out when sizing tasks."""
    return names_df.repartition(
        int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "spelling"
    )


def _build_segment_signatures(names_df: DataFrame) -> DataFrame:
    """Build Pass-Join signatures, which rely on two edits leaving at least one of three segments intact.

    Each name is segmented for its own length and every shorter length within the edit distance.
    Some intact segment has at most one edit per segment on either side of it, which bounds its shift.
    """
    length_diff = col("surplus")
    segment_index = col("segment")
    target_length = col("length") - length_diff
    remaining_segments = MAX_EDITS - segment_index
    shifts = sequence(
        greatest(-segment_index, length_diff - remaining_segments),
        least(segment_index, length_diff + remaining_segments),
    )
    start, end = (
        floor(target_length * boundary / (MAX_EDITS + 1)).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    segment_text = substring("name", start + col("shift") + 1, end - start)
    remainder = concat(
        left("name", start + col("shift")), substr("name", end + col("shift") + 1)
    ).alias("rest")
    edit_range = lit(list(range(MAX_EDITS + 1)))
    return (
        names_df.withColumn("length", F.length("name"))
        .withColumn("surplus", explode(edit_range))
        .withColumn("segment", explode(edit_range))
        .withColumn("shift", explode(shifts))
        .select(
            "spelling",
            "length",
            remainder,
            xxhash64("block", target_length, segment_index, segment_text).alias(
                "signature"
            ),
        )
    )


def _build_deletion_signatures(names_df: DataFrame) -> DataFrame:
    """Build a signature for every variant with up to two characters deleted. Position 0 means no deletion."""

    def delete_char(text_column: str, position_column: str) -> Column:
        return concat(
            substring(text_column, 1, col(position_column) - 1),
            substr(text_column, col(position_column) + 1),
        )

    return (
        names_df.withColumn("first", explode(sequence(lit(0), F.length("name"))))
        .withColumn("shorter", delete_char("name", "first"))
        .withColumn(
            "second", explode(sequence(lit(0), greatest(col("first") - 1, lit(0))))
        )
        .select(
            "spelling",
            xxhash64("block", delete_char("shorter", "second")).alias("signature"),
        )
    )
