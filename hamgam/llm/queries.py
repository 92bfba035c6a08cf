"""Queries that run the corpus operators on full tables with production settings, one row per document or page.

Texts and spans are returned as digests, which makes the results small and easy to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_min,
    asc_nulls_last,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from hamgam.llm.columns import WHITESPACE_PATTERN, whole_text
from hamgam.llm.decontamination import find_benchmark_overlaps
from hamgam.llm.exact_duplicates import group_exact_duplicates, without_blanks
from hamgam.llm.language_id import fit_languages
from hamgam.llm.mixing import plan_mix
from hamgam.llm.near_duplicates import MinHashConfig, group_near_duplicates
from hamgam.llm.repeated_lines import drop_repeated_lines
from hamgam.llm.repeated_spans import remove_repeated_spans
from hamgam.llm.secret_scan import (
    BASE_DETECTORS,
    EXAMPLE,
    LIVE,
    SHARED,
    WEAK,
    scan_secrets,
)
from hamgam.llm.tables import read_table
from hamgam.llm.toxicity import fit_toxicity
from hamgam.llm.url_filter import ALLOW, BLOCK, classify_urls
from hamgam.operators.joins import join_sparse
from hamgam.operators.ordering import with_row_number
from hamgam.session import create_literal_df

WEIGHT_CYCLE = [5, 2, 1]
URL_RULES = [
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
]


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each `source` a `weight` from WEIGHT_CYCLE, round-robin in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight_index = ((col("place") - 1) % len(WEIGHT_CYCLE)).cast("int")
    return sources.select("source", lit(WEIGHT_CYCLE)[weight_index].alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and lowest matching benchmark item id."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap_words = aggregate(
        "overlaps",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "contaminated",
        overlap_words.alias("overlap_words"),
        array_min("overlaps.item_id").alias("item_id"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page against URL_RULES. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating the document as the repository and its source as the owner.

    `spans` lists the base detectors' matches labelled by kind, and all detectors' values labelled by verdict.
    """

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def build_span(
        start: Column, tiebreaker: Column, label: Column, end: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            tiebreaker.alias("place"),
            concat_ws(":", label, start, end).alias("name"),
        )

    def count_values(verdict: str) -> Column:
        return (
            size(array_distinct(filter_secrets("verdict", verdict)["value_start"]))
            .cast("long")
            .alias(f"n_{verdict}")
        )

    kinds = [detector.kind for detector in BASE_DETECTORS]
    base_spans = transform(
        filter_secrets("kind", *kinds),
        lambda s, i: build_span(s["start"], i, s["kind"], s["end"]),
    )
    value_spans = transform(
        "secrets",
        lambda s: build_span(s["value_start"], size("secrets"), s["verdict"], s["end"]),
    )
    return scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(array_join(base_spans["name"], ","), 256).alias("base_sha256"),
        array_join(
            array_distinct(sort_array(concat(base_spans, value_spans))["name"]), ","
        ).alias("spans"),
        count_values(LIVE),
        count_values(EXAMPLE),
        count_values(SHARED),
        count_values(WEAK),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    prediction = fit_languages(docs.filter(~col("held_out"))).guess()
    return docs.select(
        "doc_id",
        "held_out",
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(width=3, threshold=0.85)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace."""
    groups = group_exact_duplicates(
        read_table(spark, data_dir, "documents"), without_blanks
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, returning line counts and a digest of the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(whole_text(), 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the 20% `held_out` split from training."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    prediction = fit_toxicity(join_sparse(docs, train_labels, ["doc_id"])).rate()
    spans = transform(
        prediction["offending"],
        lambda sentence: concat_ws(":", sentence["start"], sentence["end"]),
    )
    return docs.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        prediction["score"].alias("score"),
        (prediction["score"] >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("offending"),
    )


def repeated_span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in earlier documents, returning word counts and a digest of the remaining text."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace(whole_text(), WHITESPACE_PATTERN, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
