"""Build a training mix from raw documents in five stages.

    spark-submit corpus_pipeline.py corpus/ mix/

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the corpus tables, and processes the full output of
the previous stage. Every stage except the last preserves the document schema. See the underlying operators for how
nulls, ties and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hamgam.llm.decontamination import drop_contaminated
from hamgam.llm.frames import prefix_columns, restore_columns
from hamgam.llm.language_id import fit_languages, keep_known_languages
from hamgam.llm.mixing import mix_documents
from hamgam.llm.near_duplicates import drop_near_duplicates
from hamgam.llm.queries import assign_cyclic_weights
from hamgam.llm.repeated_lines import drop_repeated_lines
from hamgam.llm.tables import read_table, tune_for_text
from hamgam.session import build_session
from hamgam.sources.folders import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop documents that match no known language."""
    tune_for_text(spark)
    return keep_known_languages(docs, fit_languages(docs))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents, and drop documents with no lines left."""
    tune_for_text(spark)
    cleaned = drop_repeated_lines(prefix_columns(docs, "doc_id", "text"))
    return _refresh_char_counts(
        restore_columns(
            cleaned.filter(col("n_dropped") < col("n_lines")), text=col("text")
        )
    )


def dedupe_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates (80% overlap of five-word shingles)."""
    tune_for_text(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its `shard`, `epoch` and words `taken`."""
    tune_for_text(spark)
    return _refresh_char_counts(mix_documents(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Make a training mix from raw documents."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "mix", help="a new folder for the mix, which gets a subfolder for each shard"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.partitionBy(
        "shard"
    ).parquet(args.mix)


if __name__ == "__main__":
    main()
