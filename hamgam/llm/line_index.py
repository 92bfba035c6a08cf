"""Incremental index of line document frequencies, stored LSM-style as levels of sorted runs keyed by line hash."""

import uuid
from collections import defaultdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, greatest, lit, struct

from hamgam.sources.datasets import PART, Dataset
from hamgam.sources.folders import Folder, write_temp_folder

CLAIM_TYPE = "struct<seniority: int, keeper: long>"
ENTRY_SCHEMA = f"line_hash binary, n_docs long, claim {CLAIM_TYPE}"


class Run(NamedTuple):
    table: str
    path: str
    first_batch: int


class LineIndex:
    """Tracks the document frequency of each line, up to `min_docs`, one batch of documents at a time.

    A run is a table in the shared folder, bucketed and sorted by `line_hash`, so joining a batch to it shuffles only
    the batch. Each batch adds a run to level 0, and `fan_in` runs are compacted into one run at the next level. After n
    batches there are O(log n) runs, and each entry has been rewritten O(log n) times.

    A line's `keeper` is the largest doc_id containing it in the first batch where it appears. Use the index as a
    context manager; its tables are dropped from the catalog on exit.

    If `folder` is set, runs are persisted there and a later index with the same `min_docs` resumes from them. Commits
    are atomic, so an interruption never counts a batch partially or twice. Compacted runs are not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_docs: int,
        fan_in: int = 3,
        folder: str | None = None,
    ):
        if fan_in < 2:
            raise ValueError("Compaction needs two runs at least")
        self.spark = spark
        self.min_docs = min_docs
        self.fan_in = fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[Run]] = defaultdict(list)
        self.batches = 0
        self.kept = (
            Dataset(Folder(spark, folder).absolute() / f"min-docs-{min_docs}")
            if folder
            else None
        )

    def __enter__(self) -> "LineIndex":
        if self.kept:
            self._open_kept_runs()
        return self

    def __exit__(self, *_) -> None:
        self._drop(self.runs())

    def runs(self) -> list[Run]:
        return [run for level in self.levels.values() for run in level]

    def open_entries(self, lines: DataFrame) -> DataFrame:
        """Build index entries for a batch of `lines` (line_hash, doc_id), skipping lines at `min_docs` in any run."""
        keeper_candidate = struct(
            lit(-self.batches).alias("seniority"), F.max("doc_id").alias("keeper")
        )
        entries = lines.groupBy("line_hash").agg(
            count_distinct("doc_id").alias("n_docs"), keeper_candidate.alias("claim")
        )
        for run in self.runs():
            common_hashes = (
                self.spark.table(run.table)
                .filter(col("n_docs") >= self.min_docs)
                .select("line_hash")
            )
            entries = entries.join(
                common_hashes.hint("merge"), "line_hash", "left_anti"
            )
        return entries

    def add(self, lines: DataFrame) -> None:
        """Index a batch of lines and compact full levels. Its documents must not have appeared in an earlier batch."""
        self._write_run(
            self.open_entries(lines), 0, range(self.batches, self.batches + 1)
        )
        self.batches += 1
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            runs = self.levels[level]
            self._write_run(
                self._merged(runs), level + 1, range(runs[0].first_batch, self.batches)
            )
            self._drop(self.levels.pop(level))
            level += 1

    def common_lines(self) -> DataFrame:
        """Return `line_hash` and `keeper` for lines in `min_docs` or more documents. Requires at least one batch."""
        return (
            self._merged(self.runs())
            .filter(col("n_docs") >= self.min_docs)
            .select("line_hash", "claim.keeper")
        )

    def common_among(self, lines: DataFrame) -> DataFrame:
        """Return the `common_lines` that occur in `lines`. Each run is sort-merge joined without being shuffled."""
        initial_values = {"n_docs": lit(0), "claim": lit(None).cast(CLAIM_TYPE)}
        updates = {
            "n_docs": col("n_docs") + coalesce("more_docs", lit(0)),
            "claim": greatest("claim", "rival"),
        }
        totals = lines.select("line_hash").distinct().withColumns(initial_values)
        for run in self.runs():
            entries = (
                self.spark.table(run.table)
                .toDF("line_hash", "more_docs", "rival")
                .hint("merge")
            )
            totals = (
                totals.join(entries, "line_hash", "left")
                .withColumns(updates)
                .drop("more_docs", "rival")
            )
        return totals.filter(col("n_docs") >= self.min_docs).select(
            "line_hash", "claim.keeper"
        )

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Read as plain files: on a union of bucketed tables, Spark 4.1 aggregates each table separately.
        entries = self.spark.read.schema(ENTRY_SCHEMA).parquet(
            *(run.path for run in runs)
        )
        return entries.groupBy("line_hash").agg(
            F.sum("n_docs").alias("n_docs"), F.max("claim").alias("claim")
        )

    def _write_run(self, entries: DataFrame, level: int, batches: range) -> None:
        table = _new_table_name()
        write = partial(self._save, entries, table)
        tag = f"{batches.start}-{batches.stop}-{level}-{self.buckets}"
        path = (
            self.kept.commit(write, PART, tag).path
            if self.kept
            else write_temp_folder(self.spark, write)
        )
        self.levels[level].append(Run(table, path, batches.start))

    def _save(self, entries: DataFrame, table: str, path: str) -> None:
        writer = (
            entries.write.format("parquet")
            .bucketBy(self.buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(table, path=path)

    def _open_kept_runs(self) -> None:
        """Register persisted runs in the catalog. Among runs with the same first batch, the latest supersedes the rest."""
        latest_runs = {}
        for version in self.kept.versions():
            first_batch, *metadata = map(int, version.tag.split("-"))
            latest_runs[first_batch] = version.path, *metadata
        while self.batches in latest_runs:
            path, end_batch, level, n_buckets = latest_runs[self.batches]
            table = _new_table_name()
            bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {n_buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {table} ({ENTRY_SCHEMA}) USING parquet {bucket_spec} LOCATION {{path}}",
                path=path,
            )
            self.levels[level].append(Run(table, path, self.batches))
            self.batches = end_batch

    def _drop(self, runs: list[Run]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run.table}")


def _new_table_name() -> str:
    return f"hamgam_line_run_{uuid.uuid4().hex}"
