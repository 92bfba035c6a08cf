"""File stream sources and helpers for running a streaming query over all available data."""

import math
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hamgam.sources.datasets import Dataset
from hamgam.sources.folders import Folder
from hamgam.sources.schemas import SCHEMAS
from hamgam.sources.store import Store

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
BACKFILL_BYTES_PER_STATE_PARTITION = 256 * 2**20

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_start_lock = threading.Lock()


def get_inbox_folder(store: Store, table: str) -> Folder:
    """Return the landing folder from which streams read a table's new Parquet files."""
    return store.state / f"inbox/{table}"


def get_batch_tag(batch_id: int) -> str:
    """Return the tag that makes a micro-batch's writes idempotent on replay."""
    return f"batch.{batch_id}"


class StreamJob:
    """A streaming query with its checkpoint and outputs under `streams/<name>`."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.folder = store.state / f"streams/{name}"
        self._results: list[Dataset] = []
        self._backfills: list[Folder] = []

    def dataset(self, name: str) -> Dataset:
        """Register and return an output dataset. Batches tag their writes to it using `get_batch_tag`."""
        self._results.append(Dataset(self.folder / name))
        return self._results[-1]

    def arrivals(
        self, table: str, columns: Sequence[str], predicate: Column | bool = True
    ) -> DataFrame:
        """Stream `columns` of the rows matching `predicate`: a backfill as of the job's first start, plus the inbox.

        The backfill is a copy, because a stream's source files must stay immutable while the table changes.
        """
        schema = StructType([SCHEMAS[table][column] for column in columns])
        history_df = (
            self.store.table(table, missing_ok=True)
            .select(*columns)
            .filter(lit(predicate))
        )

        def write_backfill(path: str) -> None:
            history_df.write.option(
                "maxRecordsPerFile", math.ceil(history_df.count() / BACKFILL_BATCHES)
            ).parquet(path)

        def read_stream(folder: Folder, files_per_batch: int) -> DataFrame:
            reader = self.store.spark.readStream.schema(schema)
            # By default Spark ignores files that are more than a week older than the newest file.
            options = {
                "maxFilesPerTrigger": min(files_per_batch, MAX_FILES_PER_BATCH),
                "maxFileAge": "36500d",
            }
            return reader.options(**options).parquet(folder.path)

        backfill = (
            Dataset(self.folder / f"backfill/{table}")
            .commit(write_backfill, tag="start")
            .folder
        )
        self._backfills.append(backfill)
        inbox = get_inbox_folder(self.store, table)
        inbox.touch("_KEEP")
        files_per_batch = math.ceil(backfill.file_count("*.parquet") / BACKFILL_BATCHES)
        inbox_df = read_stream(inbox, MAX_FILES_PER_BATCH).filter(lit(predicate))
        return read_stream(backfill, files_per_batch).unionByName(inbox_df)

    def catch_up(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Process all available data, passing each micro-batch's new or updated rows to `on_batch`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if any(
                dataset.tagged(get_batch_tag(batch_id)) for dataset in self._results
            ):
                # On replay, `on_batch` skips committed writes and may never evaluate the batch.
                # Force evaluation with a no-op write, since that is what updates the state store.
                batch_df.write.format("noop").mode("append").save()
            on_batch(batch_df, batch_id)

        query = self._start(
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with one state partition per core, or more for a large backfill.

        Spark defaults to the session's shuffle partition count, which assumes coalescing at run time.
        State partitions are never coalesced, and each has a state store that every batch must commit.
        """
        spark = self.store.spark
        partitions_by_size = (
            sum(backfill.size_in_bytes() for backfill in self._backfills)
            // BACKFILL_BYTES_PER_STATE_PARTITION
        )
        with _start_lock:
            original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
            spark.conf.set(
                _SHUFFLE_PARTITIONS,
                max(partitions_by_size, spark.sparkContext.defaultParallelism),
            )
            try:
                return writer.start()
            finally:
                spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. For use with `catch_up`.

    `dropDuplicates` would shuffle every duplicate of a row to one task. Partial aggregation combines
    duplicates before the shuffle; a row is new if its first and last batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
