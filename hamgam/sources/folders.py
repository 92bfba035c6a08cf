"""Folder utilities for the cluster's file system, built on the Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path wrapper providing file system operations that Spark's readers and writers don't offer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path. The catalog resolves relative paths against the warehouse."""
        file_system, path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        depth = pattern.count("/") + 1
        matched_paths = (
            status.getPath().toString() for status in self._matches(pattern)
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matched_paths)

    def file_count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def size_in_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic, even on object stores."""
        file_system, path = (self / name)._resolve()
        file_system.createNewFile(path)

    def _matches(self, pattern: str):
        file_system, path = (self / pattern)._resolve()
        return file_system.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session may go without one, and gets a temporary folder.
    """
    spark_context = spark.sparkContext
    path = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not path:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="hamgam-"))
        path = spark_context.getCheckpointDir()
    return Folder(spark, path)


def allocate_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / f"hamgam-{purpose}-{uuid.uuid4().hex}"


def write_temp_folder(spark: SparkSession, write_fn: Callable[[str], None]) -> str:
    """Call `write_fn` on a new path under the shared folder and return the path. It is deleted on application exit."""
    folder = allocate_folder(spark, "scratch")
    write_fn(folder.path)
    file_system, path = folder._resolve()
    file_system.deleteOnExit(path)
    return folder.path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a temporary Parquet table in the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins accurate
    size statistics and column pruning. The table is deleted on application exit.
    """
    spark = rows.sparkSession
    path = write_temp_folder(
        spark, partial(rows.write.parquet, partitionBy=list(partition_by) or None)
    )
    return spark.read.schema(rows.schema).parquet(path)
