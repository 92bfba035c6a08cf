"""Schemas and reader for the corpus tables, stored as `<table>.parquet` files or folders in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from hamgam.session import tune_session
from hamgam.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
MIN_TASK_BYTES = 2**20
# Keep Arrow batches small: each is buffered several times between the JVM and Python, outside Spark-managed memory.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def tune_for_text(spark: SparkSession) -> SparkSession:
    return tune_session(tune_session(spark), TEXT_SETTINGS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema.

    Text processing is expensive per byte, so `documents` is repartitioned if its scan would use fewer tasks than cores.
    """
    folder = Folder(tune_for_text(spark), data_dir) / f"{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(folder.path)
    n_tasks = folder.size_in_bytes() // MIN_TASK_BYTES
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min(n_tasks, n_cores))
        if name == "documents" and 1 < n_tasks < 4 * n_cores
        else df
    )
