"""Compaction and retention jobs for the state folder. Run these only while no other job is running."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamgam.plans.work import (
    RECORD_RESPONSE_LOG,
    CONSUMED_RESPONSE_SCHEMA,
    VERSION_RESPONSE_LOG,
    get_consumed_responses_dataset,
)
from hamgam.session import create_literal_df
from hamgam.sources.blocks import list_block_folders
from hamgam.sources.datasets import VERSION_FOLDER_GLOB
from hamgam.sources.schemas import SCHEMAS
from hamgam.sources.store import Store
from hamgam.tables import SOURCE_TABLES, SYNCED_TABLES, names

MAX_PARTS = 20
# The deepest dataset paths have the form streams/<job>/backfill/<table>.
MAX_DATASET_DEPTH = 4


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_parts: int = MAX_PARTS,
) -> DataFrame:
    """Compact each dataset with more than `max_parts` folders into one, and list the compacted datasets.

    Nightly appends add folders to logs, responses, links and consumed responses, and each read has to list them all.
    """
    store = Store(spark, data_dir, state_dir)
    compacted = []
    for name in SCHEMAS:
        if (num_parts := len(store.table_versions(name))) > max_parts:
            store.replace_table(name, store.table(name))
            compacted.append({"dataset": f"tables/{name}", "parts": num_parts})
    for table, log in product(
        SYNCED_TABLES, (RECORD_RESPONSE_LOG, VERSION_RESPONSE_LOG)
    ):
        consumed = get_consumed_responses_dataset(store, table, log)
        if (num_parts := len(consumed.current())) > max_parts:
            by_record = consumed.read(CONSUMED_RESPONSE_SCHEMA).groupBy(
                "source_table", "spent_key"
            )
            consumed.replace(
                by_record.agg(F.max("spent_through").alias("spent_through"))
            )
            compacted.append(
                {
                    "dataset": consumed.folder.path.removeprefix(
                        f"{store.state.path}/"
                    ),
                    "parts": num_parts,
                }
            )
    return create_literal_df(spark, compacted, "dataset string, parts int")


def obsolete_folders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """List the folders that no job will read again: superseded versions and blocks, and interrupted writes.

    No job deletes anything from the state folder. Feed this list to your own retention tooling.
    """
    store = Store(spark, data_dir, state_dir)
    patterns = (
        "*/" * depth + VERSION_FOLDER_GLOB for depth in range(1, MAX_DATASET_DEPTH + 1)
    )
    datasets = sorted(
        {
            folder.rpartition("/")[0]
            for pattern in patterns
            for folder in store.state.glob(pattern)
        }
    )
    folders = [
        {"dataset": name, "path": path}
        for name in datasets
        for path in store.dataset(name).obsolete()
    ]
    for name in names(SOURCE_TABLES):
        versions = store.table_writes(name).current()
        block_paths = {
            path
            for version in versions
            for path in list_block_folders(version.folder).values()
        }
        folders += [
            {"dataset": f"tables/{name}", "path": path}
            for path in block_paths - set(store.table_paths(name))
        ]
    return create_literal_df(spark, folders, "dataset string, path string")
