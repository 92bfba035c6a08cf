"""Read access to a job's input tables, and storage for its outputs."""

import logging
from collections import defaultdict
from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from hamgam.errors import InvalidRequestError
from hamgam.operators.focus import NO_FOCUS, Focus
from hamgam.operators.joins import union_all
from hamgam.session import create_empty_df, tune_session
from hamgam.settings import Settings
from hamgam.sources.blocks import Blocks, RowUpdates, list_block_folders
from hamgam.sources.datasets import BLOCKS, FULL, Dataset, Version, build_table_writer
from hamgam.sources.folders import (
    Folder,
    materialize,
    allocate_folder,
    write_temp_folder,
)
from hamgam.sources.schemas import SCHEMAS
from hamgam.tables import SOURCE_TABLES, SourceTable, names

# These tables are populated at run time, so they read as empty in a new installation.
INITIALLY_EMPTY_TABLES = (
    *("api_responses", "next_responses", "lookup_responses", "next_rows"),
    *(
        "deal_links",
        "deal_triggers",
        "operator_requests",
        "sync_log",
        "sync_log_details",
    ),
)
# Below this size, shuffling the whole table is faster than pre-filtering it by key.
FOCUS_FROM_BYTES = 32 * 2**20
MAX_BROADCAST_BYTES = 4 * 2**20

logger = logging.getLogger(__name__)


class Store:
    """Read-only input tables, overlaid with subsequent job writes.

    `data_dir` holds `<table>.parquet` files or folders and is never written to. `state_dir`
    holds new table versions, outboxes and reports; jobs that share it see each other's writes.
    Without one, a job is a dry run in a new folder under `spark.checkpoint.dir`.
    With `versioned_replies`, sync jobs also read the responses in `next_responses`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        state_dir: str | None = None,
        versioned_replies: bool = False,
    ):
        self.spark = tune_session(spark)
        self.versioned_replies = versioned_replies
        self._split_logs: dict[tuple[str, ...], DataFrame] = {}
        self.data = Folder(spark, data_dir)
        self.state = (
            Folder(spark, state_dir) if state_dir else allocate_folder(spark, "state")
        )
        if not state_dir:
            logger.info(
                "Trial run: whatever it writes goes to %s, and no later job will see it",
                self.state.path,
            )

    @classmethod
    def lasting(
        cls, spark: SparkSession, data_dir: str, state_dir: str | None
    ) -> "Store":
        """Create a persistent store for a job with external side effects, which a dry run would apply but not track."""
        if not state_dir:
            raise InvalidRequestError(
                "A job that writes to the CRM or the database needs a state folder"
            )
        return cls(spark, data_dir, state_dir)

    @cached_property
    def settings(self) -> Settings:
        """The settings, cached on first access so that they stay consistent throughout a run."""
        return Settings.read(self.table("id_mappings"))

    def dataset(self, name: str) -> Dataset:
        return Dataset(self.state / name)

    def table_writes(self, name: str) -> Dataset:
        return self.dataset(f"tables/{name}")

    def table_versions(self, name: str) -> list[Version]:
        """Return a table's active versions, oldest first, starting with the input files unless they were replaced."""
        versions = self.table_writes(name).current()
        input_folder = self.data / f"{name}.parquet"
        is_replaced = bool(versions) and versions[0].kind == FULL
        return (
            [Version(FULL, "given", input_folder), *versions]
            if not is_replaced and input_folder.exists()
            else versions
        )

    def table_paths(self, name: str) -> list[str]:
        """Return a table's current Parquet files and folders, or an empty list if the table does not exist."""
        return [path for paths in self._layers(name).values() for path in paths]

    def table_bytes(self, name: str) -> int:
        return sum(
            Folder(self.spark, path).size_in_bytes() for path in self.table_paths(name)
        )

    def is_large(self, name: str) -> bool:
        return self.table_bytes(name) >= FOCUS_FROM_BYTES

    def table(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read a snapshot of a table with its declared schema. Later writes don't change the result."""
        layers = self._layers(name)
        if not (layers or missing_ok or name in INITIALLY_EMPTY_TABLES):
            raise FileNotFoundError(
                f"No table {name!r} in {self.data.path} or {self.state.path}"
            )
        return self._read(name, layers)

    def focus(self, name: str, keys_df: DataFrame, stored: bool = False) -> Focus:
        """Build a pre-filter on `keys_df`, or return `NO_FOCUS` if the table is too small to benefit.

        Set `stored` to use the keys as is when they are already materialized and have few duplicates.
        """
        if not self.is_large(name):
            return NO_FOCUS
        return Focus.on_stored(keys_df if stored else materialize(keys_df.distinct()))

    def rows_with(
        self, name: str, key: str, keys_df: DataFrame, stored: bool = False
    ) -> DataFrame:
        """Return a superset of the rows whose `key` is in the single-column `keys_df`, without shuffling the table."""
        return self.focus(name, keys_df.toDF(key), stored).narrow(
            self.table(name), key, key
        )

    def split_log(self, name: str) -> None:
        """Write a temporary copy of a large log, partitioned by source table, for repeated `rows_about` reads."""
        if self.is_large(name):
            paths = tuple(self.table_paths(name))
            log_df = self.rows_about(name, SOURCE_TABLES)
            temp_path = write_temp_folder(
                self.spark,
                build_table_writer(log_df).partitionBy("source_table").parquet,
            )
            self._split_logs[paths] = self.spark.read.schema(SCHEMAS[name]).parquet(
                temp_path
            )

    def rows_about(self, name: str, tables: tuple[SourceTable, ...]) -> DataFrame:
        """Return a log's rows for the given source tables, using its partitioned copy if that is up to date."""
        partitioned_df = (
            self._split_logs.get(tuple(self.table_paths(name)))
            if self._split_logs
            else None
        )
        return (self.table(name) if partitioned_df is None else partitioned_df).filter(
            col("source_table").isin(names(tables))
        )

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table, with a broadcast hint if its files are small enough."""
        df = self.table(name)
        return broadcast(df) if self.table_bytes(name) <= MAX_BROADCAST_BYTES else df

    @property
    def mappings(self) -> DataFrame:
        return self.dimension("id_mappings")

    def stage_table(
        self, name: str, rows: DataFrame, tag: str | None = None
    ) -> Version:
        """Write a full table version without publishing it. Columns outside the declared schema are dropped."""
        return self.table_writes(name).stage(
            build_table_writer(rows.to(SCHEMAS[name])).parquet, FULL, tag
        )

    def replace_table(self, name: str, rows: DataFrame, tag: str | None = None) -> None:
        """Atomically replace a table's contents."""
        self.stage_table(name, rows, tag).publish()

    def stage_changes(
        self,
        name: str,
        updates: RowUpdates,
        inserts: RowUpdates | None = None,
        tag: str | None = None,
    ) -> list[Version]:
        """Write the blocks of a source table affected by `updates` or `inserts`, without publishing them.

        Returns one staged version, or an empty list if there are no changes. A single-block table
        is replaced. Any other table keeps its block size until its next full rewrite.
        """
        changes = [change for change in (updates, inserts) if change and change.count]
        if not changes:
            return []

        def apply_changes(rows: DataFrame) -> DataFrame:
            rows = updates.applied_to(rows)
            return (union_all([rows, inserts.rows]) if inserts else rows).to(
                SCHEMAS[name]
            )

        table_df = self.table(name)
        blocks = self._blocks(name) or Blocks.fitting(table_df, self.table_bytes(name))
        if not blocks:
            return [self.stage_table(name, apply_changes(table_df), tag)]
        affected_blocks = blocks.holding(
            union_all(change.rows.select("idd") for change in changes)
        )
        updated_df = apply_changes(
            self._read(name, self._layers(name, set(affected_blocks))).filter(
                blocks.contain(affected_blocks)
            )
        )
        return [
            self.table_writes(name).stage(
                partial(blocks.write, updated_df), BLOCKS, tag
            )
        ]

    def change_table(
        self,
        name: str,
        updates: RowUpdates,
        inserts: RowUpdates | None = None,
        tag: str | None = None,
    ) -> None:
        """Atomically apply updates and inserts to a source table."""
        for version in self.stage_changes(name, updates, inserts, tag):
            version.publish()

    def append_to_table(
        self, name: str, rows: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Atomically append rows to a table without rewriting it, and return them as stored."""
        return self.table_writes(name).append(rows.to(SCHEMAS[name]), tag)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write an operator report under `reports/`, replacing the previous report of the same name."""
        return self.dataset(f"reports/{name}").replace(rows)

    def _blocks(self, name: str) -> Blocks | None:
        block_versions = (
            version
            for version in self.table_writes(name).current()
            if version.kind == BLOCKS
        )
        return next(
            (Blocks.written_to(version.folder) for version in block_versions), None
        )

    def _layers(
        self, name: str, block_ids: Collection[int] | None = None
    ) -> dict[frozenset[int], list[str]]:
        """Group a table's paths by the blocks later writes replace. `block_ids` prunes all other block folders."""
        layers = defaultdict(list)
        replaced_blocks = frozenset()
        for version in reversed(self.table_versions(name)):
            if version.kind != BLOCKS:
                layers[replaced_blocks].append(version.path)
                continue
            folders = list_block_folders(version.folder)
            for block in folders.keys() - replaced_blocks:
                if block_ids is None or block in block_ids:
                    layers[frozenset()].append(folders[block])
            replaced_blocks = replaced_blocks.union(folders)
        return layers

    def _read(self, name: str, layers: dict[frozenset[int], list[str]]) -> DataFrame:
        def read_layer(replaced_blocks: frozenset[int]) -> DataFrame:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(*layers[replaced_blocks])
            return (
                df.filter(~self._blocks(name).contain(replaced_blocks))
                if replaced_blocks
                else df
            )

        return (
            union_all(map(read_layer, layers))
            if layers
            else create_empty_df(self.spark, SCHEMAS[name])
        )
