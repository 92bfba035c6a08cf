"""Atomic, versioned writes on plain files.

Every write goes to a new numbered folder and becomes visible only once its commit marker exists.
As a result, a crash never exposes partial output, a query can read the version it is replacing,
and nothing is ever overwritten or deleted.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from hamgam.session import create_empty_df
from hamgam.sources.folders import Folder

COMMIT_MARKER = "_COMMITTED"
FULL = "full"
PART = "part"
BLOCKS = "blocks"
VERSION_FOLDER_GLOB = "[0-9]*-{full,part,blocks}-*"
# Most columns hold keys, names and amounts, for which dictionary encoding is slow and saves little over
# zstd alone. It stays enabled for fetch_status so scans can skip row groups that are already processed.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#fetch_status": "true",
}


@dataclass(frozen=True)
class Version:
    """A single write: FULL replaces all earlier versions, PART appends to them, and BLOCKS replaces id ranges."""

    kind: str
    tag: str
    folder: Folder

    @property
    def path(self) -> str:
        return self.folder.path

    def publish(self) -> "Version":
        """Create the commit marker, making this version visible to readers."""
        self.folder.touch(COMMIT_MARKER)
        return self


class Dataset:
    """A named, versioned dataset that supports one writer at a time.

    A `tag` identifies the step performing a write. Writing with an already committed tag
    is a no-op, which makes restarted runs and replayed micro-batches idempotent.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        committed_names = (
            marker.split("/")[0] for marker in self.folder.glob(f"*/{COMMIT_MARKER}")
        )
        return [
            Version(*name.split("-", 2)[1:], self.folder / name)
            for name in committed_names
        ]

    def current(self) -> list[Version]:
        """Return the versions that make up the current snapshot."""
        return get_versions_since_last_full(self.versions())

    def obsolete(self) -> list[str]:
        """Return the paths of superseded or uncommitted versions."""
        active_paths = {version.path for version in self.current()}
        return sorted(
            {
                (self.folder / name).path
                for name in self.folder.glob(VERSION_FOLDER_GLOB)
            }
            - active_paths
        )

    def tagged(self, tag: str) -> Version | None:
        return next(
            (version for version in self.versions() if version.tag == tag), None
        )

    def stage(
        self, write_fn: Callable[[str], None], kind: str = FULL, tag: str | None = None
    ) -> Version:
        """Write a new version with `write_fn`. It is not visible to readers until published."""
        if tag is None:
            tag = uuid.uuid4().hex
        elif not re.fullmatch(r"[\w.-]+", tag):
            raise ValueError(
                f"A tag may hold letters, digits, '_', '.' and '-' only, not {tag!r}"
            )
        elif committed_version := self.tagged(tag):
            return committed_version
        version_number = 1 + max(
            (int(name.split("-")[0]) for name in self.folder.glob(VERSION_FOLDER_GLOB)),
            default=0,
        )
        version_folder = self.folder / f"{version_number:09d}-{kind}-{tag}"
        write_fn(version_folder.path)
        return Version(kind, tag, version_folder)

    def commit(
        self, write_fn: Callable[[str], None], kind: str = FULL, tag: str | None = None
    ) -> Version:
        """Stage a write and publish it immediately."""
        return self.stage(write_fn, kind, tag).publish()

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the dataset's contents with `rows` as Parquet and return the stored rows."""
        return self.read(
            rows.schema, [self.commit(build_table_writer(rows).parquet, FULL, tag)]
        )

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `rows` to the dataset as Parquet and return the stored rows."""
        return self.read(rows.schema, [self.commit(rows.write.parquet, PART, tag)])

    def read(
        self, schema: StructType, versions: list[Version] | None = None
    ) -> DataFrame:
        """Read the current snapshot or the given versions. The result is empty before the first write."""
        versions = self.current() if versions is None else versions
        if not versions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )


def build_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with Parquet options tuned for data that is rewritten on every run."""
    return rows.write.options(**PARQUET_OPTIONS)


def get_versions_since_last_full(versions: list[Version]) -> list[Version]:
    last_full_index = max(
        (index for index, version in enumerate(versions) if version.kind == FULL),
        default=0,
    )
    return versions[last_full_index:]
