"""Upserts on Parquet, with write cost proportional to batch size and lookups pruned by key bucket."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from hamgam.session import create_empty_df
from hamgam.sources.datasets import PART, Dataset, Version
from hamgam.sources.schemas import LONG, build_schema
from hamgam.streaming.feeds import get_batch_tag

COMPACT_AFTER_BATCHES = 20
NUM_LEVELS = 4
NUM_BUCKETS = 2**20
# A batch with more keys than this hits nearly every Parquet page, so a bucket filter would not reduce the scan.
MAX_LOOKUP_BUCKETS = 4096


class KeyedTable:
    """A merge-on-read table with one row per key. Batches append rows, and reads return the latest for each key.

    Rows are sorted by bucket, a hash of the `found_by` columns, so a lookup skips the files, row groups and pages
    of other buckets. Every `merge_after` writes in a level are compacted into one write in the next level, which
    bounds read amplification while rewriting each row only once per level.
    """

    def __init__(
        self,
        dataset: Dataset,
        keys: Sequence[str],
        schema: StructType,
        found_by: Sequence[str] | None = None,
        merge_after: int = COMPACT_AFTER_BATCHES,
    ):
        self.dataset = dataset
        self.keys = list(keys)
        self.found_by = list(found_by or keys)
        self.columns = schema.names
        self.merge_after = merge_after
        self._stored = StructType([*schema, *build_schema(batch_id=LONG, bucket=LONG)])
        self._levels = [
            dataset,
            *(
                Dataset(dataset.folder / f"level_{level}")
                for level in range(1, NUM_LEVELS)
            ),
        ]

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently upsert a batch's rows, which must be unique by key, and return them as stored."""
        if not self.dataset.tagged(get_batch_tag(batch_id)):
            self._merge_full_levels()
        bucketed_df = rows.select(
            *self.columns,
            lit(batch_id).cast("bigint").alias("batch_id"),
            self._bucket(),
        )
        return self.dataset.append(
            bucketed_df.sortWithinPartitions("bucket"), get_batch_tag(batch_id)
        ).select(*self.columns)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those matching the materialized `keys_df` on the `found_by` columns."""
        return self._latest(self._writes(), keys_df).select(*self.columns)

    def before(self, batch_id: int, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the result of `read` as it was before the current batch, even on replay."""
        previous_versions = [
            version
            for version in self._writes()
            if version.tag != get_batch_tag(batch_id)
        ]
        return self._latest(previous_versions, keys_df).select(*self.columns)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.found_by), lit(NUM_BUCKETS)).alias("bucket")

    def _writes(self) -> list[Version]:
        return [version for level in self._levels for version in _list_parts(level)]

    def _merge_full_levels(self) -> None:
        """Compact each full level into the next. An interruption can leave rows in both levels, which is harmless."""
        for level, next_level in pairwise(self._levels):
            if len(parts := _list_parts(level)) < self.merge_after:
                return
            next_level.append(self._latest(parts).orderBy("bucket"))
            level.replace(create_empty_df(level.spark, self._stored))

    def _latest(
        self, versions: list[Version], keys_df: DataFrame | None = None
    ) -> DataFrame:
        df = self.dataset.read(self._stored, versions)
        if keys_df is not None and versions:
            buckets = [
                row.bucket
                for row in keys_df.select(self._bucket()).take(MAX_LOOKUP_BUCKETS + 1)
            ]
            if 0 < len(buckets) <= MAX_LOOKUP_BUCKETS:
                df = df.filter(f"bucket IN ({', '.join(map(str, set(buckets)))})")
            df = df.join(keys_df.select(*self.found_by), self.found_by, "left_semi")
        if len(versions) <= 1:
            return df
        values = struct(*(column for column in df.columns if column not in self.keys))
        return (
            df.groupBy(*self.keys)
            .agg(max_by(values, "batch_id").alias("_row"))
            .select(*self.keys, "_row.*")
        )


def _list_parts(level: Dataset) -> list[Version]:
    return [version for version in level.current() if version.kind == PART]
