"""Copy-on-write updates to source tables that rewrite only the affected blocks.

A block is a range of consecutive version ids. Ids increase with insertion time, so a nightly batch of changes touches
only a few blocks. Those are rewritten as Parquet partitioned by block, and all other files are left untouched.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    octet_length,
    shiftright,
    struct,
    when,
)

from hamgam.operators.joins import fits_broadcast, join_with_bloom_filter
from hamgam.sources.datasets import build_table_writer
from hamgam.sources.folders import Folder
from hamgam.sources.schemas import STRING

BLOCK_BYTES = 32 * 2**20
# Every read lists all of a table's blocks, so cap the count and give very large tables larger blocks.
MAX_BLOCKS = 4096
# Partition folder prefix. For example, idd_block_20=7 holds the rows where idd >> 20 equals 7.
BLOCK_PREFIX = "idd_block_"


@dataclass(frozen=True)
class Blocks:
    """A table's range partitioning: ids that differ only in their lowest `bits` bits share a block."""

    bits: int

    @classmethod
    def fitting(cls, table_df: DataFrame, table_bytes: int) -> "Blocks | None":
        """Size blocks to about BLOCK_BYTES, however sparse the ids are. Return None for a single-block table."""
        num_blocks = min(table_bytes // BLOCK_BYTES, MAX_BLOCKS)
        min_idd, max_idd = (
            table_df.agg(F.min("idd"), F.max("idd")).first()
            if num_blocks > 1
            else (None, None)
        )
        return (
            None
            if min_idd == max_idd
            else cls(((max_idd - min_idd) // num_blocks).bit_length())
        )

    @classmethod
    def written_to(cls, folder: Folder) -> "Blocks":
        partition_name = folder.glob(f"{BLOCK_PREFIX}*")[0]
        return cls(int(partition_name.removeprefix(BLOCK_PREFIX).partition("=")[0]))

    @property
    def number(self) -> Column:
        return shiftright("idd", self.bits)

    def holding(self, rows: DataFrame) -> list[int]:
        return rows.agg(collect_set(self.number)).first()[0]

    def contain(self, block_numbers: Collection[int]) -> Column:
        """Return a predicate matching rows in the given blocks. The id range filter enables row group pruning."""
        min_block = min(block_numbers)
        max_block = max(block_numbers)
        in_range = col("idd").between(
            min_block << self.bits, ((max_block + 1) << self.bits) - 1
        )
        return (
            in_range
            if len(block_numbers) == max_block - min_block + 1
            else in_range & self.number.isin(sorted(block_numbers))
        )

    def write(self, rows: DataFrame, path: str) -> None:
        partition_column = f"{BLOCK_PREFIX}{self.bits}"
        build_table_writer(rows.withColumn(partition_column, self.number)).parquet(
            path, partitionBy=partition_column
        )


def list_block_folders(version_folder: Folder) -> dict[int, str]:
    """Map each block number in a version folder to its partition path."""
    return {
        int(name.partition("=")[2]): (version_folder / name).path
        for name in version_folder.glob(f"{BLOCK_PREFIX}*")
    }


class RowUpdates:
    """Materialized column updates keyed by `idd`, along with their row `count`."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        concatenated_text = concat_ws(
            "", *(field.name for field in rows.schema if field.dataType == STRING)
        )
        self.count, payload_bytes = rows.agg(
            count("*"), F.sum(octet_length(concatenated_text) + 8 * len(rows.columns))
        ).first()
        self._are_few = fits_broadcast(self.count, payload_bytes or 0)

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Apply the updates to `target_df` without shuffling unchanged rows.

        Small update sets are broadcast. For large ones, a Bloom filter is broadcast and only rows that pass it are joined.
        """
        if not self.count:
            return target_df
        update_columns = [name for name in self.rows.columns if name != "idd"]
        updates_df = self.rows.select("idd", struct(*update_columns).alias("_new"))
        update = col("_new")
        if self._are_few:
            joined_df = target_df.join(broadcast(updates_df), "idd", "left")
        else:
            joined_df = join_with_bloom_filter(target_df, updates_df, ["idd"], "left")
        update_exprs = {
            name: when(update.isNotNull(), update[name]).otherwise(col(name))
            for name in update_columns
        }
        return joined_df.withColumns(update_exprs).select(*target_df.columns)
