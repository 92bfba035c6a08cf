"""Broadcast semi-join prefiltering of large history tables when only a few keys are needed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from hamgam.sources.folders import materialize

# Keys are broadcast as 8-byte hashes, so this limit bounds the broadcast size regardless of key width.
MAX_FOCUS_ROWS = 2_000_000


@dataclass(frozen=True)
class Focus:
    """A small set of key hashes used to filter large tables before a shuffle.

    This is only an optimisation: rows that pass the filter still need an exact join.
    """

    hashes: DataFrame | None = None

    @classmethod
    def on(cls, keys: DataFrame, max_rows: int = MAX_FOCUS_ROWS) -> "Focus":
        """Build a filter from each column of `keys`, or a no-op filter if there are too many rows to broadcast."""
        key_filter = cls.on_stored(keys, max_rows)
        return (
            key_filter
            if key_filter is NO_FOCUS
            else cls(materialize(key_filter.hashes))
        )

    @classmethod
    def on_stored(cls, keys: DataFrame, max_rows: int = MAX_FOCUS_ROWS) -> "Focus":
        """Like `on`, but without materializing the hashes: each use rereads the keys from their source."""
        if keys.count() > max_rows:
            return NO_FOCUS
        return cls(keys.select(*(xxhash64(name).alias(name) for name in keys.columns)))

    def has(self, column: str) -> bool:
        return self.hashes is not None and column in self.hashes.columns

    def narrow(self, df: DataFrame, join_key: str, filter_col: str) -> DataFrame:
        """Keep rows whose `join_key` hash is in `filter_col`, or all rows if the filter has no such column."""
        if not self.has(filter_col):
            return df
        key_hashes = broadcast(self.hashes.select(col(filter_col).alias("_wanted")))
        return df.join(key_hashes, xxhash64(join_key) == col("_wanted"), "left_semi")


NO_FOCUS = Focus()
