"""A key-to-partition index, for keys such as `event_id` that don't determine their partition.

Without it, every small write would have to scan all of the table's files to look up its keys.
The index is a narrow Parquet table of key hashes stored in a few files. Entries are written before
their rows and never deleted, so lookups can return false positives but no false negatives; callers
compare the actual keys in the candidate partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.key_filter import key_hash
from tickflow.sources.files import FileSystem

# Limits the size of each lookup's broadcast, at 8 bytes per key hash.
KEYS_PER_LOOKUP = 4_000_000
# Compact the small files from individual writes once there are this many.
MAX_RECENT_FILES = 64

_ENTRY = "key_hash long, place string, time timestamp"


class KeyIndex:
    """Maps the hash of each written key to its row's partition (`place`) and `time`."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._reader = spark.read.schema(_ENTRY)
        self._files = FileSystem(spark, path)
        self._recent = f"{path}/recent"
        self._settled = f"{path}/settled"
        self._marker = f"{path}/_COMPLETE"
        self._key_hash = key_hash(keys)

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._files.exists(self._marker)

    def build(self, key_locations: DataFrame | None) -> None:
        """Initialize the index, backfilling it from the table's existing rows, if any."""
        for directory in (self._recent, self._settled):
            self._files.make_folder(directory)
        if key_locations is not None:
            self._settle(self._entries(key_locations))
        self._files.write_text(self._marker, "")

    def add(self, key_locations: DataFrame) -> None:
        """Add index entries for rows with the key columns, `place` and `time`."""
        needs_compaction = (
            len(self._files.names(self._recent, "*.parquet")) >= MAX_RECENT_FILES
        )
        if needs_compaction:
            self._settle(self._reader.parquet(self._recent))
        self._entries(key_locations).write.parquet(
            self._recent, "overwrite" if needs_compaction else "append"
        )

    def matches(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the index entries that match the keys in `df`, one hash range at a time.

        Each range of lookup hashes is small enough to broadcast, so the index is never
        shuffled, and its sorted files let a scan skip the other ranges.
        """
        lookup_hashes = df.select(self._key_hash)
        n_ranges = math.ceil(lookup_hashes.count() / KEYS_PER_LOOKUP)
        self._files.make_folder(self._recent)
        entries = self._reader.parquet(self._recent, self._settled)
        bounds = [
            (i << 64) // max(n_ranges, 1) - (1 << 63) for i in range(n_ranges + 1)
        ]
        for low, high in pairwise(bounds):
            in_range = F.col("key_hash").between(low, high - 1)
            hashes = F.broadcast(lookup_hashes.filter(in_range).distinct())
            yield entries.filter(in_range).join(hashes, "key_hash", "semi")

    def _entries(self, key_locations: DataFrame) -> DataFrame:
        return key_locations.select(self._key_hash, "place", "time")

    def _settle(self, entries: DataFrame) -> None:
        entries.hint("rebalance").sortWithinPartitions("key_hash").write.parquet(
            self._settled, "append"
        )
