"""Histogram-sort sharding: key-ordered shards balanced by byte size, with a single shuffle.

Sampling gives only approximate boundaries based on row counts. Instead, this module computes exact
byte totals between candidate boundaries on a narrow table of keys and sizes, and refines them until
each is within tolerance (Kale and Krishnan, "A comparison based parallel sorting algorithm",
1993). The documents are then shuffled once.

Each shard is subdivided into task-sized ranges. The histogram also gives each range's row offset,
so rows can be numbered without moving a whole shard into a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.columns import text_or_empty, unique_column_names
from tickflow.session import ship_package
from tickflow.sources.workspace import Workspace

# Per-record overhead in a shard, in addition to the text.
RECORD_BYTES = 8
# Limits on ranges and on new probes per pass. These bound the data collected and broadcast.
MAX_RANGES = 1 << 18
MAX_PROBES = 1 << 20
PROBES_PER_BIN = 256
_MEMBER_BITS = 24


def shuffled_key(seed: int = 0) -> Column:
    """Return a sort key that puts documents in a deterministic pseudorandom order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def grouped_key(group: Column | str) -> Column:
    """Return a pseudorandom sort key that keeps documents in the same group adjacent.

    A group stays in one shard unless balancing requires splitting it.
    """
    group_prefix = F.shiftleft(
        F.shiftright(F.xxhash64(group), _MEMBER_BITS), _MEMBER_BITS
    )
    return group_prefix.bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _MEMBER_BITS)
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.001,
    range_bytes: int = 128 << 20,
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot` (a contiguous zero-based index within the shard).

    A row's size is the UTF-8 byte length of its text (0 if null) plus `RECORD_BYTES`. Rows with
    equal keys, such as duplicates, share a shard but get distinct slots. If such a group or one
    long text straddles a boundary, the boundary moves to its nearest edge, so shards can be empty.
    Existing `size`, `shard` and `slot` columns are overwritten.

    Args:
        docs: Input documents. All columns are passed through.
        n_shards: Number of output shards.
        key: Deterministic integer sort key, with nulls first. Defaults to a pseudorandom order in
            which duplicate rows are scattered across their range rather than adjacent.
        tolerance: Allowed deviation of a boundary from its target, as a fraction of shard size.
        range_bytes: Approximate maximum bytes sorted per task, for inputs of up to
            `MAX_RANGES * range_bytes` bytes.
    """
    if not 1 <= n_shards <= MAX_RANGES:
        raise ValueError(f"n_shards must be from 1 to {MAX_RANGES}")
    spark = ship_package(docs.sparkSession)
    is_random = key is None
    key = F.coalesce(
        (shuffled_key() if is_random else key).cast("long"), F.lit(-(1 << 63))
    )
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES
    with Workspace(spark, "sharding") as workspace:
        sizes = workspace.keep(docs.select(key.alias("key"), size.alias("size")))
        bins = _Bins.count(sizes, probes=np.empty(0, np.int64))
        n_bytes = int(bins.bytes_below[-1])
        n_tasks = max(
            n_bytes / range_bytes, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        ranges_per_shard = min(math.ceil(n_tasks / n_shards), MAX_RANGES // n_shards)
        boundaries = np.arange(1, n_shards * ranges_per_shard)
        shard_bytes = n_bytes / n_shards
        tolerance_bytes = (
            np.where(boundaries % ranges_per_shard, 0.25 / ranges_per_shard, tolerance)
            * shard_bytes
        )
        bins, split_indices = _refine_bins(
            sizes, bins, boundaries * (shard_bytes / ranges_per_shard), tolerance_bytes
        )

    range_ids = np.arange(n_shards * ranges_per_shard)
    row_offsets = bins.rows_below[np.concatenate([[0], split_indices])]
    range_table = {
        "range": range_ids,
        "shard": range_ids // ranges_per_shard,
        "first_slot": row_offsets
        - row_offsets[range_ids - range_ids % ranges_per_shard],
    }
    sort_col, range_col, partition_col = unique_column_names(
        docs, "order", "place", "task"
    )
    splitters = bins.least_keys[split_indices[split_indices < len(bins.least_keys)]]
    with_range = docs.withColumn(sort_col, key).withColumn(
        range_col, _lookup_range(spark, sort_col, splitters, range_table)
    )
    with_partition_id = with_range.withColumn(
        partition_col, F.col(range_col)["range"].cast("int")
    )
    repartitioned = with_partition_id.repartitionById(len(range_ids), partition_col)
    if is_random:
        duplicate_rank = F.row_number().over(
            Window.partitionBy(partition_col, sort_col).orderBy("doc_id")
        )
        repartitioned = repartitioned.withColumn(
            sort_col, F.xxhash64(sort_col, duplicate_rank)
        )
    range_window = Window.partitionBy(partition_col).orderBy(sort_col, "doc_id", "text")
    output_columns = {
        "size": size,
        "shard": F.col(range_col)["shard"].cast("int"),
        "slot": F.col(range_col)["first_slot"] + F.row_number().over(range_window) - 1,
    }
    return repartitioned.withColumns(output_columns).drop(
        sort_col, range_col, partition_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory without another shuffle.

    Each shard is a `shard=N` partition directory of Parquet files, with rows sorted by `slot`.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


@dataclass(frozen=True)
class _Bins:
    """Non-empty histogram bins between probe keys, in key order, with exact cumulative totals."""

    least_keys: np.ndarray
    greatest_keys: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray

    @classmethod
    def count(cls, sizes: DataFrame, probes: np.ndarray) -> _Bins:
        bin_lookup = _lookup_range(
            sizes.sparkSession, "key", probes, {"bin": np.arange(len(probes) + 1)}
        )
        bin_stats = (
            sizes.withColumn("bin", bin_lookup["bin"])
            .groupBy("bin")
            .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
        )
        _, min_keys, max_keys, *totals = (
            column.to_numpy() for column in bin_stats.toArrow().sort_by("bin")
        )
        return cls(
            min_keys,
            max_keys,
            *(np.concatenate([[0], np.cumsum(column)]) for column in totals),
        )


def _refine_bins(
    sizes: DataFrame, bins: _Bins, targets: np.ndarray, tolerance_bytes: np.ndarray
) -> tuple[_Bins, np.ndarray]:
    """Split bins until each target is within `tolerance_bytes` of an edge or in a single-key bin.

    Returns the refined bins and, for each target, the number of bins below its boundary.
    """
    while len(bins.least_keys):
        target_bins = np.searchsorted(bins.bytes_below, targets, side="right") - 1
        undershoot = targets - bins.bytes_below[target_bins]
        overshoot = bins.bytes_below[target_bins + 1] - targets
        can_split = bins.least_keys[target_bins] < bins.greatest_keys[target_bins]
        bins_to_split = np.unique(
            target_bins[
                (np.minimum(undershoot, overshoot) > tolerance_bytes) & can_split
            ]
        )
        if not len(bins_to_split):
            return bins, target_bins + (overshoot < undershoot)
        n_parts = min(PROBES_PER_BIN, MAX_PROBES // len(bins_to_split))
        key_bounds = np.column_stack([bins.least_keys, bins.greatest_keys])[
            bins_to_split
        ].tolist()
        new_probes = [
            high - (high - low) * i // n_parts
            for low, high in key_bounds
            for i in range(n_parts)
        ]
        edges = np.minimum(
            np.concatenate([target_bins, target_bins + 1]), len(bins.least_keys) - 1
        )
        bins = _Bins.count(sizes, np.union1d(bins.least_keys[edges], new_probes))
    return bins, np.zeros(len(targets), np.int64)


def _lookup_range(
    spark: SparkSession, key: str, splitters: np.ndarray, table: dict[str, np.ndarray]
) -> Column:
    """Return the `table` row for each key as a struct, indexed by the count of splitters <= key."""
    rows = pa.StructArray.from_arrays(list(table.values()), list(table))
    broadcast_lookup = spark.sparkContext.broadcast((splitters, rows))

    def search(keys: pa.Array) -> pa.Array:
        splitters, rows = broadcast_lookup.value
        return rows.take(np.searchsorted(splitters, keys.to_numpy(), side="right"))

    return F.arrow_udf(search, ", ".join(f"{name} long" for name in table))(key)
