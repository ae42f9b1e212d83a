"""Parquet tables, partitioned by day or hour, with writes that are safe to retry.

Tables are plain directories that any Parquet reader can open. Spark's commit protocol makes a write
visible only after all its tasks have succeeded, so a lost executor leaves no partial output. There
is no transaction log: each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.functions.times import event_date, format_utc_hour
from tickflow.operators.key_filter import build_bloom_filter, split_by_bloom_filter
from tickflow.operators.keyed import (
    find_primary_key_violations,
    merge_rows,
    filter_new_rows,
    deduplicate_by_key,
)
from tickflow.schemas import TableSpec
from tickflow.session import configure_session
from tickflow.sources.files import FileSystem
from tickflow.sources.key_index import KeyIndex
from tickflow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# A partition's ISO date or hour, or None for the null partition. In bucketed tables, each
# bucket of a day is its own partition, such as `2025-01-31/key_bucket=7`.
Partition = str | None
Transform = Callable[[DataFrame], DataFrame]

BUCKET = "key_bucket"

_UNDATED = "__HIVE_DEFAULT_PARTITION__"
_DEFINITION = "_definition.json"
_KEY_INDEX = "_key_index"
_REPLACED = "_replaced"

# Staging directories, created by Spark or by `rewrite`, for partitions not yet swapped in.
# Both kinds are marked complete before any existing partition is modified.
_REWRITTEN = "_rewritten"
_WAITING = f"{{.spark-staging,{_REWRITTEN}}}-*"
_COMPLETE = "_SUCCESS"
_RESTORED = "_RESTORED"


class ConstraintError(ValueError):
    """Raised when rows or a table directory conflict with the table's schema or primary key."""


class CopyError(RuntimeError):
    """Raised when a copy's row counts don't match those of its source partitions."""


def is_before(partition: Partition, day: date) -> bool:
    """Return whether a partition predates `day`. Years after 9999 have a leading plus sign."""
    return (
        partition is not None
        and not partition.startswith("+")
        and partition < day.isoformat()
    )


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    nulls = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema
    )
    return spark.range(1).selectExpr(*nulls).limit(0)


class ParquetTable:
    """A table stored in one directory. Unpartitioned tables use a single `part=all` partition."""

    WHOLE = "all"

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self.spec = spec
        self.files = FileSystem(spark, self.path)
        self._column = spec.partition_column or "part"

    def create(self) -> ParquetTable:
        """Create the table if missing. An existing one may differ only by having extra columns."""
        if not self.files.exists(f"{self.path}/{_DEFINITION}"):
            self.files.write_text(
                f"{self.path}/{_DEFINITION}", json.dumps(self._declared())
            )
        elif not _extends_definition(self.definition(), self._declared()):
            raise ConstraintError(
                f"{self.path} holds {self.definition()}, not {self.spec.name}"
            )
        return self

    def evolve(self, schema: StructType) -> ParquetTable:
        """Add columns and return the evolved table. New columns read as null in existing files.

        Raises `ConstraintError` if the schema drops or duplicates a column, or changes its type.
        """
        evolved = ParquetTable(self.spark, self.path, replace(self.spec, schema=schema))
        stored = self.require().create().definition()
        has_duplicate_columns = len({name.lower() for name in schema.names}) < len(
            schema
        )
        if has_duplicate_columns or not _extends_definition(
            evolved._declared(), stored
        ):
            raise ConstraintError(
                f"{schema.simpleString()} doesn't extend {stored['columns']}"
            )
        self.files.write_text(
            f"{self.path}/{_DEFINITION}", json.dumps(evolved._declared())
        )
        return evolved

    def as_stored(self) -> ParquetTable:
        """Return the table with its stored schema, including columns added by `evolve`."""
        if not self.files.exists(f"{self.path}/{_DEFINITION}"):
            return self
        columns = self.create().definition()["columns"].items()
        schema = StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
        )
        return ParquetTable(self.spark, self.path, replace(self.spec, schema=schema))

    def require(self) -> ParquetTable:
        """Raise if the table directory is missing, so a mistyped path doesn't read as empty."""
        if not self.files.exists(self.path):
            raise FileNotFoundError(
                f"there is no table {self.spec.name} at {self.path}"
            )
        return self

    def definition(self) -> dict:
        """Return the stored table definition: `columns`, `keys` and partitioning."""
        return json.loads(self.files.read_text(f"{self.path}/{_DEFINITION}"))

    def partitions(self) -> list[Partition]:
        """List the existing partitions."""
        names = self.files.names(self.path, f"{self._column}=*")
        if self.spec.n_buckets:
            buckets = {
                day: self.files.names(f"{self.path}/{day}", f"{BUCKET}=*")
                for day in names
            }
            names = [f"{day}/{bucket}" for day in names for bucket in buckets[day]]
        values = (name.removeprefix(f"{self._column}=") for name in names)
        return [None if value == _UNDATED else value for value in values]

    def folder_of(self, partition: Partition) -> str:
        """Return a partition's directory path."""
        return f"{self.path}/{self._column}={partition or _UNDATED}"

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        reader = self.spark.read.schema(self.spec.schema)
        if partitions is None:
            paths = [self.path]
        else:
            paths = [self.folder_of(partition) for partition in partitions]
            reader = reader.option("basePath", self.path)
        existing_paths = [path for path in paths if self.files.exists(path)]
        if not existing_paths:
            return create_empty_df(self.spark, self.spec)
        return reader.parquet(*existing_paths).select(self.spec.columns)

    def read_since(self, since: datetime) -> DataFrame:
        """Read partitions from the UTC date of `since` on, or all of an unpartitioned export."""
        partitions = self.partitions()
        day = since.astimezone(UTC).date()
        recent = [p for p in partitions if p is not None and not is_before(p, day)]
        return self.read(recent if partitions else None)

    def count(self, since: datetime | None = None) -> int:
        """Count all rows, or only those at or after `since`."""
        return (self.read() if since is None else self._rows_since(since)).count()

    def count_by_partition(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of `df` per table partition. Only the counts are collected."""
        return dict(df.groupBy(self._place()).count().collect())

    def append(self, df: DataFrame) -> None:
        """Append rows without checking their keys. Indexed tables evaluate `df` twice."""
        self._index_keys(df)
        self._writer(df).mode("append").parquet(self.path)

    def load(self, df: DataFrame) -> None:
        """Append all rows, or write none and raise `ConstraintError` on a primary key violation."""
        keys = self.spec.keys
        if keys:
            existing = None if self._is_new() else self.read()
            violation = find_primary_key_violations(
                df.select(*keys), keys, existing
            ).first()
            if violation is not None:
                raise ConstraintError(f"{self.spec.name} refuses the load: {violation}")
        self.append(df)

    def insert_new(
        self,
        df: DataFrame,
        order: Sequence[str] | None = (),
        since: datetime | None = None,
    ) -> None:
        """Insert one row for each key that isn't in the table yet. Existing rows never change.

        `df` may be evaluated twice, so it should be cheap to compute.

        Args:
            order: Sort columns for deduplication. The first row per key in ascending order is
                kept, and rows with a null key are dropped. Pass None to skip this step and its
                shuffle if the keys are guaranteed to be unique and non-null.
            since: Lower time bound for the key lookup. The caller guarantees that no earlier row
                in the table shares a key with `df`.
        """
        keys = self.spec.keys
        deduped = df if order is None else deduplicate_by_key(df, keys, order)
        self.append(
            deduped
            if self._is_new()
            else filter_new_rows(deduped, self._rivals(df, since), keys)
        )

    def merge(
        self,
        updates: DataFrame,
        combine: Transform | None = None,
        audit: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Upsert rows by key. `updates` must have at most one row per key.

        Only partitions that may contain an updated key are rewritten, including the old partition
        of a row that moves. The remaining updates are appended, and empty input writes nothing.
        In an indexed table, rows that the index rules out as matches bypass the joins.

        Args:
            combine: Reduces a key's existing row and its update to one row. By default, the
                update replaces the entire row. Requires a key that includes the time column.
            audit: Called with the matched existing rows and the updates before the table changes.
        """
        keys = list(self.spec.keys)
        self.restore_interrupted()
        if audit is None and self._is_new() and not self.spec.is_indexed:
            self.append(updates)
            return
        with Workspace(self.spark, "merge") as scratch:
            updates = scratch.keep(updates)
            target_partitions = set(self.count_by_partition(updates))
            if not target_partitions:
                return
            index_entries = self._index_entries(updates, scratch)
            rewrite_partitions = self._holders(
                updates, target_partitions, index_entries
            )
            existing, needs_rewrite = self.read(rewrite_partitions), self._lies_in(
                rewrite_partitions
            )
            candidate_updates, unmatched = updates, create_empty_df(
                self.spark, self.spec
            )
            if index_entries is not None:
                bloom_filter = build_bloom_filter(index_entries)
                existing, unmatched = split_by_bloom_filter(
                    existing, keys, bloom_filter
                )
                candidate_updates, _ = split_by_bloom_filter(
                    updates, keys, bloom_filter
                )
            matched = existing.join(candidate_updates, keys, "semi")
            if audit is not None:
                audit(matched, updates)
            self._index_keys(updates)
            # Append before overwriting, so a failure can't lose a row that changes partition.
            if target_partitions - rewrite_partitions:
                self._writer(updates.filter(~needs_rewrite)).parquet(
                    self.path, "append"
                )
            if rewrite_partitions:
                changed = updates.filter(needs_rewrite)
                if combine is not None:
                    changed = combine(changed.unionByName(matched))
                merged = merge_rows(existing, changed, keys, replaced=candidate_updates)
                self._overwrite(merged.unionByName(unmatched), rewrite_partitions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`. Old rows remain until the new ones are written."""
        self.restore_interrupted()
        self._index_keys(df)
        self._overwrite(df, self.partitions())

    def rewrite(
        self, partitions: Collection[Partition], apply_layout: Transform
    ) -> None:
        """Rewrite partitions with a new file layout in a single write, validating row counts.

        New files are written to a staging directory and swapped in by renaming directories, only if
        every partition's row count is unchanged. Old files are retained; see `replaced_folders`.
        """
        staging = Workspace(self.spark, _REWRITTEN, parent=self.path)
        original = self.read(partitions)
        staged = ParquetTable(self.spark, staging.root, self.spec)
        with ExitStack() as cleanup_on_failure:
            cleanup_on_failure.enter_context(staging)
            marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
            self._writer(apply_layout(original)).option(marker_option, False).parquet(
                staged.path
            )
            source_counts, staged_counts = map(
                self.count_by_partition, (original, staged.read(partitions))
            )
            if source_counts != staged_counts:
                raise CopyError(
                    f"{self.path} holds {source_counts} rows but its copy {staged_counts}"
                )
            self.files.write_text(staging.path(_COMPLETE), "")
            cleanup_on_failure.pop_all()
        rewrite_id = staging.root.rpartition("-")[2]
        backup = ParquetTable(
            self.spark, f"{self.path}/{_REPLACED}/{rewrite_id}", self.spec
        )
        for partition in staged_counts:
            self.files.rename(self.folder_of(partition), backup.folder_of(partition))
            self.files.rename(staged.folder_of(partition), self.folder_of(partition))
        staging.remove(staging.root)

    def replaced_folders(self) -> list[str]:
        """List the directories of files superseded by rewrites. These are no longer read."""
        backup_dir = f"{self.path}/{_REPLACED}"
        return [f"{backup_dir}/{name}" for name in self.files.names(backup_dir)]

    def restore_interrupted(self) -> None:
        """Recover rows that are missing because a write failed while swapping partitions."""
        for name in self.files.names(self.path, _WAITING):
            staged = ParquetTable(self.spark, f"{self.path}/{name}", self.spec)
            markers = self.files.names(staged.path, "_*")
            if _COMPLETE in markers and _RESTORED not in markers:
                pending = staged.partitions()
                if self.spec.keys:
                    self.insert_new(staged.read(pending))
                else:
                    self.append(staged.read(pending).exceptAll(self.read(pending)))
                self.files.write_text(f"{staged.path}/{_RESTORED}", "")
                logger.warning(
                    "restored from %s, which is no longer needed", staged.path
                )

    def _overwrite(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite the given partitions with `df`, which may be derived from this table.

        Spark writes all rows to a staging directory and then swaps the partitions in. If the
        application crashes in between, `restore_interrupted` recovers the pending partitions.
        """
        paths = [self.folder_of(partition) for partition in partitions]
        old_files = {path: self.files.any_data_file(path) for path in paths}
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for path, old_file in old_files.items():
            if old_file is not None and self.files.exists(old_file):
                empty_df = create_empty_df(self.spark, self.spec).drop(self._column)
                empty_df.write.mode("overwrite").parquet(path)

    def _is_new(self) -> bool:
        return not self.files.has_match(self.path, f"{self._column}=*")

    def _declared(self) -> dict:
        columns = {
            field.name: field.dataType.simpleString() for field in self.spec.schema
        }
        layout = self._column + (
            f", {self.spec.n_buckets} buckets" if self.spec.n_buckets else ""
        )
        return {
            "columns": columns,
            "keys": list(self.spec.keys),
            "partitioned_by": layout,
        }

    def _rivals(self, df: DataFrame, since: datetime | None) -> DataFrame:
        """Return a superset of the existing rows that share a key with `df`.

        If the key includes the time column or the table is indexed, the scan is pruned to a few
        partitions and a short time range, regardless of how much history the table has.
        """
        if since is not None:
            return self._rows_since(since)
        if self.spec.key_fixes_partition:
            time_ranges = _collect_partition_time_ranges([self._located(df)])
        elif self.spec.is_indexed:
            time_ranges = _collect_partition_time_ranges(self._index().matches(df))
        else:
            return self.read()
        existing = self.read({partition for partition, _, _ in time_ranges})
        times = [time for _, *min_max in time_ranges for time in min_max]
        if not times or None in times:
            return existing
        bounds = (F.timestamp_micros(F.lit(agg_fn(times))) for agg_fn in (min, max))
        return existing.filter(F.col(self.spec.time_column).between(*bounds))

    def _index_entries(
        self, updates: DataFrame, scratch: Workspace
    ) -> DataFrame | None:
        """Return index entries matching non-empty `updates`, or None if the table has no index."""
        if not self.spec.is_indexed:
            return None
        matches = map(scratch.keep, self._index().matches(updates))
        return reduce(lambda acc, entries: acc.union(entries), matches)

    def _holders(
        self,
        updates: DataFrame,
        target_partitions: set[Partition],
        index_entries: DataFrame | None,
    ) -> set[Partition]:
        """Return the existing partitions that may contain a key from `updates`."""
        if self.spec.key_fixes_partition:
            candidates = target_partitions
        elif index_entries is not None:
            candidates = {
                partition
                for partition, _, _ in _collect_partition_time_ranges([index_entries])
            }
        else:
            candidates = self.count_by_partition(
                self.read().join(updates, list(self.spec.keys), "semi")
            )
        return {
            partition
            for partition in candidates
            if self.files.exists(self.folder_of(partition))
        }

    def _index(self) -> KeyIndex:
        index = KeyIndex(self.spark, f"{self.path}/{_KEY_INDEX}", self.spec.keys)
        if not index.exists():
            index.build(None if self._is_new() else self._located(self.read()))
        return index

    def _index_keys(self, df: DataFrame) -> None:
        if self.spec.is_indexed:
            self._index().add(self._located(df))

    def _rows_since(self, since: datetime) -> DataFrame:
        return self.read_since(since).filter(F.col(self.spec.time_column) >= since)

    def _located(self, df: DataFrame) -> DataFrame:
        """Select each row's key, partition (`place`) and `time` (null without a time column)."""
        time = F.col(self.spec.time_column) if self.spec.time_column else F.lit(None)
        return df.select(
            *self.spec.keys, self._place(), time.cast("timestamp").alias("time")
        )

    def _folder_values(self) -> dict[str, Column]:
        """Return the partition column expressions: the day or hour, plus the bucket if bucketed."""
        spec = self.spec
        if spec.partition_column is None:
            period = F.lit(self.WHOLE)
        elif spec.time_column is None:
            period = F.col(spec.partition_column)
        else:
            period = (
                format_utc_hour(spec.time_column)
                if spec.is_hourly
                else event_date(spec.time_column)
            )
        bucket = (
            {BUCKET: F.pmod(F.xxhash64(*spec.keys), spec.n_buckets)}
            if spec.n_buckets
            else {}
        )
        return {self._column: period, **bucket}

    def _place(self) -> Column:
        """Return an expression for the `Partition` that a row belongs to."""
        period, *bucket = (
            value.cast("string") for value in self._folder_values().values()
        )
        if bucket:
            period = F.concat_ws(
                f"/{BUCKET}=", F.coalesce(period, F.lit(_UNDATED)), *bucket
            )
        return period.alias("place")

    def _lies_in(self, partitions: Collection[Partition]) -> Column:
        name = F.coalesce(self._place(), F.lit(_UNDATED))
        return name.isin([partition or _UNDATED for partition in partitions])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_cols = self._folder_values()
        output = (
            df.select(self.spec.columns)
            .to(self.spec.schema)
            .withColumns(partition_cols)
        )
        if self.spec.is_hourly or self.spec.n_buckets:
            # Rebalance to avoid one file per task in every partition. Spark splits large ones.
            output = output.hint("rebalance", *partition_cols)
        if self.spec.sort_by:
            output = output.sortWithinPartitions(*partition_cols, *self.spec.sort_by)
        return output.write.partitionBy(*partition_cols)


def _collect_partition_time_ranges(
    dfs: Iterable[DataFrame],
) -> list[tuple[Partition, int | None, int | None]]:
    """Collect each DataFrame's min and max `time` per partition (`place`), in microseconds."""
    bounds = [F.unix_micros(agg_fn("time")) for agg_fn in (F.min, F.max)]
    return [row for df in dfs for row in df.groupBy("place").agg(*bounds).collect()]


def _extends_definition(candidate: dict, base: dict) -> bool:
    """Return whether the `candidate` table definition matches `base`, allowing extra columns."""
    has_columns = candidate["columns"].items() >= base["columns"].items()
    return has_columns and candidate | {"columns": base["columns"]} == base


def get_workspace_table(workspace: Workspace, spec: TableSpec) -> ParquetTable:
    """Return the table in the workspace subdirectory named after the spec."""
    return ParquetTable(workspace.spark, workspace.path(spec.name), spec)
