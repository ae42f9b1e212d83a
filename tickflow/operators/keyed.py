"""Key-based deduplication, inserts, upserts and primary key validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def has_key(keys: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def joinable(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null join keys from an input shared by several branches of a query plan.

    A join would add this filter to only one branch. The branches would then differ, and Spark
    would recompute the input for each instead of reusing its shuffle exchanges.
    """
    return df.filter(has_key(keys))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Column names in `order` sort ascending, nulls last.

    Spark also applies the limit before the shuffle, so each task emits at most `n` rows per key,
    even for heavily skewed keys.
    """
    sort_cols = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per non-null key, sorted by `order` and then the remaining columns."""
    remaining_cols = [name for name in df.columns if name not in (*keys, *order)]
    return first_per_key(
        df.filter(has_key(keys)), keys, [*order, *remaining_cols] or keys
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `existing`, for a first-write-wins insert."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti").select(
        incoming.columns
    )


def merge_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert `updates` into `target`, replacing matched rows entirely. Null keys never match.

    Args:
        replaced: Keys of the target rows to replace, if already known.
    """
    return filter_new_rows(
        target, updates if replaced is None else replaced, keys
    ).unionByName(updates)


def get_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str = "processing_time",
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, with `n_runs` counting its distinct `version_col` values."""
    per_run = first_per_key(
        df.filter(has_key(keys)), [*keys, version_col], tiebreakers or keys
    )
    with_run_counts = per_run.withColumn(
        "n_runs", F.count(version_col).over(Window.partitionBy(*keys))
    )
    return first_per_key(with_run_counts, keys, [F.desc_nulls_last(version_col)])


def find_primary_key_violations(
    df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Return primary key violations, one row per key and violation type.

    The types are `null_<column>`, `duplicate_key` and, if `existing` is given, `already_stored`.
    `n_rows` is the key's row count and `n_versions` is its distinct row count.
    """
    key_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions"))
    )
    checks = {f"null_{key}": F.col(key).isNull() for key in keys}
    checks["duplicate_key"] = has_key(keys) & (F.col("n_rows") > 1)
    if existing is not None:
        key_counts = key_counts.join(
            existing.select(*keys, F.lit(True).alias("_stored")), list(keys), "left"
        )
        checks["already_stored"] = F.col("_stored")
    reasons = F.array(
        *(F.when(condition, reason) for reason, condition in checks.items())
    )
    violations = key_counts.select(
        F.explode(reasons).alias("violation"), *keys, "n_rows", "n_versions"
    )
    return violations.filter(F.col("violation").isNotNull())
