"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of any characters except the six ASCII whitespace characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    """Split text into words. Splitting on a single character is faster than matching `WORD`."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def total(numbers: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def constant_array(values: Sequence[int]) -> Column:
    """Build an integer array as a single query plan literal; `lit` creates one per element."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), "array<int>")


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that don't collide with any column in `df`."""
    max_underscores = max(len(name) - len(name.lstrip("_")) for name in df.columns)
    return ["_" * (max_underscores + 1) + name for name in base_names]


def pack_passthrough_columns(docs: DataFrame) -> Column:
    """Pack all columns except `text` into an `others` struct to avoid temporary name collisions."""
    names = [
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    ]
    return F.struct(*names).cast(docs.select(names).schema.toNullable()).alias("others")


def unpack_passthrough_columns(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Map each column name in `docs`, in order, to its field in `others` or to the new `text`."""
    return {
        name: text if name == "text" else F.col("others")[name] for name in docs.columns
    }


def interleave(segments: Column, separators: Column) -> Column:
    """Concatenate `segments`, inserting the matching separator after each one except the last."""
    return F.array_join(
        F.zip_with(segments, separators, lambda seg, sep: F.concat_ws("", seg, sep)), ""
    )


def bounded_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `n_rows` rows, selected by row hash."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(n_rows)
