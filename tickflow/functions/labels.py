"""Column expressions for the labels of a monitoring sample."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(name: str) -> Column:
    """Return a label's value, or null if it is missing."""
    return F.try_element_at("labels", F.lit(name))


def label_matches(name: str, pattern: str) -> Column:
    """Return whether a label's value fully matches a regular expression."""
    return label(name).rlike(rf"(?s)\A(?:{pattern})\z")


def label_set() -> Column:
    """Return the non-null labels sorted by key. Unlike a map, this works as a grouping key."""
    return F.sort_array(
        F.map_entries(F.map_filter("labels", lambda _, value: value.isNotNull()))
    )


def series_name() -> Column:
    """Format the label set as `key=value,key=value`."""
    pairs = F.transform(
        label_set(), lambda pair: F.concat_ws("=", pair["key"], pair["value"])
    )
    return F.array_join(pairs, ",")
