"""Freshness categories and alert levels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.config import FRESH_SEC, LATE_SEC


def freshness(
    lateness: Column, fresh_sec: int = FRESH_SEC, late_sec: int = LATE_SEC
) -> Column:
    """Classify as `fresh`, `late` or `too_late`. Bounds are inclusive; null is `too_late`."""
    return (
        F.when(lateness <= fresh_sec, "fresh")
        .when(lateness <= late_sec, "late")
        .otherwise("too_late")
    )


def threshold_level(value: Column, thresholds: Iterable[tuple[float, str]]) -> Column:
    """Return the level of the highest threshold reached, else `green`; null for a null value."""
    level = F.when(value.isNull(), F.lit(None))
    for threshold, name in sorted(thresholds, reverse=True):
        level = level.when(value >= threshold, name)
    return level.otherwise("green")
