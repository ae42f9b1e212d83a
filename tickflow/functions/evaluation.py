"""Helpers that prevent Spark from re-evaluating expensive expressions on each reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expression into downstream filters."""
    return F.explode(F.array(expr))
