"""Price arithmetic and statistics that return null instead of raising on undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")


def is_finite(col_name: str) -> Column:
    """Return whether a value is finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return (F.col(col_name) > -_INFINITY) & (F.col(col_name) < _INFINITY)


def is_positive_finite(col_name: str) -> Column:
    """Return whether a value is finite and greater than zero."""
    return (F.col(col_name) > 0) & (F.col(col_name) < _INFINITY)


def pct_change(current: Column, base: Column, digits: int | None = 2) -> Column:
    """Return the percent change from `base`, rounded half away from zero; null for a zero base."""
    change = F.try_divide(current - base, base) * 100
    return change if digits is None else F.round(change, digits)


def has_multiple_values(col_name: str) -> Column:
    """Aggregate: whether a column is non-constant. Variance can exceed 0 from rounding alone."""
    return F.min(col_name) < F.max(col_name)


def correlation(x: str, y: str) -> Column:
    """Aggregate: the Pearson correlation, or null if either column is constant."""
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_multiple_values(x) & has_multiple_values(y), pearson)


def slope(y: str, x: str) -> Column:
    """Aggregate: the least-squares slope of `y` on `x`, or null if `x` is constant."""
    ols_slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when(
        has_multiple_values(x), F.when(has_multiple_values(y), ols_slope).otherwise(0.0)
    )
