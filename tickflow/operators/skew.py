"""Salted joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 1024
_SALT = "_lookup_salt"


def salt_column(*columns: Column | str, salts: int = SALTS) -> Column:
    """Return a deterministic salt in `[0, salts)` by hashing `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join `df` to `lookup`, which must be unique on `join_key`.

    Rows are salted on `spread_by`. Each lookup row is replicated only for the salts that occur with
    its key, so a rare key needs one copy and a hot key at most `SALTS`. `df` is read twice and
    should be materialized or cheap to recompute. Both sides may be large, so neither is broadcast.
    """
    salted = df.withColumn(_SALT, salt_column(spread_by))
    salted_lookup = (
        salted.select(join_key, _SALT).distinct().join(lookup.hint("merge"), join_key)
    )
    return salted.join(salted_lookup.hint("merge"), [join_key, _SALT], "left").drop(
        _SALT
    )
