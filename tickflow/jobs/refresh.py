"""The analytics job: refreshes the serving tables from recent lake data."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tickflow.config import DEFAULT_POLICY, RefreshPolicy
from tickflow.operators.analysis import enrich, serving_rows, stage_counts
from tickflow.operators.observations import filter_logged_as_of, filter_recent
from tickflow.schemas import SERVING_TABLES
from tickflow.session import run_concurrently
from tickflow.sources.store import ServingStore, ServingTable
from tickflow.sources.tables import ParquetTable
from tickflow.sources.workspace import Workspace

logger = logging.getLogger(__name__)

ALL_TABLES = tuple(spec.name for spec in SERVING_TABLES)


def read_recent(
    lake: ParquetTable, as_of: datetime, policy: RefreshPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Read the lookback window for a run at `as_of`, listing only the relevant date partitions."""
    ticks = lake.require().read_since(as_of - policy.lookback)
    return filter_recent(ticks.drop("event_date"), as_of, policy.lookback)


def refresh(
    lake: ParquetTable,
    store: ServingStore,
    as_of: datetime,
    policy: RefreshPolicy = DEFAULT_POLICY,
    tables: Collection[str] = ALL_TABLES,
    as_logged: bool = False,
) -> dict[str, int]:
    """Run the analytics once and return each stage's row count. Errors propagate to the caller.

    All writes are idempotent, so a partially failed run can be completed by rerunning it with the
    same `as_of`. If the lookback window is empty, nothing is written and the result is empty.

    Args:
        tables: The serving tables to write.
        as_logged: Ignore records logged after `as_of`, to reproduce a historical run.
    """
    ticks = read_recent(lake, as_of, policy)
    if as_logged:
        ticks = filter_logged_as_of(ticks, as_of)
    if ticks.isEmpty():
        logger.info("run %s: no recent ticks, nothing written", as_of.isoformat())
        return {}

    with Workspace(lake.spark, "refresh") as workspace:
        enriched_df = workspace.keep(enrich(ticks, as_of, policy))
        outputs = serving_rows(enriched_df, as_of, policy)

        def count_stages() -> dict[str, int]:
            return log_stage_counts(
                stage_counts(ticks, enriched_df, as_of, policy), as_of
            )

        def write(name: str) -> None:
            _write_serving_table(name, outputs[name], store[name], as_of, policy)

        writes = (partial(write, name) for name in tables)
        counts, *_ = run_concurrently(lake.spark, [count_stages, *writes])
    return counts


def _write_serving_table(
    name: str,
    df: DataFrame,
    table: ServingTable,
    as_of: datetime,
    policy: RefreshPolicy,
) -> None:
    if name == "latest":
        table.replace(df)
    elif name == "metadata":
        # Only this table can get duplicate keys in one run: two observations may share an event_id.
        table.insert_new(df, order=("event_time", "id"))
    else:
        table.insert_new(df, order=None, since=as_of - policy.lookback)


def log_stage_counts(counts: DataFrame, as_of: datetime) -> dict[str, int]:
    """Log the nine row counts from `stage_counts` and return them keyed by stage."""
    counts_by_stage = dict(counts.collect())
    for stage, n_rows in counts_by_stage.items():
        logger.info("run %s: %s has %d rows", as_of.isoformat(), stage, n_rows)
    return counts_by_stage
