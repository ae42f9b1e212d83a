"""Tests for the publish, validation, backfill and lake maintenance jobs."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    at,
    list_data_files,
    create_df,
    message,
    rows_of,
    tick,
    make_topic_records,
    write_dataset,
)
from tickflow.jobs import maintenance
from tickflow.jobs.feed import publish, screen
from tickflow.jobs.rebuild import backfill_indicators
from tickflow.jobs.recovery import evolve_lake_schema
from tickflow.plans import lake as lake_plans
from tickflow.schemas import (
    BACKFILLED_METRICS,
    EVOLVED_MESSAGE_FIELDS,
    POLL_RESPONSES,
    RAW_TICKS,
    TICK_RECORDS,
)
from tickflow.sources.files import FileSystem
from tickflow.sources.tables import ConstraintError, CopyError, get_workspace_table

DAY = 86_400


@pytest.fixture
def lake(spark, workspace):
    """Create three date partitions and a null one, each with four files and every row duplicated."""
    table = get_workspace_table(workspace, RAW_TICKS)
    ticks = [
        tick(n, "a", None if n % 4 == 3 else n % 4 * DAY + n, n) for n in range(200)
    ]
    table.append(create_df(spark, RAW_TICKS, ticks * 2).repartition(4, "event_id"))
    return table


def test_screen_routes_each_record_to_clean_or_quarantine_exactly_once(spark, tmp_path):
    # The invalid payloads are synthetic.
    reject_reasons = {
        b"": "empty",
        b"\xff{": "malformed",
        message(7, id=None): "no_event_id",
        message(id=["a"]): "no_asset_id",
        message(event_time="today"): "bad_event_time",
        message(producer_time=5): "bad_producer_time",
        message(low_24h="1"): "bad_number",
    }
    payloads = [*reject_reasons, message("ok", producer_time=None, extra=1)]
    for batch in (payloads[:3], payloads, payloads):
        result = screen(
            create_df(spark, TICK_RECORDS, make_topic_records(batch)), str(tmp_path)
        )
    assert rows_of(result.quarantine.read(), "payload", "reason") == sorted(
        reject_reasons.items()
    )
    clean_rows = rows_of(result.clean.read(), "event_id", "event_time", "current_price")
    assert clean_rows == [("ok", at(0), 1.5)]


def test_backfill_is_idempotent(lake, new_table):
    metrics = new_table(BACKFILLED_METRICS)
    backfill_indicators(lake.read(), metrics)
    first_run_rows = rows_of(metrics.read())
    backfill_indicators(lake.read(), metrics)
    assert rows_of(metrics.read()) == first_run_rows and len(first_run_rows) == 150


def test_compaction_preserves_rows_and_skips_open_partitions(lake):
    rows = rows_of(lake.read())
    assert maintenance.compact(lake, before=date(2024, 1, 2)) == ["2024-01-01"]
    assert len(maintenance.compact(lake)) == 3
    assert maintenance.compact(lake) == []
    assert len(list_data_files(lake.path)) == 4 and rows_of(lake.read()) == rows


def test_compaction_splits_large_partition_into_multiple_files(lake):
    n_bytes = sum(
        path.stat().st_size for path in list_data_files(lake.folder_of("2024-01-01"))
    )
    maintenance.compact(lake, date(2024, 1, 2), target_bytes=n_bytes - 1)
    assert len(list_data_files(lake.folder_of("2024-01-01"))) == 2


def test_compaction_distributes_duplicate_rows_across_files(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(maintenance, "MAX_FILE_ROWS", 100)
    table = new_table(RAW_TICKS)
    table.append(create_df(spark, RAW_TICKS, [tick(0, "a", 0, 1)] * 200).repartition(4))
    maintenance.compact(table)
    assert (len(list_data_files(table.path)), table.count()) == (2, 200)


def test_compaction_uses_one_task_per_file_without_shuffle(lake, monkeypatch, capsys):
    original_fn = maintenance._one_task_per_file
    rows_by_task = []

    def spy(*args):
        partitioned_df = original_fn(*args)
        partitioned_df.explain()
        rows_by_task.extend(
            rows_of(partitioned_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return partitioned_df

    monkeypatch.setattr(maintenance, "_one_task_per_file", spy)
    maintenance.compact(lake)
    assert rows_by_task == [(100,)] * 4 and "Exchange" not in capsys.readouterr().out


def test_compaction_rebalances_skewed_files(spark, new_table, monkeypatch):
    monkeypatch.setattr(maintenance, "MAX_FILE_ROWS", 100)
    table = new_table(RAW_TICKS)
    for n_copies in (285, 1, 1, 1):
        table.append(
            create_df(spark, RAW_TICKS, [tick(0, "a", 0, 1)] * n_copies).coalesce(1)
        )
    maintenance.compact(table)
    stats = maintenance.file_inventory(table).first()
    assert (stats.n_files, stats.n_rows) == (3, 288) and stats.most_rows <= 100


def test_compaction_rewrites_partitions_in_batches(lake, monkeypatch):
    monkeypatch.setattr(maintenance, "DAYS_PER_REWRITE", 3)
    rows = rows_of(lake.read())
    assert len(maintenance.compact(lake)) == 4 and len(lake.replaced_folders()) == 2
    assert len(list_data_files(lake.path)) == 4 and rows_of(lake.read()) == rows


def test_write_parallelism_scales_with_lake_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake_plans, "ROWS_PER_WRITER", 10)
    data_dir = write_dataset(
        tmp_path, {"raw_ticks": [tick(n, "a", n, 1) for n in range(120)]}
    )
    summary = lake_plans.lake_compaction(spark, data_dir)
    assert rows_of(summary, "n_rows", "files_before", "files_after") == [(120, 12, 1)]


@pytest.mark.parametrize("n_renames", [0, 1, 2, 5])
def test_interrupted_compaction_recovers_without_data_loss(
    lake, monkeypatch, n_renames
):
    rows = rows_of(lake.read())
    original_rename = FileSystem.rename
    completed_renames = []

    def failing_rename(*args):
        if len(completed_renames) == n_renames:
            raise OSError("the application was killed")
        completed_renames.append(original_rename(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", failing_rename)
        maintenance.compact(lake)
    assert (lake.read().count() < len(rows)) == (n_renames % 2 == 1)
    maintenance.compact(lake)
    assert rows_of(lake.read()) == rows


def test_compaction_aborts_when_rewrite_loses_rows(lake, monkeypatch):
    files = list_data_files(lake.path)
    monkeypatch.setattr(
        maintenance, "_one_task_per_file", lambda ticks, _: ticks.limit(399)
    )
    with pytest.raises(CopyError):
        maintenance.compact(lake)
    assert list_data_files(lake.path) == files and lake.replaced_folders() == []


def test_schema_evolution_preserves_existing_files_and_reader_compatibility(
    spark, lake
):
    # The fields with mismatched types or casing are synthetic.
    payloads = [
        message("e-0", quote_unit="eur"),
        message("whole", quote_unit="usd", trace={"id": "t", "hops": [1, 2]}),
        message("whole", quote_unit="eur"),
        message("partly", Quote_Unit="usd", trace={"ID": "t", "hops": [1, "2", 2.5]}),
        message("no list", trace={"id": "t", "hops": 3}),
        message("no object", trace=[1]),
    ]
    files = list_data_files(lake.path)
    records = create_df(spark, TICK_RECORDS, make_topic_records(payloads))
    for _ in range(2):
        evolved_lake = evolve_lake_schema(records, lake, EVOLVED_MESSAGE_FIELDS)
    assert files < list_data_files(lake.path) and lake.create().count() == 404
    maintenance.compact(lake)
    evolved_df = evolved_lake.read().filter(
        "quote_unit IS NOT NULL OR trace IS NOT NULL"
    )
    assert rows_of(evolved_df, "event_id", "quote_unit", "trace") == [
        ("no list", None, {"id": "t", "hops": None}),
        ("partly", None, {"id": None, "hops": [1, None, None]}),
        ("whole", "usd", {"id": "t", "hops": [1, 2]}),
    ]


@pytest.mark.parametrize(
    "instead", ["note string", "symbol int", "symbol string, SYMBOL string"]
)
def test_schema_evolution_rejects_dropped_retyped_or_duplicate_columns(lake, instead):
    other_fields = [field for field in RAW_TICKS.schema if field.name != "symbol"]
    with pytest.raises(ConstraintError):
        lake.evolve(StructType([*other_fields, *StructType.fromDDL(instead)]))


def test_retention_drops_only_expired_partitions(lake, workspace):
    expired_dir = lake.folder_of("2024-01-01")
    retained_files = list_data_files(lake.path) - list_data_files(expired_dir)
    retention_args = (date(2024, 1, 4), timedelta(days=2))
    assert maintenance.drop_expired_partitions(lake, *retention_args, workspace) == [
        expired_dir
    ]
    assert maintenance.drop_expired_partitions(lake, *retention_args, workspace) == []
    assert list_data_files(lake.path) == retained_files
