"""Tests for Parquet tables, workspaces, the catalog and topics."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    at,
    list_data_files,
    create_df,
    message,
    rows_of,
    tick,
    unreadable,
)
from tickflow.operators.records import decode_records
from tickflow.schemas import BRONZE, EVENTS, LATEST, METADATA, METRICS, TICK_RECORDS
from tickflow.sources import key_index
from tickflow.sources.catalog import register_table
from tickflow.sources.store import ParquetStore
from tickflow.sources.tables import ConstraintError, ParquetTable
from tickflow.sources.workspace import Workspace, get_shared_dir
from tickflow.streaming.prices import CANDLES, combine_candles

DAY = 86_400


def events(spark, *rows):
    records = [
        {"id": asset, "event_time": at(sec), "price": price}
        for asset, sec, price in rows
    ]
    return create_df(spark, EVENTS, records)


@pytest.mark.parametrize("bad_row", [(None, 1, 1), ("new", 1, 2), ("stored", 0, 2)])
def test_load_inserts_nothing_on_key_constraint_violation(spark, new_table, bad_row):
    table = new_table(EVENTS)
    table.load(events(spark, ("stored", 0, 1)))
    with pytest.raises(ConstraintError):
        table.load(events(spark, ("new", 1, 1), bad_row))
    assert rows_of(table.read(), "id") == [("stored",)]


def test_create_rejects_path_with_different_table_spec(spark, new_table):
    with pytest.raises(ConstraintError):
        ParquetTable(spark, new_table(EVENTS).path, METRICS).create()


def test_merge_moves_rows_across_partitions_without_rewriting_others(spark, new_table):
    bronze = new_table(BRONZE)
    existing_rows = [
        tick(n, "a", seconds, n) for n, seconds in enumerate([0, DAY, None, None], 1)
    ]
    bronze.append(create_df(spark, BRONZE, existing_rows))
    unaffected_files = list_data_files(bronze.folder_of("2024-01-02"))
    updates_df = create_df(
        spark, BRONZE, [tick(1, "a", None, None), tick(3, "a", 2 * DAY, 30)]
    )
    for _ in range(2):
        bronze.merge(updates_df)
        assert rows_of(bronze.read(), "event_id", "event_time", "current_price") == [
            ("e-1", None, None),
            ("e-2", at(DAY), 2),
            ("e-3", at(2 * DAY), 30),
            ("e-4", None, 4),
        ]
    assert list_data_files(bronze.folder_of("2024-01-02")) == unaffected_files


def test_single_row_upsert_rewrites_only_one_file(spark, new_table):
    bronze = new_table(BRONZE)
    bronze.append(create_df(spark, BRONZE, [tick(i, "a", i, 1) for i in range(400)]))
    files = list_data_files(bronze.folder_of("2024-01-01"))
    bronze.merge(create_df(spark, BRONZE, [tick(7, "a", 7, 2)]))
    assert (len(files), len(files - list_data_files(bronze.path))) == (16, 1)
    assert rows_of(bronze.read().groupBy("current_price").count()) == [(1, 399), (2, 1)]


def create_metadata_df(spark, day, event_ids):
    return create_df(
        spark, METADATA, [(str(event_id), at(day * DAY)) for event_id in event_ids]
    )


def test_key_index_finds_old_keys_without_reading_unrelated_partitions(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(key_index, "MAX_RECENT_FILES", 2)
    monkeypatch.setattr(key_index, "KEYS_PER_LOOKUP", 8)
    metadata = new_table(METADATA)
    unindexed_table = ParquetTable(
        spark, metadata.path, replace(METADATA, is_indexed=False)
    )
    unindexed_table.append(create_metadata_df(spark, 0, range(10)))
    for day in range(1, 5):
        metadata.insert_new(
            create_metadata_df(spark, day, range(10 * day, 10 * day + 10))
        )
    with unreadable(*map(metadata.folder_of, ["2024-01-03", "2024-01-04"])):
        metadata.insert_new(create_metadata_df(spark, 5, [*range(20), *range(40, 55)]))
    assert rows_of(metadata.read(), "event_id") == sorted((str(i),) for i in range(55))


def test_key_index_lookup_does_not_shuffle_stored_keys(spark, tmp_path, capsys):
    index = key_index.KeyIndex(spark, str(tmp_path), ["event_id"])
    index.build(None)
    next(index.matches(create_metadata_df(spark, 0, range(5)))).explain()
    index_scan_plan = capsys.readouterr().out.partition("BroadcastExchange")[0]
    assert "FileScan" in index_scan_plan and "Exchange" not in index_scan_plan


def test_late_tick_rewrites_only_its_hourly_candle_partition(spark, new_table):
    def create_candles_df(*ticks):
        rows = [
            ("a", at(sec // 60 * 60), *[price] * 4, at(sec), at(sec))
            for sec, price in ticks
        ]
        return create_df(spark, CANDLES, rows)

    table = new_table(CANDLES)
    table.merge(create_candles_df((30, 2), (3600, 5)), combine_candles)
    unaffected_files = list_data_files(table.folder_of("2024-01-01T01"))
    table.merge(create_candles_df((10, 3)), combine_candles)
    assert rows_of(table.read(), "open_price", "close_price") == [(3, 2), (5, 5)]
    assert (
        unaffected_files
        and list_data_files(table.folder_of("2024-01-01T01")) == unaffected_files
    )


def test_empty_merge_writes_nothing(spark, new_table):
    bronze = new_table(BRONZE)
    bronze.append(create_df(spark, BRONZE, [tick(1, "a", 0, 1)]))
    files = list_data_files(bronze.path)
    bronze.merge(create_df(spark, BRONZE, []))
    assert list_data_files(bronze.path) == files


def test_staged_partition_is_restored_once_after_interrupted_overwrite(
    spark, new_table
):
    bronze = new_table(BRONZE)
    bronze.append(create_df(spark, BRONZE, [tick(1, "a", 0, 1)]))
    # Simulate a crash between dropping the second day's partition and committing its replacement.
    staging = ParquetTable(spark, f"{bronze.path}/.spark-staging-1", BRONZE)
    staging.append(create_df(spark, BRONZE, [tick(2, "a", DAY, 2)]))
    bronze.merge(create_df(spark, BRONZE, [tick(3, "a", 0, 3)]))
    assert rows_of(bronze.read(), "event_id") == [("e-1",), ("e-2",), ("e-3",)]
    bronze.replace(create_df(spark, BRONZE, []))
    bronze.restore_interrupted()
    assert bronze.read().isEmpty()


def test_staging_is_truncated_only_after_successful_insert(
    spark, tmp_path, monkeypatch
):
    store = ParquetStore(spark, str(tmp_path)).create()
    store["events_staging"].append(
        events(spark, ("a", 0, 1), ("a", 0, 1), (None, 0, 2))
    )

    def fail_insert(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "insert_new", fail_insert)
        store.promote("events")
    assert store["events_staging"].read().count() == 3
    store.promote("events")
    assert store["events_staging"].read().isEmpty()
    assert rows_of(store["events"].read(), "id", "price") == [("a", 1)]
    assert rows_of(store.rejected("events").read(), "id", "price") == [(None, 2)]


def test_workspace_uses_shared_dir_and_removes_only_its_own_paths(spark, tmp_path):
    with Workspace(spark, "job") as workspace:
        assert workspace.root.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert workspace.keep(spark.range(3)).count() == 3
        for external_path in (
            str(tmp_path),
            f"{workspace.root}/..",
            f"{workspace.root}-other",
        ):
            with pytest.raises(ValueError):
                workspace.remove(external_path)
    assert not Path(workspace.root).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("spec", [EVENTS, LATEST], ids=lambda spec: spec.name)
def test_registered_table_can_be_queried_with_sql(spark, new_table, spec):
    table = new_table(spec)
    table.append(
        create_df(spark, spec, [{"id": "a", "event_time": at(0), "price": 2.0}])
    )
    for _ in range(2):
        catalog_table = register_table(table, f"registered_{spec.name}")
    assert rows_of(spark.sql(f"SELECT id, price FROM {catalog_table.name}")) == [
        ("a", 2)
    ]
    assert catalog_table.read().columns == spec.columns


def test_decodes_kafka_rows_into_topic_records(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records_df = decode_records(
        create_df(spark, schema, [(None, message(), 2, 2**40, at(0))])
    )
    assert records_df.schema == TICK_RECORDS.schema
    assert rows_of(records_df) == [(2, 2**40, at(0), message())]
