"""End-to-end tests of the CLI commands, run in deployment order."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_matches_sql, list_data_files
from tickflow.cli import main
from tickflow.jobs.flow import get_latest_leaderboards
from tickflow.plans import feed_sql, serving_sql
from tickflow.plans.defaults import POLLS_END
from tickflow.sources.dataset import table_path
from tickflow.sources.store import ParquetStore


@pytest.fixture
def run(spark, tmp_path, sample_data):
    placeholders = {
        "dir": tmp_path,
        "data": sample_data,
        "responses": table_path(sample_data, "poll_responses"),
        "clock": POLLS_END.isoformat(),
    }
    return lambda command: main(
        [arg.format(**placeholders) for arg in command.split()], spark
    )


def test_pipeline_runs_from_responses_to_leaderboards(
    spark, run, tmp_path, sample_data, capsys
):
    common_args = "--lake {dir}/lake --store {dir}/store --clock {clock}"
    run(
        "publish --responses {responses} --topic {dir}/topic --failure-log {dir}/failures"
    )
    run("screen --topic {dir}/topic --output {dir}/screened")
    run(
        "bronze --topic {dir}/topic --output {dir}/bronze --checkpoint {dir}/at-bronze --once"
    )
    run(
        "ingest --topic {dir}/topic --lake {dir}/lake --checkpoint {dir}/at-ingest --once"
        " --batch-log {dir}/batches --progress-log {dir}/progress"
    )
    run(
        "live gauges --input {dir}/progress --output {dir}/gauges --checkpoint {dir}/at --once"
    )
    run(
        "live candles --input {dir}/lake --output {dir}/candles --checkpoint {dir}/at-live --once"
    )
    run(
        "widen --topic {dir}/topic --lake {dir}/lake --fields struct<quote_unit:string>"
    )
    run("reconcile --topic {dir}/topic --lake {dir}/lake")
    run("compact --lake {dir}/lake")
    run("setup --store {dir}/store")
    run(f"refresh {common_args}")
    run(f"scheduled-run {common_args} --run-log {{dir}}/runs")
    run(f"repair {common_args} --since 2025-03-06")
    run("promote events --store {dir}/store")
    run(
        "serving-delay --lake {dir}/lake --input {dir}/store/metadata --output {dir}/delays"
        " --checkpoint {dir}/at-delays --once"
    )
    run("backfill --lake {dir}/lake --output {dir}/backfill")
    run("panels --store {dir}/store --asset zorvane")
    assert {"n_recovered", "volatility"} <= set(
        re.findall(r"\w+", capsys.readouterr().out)
    )
    run("expired --lake {dir}/lake --days 0 --clock {clock}")

    leaderboards = get_latest_leaderboards(ParquetStore(spark, f"{tmp_path}/store"))
    assert (
        assert_matches_sql(leaderboards, feed_sql.POLLS_TO_LEADERBOARD, sample_data)
        == 10
    )
    for output in "screened bronze batches gauges candles runs delays backfill".split():
        assert list_data_files(f"{tmp_path}/{output}"), output
    replaced = map(str, tmp_path.glob("lake/_replaced/*"))
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/lake/event_date=2025-03-06",
        *replaced,
    ]


def test_flow_prints_gainers_and_losers(run, capsys):
    run("flow --responses {responses} --output {dir} --clock {clock}")
    stdout = capsys.readouterr().out
    assert (stdout.count("gainers"), stdout.count("losers")) == (5, 5)


def test_report_writes_parquet(spark, run, tmp_path, sample_data):
    run("report price_history --data {data} --asset zorvane --output {dir}/history")
    report_df = spark.read.parquet(f"{tmp_path}/history")
    assert assert_matches_sql(report_df, serving_sql.PRICE_HISTORY, sample_data)


@pytest.mark.parametrize("command", ["refresh", "scheduled-run --run-log {dir}/runs"])
def test_job_fails_when_lake_path_does_not_exist(run, command):
    with pytest.raises(FileNotFoundError):
        run(command + " --lake {dir}/typo --store {dir}/store")
