"""The options of each command."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from tickflow.cli import commands
from tickflow.config import TRIGGER_INTERVAL, WATERMARK_DELAY
from tickflow.jobs.recurring import RETRY_DELAY
from tickflow.plans import PLANS
from tickflow.schemas import STAGED_TABLES

# The required options that name where a command reads and writes.
_LOCATION_HELP = {
    "responses": "Parquet folder of landed provider responses",
    "topic": "kafka://host:port/name, or a folder of records",
    "failure-log": "folder of the table of failed polls",
    "lake": "folder of the tick lake",
    "store": "folder or JDBC URL of the serving store",
    "checkpoint": "folder in which the stream keeps its position",
    "input": "folder of the table to read",
    "output": "folder to write",
    "run-log": "folder of the table that records each run",
    "data": "folder of exported tables, each as <name>.parquet",
}

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen command's function as `run`."""
    parser = ArgumentParser(
        "tickflow", description="Streaming price analytics on Spark."
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument(
        "--s3-endpoint", help="address of the S3-compatible store for s3a:// paths"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Callable, *places: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for place in places:
            command.add_argument(
                f"--{place}", required=True, help=_LOCATION_HELP[place]
            )
        if "store" in places:
            command.add_argument("--jdbc-class", help="such as org.postgresql.Driver")
        return command

    for add_group in (_add_feed, _add_streams, _add_analytics, _add_upkeep):
        add_group(add)
    return parser


def _add_feed(add: AddCommand) -> None:
    add(commands.publish, "responses", "topic", "failure-log")
    add(commands.screen, "topic", "output")
    _add_as_of_argument(add(commands.flow, "responses", "output"))


def _add_streams(add: AddCommand) -> None:
    ingest = add(commands.ingest, "topic", "lake", "checkpoint")
    ingest.add_argument(
        "--lateness", type=_seconds, default=WATERMARK_DELAY, metavar="SECONDS"
    )
    ingest.add_argument(
        "--writers", type=int, help="files that a batch leaves in each day"
    )
    ingest.add_argument("--batch-log", help="folder of a table of what each batch read")

    bronze = add(commands.bronze, "topic", "output", "checkpoint")
    bronze.add_argument(
        "--format", default="parquet", help="or one that can merge, such as delta"
    )
    for consumer in (ingest, bronze):
        consumer.add_argument("--group", help="Kafka consumer group")

    live = add(commands.live, "input", "output", "checkpoint")
    live.add_argument("view", choices=commands.LIVE_VIEWS)
    delays = add(commands.serving_delay, "lake", "input", "output", "checkpoint")

    for stream in (ingest, bronze, live, delays):
        stream.add_argument(
            "--trigger", type=_seconds, default=TRIGGER_INTERVAL, metavar="SECONDS"
        )
        stream.add_argument(
            "--once", action="store_true", help="take what is there, then stop"
        )
        stream.add_argument(
            "--batch-limit", type=int, help="most records, or files, in a batch"
        )
        stream.add_argument(
            "--progress-log", help="folder of a table of Spark's progress reports"
        )


def _add_analytics(add: AddCommand) -> None:
    _add_as_of_argument(add(commands.refresh, "lake", "store"))
    scheduled = _add_as_of_argument(
        add(commands.scheduled_run, "lake", "store", "run-log")
    )
    scheduled.add_argument(
        "--since", type=_instant, help="first make the runs from this clock on"
    )
    scheduled.add_argument(
        "--retry-delay", type=_seconds, default=RETRY_DELAY, metavar="SECONDS"
    )

    panels = add(commands.panels, "store")
    panels.add_argument("--asset", help="by default all assets")
    panels.add_argument("--start", type=_instant, help="first event time to show")
    panels.add_argument("--end", type=_instant, help="first event time not to show")

    repair = _add_as_of_argument(add(commands.repair, "lake", "store"))
    repair.add_argument(
        "--since", type=_instant, required=True, help="clock of the first run"
    )
    add(commands.backfill, "lake", "output")

    report = add(commands.report, "data")
    report.add_argument(
        "name", choices=PLANS, metavar="name", help="one of the queries below"
    )
    report.formatter_class = RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}: {_docstring_summary(plan)}" for name, plan in PLANS.items()
    )
    report.add_argument(
        "--output", help="new Parquet folder; without it, the first rows are shown"
    )
    report.add_argument(
        "--clock", type=_instant, help="for the reports that have a clock"
    )
    report.add_argument("--asset", help="for the reports on one asset")


def _add_upkeep(add: AddCommand) -> None:
    add(commands.setup, "store")
    promote = add(commands.promote, "store")
    promote.add_argument("table", choices=[spec.name for spec in STAGED_TABLES])
    widen = add(commands.widen, "topic", "lake")
    widen.add_argument(
        "--fields", required=True, help="with types, such as 'quote_unit string'"
    )
    add(commands.reconcile, "topic", "lake")
    compact = add(commands.compact, "lake")
    compact.add_argument(
        "--before", type=date.fromisoformat, help="spare this and later days"
    )
    expired = _add_as_of_argument(add(commands.expired, "lake"))
    expired.add_argument(
        "--days", type=int, required=True, help="how many past days to keep"
    )


def _docstring_summary(plan: Callable) -> str:
    return plan.__doc__.partition("\n")[0]


def _add_as_of_argument(command: ArgumentParser) -> ArgumentParser:
    now = datetime.now(UTC).replace(microsecond=0)
    command.add_argument(
        "--clock", type=_instant, default=now, help="ISO time; by default now"
    )
    return command


def _instant(text: str) -> datetime:
    """An ISO-8601 time, which is in UTC unless it names a zone."""
    instant = datetime.fromisoformat(text)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value
