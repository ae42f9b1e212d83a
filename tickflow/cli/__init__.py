"""Command-line interface with one subcommand per job.

Exceptions propagate, so a failed job exits with a non-zero status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickflow.cli.arguments import build_parser
from tickflow.session import build_session, object_store_settings, configure_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, creating one if none is provided."""
    args = build_parser().parse_args(argv)
    if spark is not None:
        args.run(configure_session(spark), args)
        return
    settings = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
    with build_session(
        f"tickflow {args.command}", settings | dict(args.conf)
    ) as session:
        args.run(session, args)
