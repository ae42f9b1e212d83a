"""Apply one corpus operator to a table of documents, and write the result to a new folder."""

from __future__ import annotations

import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import plans
from tickflow.llm.decontamination import ERROR_SHARE, drop_contaminated
from tickflow.llm.mixing import mix_sources, named_weights
from tickflow.llm.pseudonyms import pseudonymise
from tickflow.llm.quality import fit_ngram_ratio, score_quality
from tickflow.llm.secret_scan import fit_secret_filter, frequent_words, scan_secrets
from tickflow.llm.sharding import assign_shards, write_shards
from tickflow.llm.simhash import drop_near_duplicates
from tickflow.llm.substrings import remove_repeated_passages
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity
from tickflow.session import build_session, configure_session

PSEUDONYM_KEY_ENV_VAR = "TICKFLOW_PSEUDONYM_KEY"

Command = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one CLI command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)

    def run(session: SparkSession) -> None:
        args.write(args.apply(session.read.parquet(args.documents), args), args.output)

    if spark is not None:
        run(configure_session(spark))
        return
    with build_session(f"corpus {args.command}") as managed_session:
        run(managed_session)


def _cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that occur more than once."""
    return remove_repeated_passages(docs, args.window)


def _drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


def _drop_leaks(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark item (item_id, text)."""
    return drop_contaminated(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.error_share
    )


def _drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train a tagger on labels (doc_id, toxic) and drop documents with a toxic span."""
    tagger = fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return drop_toxic(docs, tagger, args.threshold)


def _keep_good(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train on labels (doc_id, quality) and keep high-quality documents with their statistics."""
    positive_labels = docs.sparkSession.read.parquet(args.labels).filter(
        F.col("quality") == 1
    )
    return (
        score_quality(docs, fit_ngram_ratio(docs, positive_labels))
        .filter("kept")
        .drop("kept")
    )


def _redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Train on findings (value, before, after, path, is_secret) and redact detected secrets."""
    model = fit_secret_filter(
        docs.sparkSession.read.parquet(args.findings), frequent_words(docs)
    )
    scanned_df = scan_secrets(docs, model, args.path_column)
    # Store only the count; otherwise the redacted corpus would still contain the secrets.
    return scanned_df.withColumn("n_secrets", F.size("secrets")).drop("secrets")


def _pseudonymise(docs: DataFrame, _: Namespace) -> DataFrame:
    """Pseudonymise PII using the key in the TICKFLOW_PSEUDONYM_KEY environment variable."""
    key = os.environ.get(PSEUDONYM_KEY_ENV_VAR)
    if not key:
        raise ValueError(f"set {PSEUDONYM_KEY_ENV_VAR} to a secret key")
    return pseudonymise(docs, key).drop("pseudonyms")


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's token count, using a tokenizer's .model or .json file."""
    return count_tokens(docs, args.tokenizer)


def _mix(docs: DataFrame, args: Namespace) -> DataFrame:
    """Mix sources by word count, using weights such as {"books": 3, "web": 1}."""
    weight_fn = named_weights(json.loads(args.weights))
    return mix_sources(
        docs, weight_fn, budget_share=args.budget_share, max_epochs=args.max_epochs
    )


def _shard(docs: DataFrame, args: Namespace) -> DataFrame:
    """Shuffle documents into shards of equal byte size, one folder per shard."""
    return assign_shards(docs, args.shards)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tickflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *required: str, **defaults: float | str
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--documents", required=True, help="Parquet with doc_id and text"
        )
        command.add_argument(
            "--output", required=True, help="a folder that doesn't exist yet"
        )
        for option in required:
            command.add_argument(option, required=True)
        for setting, value in defaults.items():
            option = f"--{setting.replace('_', '-')}"
            command.add_argument(
                option, type=type(value), default=value, help=f"default: {value}"
            )
        command.set_defaults(
            apply=handler, write=lambda df, path: df.write.parquet(path)
        )
        return command

    dedup_defaults = {
        "shingle_words": plans.SHINGLE_WORDS,
        "max_distance": plans.MAX_HAMMING_DISTANCE,
    }
    add_command("cut-repeats", _cut_repeats, window=plans.PASSAGE_WORDS)
    add_command("drop-copies", _drop_copies, **dedup_defaults)
    add_command("drop-leaks", _drop_leaks, "--benchmark", error_share=ERROR_SHARE)
    add_command("drop-toxic", _drop_toxic, "--labels", threshold=THRESHOLD)
    add_command("keep-good", _keep_good, "--labels")
    add_command("redact", _redact, "--findings", path_column="source")
    add_command("pseudonymise", _pseudonymise)
    add_command("count-tokens", _count_tokens, "--tokenizer")
    add_command("mix", _mix, "--weights", budget_share=1.0, max_epochs=plans.MAX_EPOCHS)
    add_command("shard", _shard, shards=plans.N_SHARDS).set_defaults(write=write_shards)
    return parser
