"""Run the corpus operators with production settings on a directory of exported tables.

Each plan takes `(spark, data_dir)` and returns a result for every document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import text_or_empty, words
from tickflow.llm.corpus import is_held_out, read_corpus_table
from tickflow.llm.crf import ChainCrf
from tickflow.llm.decontamination import find_benchmark_items
from tickflow.llm.mixing import plan_mix, round_robin_weights
from tickflow.llm.pseudonyms import pseudonymise
from tickflow.llm.quality import fit_ngram_ratio, score_quality
from tickflow.llm.sharding import assign_shards, grouped_key
from tickflow.llm.simhash import near_duplicate_groups
from tickflow.llm.substrings import remove_repeated_passages
from tickflow.llm.token_counts import count_tokens
from tickflow.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

PASSAGE_WORDS = 35
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)
MAX_EPOCHS = 3
N_SHARDS = 24
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PSEUDONYM_KEY_SETTING = "spark.tickflow.pseudonym.secret"
DEMONSTRATION_KEY = "for demonstration only"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return word counts and a hash of the remaining words."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, PASSAGE_WORDS)
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, allowing edits to up to 20% of an item's words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlaps = find_benchmark_items(_read_documents(spark, data_dir), benchmark)
    return overlaps.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and toxic spans from a tagger trained without held-out labels."""
    return score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_tagger(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts adjacent.

    `law` names the balancing metric. `grown_shard` is null because only purely ID-based sharding
    can predict a row's assignment after a shard is added.
    """
    return assign_shards(
        _read_documents(spark, data_dir), N_SHARDS, grouped_key("text")
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized weighted mix."""
    mix_plan = plan_mix(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return text statistics and a keep flag based on similarity to documents labelled good."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    trusted = _read_training_labels(spark, data_dir).filter(F.col("quality") == 1)
    return score_quality(docs, fit_ngram_ratio(docs, trusted)).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_lengths(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window.

    `model_path` defaults to `TOKENIZER_FILE` in the `$TOKENIZER_DIR` directory.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_read_documents(spark, data_dir), model_path).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the replacement values.

    The key is read from `PSEUDONYM_KEY_SETTING` in the session config. If unset, it falls back to
    a public demo key that provides no protection.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMONSTRATION_KEY)
    return pseudonymise(_read_documents(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        "pseudonyms",
    )


def train_toxicity_tagger(spark: SparkSession, data_dir: str) -> ChainCrf:
    """Train a toxicity tagger on the labelled documents, excluding the held-out set."""
    return fit_toxicity(
        _read_documents(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
