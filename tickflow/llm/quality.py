"""Quality filtering based on repetition statistics and similarity to trusted documents.

Trusted texts and the raw corpus are each modelled as a multinomial over hashed unigrams and
bigrams, as in Xie et al., "Data selection for language models via importance resampling", 2023.
A text's score is its mean log-likelihood ratio per n-gram. Unlike the paper, this module applies a
threshold instead of resampling, so results are deterministic.

Only built-in SQL functions are used. One pass counts n-grams and another scores without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.evaluation import prevent_inlining, let
from tickflow.llm.columns import (
    WORD,
    bounded_sample,
    constant_array,
    text_or_empty,
    total,
    unique_column_names,
    words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"
# Store log ratios as fixed-point integers so sums don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class NgramRatio:
    """For each hash bucket, ln(trusted probability / raw probability) in millionths."""

    log_ratios: list[int]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
        lookup = constant_array(self.log_ratios)

        def mean_log_ratio(buckets: Column) -> Column:
            scaled_sum = F.aggregate(
                buckets, F.lit(0).cast("long"), lambda acc, x: acc + lookup[x]
            )
            return (
                scaled_sum / _FIXED_POINT_SCALE / F.greatest(F.size(buckets), F.lit(1))
            )

        return let(ngram_buckets(text, len(self.log_ratios)), mean_log_ratio)


def fit_ngram_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 14,
    prior_per_bucket: float = 10.0,
    max_trusted: int = 20_000,
) -> NgramRatio:
    """Fit log ratios by counting n-grams in the corpus and its trusted subset in a single pass.

    Trusted counts are smoothed towards the raw distribution, so sparse buckets have a ratio near 1.
    If there are no trusted documents, every text scores 0.

    Args:
        docs: The raw corpus. All rows are counted, including duplicates.
        trusted: The `doc_id`s of known high-quality documents.
        n_buckets: Number of hash buckets, which also bounds the rows collected to the driver.
        prior_per_bucket: Smoothing strength, as an n-gram pseudocount per bucket.
        max_trusted: Maximum number of trusted documents to use, sampled by hash and broadcast.
    """
    trusted_ids = bounded_sample(trusted.select("doc_id"), max_trusted).distinct()
    counts = (
        docs.select("doc_id", "text")
        .join(
            F.broadcast(trusted_ids.withColumn("is_trusted", F.lit(True))),
            "doc_id",
            "left",
        )
        .select(
            "is_trusted",
            F.explode(ngram_buckets(text_or_empty(), n_buckets)).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("trusted"))
        .collect()
    )
    n_raw = sum(row.raw for row in counts)
    n_trusted = sum(row.trusted for row in counts)
    prior = prior_per_bucket * n_buckets
    log_ratios = [0] * n_buckets
    for row in counts:
        ratio = (row.trusted * n_raw / row.raw + prior) / (n_trusted + prior)
        log_ratios[row.bucket] = round(math.log(ratio) * _FIXED_POINT_SCALE)
    return NgramRatio(log_ratios)


def score_quality(
    docs: DataFrame, model: NgramRatio, min_log_ratio: float = -0.1
) -> DataFrame:
    """Add full-text statistics, a `log_ratio` score and a `kept` flag to each document.

    `base_failed` is true if the text has fewer than `MIN_WORDS` words (including null or empty
    text) or more than `MAX_REPEAT_PERCENT` percent of its words are repeated. Other documents are
    kept if `log_ratio` is at least `min_log_ratio`. The default is slightly below 0, so rejection
    requires evidence of low quality. All rows are preserved, including duplicates, and existing
    output columns are overwritten. See `text_statistics` for the remaining columns.
    """
    (metrics_col,) = unique_column_names(docs, "measured")
    text = text_or_empty()
    metrics = F.struct(
        text_statistics(text).alias("counts"), model.score(text).alias("log_ratio")
    )
    with_metrics = docs.withColumn(metrics_col, prevent_inlining(metrics))
    counts = F.col(metrics_col)["counts"]
    log_ratio = F.col(metrics_col)["log_ratio"]
    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    stat_names = with_metrics.schema[metrics_col].dataType["counts"].dataType.names
    output_columns = {
        **{name: counts[name] for name in stat_names},
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= min_log_ratio),
        "log_ratio": log_ratio,
    }
    return with_metrics.withColumns(output_columns).drop(metrics_col)


def ngram_buckets(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of each unigram and bigram in the text.

    Punctuation runs are separate tokens, so markup is counted independently of adjacent words.
    """
    tokens = words(F.regexp_replace(text, r"\p{Punct}+", " $0 "))

    def to_buckets(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, F.size(unigrams))
        bigrams = F.transform(next_tokens, lambda token, i: F.hash(unigrams[i], token))
        return F.transform(
            F.concat(unigrams, bigrams), lambda ngram: F.pmod(ngram, n_buckets)
        )

    return let(F.transform(tokens, lambda token: F.hash(token)), to_buckets)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for non-null text.

    - `n_words`: Number of words.
    - `word_chars`: Total code points in those words.
    - `n_symbols`: Characters matching `SYMBOLS`.
    - `n_dup_lines`: Non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: Words covered by a `REPEAT_WINDOW`-word window that occurs more than once,
      including its first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOLS, "")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(words(text), compute_counts)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate windows.

    Duplicates are located by sorting window hashes. Most texts have none and skip the sort.
    """

    def count_covered(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
            )
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        n_covered = let(
            let(F.sort_array(windows), find_duplicate_starts), count_covered
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    n_windows = F.greatest(F.size(tokens) - REPEAT_WINDOW + 1, F.lit(0))
    return let(
        F.slice(_window_hashes(tokens, REPEAT_WINDOW), 1, n_windows), count_from_hashes
    )


def _window_hashes(items: Column, width: int) -> Column:
    """Compute a 64-bit hash of each `width`-item sliding window from the hashes of its halves."""
    if width == 1:
        return items

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, width // 2 + 1, F.size(half_hashes))
        return F.zip_with(
            half_hashes, shifted, lambda left, right: F.xxhash64(left, right)
        )

    return let(_window_hashes(items, width - width // 2), combine_halves)
