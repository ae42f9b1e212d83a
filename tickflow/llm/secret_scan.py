"""Secret scanning: a high-recall regex finds candidates and a random forest drops false positives.

Most key-like strings are checksums, identifiers, placeholders or long words. The classifier is
trained on labelled findings, using features of each candidate's content and context. The scan uses
only built-in SQL functions and runs in a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.evaluation import prevent_inlining
from tickflow.llm.columns import (
    bounded_sample,
    interleave,
    matches,
    text_or_empty,
    unique_column_names,
)
from tickflow.llm.forest import Forest
from tickflow.sources.workspace import Workspace

# Matches an assigned value of at least 8 characters, or any long run of key-like characters.
CANDIDATE_PATTERN = r"""(?<=[=:] ?["']?)(?!//)[!-~&&[^"',;]]{8,}+|[\w+/-]{16,}+(?:={1,2}(?![ "']*\w))?"""
REDACTED = "[SECRET]"
# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 24

# Keywords that indicate a credential or a benign identifier, respectively.
SECRET_KEYWORD_PATTERN = "passw|pwd|secret|token|key|credential|auth|bearer"
BENIGN_KEYWORD_PATTERN = (
    r"commit|sha\d|md5|hash|checksum|digest|uuid|etag|example|(?<![a-z])id(?![a-z])"
)
# Credentials are usually real in config paths and usually placeholders in sample paths.
CONFIG_PATH_PATTERN = r"\.env|config|settings|credential|deploy|\.ya?ml$|\.properties$"
SAMPLE_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?/|readme|\.lock$"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def frequent_words(docs: DataFrame, n_words: int = 3000) -> list[str]:
    """Return the corpus's `n_words` most frequent words of 3 to 10 lowercase ASCII letters."""
    tokens = matches(text_or_empty(), r"(?<!\S)[a-z]{3,10}+(?!\S)")
    counts = docs.select(F.explode(tokens).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(n_words).collect()
    ]


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 20,
    max_depth: int = 7,
    max_findings: int = 50_000,
) -> SecretFilter:
    """Train a secret classifier on at most `max_findings` labelled candidates.

    Findings with a null value or label are dropped, and other nulls are treated as empty strings.
    If no training examples remain, the filter classifies every candidate as a secret.

    Args:
        findings: Each candidate's `value`, the text `before` and `after` it, its document `path`
            and the `is_secret` label.
        dictionary: Common words, such as the output of `frequent_words`.
        n_trees: Number of trees in the forest.
        max_depth: Maximum tree depth.
        max_findings: Maximum number of training examples, sampled by hash.
    """
    input_cols = ("value", "before", "after", "path")
    valid_findings = findings.select(*input_cols, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    features = candidate_features(*map(F.col, input_cols), dictionary)
    with Workspace(findings.sparkSession, "secrets") as workspace:
        examples = workspace.keep(
            bounded_sample(valid_findings, max_findings).select(
                F.col("is_secret").cast("double").alias("label"),
                F.inline(F.array(features)),
            )
        )
        forest = (
            Forest((1.0,))
            if examples.isEmpty()
            else Forest.fit(examples, n_trees, max_depth)
        )
    return SecretFilter(forest, dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Replace secrets in `text` with `REDACTED` and record the detections.

    Null text stays null, and null or empty text has no candidates. A null path is treated as empty.
    All rows are preserved, including duplicates. Existing `n_candidates` and `secrets` columns are
    overwritten.

    Args:
        docs: Input documents. Other columns are passed through.
        model: Classifier returned by `fit_secret_filter`.
        path_col: Name of the column containing the document's source path.
        threshold: Minimum score for a candidate to be classified as a secret.

    Returns:
        `docs` with `n_candidates` and `secrets`, the `value` and `score` of each secret in order.
    """
    temp_cols = unique_column_names(docs, "values", "gaps", "features", "scores")
    values, gaps, _, scores = map(F.col, temp_cols)

    def extract_features(value: Column, i: Column) -> Column:
        return candidate_features(
            value, gaps[i], gaps[i + 1], F.col(path_col), model.dictionary
        )

    def redact_if_secret(value: Column, score: Column) -> Column:
        return F.when(score >= threshold, REDACTED).otherwise(value)

    expressions = (
        matches(text_or_empty(), CANDIDATE_PATTERN),
        F.when(F.size(values) > 0, F.split("text", CANDIDATE_PATTERN)),
        F.transform(values, extract_features),
        F.expr(f"transform({temp_cols[2]}, one -> {model.forest.as_sql('one')})"),
    )
    for name, expression in zip(temp_cols, expressions, strict=True):
        docs = docs.withColumn(name, prevent_inlining(expression))
    scored = F.zip_with(
        values, scores, lambda v, s: F.struct(v.alias("value"), s.alias("score"))
    )
    output_columns = {
        "text": F.coalesce(
            interleave(gaps, F.zip_with(values, scores, redact_if_secret)), "text"
        ),
        "n_candidates": F.size(values).cast("long"),
        "secrets": F.filter(scored, lambda candidate: candidate["score"] >= threshold),
    }
    return docs.withColumns(output_columns).drop(*temp_cols)


def candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Return a struct of numeric features used to classify a candidate."""
    length = F.greatest(F.length(value), F.lit(1))
    before, after, path = (
        F.coalesce(column, F.lit("")) for column in (before, after, path)
    )
    before = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS))
    after = F.lower(F.substring(after, 1, CONTEXT_CHARS))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    n_runs = F.size(matches(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    features = {
        "length": length,
        "class_transitions": (n_runs - 1) / length,
        "standstills": match_ratio(value, r"(.)(?=\1)"),
        "digits": match_ratio(value, "[0-9]+"),
        "capitals": match_ratio(value, "[A-Z]+"),
        "punctuation": match_ratio(value, "[^A-Za-z0-9]+"),
        "dictionary_coverage": match_ratio(
            F.lower(value), _longest_word_pattern(dictionary)
        ),
        "in_settings": F.lower(path).rlike(CONFIG_PATH_PATTERN),
        "in_samples": F.lower(path).rlike(SAMPLE_PATH_PATTERN),
        "is_assigned": before.rlike("""[=:] ?["']?$"""),
        "after_secret_word": before.rlike(SECRET_KEYWORD_PATTERN),
        "after_harmless_word": before.rlike(BENIGN_KEYWORD_PATTERN),
        "before_harmless_word": after.rlike(BENIGN_KEYWORD_PATTERN),
    }
    return F.struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _longest_word_pattern(dictionary: Sequence[str]) -> str:
    """Build a longest-match regex, grouping words by two-letter prefix to limit backtracking."""
    vocabulary = {word.lower() for word in dictionary if len(word) > 2}
    sorted_words = sorted(vocabulary, key=lambda word: (word[:2], -len(word), word))
    branches = [
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(word[2:]) for word in group)})"
        for prefix, group in groupby(sorted_words, key=lambda word: word[:2])
    ]
    return "|".join(branches) or "(?!)"
