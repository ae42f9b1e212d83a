"""Schemas and reader for the exported corpus tables, and the train/holdout split for labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import configure_session
from tickflow.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
}
N_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout fold (one of five) used to evaluate classifiers."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    return fold.eqNullSafe(0)
