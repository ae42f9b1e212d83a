"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of exported tables, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
Every stage accepts an empty DataFrame and ignores extra columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import plans
from tickflow.llm.corpus import read_corpus_table
from tickflow.llm.decontamination import drop_contaminated
from tickflow.llm.mixing import mix_sources
from tickflow.llm.sharding import assign_shards, write_shards
from tickflow.llm.simhash import drop_near_duplicates
from tickflow.llm.toxicity import drop_toxic
from tickflow.session import build_session
from tickflow.sources.workspace import create_session_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic span, keeping null or empty texts and non-toxic duplicates."""
    return drop_toxic(docs, plans.train_toxicity_tagger(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_HAMMING_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, keeping null or empty texts and duplicates."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents so each source, including null, meets its word budget.

    Texts with no words are dropped. `n_chars` is recomputed because texts may be truncated.
    """
    mixed_df = mix_sources(docs, plans.SOURCE_WEIGHTS, max_epochs=plans.MAX_EPOCHS)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including null texts and duplicates, and add `size`, `shard` and `slot`."""
    return assign_shards(docs, plans.N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to the shared workspace as Parquet."""
    workspace = create_session_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs


def main() -> None:
    """Run the pipeline on a directory of exported tables and write one directory per shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
