"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tickflow.llm.corpus import SCHEMAS
from tickflow.sources.dataset import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = (
    "size shard slot score spans matches fingerprint component_id n_words n_removed n_tokens kept "
    "target taken source_size secrets pseudonyms toxic block bucket key name leader left others "
    "_size _order _source _part _plan _place _found _stays _copy _measured _scan _replaced a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text in which short words recur often and long words rarely."""
    rng = Random(seed)
    syllables = "ta ro mi ne ku sol ven dar pi lo che ban".split()
    lengths = rng.choices((1, 2, 3), k=n_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def split(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Create a documents DataFrame from row tuples or plain texts, which get zero-based IDs."""
    full_rows = [
        row if isinstance(row, tuple) else (doc_id, row, "en", "web", len(row or ""))
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, SCHEMAS["documents"], full_rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_columns(result_df: DataFrame, *output_cols: str) -> None:
    """Assert that only `output_cols` were added or overwrote a conflicting column."""
    table = result_df.toArrow()
    assert sorted(table.column_names) == sorted(
        {*DOCUMENT_COLUMNS, *CONFLICTING_COLUMNS, *output_cols}
    )
    for name in set(CONFLICTING_COLUMNS) - set(output_cols):
        assert set(table[name].to_pylist()) == {"mine"}, name


def read_exported_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    (0, None, "en", "web", 0),
    (1, "", "en", "web", 0),
    (2, " \t\n\x0b\x0c\r ", None, "books", None),
    (3, "one", "en", None, 3),
    (4, "Two words, ÄÖ \U0001f600\x00\x1c ▁ <s>\r\n", "de", "Ωmega", 22),
    (None, generate_text(2, 60), None, None, None),
    (None, None, None, None, None),
    (5, generate_text(3, 50), "en", "web", 1),
    (5, generate_text(3, 50), "en", "web", 1),
    (5, generate_text(4, 45), "en", "books", 1),
    (6, generate_text(3, 50), "fr", "", 1),
    (-(2**63), LONG_TEXT, "en", "books", len(LONG_TEXT)),
]
