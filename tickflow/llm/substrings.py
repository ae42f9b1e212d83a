"""Substring deduplication: remove every passage that occurs more than once in the corpus.

A corpus has about as many sliding windows as words, so shuffling one row per window, with its
document and position, would move several times the corpus size. This shuffles 8 bytes per window:

1. Hash-partition documents into blocks. Each block hashes its windows and emits the distinct
   hashes, batched into one array per bucket of the hash space.
2. Count the hashes in each bucket and return the indices of the duplicates within each batch.
3. Rehash each block to map those indices back to windows, then remove them from the texts.

Blocks and buckets grow in number with the corpus, not in size. A passage reaches its bucket at most
once per block, however common it is. Block and bucket assignment is independent of row order, so
task retries are deterministic. More buckets mean smaller batches: from about a terabyte upwards,
use larger blocks to limit the per-batch overhead.

Heavy hitters, texts whose exact duplicates would fill a block, bypass the shuffle. All their
windows repeat, so their rows are processed map-side, and two placeholder rows per text represent
those windows in the count.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.llm.batches import RollingHash, TokenizedBatch, sanitised_text, word_spans
from tickflow.llm.columns import (
    WORD,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tickflow.operators.series import alias_columns
from tickflow.operators.skew import salt_column
from tickflow.session import ship_package
from tickflow.sources.workspace import create_session_workspace

# Per-row overhead, so that empty documents also count towards the block size.
ROW_BYTES = 64
# A heavy hitter must exceed 1 / MAX_FLOODS of the corpus, which caps the digests broadcast.
MAX_FLOODS = 1 << 20

_CUT = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a sliding window that occurs more than once in the corpus.

    All occurrences are removed, including the first and any repeats within a document. Duplicates
    are detected on the original input. Documents with fewer than `window` words are left intact,
    null texts become empty, and duplicate rows count as repeats like any other copies. Windows are
    compared by a 64-bit hash within a bucket chosen by a second hash. With the default block size,
    collisions wrongly remove about one window in 10**13, regardless of corpus size.

    Args:
        docs: Documents. Other columns pass through unless replaced by an output column.
        window: Number of consecutive words per window.
        block_bytes: Approximate amount of text a task processes at a time.

    Returns:
        Each row with its remaining `text` (original whitespace preserved), `n_words` before
        removal, `n_removed`, and `removed`: the maximal intervals of removed words, as zero-based
        [`start`, `end`) ranges.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    materialize = create_session_workspace(docs.sparkSession, "substrings").keep
    key_cols = {
        "digest": F.xxhash64("text"),
        "size": F.octet_length("text").cast("long") + ROW_BYTES,
    }
    texts = docs.select(
        pack_passthrough_columns(docs), sanitised_text().alias("text")
    ).withColumns(key_cols)
    text_counts = materialize(texts.groupBy(*key_cols).count())
    group_bytes = F.col("count") * F.col("size")
    total_bytes = text_counts.agg(F.sum(group_bytes)).first()[0] or 0
    is_heavy_hitter = (F.col("count") > 1) & (
        group_bytes > max(block_bytes, total_bytes / MAX_FLOODS)
    )
    heavy_hitter_keys = F.broadcast(
        text_counts.filter(is_heavy_hitter).select(*key_cols)
    )
    heavy_hitters = materialize(
        texts.join(heavy_hitter_keys, list(key_cols), "semi").drop(*key_cols)
    )
    regular_texts = texts.join(heavy_hitter_keys, list(key_cols), "anti").drop(
        *key_cols
    )

    duplicated_text = F.explode(F.array_repeat("text", 2)).alias("text")
    placeholders = heavy_hitters.select("text").distinct().select(duplicated_text)
    block_input = regular_texts.unionByName(placeholders, allowMissingColumns=True)
    deduplicated = _remove_repeated_windows(
        block_input, window, total_bytes / block_bytes
    ).filter(F.isnotnull("others"))
    result_cols = {name: F.col(name) for name in ("n_words", "n_removed", "removed")}
    return deduplicated.unionByName(
        _remove_exact_duplicate_text(heavy_hitters, window)
    ).select(
        alias_columns(
            unpack_passthrough_columns(docs.drop(*result_cols), F.col("text"))
            | result_cols
        )
    )


def _remove_exact_duplicate_text(texts: DataFrame, width: int) -> DataFrame:
    """Remove all words from known exact duplicates that have at least `width` words."""
    n_words = F.col("n_words")
    should_remove = n_words >= width
    full_span = F.struct(F.lit(0).alias("start"), n_words.alias("end"))
    return texts.withColumn("n_words", F.regexp_count("text", F.lit(WORD))).withColumns(
        {
            "text": F.when(should_remove, F.split("text", WORD, 2)[0]).otherwise(
                F.col("text")
            ),
            "n_removed": F.when(should_remove, n_words).otherwise(0),
            "removed": F.when(should_remove, F.array(full_span)).otherwise(F.array()),
        }
    )


def _remove_repeated_windows(
    texts: DataFrame, width: int, min_blocks: float
) -> DataFrame:
    """Count windows across all texts and remove those that occur more than once."""
    spark = ship_package(texts.sparkSession)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = n_partitions * max(math.ceil(min_blocks / n_partitions), 1)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin by ID to avoid skew from hash partitioning."""
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    def emit_hashes(block: pa.Table) -> pa.Table:
        return _send_hashes(width, n_blocks, block)

    block_id = salt_column("others.doc_id", "text", salts=n_blocks).cast("int")
    blocks = repartition_and_group(texts.withColumn("block", block_id), "block")
    hash_batches = blocks.applyInArrow(
        emit_hashes, "block int, bucket int, hashes array<long>"
    )
    duplicates = repartition_and_group(hash_batches, "bucket").applyInArrow(
        _count_hashes, "block int, bucket int, ranks array<int>"
    )
    return blocks.cogroup(repartition_and_group(duplicates, "block")).applyInArrow(
        partial(_remove_block_passages, width, n_blocks),
        StructType.fromDDL(_CUT).add(texts.schema["others"]),
    )


class _BlockWindows:
    """Index of a block's sliding windows and the order in which distinct hashes are emitted."""

    def __init__(self, block: pa.Table, width: int, n_buckets: int):
        self.words = TokenizedBatch.of(block["text"].combine_chunks())
        self.starts = self.words.window_starts(width)
        vocabulary = self.words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary)), np.uint64
        )
        window_hashes, bucket_hashes = (
            RollingHash(digests[lane::2][self.words.codes]).at(self.starts, width)
            for lane in (0, 1)
        )
        self.hashes, self.hash_of_window, self.counts = np.unique(
            window_hashes.view(np.int64), return_inverse=True, return_counts=True
        )
        buckets = np.empty(len(self.hashes), np.min_scalar_type(n_buckets))
        buckets[self.hash_of_window] = (bucket_hashes >> 24) % n_buckets
        self.sending_order = np.argsort(buckets, kind="stable")
        self.buckets, sizes = np.unique(buckets, return_counts=True)
        self.packet_bounds = np.concatenate([[0], np.cumsum(sizes)])


def _send_hashes(width: int, n_buckets: int, block: pa.Table) -> pa.Table:
    windows = _BlockWindows(block, width, n_buckets)
    hashes = windows.hashes[windows.sending_order]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(windows.buckets)),
            "bucket": windows.buckets.astype(np.int32),
            "hashes": pa.ListArray.from_arrays(windows.packet_bounds, hashes),
        }
    )


def _count_hashes(hash_batches: pa.Table) -> pa.Table:
    hashes = hash_batches["hashes"].combine_chunks()
    batch_offsets = hashes.offsets.to_numpy()
    _, inverse, counts = np.unique(
        hashes.values.to_numpy(), return_inverse=True, return_counts=True
    )
    duplicate_indices = np.flatnonzero((counts > 1)[inverse])
    rank_offsets = np.searchsorted(duplicate_indices, batch_offsets)
    ranks = (
        duplicate_indices - np.repeat(batch_offsets[:-1], np.diff(rank_offsets))
    ).astype(np.int32)
    batch_keys = hash_batches.select(["block", "bucket"])
    return batch_keys.append_column(
        "ranks", pa.ListArray.from_arrays(rank_offsets, ranks)
    ).filter(np.diff(rank_offsets) > 0)


def _remove_block_passages(
    width: int, n_buckets: int, block: pa.Table, duplicates: pa.Table
) -> pa.Table:
    windows = _BlockWindows(block, width, n_buckets)
    ranks = duplicates["ranks"].combine_chunks()
    batch_indices = np.searchsorted(windows.buckets, duplicates["bucket"].to_numpy())
    batch_starts = np.repeat(
        windows.packet_bounds[batch_indices], ranks.value_lengths().to_numpy()
    )
    is_repeated = windows.counts > 1
    is_repeated[windows.sending_order[batch_starts + ranks.flatten().to_numpy()]] = True

    starts = windows.starts[is_repeated[windows.hash_of_window]]
    doc_indices, span_starts, span_ends = _merge_intervals(windows.words, starts, width)
    removed = pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(block) + 1)),
        pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"]),
    )
    n_removed = np.bincount(doc_indices, span_ends - span_starts, len(block)).astype(
        np.int64
    )
    texts = block["text"].combine_chunks()
    has_removals = pa.array(n_removed > 0)
    cleaned = map(
        _remove_intervals,
        texts.filter(has_removals).to_pylist(),
        removed.filter(has_removals).to_pylist(),
    )
    return pa.table(
        {
            "others": block["others"],
            "text": pc.replace_with_mask(
                texts, has_removals, pa.array(cleaned, texts.type)
            ),
            "n_words": np.diff(windows.words.bounds),
            "n_removed": n_removed,
            "removed": removed,
        }
    )


def _merge_intervals(
    words: TokenizedBatch, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per document into (document index, start, end)."""
    doc_indices = words.text_of(starts)
    is_new_span = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > width
    )
    local_starts = starts - words.bounds[doc_indices]
    return (
        doc_indices[is_new_span],
        local_starts[is_new_span],
        local_starts[np.roll(is_new_span, -1)] + width,
    )


def _remove_intervals(text: str, intervals: list[dict[str, int]]) -> str:
    """Remove the given word intervals and their trailing whitespace from `text`."""
    offsets = [start for start, _ in word_spans(text)] + [len(text)]
    bounds = [
        0,
        *(offsets[span[key]] for span in intervals for key in ("start", "end")),
        len(text),
    ]
    return "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
