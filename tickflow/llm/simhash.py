"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are computed in a single scan and deduplicated before matching, so any number of exact
duplicates counts as one row. No table is broadcast: each grows with the corpus and is far larger in
memory than Spark's file-based size estimate.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm import golay
from tickflow.llm.batches import map_text_batches
from tickflow.llm.columns import unique_column_names
from tickflow.operators.components import MaterializeFn, find_connected_components
from tickflow.operators.skew import salted_left_join
from tickflow.session import ship_package
from tickflow.sources.workspace import create_session_workspace

SEED = 42
BITS = 64
# Maximum number of fingerprints per fuzzy key for pairwise comparison.
CROWD = 8
_SHINGLES_AT_ONCE = 50_000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate component.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words get fingerprint 0, which is matched
    like any other. A bit set by exactly half the shingles resolves to 0. Duplicate rows are
    preserved. Null IDs are included, but a component ID is null only if all its document IDs are.

    Args:
        docs: Documents; only `doc_id` and `text` are read.
        shingle_words: Number of consecutive words per shingle.
        max_distance: Maximum Hamming distance between matching fingerprints, from 0 to 3.

    Returns:
        A DataFrame with `doc_id`, `fingerprint` (signed long) and `component_id`.
    """
    materialize = create_session_workspace(docs.sparkSession, "simhash").keep
    fingerprints = materialize(
        docs.select(F.col("doc_id").alias("name"), _fingerprint(docs, shingle_words))
    )
    representatives = _find_group_representatives(
        fingerprints, max_distance, materialize
    ).drop("name")
    return salted_left_join(
        fingerprints, representatives, "fingerprint", spread_by="name"
    ).select(
        F.col("name").alias("doc_id"),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unmodified row from each group found by `near_duplicate_groups`.

    The row with the minimum `doc_id` is kept, with nulls last. Ties are broken by text hash. If
    several rows share both the ID and the hash, only one is kept.
    """
    materialize = create_session_workspace(docs.sparkSession, "simhash").keep
    row_key = F.struct(
        F.isnull("doc_id").alias("is_nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(row_key.alias("name"), _fingerprint(docs, shingle_words))
    key_col, row_num_col = unique_column_names(docs, "stays", "copy")
    representatives = _find_group_representatives(
        materialize(fingerprints), max_distance, materialize
    ).filter(F.col("name") == F.col("leader"))
    # Cast to the exact stored type so the window and the join share one shuffle of the documents.
    return (
        docs.withColumn(
            key_col, row_key.cast(representatives.schema["leader"].dataType)
        )
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(representatives.select(F.col("leader").alias(key_col)), key_col)
        .drop(key_col, row_num_col)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, materialize: MaterializeFn
) -> DataFrame:
    """Build verified (`node`, `peer`) edges that connect all fingerprints within `max_distance`.

    Fingerprints that share a fuzzy key are compared pairwise. Large near-duplicate groups create
    hot keys, where the number of pairs would grow quadratically. These are handled by
    `_build_midpoint_edges`, which gives the same connectivity at a fixed cost per fingerprint.

    Args:
        fingerprints: Materialized DataFrame of distinct `fingerprint` values.
        max_distance: Maximum Hamming distance between matching fingerprints.
        materialize: Writes a DataFrame to durable storage and reads it back.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the fuzzy keys cover distances from 0 to {golay.MAX_DISTANCE}"
        )
    ship_package(fingerprints.sparkSession)
    fuzzy_keys_udf = F.arrow_udf(
        lambda values: golay.fuzzy_keys(values, max_distance), "array<long>"
    )
    # Repartition first: even a small fingerprint file explodes into thirty times as many keys.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    node_keys = fingerprints.repartition(n_partitions, "fingerprint").select(
        F.col("fingerprint").alias("node"),
        F.explode(fuzzy_keys_udf("fingerprint")).alias("key"),
    )
    with_counts = node_keys.withColumn(
        "n_nodes", F.count("*").over(Window.partitionBy("key"))
    )
    candidates = materialize(with_counts.filter(F.col("n_nodes") > 1))
    pairs = (
        candidates.filter(F.col("n_nodes") <= CROWD)
        .groupBy("key")
        .agg(F.collect_list("node").alias("nodes"))
        .withColumn("node", F.explode("nodes"))
        .select("node", F.explode("nodes").alias("peer"))
        .filter(F.col("node") > F.col("peer"))
    )
    hot_key_nodes = (
        candidates.filter(F.col("n_nodes") > CROWD).select("node").distinct()
    )
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("peer")))
    edges = pairs.unionByName(_build_midpoint_edges(hot_key_nodes, max_distance))
    return materialize(edges.filter(distance.between(1, max_distance)).distinct())


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Connect the fingerprints near each 64-bit midpoint to the one closest to that midpoint.

    Two fingerprints are within Hamming distance 2 if and only if some midpoint is within distance
    1 of both. For distance 3, it must be within 1 of one and 2 of the other. A midpoint has at most
    65 or 2,081 neighbours respectively, and a star graph gives the same connectivity as all pairs.
    """
    masks = F.array(
        F.lit(0), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS))
    )
    if max_distance > 2:
        two_bit_masks = F.transform(
            masks, lambda x: F.transform(masks, lambda y: x.bitwiseOR(y))
        )
        masks = F.array_distinct(F.flatten(two_bit_masks))
    midpoint_window = Window.partitionBy(F.col("node").bitwiseXOR(F.col("flip")))
    nearest = F.first("node").over(midpoint_window.orderBy(F.bit_count("flip"), "node"))
    return nodes.withColumn("flip", F.explode(masks)).select(
        "node", nearest.alias("peer")
    )


def _find_group_representatives(
    signed: DataFrame, max_distance: int, materialize: MaterializeFn
) -> DataFrame:
    """Return each distinct `fingerprint`, its minimum `name` and its group's minimum (`leader`)."""
    distinct = materialize(
        signed.groupBy("fingerprint").agg(F.min("name").alias("name"))
    )
    edges = build_fingerprint_edges(distinct, max_distance, materialize)
    members = find_connected_components(edges, materialize).toDF(
        "fingerprint", "component"
    )
    named_members = members.join(distinct.hint("merge"), "fingerprint")
    min_names = named_members.groupBy("component").agg(F.min("name"))
    representatives = salted_left_join(
        members, min_names.toDF("component", "leader"), "component", "fingerprint"
    )
    return distinct.join(representatives.hint("merge"), "fingerprint", "left").select(
        "fingerprint", "name", F.coalesce("leader", "name").alias("leader")
    )


def _fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(map(partial(_simhash, shingle_words), encoded), pa.int64())

    return map_text_batches(docs.sparkSession, fingerprint_batch, "long").alias(
        "fingerprint"
    )


def _simhash(shingle_words: int, text: bytes) -> int:
    """Compute the SimHash by strict majority vote on each bit of the text's shingle hashes."""
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
