"""Test SimHash fingerprints, fuzzy keys and duplicate groups against an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_exported_rows,
    generate_text,
    split,
)
from tests.support import assert_same_rows, create_df, rows_of
from tickflow.llm import golay, plans, simhash
from tickflow.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tickflow.sources.workspace import Workspace

ALL_BITS = (1 << 64) - 1


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_duplicate_groups(rows):
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = groups(fingerprints, find_pairs_within_distance(fingerprints, 2))
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def test_golay_code_is_perfect():
    bucket_sizes = np.bincount(golay.decode(np.arange(1 << 23, dtype=np.int32)))
    assert bucket_sizes.tolist() == [2048] * 4096


def test_fingerprints_within_two_bits_always_share_a_key():
    masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    for fp in (0, ALL_BITS, *map(Random(0).getrandbits, [64] * 20)):
        neighbours = pa.array([signed(fp ^ mask) for mask in (0, *masks)])
        base_keys, *neighbour_keys = map(set, golay.fuzzy_keys(neighbours).to_pylist())
        assert len(base_keys) <= 33 and all(base_keys & keys for keys in neighbour_keys)


def test_fingerprints_within_three_bits_always_share_a_distance_three_key():
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    for fp in (0, ALL_BITS, *map(Random(0).getrandbits, [64] * 2)):
        keys = golay.fuzzy_keys(pa.array([signed(fp ^ mask) for mask in masks]), 3)
        is_shared = np.isin(keys.flatten(), keys[0].as_py())
        assert len(keys[0]) <= 152
        assert np.logical_or.reduceat(is_shared, keys.offsets.to_numpy()[:-1]).all()


def test_unrelated_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    keys = golay.fuzzy_keys(pa.array(fingerprints)).flatten()
    assert len(keys) - len(keys.unique()) <= 5


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_components_match_brute_force_for_large_and_small_clusters(
    spark, workspace, max_distance
):
    rng, fingerprints = Random(max_distance), set()
    for cluster_size, n_noisy_bits in [(900, 13), (40, 9), *[(3, 3)] * 80]:
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), n_noisy_bits)
        for _ in range(cluster_size):
            fingerprints.add(
                signed(centre ^ sum(rng.getrandbits(1) << bit for bit in noisy_bits))
            )
    fingerprints_df = create_df(
        spark, "fingerprint long", [(fp,) for fp in fingerprints]
    )
    edges = rows_of(
        build_fingerprint_edges(fingerprints_df, max_distance, workspace.keep)
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_distance(fingerprints, max_distance)
    )


@pytest.mark.parametrize("crowd", [1, simhash.CROWD])
def test_connects_hamming_distance_three_but_not_four(
    spark, workspace, monkeypatch, crowd
):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng, random_walk = Random(0), [0]
    for n_bits in [3, 3, 4] * 40:
        random_walk.append(
            random_walk[-1] ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
        )
    fingerprints = list(map(signed, random_walk))
    fingerprints_df = create_df(
        spark, "fingerprint long", [(fp,) for fp in fingerprints]
    )
    actual = groups(
        fingerprints,
        rows_of(build_fingerprint_edges(fingerprints_df, 3, workspace.keep)),
    )
    assert (
        actual == groups(fingerprints, find_pairs_within_distance(fingerprints, 3))
        and len(set(actual.values())) > 30
    )


def test_exploded_keys_of_small_fingerprint_file_are_not_broadcast(
    spark, workspace, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return workspace.keep(df)

    fingerprints_df = workspace.keep(
        create_df(spark, "fingerprint long", [(0,), (3,), (-1,)])
    )
    assert rows_of(
        build_fingerprint_edges(fingerprints_df, 2, explain_and_materialize)
    ) == [(3, 0)]
    explain_output = capsys.readouterr().out
    assert "Generate" in explain_output and "BroadcastExchange" not in explain_output


def test_grouping_uses_no_broadcast_joins(spark, monkeypatch, capsys):
    original_keep = Workspace.keep

    def explain_and_materialize(workspace, df):
        df.explain()
        return original_keep(workspace, df)

    monkeypatch.setattr(Workspace, "keep", explain_and_materialize)
    rows = [(doc_id, f"{generate_text(0, 200)} edit{doc_id}") for doc_id in range(12)]
    grouped_df = near_duplicate_groups(documents(spark, rows))
    assert rows_of(grouped_df) == list(brute_force_duplicate_groups(rows))
    grouped_df.explain()
    explain_output = capsys.readouterr().out
    assert "peer_hub" in explain_output and "BroadcastExchange" not in explain_output


def test_deduplicates_large_clusters_of_exact_and_near_duplicates(spark):
    rng = Random(0)
    words = generate_text(0, 200).split()
    edit_positions = (rng.randrange(200) for _ in range(300))
    texts = [
        " ".join([*words[:pos], f"edit{pos}", *words[pos + 1 :]])
        for pos in edit_positions
    ]
    rows = list(
        enumerate([*texts, *[generate_text(1, 30).upper(), generate_text(1, 30)] * 200])
    )
    expected = list(brute_force_duplicate_groups(rows))
    assert len({fp for _, fp, _ in expected}) > 3 * len(
        {group_id for *_, group_id in expected}
    )
    assert rows_of(near_duplicate_groups(documents(spark, rows))) == expected
    retained_ids = rows_of(drop_near_duplicates(documents(spark, rows)), "doc_id")
    assert retained_ids == sorted({(group_id,) for *_, group_id in expected})


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_same_rows(
        rows_of(near_duplicate_groups(odd_docs)),
        list(brute_force_duplicate_groups(EDGE_CASE_ROWS)),
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert rows_of(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -(2**63), 0, 3, 4, 5, 5)
    ]
    assert_preserves_columns(deduped_df)
    assert near_duplicate_groups(no_docs).isEmpty()


def test_rejects_unsupported_max_distance(no_docs):
    with pytest.raises(ValueError, match="0 to 3"):
        near_duplicate_groups(no_docs, max_distance=4)


def test_plan_matches_brute_force(spark, sample_data):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_exported_rows(sample_data, "documents")
    ]
    expected = [
        (doc_id, f"{fp & ALL_BITS:016x}", group_id)
        for doc_id, fp, group_id in brute_force_duplicate_groups(rows)
    ]
    assert_same_rows(rows_of(plans.near_duplicates(spark, sample_data)), expected)
