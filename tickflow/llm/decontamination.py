"""Benchmark decontamination: find exact and approximate matches of test items in documents.

An item with a budget of k edits is split into k + 1 pieces. By the pigeonhole principle, every
match contains at least one piece unchanged. Rolling hashes find exact hits on the pieces, and only
the words around a hit are verified with Myers' bit-parallel edit distance.

Edit distance is measured in words, ignoring case and punctuation. The search needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickflow.llm.batches import (
    RollingHash,
    TokenizedBatch,
    map_text_batches,
    sanitised_text,
    word_spans,
)
from tickflow.llm.columns import unique_column_names
from tickflow.operators.skew import salt_column
from tickflow.sources.workspace import create_session_workspace

ERROR_SHARE = 0.2
BLOCK_BYTES = 16 << 20
# Per-item overhead in a block, excluding the item's text.
ITEM_BYTES = 64
# Maximum number of candidates, or surrounding words, that a task holds in memory at a time.
CANDIDATES_AT_ONCE = 1 << 16


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = ERROR_SHARE,
    block_bytes: int = BLOCK_BYTES,
    output: str = "matches",
) -> DataFrame:
    """Add a column listing the benchmark items found in each document.

    An item of n words matches a text span within `error_share` * n word insertions, deletions or
    substitutions. Texts and items that are null or have no words never match. Duplicate documents
    each get their own list of matches; duplicate items count once.

    Args:
        docs: Documents to search. All columns are passed through.
        benchmark: Test items, with `item_id` and `text` columns.
        error_share: Maximum edit distance, as a fraction of an item's word count.
        block_bytes: Approximate benchmark size per broadcast. A larger benchmark is matched in
            blocks, one scan per block, and the matches are joined back in one shuffle.
        output: Name of the output column. Replaces any existing column with that name.

    Returns:
        `docs` with a sorted array in `output`, one element per matched item: `item_id`, the minimum
        `distance`, and the first span at that distance, as zero-based code point offsets `start`
        (inclusive) and `end` (exclusive).
    """
    if not 0 <= error_share < 1:
        raise ValueError("error_share must be at least 0 and below 1")
    items = benchmark.select("item_id", sanitised_text().alias("text")).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length("text").cast("long") + ITEM_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / block_bytes)

    def search_block(block: int) -> Column:
        block_items = items.where(
            salt_column("item_id", "text", salts=n_blocks) == block
        ).toArrow()
        index = PieceIndex(block_items, error_share)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        result_type = from_arrow_type(index.result_type)
        return map_text_batches(
            docs.sparkSession,
            lambda texts: broadcast_index.value.search(texts),
            result_type,
        )

    if n_blocks == 1:
        return docs.withColumn(output, F.sort_array(F.array_distinct(search_block(0))))
    return _join_search_matches(docs, map(search_block, range(n_blocks)), output)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE
) -> DataFrame:
    """Drop documents matched by `find_benchmark_items`, leaving the other rows unchanged."""
    (matches_col,) = unique_column_names(docs, "found")
    searched_df = find_benchmark_items(docs, benchmark, error_share, output=matches_col)
    return searched_df.where(F.size(matches_col) == 0).drop(matches_col)


def _join_search_matches(
    docs: DataFrame, searches: Iterable[Column], output: str
) -> DataFrame:
    """Materialise only each search's matches and join them back to `docs`.

    The join key includes `doc_id` to avoid skew from duplicate texts.
    """
    materialise = create_session_workspace(docs.sparkSession, "decontamination").keep
    key_col, matches_col = unique_column_names(docs, "name", "finds")
    keyed_df = docs.withColumn(
        key_col, F.struct("doc_id", F.sha2("text", 256).alias("digest"))
    )
    match_dfs = (
        materialise(keyed_df.select(key_col, F.explode(search).alias(matches_col)))
        for search in searches
    )
    sorted_matches = F.sort_array(F.collect_set(matches_col)).alias(matches_col)
    joined_df = keyed_df.join(
        reduce(DataFrame.union, match_dfs).groupBy(key_col).agg(sorted_matches),
        key_col,
        "left",
    )
    return joined_df.withColumn(output, F.coalesce(matches_col, F.array())).drop(
        key_col, matches_col
    )


class PieceIndex:
    """An index of the pieces in one block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, error_share: float):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        normalised = TokenizedBatch.of(items["text"].combine_chunks()).folded()
        self.words = normalised.only(normalised.filled())
        self.item_ids = items["item_id"].to_pylist()
        self.budgets = (np.diff(self.words.bounds) * error_share + 1e-9).astype(
            np.int64
        )
        # One random symbol per vocabulary word, plus a final one for out-of-vocabulary words.
        self.symbols = np.random.PCG64(0).random_raw(len(self.words.distinct) + 1)
        int_fields = [(name, pa.int64()) for name in ("distance", "start", "end")]
        self.result_type = pa.list_(
            pa.struct([("item_id", items["item_id"].type), *int_fields])
        )

        starts, ends = np.array(list(self._pieces()), np.int64).reshape(-1, 2).T
        hashes = RollingHash(self.symbols[self.words.codes]).at(starts, ends - starts)
        order = np.argsort(hashes)
        self.piece_widths = np.unique(ends - starts).tolist()
        self.piece_hashes = hashes[order]
        self.piece_starts = starts[order]
        self.piece_items = self.words.text_of(self.piece_starts)
        item_indices = self.words.text_of(np.arange(len(self.words.codes)))
        self.item_words = np.unique(self._paired(item_indices, self.words.codes))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the items that match within their edit budgets."""
        normalised = TokenizedBatch.of(texts).folded()
        positions = normalised.filled()
        batch = normalised.only(positions)
        vocab_indices = pc.index_in(batch.distinct, self.words.distinct).fill_null(-1)
        codes = vocab_indices.to_numpy()[batch.codes]
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, best_by_item in self._verified(batch, codes).items():
            spans = word_spans(texts[text_idx].as_py())
            for item_idx, (distance, end, search_start) in sorted(best_by_item.items()):
                reversed_codes = codes[search_start:end][::-1].tolist()
                _, length = find_closest_substring(
                    self._pattern(item_idx)[::-1], reversed_codes
                )
                first, last = (
                    positions[[end - length, end - 1]] - normalised.bounds[text_idx]
                )
                matches[text_idx].append(
                    (self.item_ids[item_idx], distance, spans[first][0], spans[last][1])
                )
        return pa.array(matches, self.result_type)

    def _pieces(self) -> Iterator[tuple[int, int]]:
        for (start, end), budget in zip(
            pairwise(self.words.bounds), self.budgets, strict=True
        ):
            if end > start:
                yield from pairwise(
                    start + np.arange(budget + 2) * (end - start) // (budget + 1)
                )

    def _pattern(self, item_idx: int) -> list[int]:
        return self.words.codes[
            slice(*self.words.bounds[item_idx : item_idx + 2])
        ].tolist()

    def _paired(self, items: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Encode each (item, word) pair as an integer key. Out-of-vocabulary words have code -1."""
        return items * len(self.symbols) + codes

    def _verified(
        self, batch: TokenizedBatch, codes: np.ndarray
    ) -> dict[int, dict[int, tuple]]:
        """Return the best match per text and item, as (distance, match end, search start)."""
        best: dict[int, dict[int, tuple]] = defaultdict(dict)
        for items, starts, ends in self._candidates(batch, codes):
            candidates = np.column_stack([batch.text_of(starts), items, starts, ends])
            passes_prefilter = self._has_enough_words(codes, items, starts, ends)
            for text_idx, item_idx, start, end in candidates[passes_prefilter].tolist():
                distance, length = find_closest_substring(
                    self._pattern(item_idx), codes[start:end].tolist()
                )
                if distance <= self.budgets[item_idx]:
                    match = distance, start + length, start
                    best[text_idx][item_idx] = min(
                        best[text_idx].get(item_idx, match), match
                    )
        return best

    def _hits(
        self, batch: TokenizedBatch, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of matching pieces, sorted by position."""
        rolling_hash = RollingHash(self.symbols[codes])
        piece_hashes = pa.array(self.piece_hashes)
        hits = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for width in self.piece_widths:
            starts = batch.window_starts(width)
            hashes = rolling_hash.at(starts, width)
            is_hit = pc.is_in(hashes, piece_hashes).to_numpy(zero_copy_only=False)
            hits.append((starts[is_hit], hashes[is_hit]))
        starts, hashes = map(np.concatenate, zip(*hits, strict=True))
        order = np.argsort(starts)
        return starts[order], hashes[order]

    def _candidates(
        self, batch: TokenizedBatch, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item indices, starts and ends of candidate spans around hash hits.

        A common phrase can be a piece of thousands of items and occur in as many texts, so pairs
        are generated in bounded batches. Overlapping spans for the same item are merged.
        """
        hits, hashes = self._hits(batch, codes)
        left, right = (
            self.piece_hashes.searchsorted(hashes, side) for side in ("left", "right")
        )
        for hit_indices, offsets in _iter_group_indices(right - left):
            pieces = left[hit_indices] + offsets
            text_indices = batch.text_of(hits[hit_indices])
            items = self.piece_items[pieces]
            shifts = hits[hit_indices] - self.piece_starts[pieces]
            text_bounds = batch.bounds[text_indices], batch.bounds[text_indices + 1]
            starts = (self.words.bounds[items] + shifts - self.budgets[items]).clip(
                *text_bounds
            )
            ends = (self.words.bounds[items + 1] + shifts + self.budgets[items]).clip(
                *text_bounds
            )
            items, starts, ends = np.stack([items, starts, ends])[
                :, np.lexsort([ends, starts, items])
            ]
            is_new_span = (np.diff(items, prepend=-1) > 0) | (
                starts >= np.roll(ends, 1)
            )
            yield items[is_new_span], starts[is_new_span], ends[
                np.roll(is_new_span, -1)
            ]

    def _has_enough_words(
        self, codes: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Flag spans that share enough words with their item to match within its edit budget."""
        n_shared = np.zeros(len(items), np.int64)
        for span_indices, offsets in _iter_group_indices(ends - starts):
            pair_keys = self._paired(
                items[span_indices], codes[starts[span_indices] + offsets]
            )
            nearest_keys = self.item_words.take(
                self.item_words.searchsorted(pair_keys), mode="clip"
            )
            np.add.at(n_shared, span_indices[nearest_keys == pair_keys], 1)
        n_words = self.words.bounds[items + 1] - self.words.bounds[items]
        return n_shared >= n_words - self.budgets[items]


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` in `text`.

    Each column of the distance matrix is stored as two bit vectors marking its positive and
    negative vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching",
    1999). Python's arbitrary-precision integers support patterns of any length.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _iter_group_indices(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (group index, offset within group) for groups of the given sizes."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for start in range(0, bounds[-1], CANDIDATES_AT_ONCE):
        flat_indices = np.arange(start, min(start + CANDIDATES_AT_ONCE, bounds[-1]))
        groups = bounds.searchsorted(flat_indices, side="right") - 1
        yield groups, flat_indices - bounds[groups]
