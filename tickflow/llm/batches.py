"""Arrow and NumPy helpers for processing batches of text in Python workers."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tickflow.llm.columns import WORD, text_or_empty
from tickflow.session import ship_package

SLICE_BYTES = 8 << 20

_WORD = re.compile(WORD)
_BASE = 0x9E3779B97F4A7C13


def sanitised_text() -> Column:
    """Return `text` made safe for Python UDFs: nulls become empty and invalid UTF-8 is replaced."""
    return F.make_valid_utf8(text_or_empty())


def map_text_batches(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF that returns one value per row.

    To bound memory use, `func` receives whole texts in slices of about `SLICE_BYTES`.
    """
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
        offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in pairwise(offsets)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(sanitised_text())


@dataclass(frozen=True)
class TokenizedBatch:
    """The tokens of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        distinct: The vocabulary of unique tokens.
        codes: Each token's index into `distinct`.
        bounds: Token offsets. Text `i` spans `codes[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Split texts into tokens on ASCII whitespace. The texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        batch = cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
        return batch.only(batch.filled())

    def filled(self) -> np.ndarray:
        """Return the positions of the non-empty tokens."""
        return np.flatnonzero(
            (pc.binary_length(self.distinct).to_numpy() > 0)[self.codes]
        )

    def only(self, positions: np.ndarray) -> TokenizedBatch:
        """Return a batch with only the tokens at `positions`, which must be sorted."""
        return TokenizedBatch(
            self.distinct,
            self.codes[positions],
            np.searchsorted(positions, self.bounds),
        )

    def folded(self) -> TokenizedBatch:
        """Lowercase the tokens and strip punctuation, which may leave some tokens empty."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), r"[^\pL\pN\pM]+", ""
        )
        encoded = pc.replace_substring(normalised, "ß", "ss").dictionary_encode()
        return TokenizedBatch(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.bounds
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-token windows that fit within a single text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(width, len(self.codes) + width) <= text_ends)


def word_spans(text: str) -> list[tuple[int, int]]:
    """Return each word's start and end as zero-based code point offsets."""
    return [word.span() for word in _WORD.finditer(text)]


class RollingHash:
    """Rabin-Karp hashes, modulo 2**64, of sliding windows over random 64-bit symbols.

    A window's polynomial is the difference of two prefix sums, divided by the base's power at its
    start. The base is odd, so it has a modular inverse. The cost is independent of window width.
    """

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(symbols), pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(symbols * powers)]
        )

    def at(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return the hash of the `width`-symbol window at each start position."""
        return (self._sums[starts + width] - self._sums[starts]) * self._inverses[
            starts
        ]
