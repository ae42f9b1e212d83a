"""Exact BPE token counts that skip the merge step for the most common words.

Tokens never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Before the job starts, each vocabulary string is encoded on its own to find those that yield a
single token. Tasks count these by lookup and run BPE merges only for the rest, once per distinct
pre-token in a batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickflow.llm.batches import map_text_batches

# SentencePiece's marker for a space.
SPACE_MARK = "▁"
MAX_MODEL_BYTES = 64 << 20

_CROSS_WORD_PATTERN = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
# Whitespace and compatibility characters that standard normalisation rules would change.
_NORMALISATION_PROBE = "  A\tﬁ\n Ａ é "


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full text.

    BOS and EOS tokens are not counted, and special-token strings follow the tokenizer library's
    defaults. Null or empty texts have 0 tokens. All rows, including duplicates, and all columns are
    preserved, except that an existing `n_tokens` is replaced. Requires no shuffle.

    Args:
        docs: Documents; only `text` is read.
        model_path: Path to a `sentencepiece` `.model` file or a `tokenizers` `.json` file on the
            machine that submits the job.

    Raises:
        ValueError: If counting by pre-token would not be exact for this model.
    """
    counter = docs.sparkSession.sparkContext.broadcast(load_token_counter(model_path))
    n_tokens = map_text_batches(
        docs.sparkSession, lambda texts: counter.value.count(texts), "long"
    )
    return docs.withColumn("n_tokens", n_tokens)


def load_token_counter(model_path: str) -> SentencePieceCounter | JsonTokenCounter:
    """Load a tokenizer model and precompute which vocabulary strings encode to a single token."""
    path = Path(model_path)
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be a tokenizer model")
    return (JsonTokenCounter if path.suffix == ".json" else SentencePieceCounter).prove(
        path.read_bytes()
    )


@dataclass(frozen=True)
class JsonTokenCounter:
    """Token counter for a `tokenizers` model, using its pre-tokenizer and a single-token lookup."""

    tokenizer: Tokenizer
    whole_tokens: frozenset[str]

    @classmethod
    def prove(cls, model: bytes) -> JsonTokenCounter:
        """Build a counter by finding the vocabulary strings that encode to a single token."""
        tokenizer = Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.pre_tokenizer is None:
            raise ValueError("the model must split texts into pre-tokens")
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        candidates = {
            token.removesuffix(word_suffix) for token in tokenizer.get_vocab(False)
        }
        tokenize = tokenizer.model.tokenize
        return cls(
            tokenizer,
            frozenset(token for token in candidates if len(tokenize(token)) == 1),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Count tokens per text, falling back to full encoding for texts with special tokens."""
        tokenizer = self.tokenizer
        single_tokens = self.whole_tokens
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        count_subwords = cache(
            lambda pre_token: len(tokenizer.model.tokenize(pre_token))
        )

        def count_text_tokens(text: str) -> int:
            normalised = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            if any(token in text or token in normalised for token in special_tokens):
                return len(tokenizer.encode(text, add_special_tokens=False))
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            return sum(
                1 if word in single_tokens else count_subwords(word)
                for word, _ in pre_tokens
            )

        return pa.array(map(count_text_tokens, texts.to_pylist()), pa.int64())


@dataclass(frozen=True)
class SentencePieceCounter:
    """Token counter for a SentencePiece model. A pre-token is a word plus its leading spaces."""

    model: bytes
    whole_tokens: pa.Array

    @classmethod
    def prove(cls, model: bytes) -> SentencePieceCounter:
        """Validate that counts are additive over pre-tokens and build the single-token lookup."""
        processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if processor.normalize(_NORMALISATION_PROBE) != expected:
            raise ValueError(
                "the model must leave texts as they are, but for a leading space"
            )
        if SPACE_MARK not in pieces or any(map(_CROSS_WORD_PATTERN.search, pieces)):
            raise ValueError("the model's tokens must end where words end")
        # Vocabulary membership is not enough: BPE may still encode a string as multiple tokens.
        candidates = [
            piece.replace(SPACE_MARK, " ") for piece in pieces if piece[0] == SPACE_MARK
        ]
        is_single_token = _count_bpe_tokens(processor, candidates) == 1
        return cls(
            model, pa.array(candidates, pa.large_string()).filter(is_single_token)
        )

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The SentencePiece processor, loaded once per worker."""
        return SentencePieceProcessor(model_proto=self.model)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text."""
        pre_tokens, offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        needs_bpe = ~pc.is_in(encoded.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        bpe_inputs = encoded.dictionary.filter(needs_bpe).to_numpy(zero_copy_only=False)
        token_counts = np.ones(len(encoded.dictionary), np.int64)
        token_counts[needs_bpe] = _count_bpe_tokens(self.processor, bpe_inputs)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(token_counts[encoded.indices.to_numpy()])]
        )
        return pa.array(
            np.diff(prefix_sums[offsets]) * (pc.binary_length(texts).to_numpy() > 0)
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offsets into it.

    To match the model, this prepends a space to each text and treats `SPACE_MARK` as a space.
    """
    prefixed = pc.binary_replace_slice(
        pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
    )
    text_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(prefixed).to_numpy())]
    )
    data = prefixed.buffers()[2]
    is_space = np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
    is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return pre_tokens, np.searchsorted(offsets, text_offsets)


def _count_bpe_tokens(
    processor: SentencePieceProcessor, pre_tokens: list[str]
) -> np.ndarray:
    """Count the BPE tokens in each pre-token.

    The leading space is stripped because the encoder adds its own. It adds none to empty input,
    so counts are clamped to 1 to cover a lone space.
    """
    tokens = processor.encode(
        [pre_token[1:] for pre_token in pre_tokens], num_threads=1
    )
    return np.maximum(np.fromiter(map(len, tokens), np.int64), 1)
