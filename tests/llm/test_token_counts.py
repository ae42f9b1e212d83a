"""Fast-path token counts exactly match the counts from tokenizing the full text."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    documents,
    read_exported_rows,
)
from tests.support import assert_same_rows, collect_column, rows_of
from tickflow.llm import plans
from tickflow.llm.token_counts import count_tokens, load_token_counter

SPACES = [" ", "  ", " " * 17, "▁", "\n", "\r", "\t"]
FRAGMENTS = st.sampled_from([*SPACES, "the", "ing", "<s>", "<0x0A>", "é", "\U0001f9ff"])


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def counter(model_path):
    return load_token_counter(model_path)


@pytest.fixture(scope="module")
def n_tokens(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(processor.encode(text or ""))


@settings(max_examples=300)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1))
def test_counts_match_tokenizer_for_arbitrary_text(counter, n_tokens, texts):
    assert counter.count(pa.array(texts)).to_pylist() == list(map(n_tokens, texts))


def test_single_token_words_skip_encoding(counter, monkeypatch):
    original_encode = counter.processor.encode
    encoded_texts = []

    def encode_spy(texts, **kwargs):
        encoded_texts.extend(texts)
        return original_encode(texts, **kwargs)

    monkeypatch.setattr(counter.processor, "encode", encode_spy)
    counter.count(pa.array(["the house of the zqxjv", "zqxjv house"]))
    assert encoded_texts == ["zqxjv"] and len(counter.whole_tokens) > 10_000


def test_rejects_model_that_normalizes_text(model_path, monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "normalize", lambda _, text: text.strip()
    )
    with pytest.raises(ValueError, match="leave texts as they are"):
        load_token_counter(model_path)


def test_handles_edge_case_rows(odd_docs, no_docs, model_path, n_tokens):
    counts_df = count_tokens(odd_docs, model_path)
    expected = [(doc_id, n_tokens(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_same_rows(rows_of(counts_df, "doc_id", "n_tokens"), expected)
    assert_preserves_columns(counts_df, "n_tokens")
    assert count_tokens(no_docs, model_path).collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_supports_models_with_custom_pre_tokenizers(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        "It's THE end<|endoftext|> ",
        "a <|ENDOFTEXT|>",
    ]
    encode = Tokenizer.from_file(path).encode
    expected = [len(encode(text or "", add_special_tokens=False)) for text in texts]
    assert (
        collect_column(
            count_tokens(documents(spark, texts), path), "doc_id", "n_tokens"
        )
        == expected
    )


def test_plan_matches_tokenizer(spark, sample_data, n_tokens):
    expected = [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            count := n_tokens(doc["text"]),
            count > 4096,
        )
        for doc in read_exported_rows(sample_data, "documents")
    ]
    assert_same_rows(rows_of(plans.token_lengths(spark, sample_data)), expected)
