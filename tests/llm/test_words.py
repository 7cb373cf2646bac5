"""Tests that batched word splitting, hashing and tokenization match per-text results."""

import os
import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderlake.llm import tokenizing
from orderlake.llm.documents import join_ids, deduplicate_by_id
from orderlake.llm.linear import LinearModel, SparseRows, log_softmax
from orderlake.llm.tokenizing import Encoder
from orderlake.llm.words import HashIndex, Words, to_string_array, mix64, window_hashes
from tests.llm.support import make_edge_case_documents
from tests.support.frames import collect_sorted_rows

CHARACTERS = "ab Z9.,'s\n\t\r\x0b\x1c\x00éß×÷ǅ中あก\xa0\x85 \u3000\u0301😀"
TRICKY_TEXT = st.lists(
    st.sampled_from([*CHARACTERS, "  ", "'ll", "longerword", "<|endoftext|>"])
).map("".join)
TEXTS = st.lists(st.none() | st.text(max_size=8) | TRICKY_TEXT, max_size=6)


def get_word_strings(words):
    return [words.passage(index, index + 1) for index in range(len(words.starts))]


def encode_per_text(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]]


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_consistently(texts):
    words = Words.between_spaces(to_string_array(["skipped", *texts])[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert get_word_strings(words) == sum(expected, [])
    assert (
        len(set(words.hashes()))
        == len(set(get_word_strings(words)))
        == len(set(zip(words.hashes(), get_word_strings(words))))
    )


def test_alphanumeric_words_exclude_unicode_punctuation():
    words = Words.lower_case(to_string_array(["«Élan» — it’s 3.5km。中文"]))
    assert [word.decode() for word in get_word_strings(words)] == [
        "élan",
        "it",
        "s",
        "3",
        "5km",
        "中文",
    ]


@pytest.mark.parametrize("width", [1, 2, 5, 16, 35])
def test_window_hashes_match_iff_windows_are_equal(width):
    symbols = np.tile(np.random.default_rng(0).integers(1, 3, 300), 2).astype(np.uint64)
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    hashes = window_hashes(mix64(symbols), width)
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_hash_index_finds_only_indexed_hashes():
    hashes = mix64(np.arange(1_000, dtype=np.uint64))
    assert HashIndex(hashes[::100]).find(hashes)[0].tolist() == list(
        range(0, 1_000, 100)
    )
    assert HashIndex(hashes[:0]).find(hashes)[0].size == 0


@given(TEXTS)
@settings(max_examples=500, deadline=None)
def test_piecewise_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_per_text(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Two  Words.\nAnd, more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_per_text(Encoder(path), [text, " ", None]) == [expected, [], []]


def test_special_tokens_can_be_encoded_as_plain_text(encoder):
    assert encode_per_text(encoder, ["<|endoftext|>"]) == [[50_256]]
    assert (
        50_256
        not in encode_per_text(Encoder(special_as_text=True), ["<|endoftext|>"])[0]
    )


def test_piece_cache_is_bounded_and_not_serialized(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 10)
    unpickled_encoder = pickle.loads(pickle.dumps(encoder))
    text = " ".join(f"w{number}" for number in range(100))
    for _ in range(2):
        assert encode_per_text(unpickled_encoder, [text]) == [
            tokenizer.encode(text).ids
        ]
        assert 0 < len(unpickled_encoder._memory) <= 10


def test_logistic_regression_recovers_soft_label_probabilities():
    examples = SparseRows.of(3, np.array([1, 2, 2, 2]), np.array([0, 1, 0, 0]))
    probabilities = np.array([0.1, 0.5, 0.9])
    model = LinearModel.fit(
        examples, np.column_stack([1 - probabilities, probabilities]), 2, penalty=1e-6
    )
    assert np.exp(log_softmax(model.logits(examples)))[:, 1] == pytest.approx(
        probabilities, abs=0.01
    )


def test_deduplicate_by_id_keeps_one_row_per_id_and_all_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = deduplicate_by_id(docs_df)
    assert (
        deduplicated_df.columns
        == docs_df.columns
        == join_ids(deduplicated_df, deduplicated_df, "inner").columns
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, "twice"),
        (4, "a winner"),
    ]
