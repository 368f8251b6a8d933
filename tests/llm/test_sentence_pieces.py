"""Test token IDs against the sentencepiece library and brute-force segmentation."""

import os
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spendgrid.llm import queries
from spendgrid.llm.piece_model import SPACE_MARKER, PieceType, Piece, PieceModel
from spendgrid.llm.sentence_pieces import DEFAULT_MODEL, PieceTokenizer
from spendgrid.runtime.session import create_small_dataframe
from tests.llm.support import collect_multiset, make_docs_df, make_edge_case_rows

TEXTS = st.lists(
    st.text() | st.text("aeinst \n\r=-.é") | st.text("ab "), min_size=1, max_size=8
)

SCORES = {
    "a": -3,
    "b": -2.5,
    "c": -4,
    "ab": -4.25,
    "bc": -3.5,
    "abc": -7,
    "ca": -5.125,
    "bb": -5.5,
}


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


@pytest.fixture(scope="module")
def unigram():
    pieces = (
        Piece("<unk>", kind=PieceType.UNKNOWN),
        *[Piece(*entry) for entry in SCORES.items()],
    )
    return PieceTokenizer(PieceModel(pieces, adds_space=False))


def test_query_token_ids_match_sentencepiece(
    spark, sample_tables, sample_texts, library
):
    rows = queries.sentence_pieces(spark, sample_tables).toArrow().to_pylist()
    expected = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_arbitrary_text_round_trips_and_matches_sentencepiece(
    tokenizer, library, texts
):
    ids = tokenizer.encode_batch(pa.array(texts))
    assert tokenizer.decode_batch(ids).to_pylist() == texts
    if SPACE_MARKER not in "".join(texts):
        assert ids.to_pylist() == library.encode(texts)


def test_concatenated_vocabulary_pieces_match_sentencepiece(
    tokenizer, library, model_file
):
    pieces = list(PieceModel.parse(model_file).ids_of(PieceType.NORMAL))
    texts = [first + second for first, second in pairwise(pieces)]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("alphabet", ["a", "=", "ACGT", "aeinst"])
def test_text_without_whitespace_matches_sentencepiece_at_any_length(
    tokenizer, library, alphabet
):
    rng = random.Random(0)
    lengths = [*range(1, 140), 2_047, 2_048, 4_095, 4_096, 4_099, 9_000]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


def test_batched_and_individual_encoding_match_for_long_words(unigram):
    rng = random.Random(0)
    texts = ["".join(rng.choices(["abc", "abbc", "abbbc"], k=700)) for _ in range(20)]
    unbatched_ids = [
        unigram.encode_batch(pa.array([text]))[0].as_py() for text in texts
    ]
    assert unigram.encode_batch(pa.array(texts)).to_pylist() == unbatched_ids


def test_applies_model_whitespace_normalization_before_encoding(model_file):
    # Append a second normalizer message that enables removal of extra whitespace.
    model_proto = model_file + b"\x1a\x02\x20\x01"
    texts = ["  two   spaces ", "", " "]
    ids = PieceTokenizer(PieceModel.parse(model_proto)).encode_batch(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


@settings(deadline=None, max_examples=60)
@given(st.text("abc", min_size=1, max_size=9))
def test_unigram_model_selects_highest_scoring_segmentation(unigram, word):
    splits = [
        [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]
        for n_boundaries in range(len(word))
        for boundaries in combinations(range(1, len(word)), n_boundaries)
    ]
    best_score = max(
        sum(map(SCORES.get, split)) for split in splits if set(split) <= SCORES.keys()
    )
    (ids,) = unigram.encode_batch(pa.array([word])).to_pylist()
    pieces = [list(SCORES)[token_id - 1] for token_id in ids]
    assert "".join(pieces) == word
    assert sum(map(SCORES.get, pieces)) == best_score


def test_consecutive_unknown_characters_become_one_token_without_byte_fallback(unigram):
    ids = unigram.encode_batch(pa.array(["aé?b", "?", "?", ""]))
    assert ids.to_pylist() == [[1, 0, 2], [0], [0], []]


def test_edge_case_rows_round_trip(spark, tokenizer):
    rows = [*make_edge_case_rows(), (1, f"a{SPACE_MARKER}b <s> <0x41>")]
    decoded_df = tokenizer.decode(tokenizer.encode(make_docs_df(spark, rows)))
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert tokenizer.decode(tokenizer.encode(make_docs_df(spark, []))).count() == 0


def test_decodes_null_control_and_invalid_token_ids(spark, tokenizer):
    rows = [(1, None), (2, [1, 2]), (3, [None, -5, 10**6]), (4, [3 + 0xFF])]
    tokens_df = create_small_dataframe(
        spark, rows, {"doc_id": "bigint", "token_ids": "array<int>"}
    )
    assert dict(tokenizer.decode(tokens_df).collect()) == {
        1: "",
        2: "",
        3: " ⁇ " * 3,
        4: "�",
    }
