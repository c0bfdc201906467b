"""Tests that SentencePiece encoding matches the reference library run on whole texts."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from riskloom.llm import pieces
from riskloom.llm.queries import TOKENIZER_MODEL
from tests.llm.samples import make_edge_case_rows
from tests.support import assert_same_rows

MODEL_PATH = pieces.get_model_path(TOKENIZER_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def encoder():
    return pieces.PriorityQueueEncoder(*pieces.load_bpe_model(MODEL_PATH))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.text(" ▁\nthe=-*."), max_size=4),
    st.booleans(),
    st.booleans(),
)
def test_encoding_matches_reference_tokenizer(encoder, texts, add_bos, add_eos):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_bos=add_bos, add_eos=add_eos)
        for text in texts
    ]
    assert encoder.encode(texts, add_bos, add_eos).to_pylist() == expected


def test_incorrect_merge_fails_validation(encoder, monkeypatch):
    monkeypatch.setattr(encoder, "merge", lambda segment: [5])
    with pytest.raises(RuntimeError, match="differently"):
        encoder.encode(["neverencodedbefore"], False, False)


def test_edge_case_rows_round_trip(corpus):
    rows = [
        (1, " " * 100 + "a"),
        (2, "ab" * 50_000),
        (3, "</s><0x41>"),
        *make_edge_case_rows(400_000),
    ]
    expected_ids = [
        REFERENCE_TOKENIZER.encode(row[1] or "", add_eos=True) for row in rows
    ]
    expected = [
        (row[0], ids, REFERENCE_TOKENIZER.decode(ids))
        for row, ids in zip(rows, expected_ids)
    ]
    actual = (
        pieces.encode(corpus(rows), MODEL_PATH, with_decoded=True).toArrow().to_pylist()
    )
    assert sorted((tuple(row.values()) for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_decodes_stored_token_ids(table):
    rows = [
        (1, REFERENCE_TOKENIZER.encode("héllo 😀")),
        (2, []),
        (3, None),
        (None, [None, 2]),
    ]
    decoded_df = pieces.decode(table(rows, "doc_id long, ids array<long>"), MODEL_PATH)
    assert_same_rows(decoded_df, [(1, "héllo 😀"), (2, ""), (3, ""), (None, "")])


def test_rejects_non_bpe_model(corpus, tmp_path):
    proto = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="merge-type"):
        pieces.encode(corpus([]), pieces.get_model_path("other.model", str(tmp_path)))


def test_empty_input_returns_no_rows(corpus):
    assert pieces.encode(corpus([]), MODEL_PATH).isEmpty()
