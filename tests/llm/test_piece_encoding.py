"""Tests for SentencePiece encoding against the library's own encoders. All texts are synthetic."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridreach.llm.piece_encoding import decode_pieces, encode_pieces
from gridreach.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)
from tests.support import assert_same_rows, create_dataframe

# With a small alphabet, an early segmentation choice affects tokens much later in the text.
ALPHABETS = [
    "a",
    " ",
    "ab ",
    "-=",
    "theinr",
    "é😀𝔘\n a",
    "  \r\n;",
    "the quick,brown fox.0123",
]


@pytest.fixture(scope="module")
def serialised() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="module")
def model(serialised) -> PieceModel:
    return PieceModel(serialised)


@pytest.fixture(scope="module")
def library(serialised) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialised)


def make_edge_case_texts() -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(400)))
        for alphabet in ALPHABETS * 8
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.one_of(st.text(), *map(st.text, ALPHABETS)), min_size=1))
def test_best_path_matches_bpe_encoding(model, library, texts):
    token_ids = model.encode(pa.array(map(model.normalise, texts), pa.string()))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(token_ids) == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("chunk_chars", [32, 45])
def test_chunked_encoding_matches_full_text_encoding(
    spark, model, library, chunk_chars
):
    texts = make_edge_case_texts()
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), model, chunk_chars)
    assert_same_rows(encoded_df, enumerate(library.encode(texts)))


def test_unigram_encoding_maximises_total_score(spark, serialised):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto.FromString(serialised)
    model_proto.trainer_spec.model_type, rng = model_proto.trainer_spec.UNIGRAM, Random(
        2
    )
    for piece in model_proto.pieces:
        piece.score = -rng.uniform(2, 14)
    unigram = SentencePieceProcessor(model_proto=model_proto.SerializeToString())
    texts = make_edge_case_texts()
    encoded_df = encode_pieces(
        documents(spark, enumerate(texts)),
        PieceModel(model_proto.SerializeToString()),
        32,
    )
    for doc_id, token_ids in encoded_df.collect():
        best_score = sum(map(unigram.get_score, unigram.encode(texts[doc_id])))
        assert unigram.decode(token_ids) == texts[doc_id] and sum(
            map(unigram.get_score, token_ids)
        ) == pytest.approx(best_score)


def test_edge_case_rows_round_trip(spark, model):
    long_text = prose(Random(3), 100_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<s> <0x41>\x00"),
        (None, "z" * 70_000),
        *[(3, long_text), (4, "twice")] * 2,
    ]
    encoded_df = encode_pieces(with_clashing_columns(documents(spark, rows)), model)
    decoded_rows = check_and_drop_clashing_columns(decode_pieces(encoded_df, model))
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in decoded_rows],
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decodes_edge_case_token_ids(spark, model, library):
    hello_ids = library.encode("hello")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *hello_ids, library.eos_id()],
        [*hello_ids, None, 10**6],
        [invalid_byte_id],
    ]
    decoded_df = decode_pieces(
        create_dataframe(
            spark, "doc_id long, token_ids array<int>", enumerate(id_lists)
        ),
        model,
    )
    assert_same_rows(
        decoded_df.drop("token_ids"), enumerate(["", "", "hello", "hello ⁇  ⁇ ", "�"])
    )


def test_empty_input(spark, model):
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_rejects_chunk_size_too_small_for_longest_pieces(spark, model):
    with pytest.raises(ValueError, match="longest pieces"):
        encode_pieces(documents(spark, []), model, 8)
