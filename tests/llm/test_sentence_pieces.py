"""Test that encoding and decoding match the sentencepiece library for BPE and unigram models."""

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.brute_force import EDGE_CASE_ROWS, collect_by_id, make_documents_df
from tests.support import collect_sorted_rows
from tiffin.llm import jobs
from tiffin.llm.corpus import read_table, resolve_tokenizer_path
from tiffin.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces

FRAGMENTS = [
    *"aaabbc \n\t▁.=é梦𒀀🙂\x00",
    "    ",
    "the",
    "ing",
    "tion",
    "====",
    "<s>",
    "<0x41>",
    "123",
]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model() -> bytes:
    """Build a serialized unigram model with synthetic scores and no byte fallback."""

    def serialize_piece(text: str, piece_type: int = 1) -> bytes:
        score = struct.pack("<f", -rng.uniform(1, 9))
        return encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + b"\x15"
            + score
            + bytes([3 << 3, piece_type]),
        )

    rng = random.Random(1)
    ngrams = [
        "".join(chars)
        for length in (2, 3, 4)
        for chars in product("▁abc", repeat=length)
    ]
    # Permutations of the same pieces would tie on score. Excluding repeated characters prevents this in practice.
    ngrams = rng.sample([text for text in ngrams if len(set(text)) == len(text)], 30)
    return (
        serialize_piece("<unk>", 2)
        + b"".join(map(serialize_piece, [*"▁abc", *ngrams]))
        + encode_protobuf_field(3, encode_protobuf_field(1, b"identity"))
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encode_and_decode_match_sentencepiece(kind):
    model_bytes = (
        Path(resolve_tokenizer_path(jobs.PIECE_MODEL)).read_bytes()
        if kind == "bpe"
        else build_unigram_model()
    )
    reference = SentencePieceProcessor(model_proto=model_bytes)
    model = PieceModel(model_bytes)

    @settings(deadline=None, database=None, max_examples=300, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        ids = model.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert model.decode(ids).to_pylist() == [
            reference.decode(piece_ids) for piece_ids in ids.to_pylist()
        ]

    assert_matches_reference()


def test_sample_corpus_matches_sentencepiece(spark, sample_dir):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    texts = collect_by_id(read_table(spark, sample_dir, "documents"), "text")
    expected = {
        doc_id: (reference.encode(text), True) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(jobs.sentence_pieces(spark, sample_dir), "piece_ids", "lossless")
        == expected
    )


def test_edge_case_rows_round_trip(spark):
    model_path = resolve_tokenizer_path(jobs.PIECE_MODEL)
    rows = [*EDGE_CASE_ROWS, (6, "ab" * 50_000)]
    decoded_df = decode_pieces(
        encode_pieces(
            make_documents_df(spark, rows, "piece_ids", "decoded"), model_path
        ),
        model_path,
    )
    checks_df = decoded_df.selectExpr(
        "decoded = coalesce(text, '')", "lossless", "n_pieces = size(piece_ids)"
    )
    assert collect_sorted_rows(checks_df) == [(True, True, True)] * len(rows)
    assert encode_pieces(make_documents_df(spark, []), model_path).isEmpty()


def test_decodes_null_control_and_out_of_range_ids(spark):
    input_df = spark.createDataFrame(
        [(1, None), (2, [1, 2]), (3, [None, 99_999])],
        "doc_id long, piece_ids array<int>",
    )
    assert collect_by_id(
        decode_pieces(input_df, resolve_tokenizer_path(jobs.PIECE_MODEL)), "decoded"
    ) == {1: "", 2: "", 3: " ⁇  ⁇ "}


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(build_unigram_model() + encode_protobuf_field(2, bytes([3 << 3, 3])))
