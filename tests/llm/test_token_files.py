"""Test that Simple-8b encoding is lossless and that shards contain exactly the tokenizer's output ids."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.brute_force import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows
from tiffin.llm.corpus import resolve_tokenizer_path
from tiffin.llm.jobs import BYTE_TOKENIZER
from tiffin.llm.simple8b import BLOCK_SIZE, PackedIntegers, pack, unpack
from tiffin.llm.token_files import read_token_files, write_token_files

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(0, 600)), max_size=6)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,!'<-",
    *"asé梦🙂7",
    "  ",
    "The",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, database=None)
@given(RUNS, st.integers(0, 2000), st.integers(0, 2000))
def test_pack_round_trips_full_array_and_slices(runs, start, length):
    rng = np.random.default_rng(0)
    chunks = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *chunks])
    packed = PackedIntegers.from_bytes(pack(values).to_bytes())
    assert unpack(packed).tolist() == values.tolist()
    assert (
        unpack(packed, start, start + length).tolist()
        == values[start : start + length].tolist()
    )


def test_words_are_packed_greedily():
    packed = pack(
        np.array([0] * 240 + [1] * 60 + [4095] * 5 + [2**63, 1, 2], np.uint64)
    )
    assert (packed.words >> 60).tolist() == [0, 2, 11, 15, 14]
    assert packed.words[-1] == 14 << 60 | 2 << 30 | 1 and packed.escapes.tolist() == [
        2**63
    ]
    assert pack(np.full(2 * BLOCK_SIZE + 1, 2**29)).block_offsets.tolist() == [
        0,
        BLOCK_SIZE // 2,
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
    ]


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="cut short"):
        PackedIntegers.from_bytes(pack(np.arange(100)).to_bytes()[:-8])


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    output_dir = tmp_path / "to kens"
    rows = [(2**40 - n, generate_text(n, 3000)) for n in range(150)] + EDGE_CASE_ROWS
    write_token_files(
        make_documents_df(spark, rows, "start", "position"),
        str(output_dir),
        tokenizer_path,
        ids_per_shard=1000,
    )
    # Simulate an orphaned shard left by a lost executor.
    (output_dir / "shards" / "abandoned.s8b").write_bytes(b"SIMPLE")
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected, offset = [], 0
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for _, text in rows]
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = [*encoding.ids, 0]
        expected.append(
            (offset, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    assert (
        collect_sorted_rows(
            read_token_files(spark, str(output_dir)),
            "start",
            "doc_id",
            "n_tokens",
            "ids_crc32",
            "ids",
        )
        == expected
    )
    assert len(list(output_dir.glob("shards/*"))) > 3


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
