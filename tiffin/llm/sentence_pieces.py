"""SentencePiece encoding and decoding. The encoder runs a Viterbi search over Aho-Corasick matches.

At each character, the automaton's output links yield every piece ending there, and each match relaxes the best score
for that position. For unigram models this finds the most likely segmentation. BPE scores are merge ranks instead, so
two pieces may be adjacent only if applying BPE to their concatenation reproduces them. This leaves exactly one valid
path, the same one that BPE produces on the whole text. In both cases the ids match the `sentencepiece` library, which
is used here only to load the model and normalise text.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tiffin.llm.batches import (
    get_offsets_and_bytes,
    sizes_to_offsets,
    to_list,
    with_computed_columns,
)
from tiffin.llm.columns import null_to_empty
from tiffin.llm.word_cache import WordwiseEncoder, cache_per_worker

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 1 << 17
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER_SPEC, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_UNIGRAM, _BPE, _USER_DEFINED = 1, 2, 4


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode the full `text`, adding `piece_ids`, `n_pieces` and `lossless` (whether the text round-trips exactly).

    Null or empty text has no pieces. Duplicate rows are preserved, and existing columns with the output names are
    overwritten.
    """
    model_bytes = Path(model_path).read_bytes()
    get_model = cache_per_worker(
        documents.sparkSession, lambda: PieceModel(model_bytes)
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            ids = get_model().encode(texts)
            yield ids, ids.value_lengths(), pc.equal(get_model().decode(ids), texts)

    return with_computed_columns(
        documents,
        null_to_empty("text"),
        "piece_ids array<int>, n_pieces long, lossless boolean",
        encode_batches,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into `decoded`, treating null lists as empty and null or invalid ids as the unknown piece."""
    model_bytes = Path(model_path).read_bytes()
    get_model = cache_per_worker(encoded.sparkSession, lambda: PieceModel(model_bytes))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((get_model().decode(ids),) for ids in batches)

    return with_computed_columns(
        encoded, F.col("piece_ids"), "decoded string", decode_batches
    )


class PieceModel:
    """A SentencePiece unigram or BPE model loaded from serialised bytes."""

    def __init__(self, model_bytes: bytes):
        self._is_bpe = _parse_model_type(model_bytes) == _BPE
        self._file = processor = SentencePieceProcessor(model_proto=model_bytes)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        }
        self._scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        self._alphabet = frozenset(piece for piece in ids if len(piece) == 1)
        self._byte_ids = [i for i in range(len(processor)) if processor.is_byte(i)]
        self._surfaces = pa.array(
            map(self._surface, range(len(processor))), pa.large_binary()
        )
        # Decoding strips all leading spaces if the model trims them, and otherwise only the dummy prefix, if any.
        quantifier = (
            "*"
            if processor.normalize(" a") == processor.normalize("a")
            else f"{{,{processor.normalize('a').count(SPACE_MARK)}}}"
        )
        self._lead = re.compile(SPACE_MARK + quantifier)

        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in ids.items():
            self._automaton.add_word(
                piece,
                (
                    len(piece),
                    0.0 if self._is_bpe else self._scores[piece],
                    piece,
                    piece_id,
                ),
            )
        self._automaton.make_automaton()
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merge_to_themselves)

        # Text can safely be split into words between any two bytes that are never adjacent within a piece.
        self._parts = np.ones((256, 256), bool)
        self._parts[:, 0x80:0xC0] = False
        for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
            self._parts[pair] = False
        self._encoder = WordwiseEncoder(
            self._may_cut, lambda words: map(self._encode_word, words)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        id_lists = self._encoder(
            pa.array(map(self._file.normalize, to_list(texts)), pa.large_string())
        )
        if self._byte_ids:
            return id_lists
        # Without byte fallback, collapse consecutive unknown characters into a single unknown piece.
        ids = id_lists.values.to_numpy()
        rows = pc.list_parent_indices(id_lists).to_numpy()
        keep_mask = ids != self._file.unk_id()
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1] | (rows[1:] != rows[:-1])
        keep_mask[:1] = True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(rows[keep_mask], minlength=len(id_lists))),
            ids[keep_mask],
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._file.unk_id()
        )
        piece_offsets, data = get_offsets_and_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = (
            str(data[start:end].data, "utf-8", "replace")
            for start, end in pairwise(text_offsets)
        )
        return pa.array(
            [self._lead.sub("", text, 1).replace(SPACE_MARK, " ") for text in texts],
            pa.string(),
        )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._file.id_to_piece(piece_id)
        if self._file.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if self._file.is_control(piece_id) or self._file.is_unknown(piece_id):
            return self._file.decode([piece_id]).encode()
        return piece.encode()

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._parts.take(np.roll(data, 1).astype(np.uint16) << 8 | data)

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        if self._alphabet.issuperset(word):
            return array("i", self._viterbi(word)).tobytes()
        ids = array("i")
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            if is_known:
                ids.extend(self._viterbi(run))
            else:
                ids.extend(
                    [self._byte_ids[byte] for byte in run.encode()]
                    if self._byte_ids
                    else [self._file.unk_id()]
                )
        return ids.tobytes()

    def _viterbi(self, word: str) -> list[int]:
        """Return the piece ids of the best segmentation of `word`.

        `best_scores[end]` scores `word[:end + 1]`. The extra entry at index -1 represents the empty prefix.
        """
        best_scores = [-math.inf] * len(word) + [0.0]
        backpointers = [None] * (len(word) + 1)
        is_unigram = not self._is_bpe
        is_valid_pair = self._stay_apart
        for end, match in self._automaton.iter(word):
            prev_end = end - match[0]
            score = best_scores[prev_end] + match[1]
            if score > best_scores[end] and (
                is_unigram
                or is_valid_pair(
                    backpointers[prev_end][2] if prev_end >= 0 else "", match[2]
                )
            ):
                best_scores[end], backpointers[end] = score, match
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(backpointers[end][3])
            end -= backpointers[end][0]
        return ids[::-1]

    def _merge_to_themselves(self, left: str, right: str) -> bool:
        """Return whether BPE on `left + right` (best rank first, leftmost on ties) yields exactly these pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        no_merge_score = -math.inf
        while len(symbols) > 1:
            scores = [
                get_score(first + second, no_merge_score)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == no_merge_score:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([left, right] if left else [right])


def _parse_model_type(model_bytes: bytes) -> int:
    """Return `_UNIGRAM` or `_BPE`. Reject other model types and user-defined symbols, which are encoded differently."""
    fields = list(_iter_protobuf_fields(model_bytes))
    model_type = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER_SPEC, b""))).get(
        _MODEL_TYPE, _UNIGRAM
    )
    piece_types = {
        dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE)
        for field_number, value in fields
        if field_number == _PIECES
    }
    if model_type not in (_UNIGRAM, _BPE) or _USER_DEFINED in piece_types:
        raise ValueError(
            "only unigram and BPE models without user-defined symbols are supported"
        )
    return model_type


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` pairs from a protobuf message: integers for varints, raw bytes otherwise."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            yield field_number, message[offset : offset + size]
            offset += size
