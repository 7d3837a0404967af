"""Read and write token ids as Simple-8b encoded shards.

A token directory contains `shards/*.s8b` and a Parquet `index` listing each shard's documents and their lengths.
Each task attempt writes uniquely named shards and Spark commits the index, so partial output from a lost executor
is never read.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters, whitespace
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm.batches import map_chunks, sizes_to_offsets, to_list
from tiffin.llm.columns import null_to_empty
from tiffin.llm.simple8b import PackedIntegers, pack, unpack
from tiffin.llm.word_cache import WordwiseEncoder, cache_per_worker
from tiffin.plans.ordering import totals_before
from tiffin.sources.files import Location

_INDEX_SCHEMA = "shard string, doc_ids array<long>, lengths array<long>, n_ids long"
_WORDS_PER_CALL = 512


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    ids_per_shard: int = 1 << 21,
) -> None:
    """Tokenize each `text` in full, append `eos_id`, and write the ids to a new `output_dir` by ascending `doc_id`.

    Null texts are treated as empty and null `doc_id`s sort first. Rows with the same `doc_id` are all written, ordered
    by text. Other columns are ignored. Each shard ends on a document boundary soon after reaching `ids_per_shard`.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(spark, lambda: build_text_encoder(tokenizer_json))
    shards_path = Location(spark, output_dir) / "shards"
    shards_path.make_folder()
    shards_uri = str(shards_path)

    def encode_chunks(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for chunk in chunks:
            id_lists = get_encoder()(chunk["text"])
            ids = np.insert(
                id_lists.values.to_numpy().view(np.uint32),
                id_lists.offsets.to_numpy()[1:],
                eos_id,
            )
            yield chunk["doc_id"], id_lists.value_lengths().to_numpy().astype(
                np.int64
            ) + 1, ids

    def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for encoded_chunk in encode_chunks(chunks):
            pending.append(encoded_chunk)
            if sum(len(ids) for _, _, ids in pending) >= ids_per_shard:
                yield _write_shard(shards_uri, *zip(*pending))
                pending = []
        if pending:
            yield _write_shard(shards_uri, *zip(*pending))

    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    index = map_chunks(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"),
        write_partition,
        _INDEX_SCHEMA,
    )
    index.withColumn("position", F.monotonically_increasing_id()).write.parquet(
        f"{output_dir}/index"
    )


def _write_shard(
    shards_uri: str, doc_ids: Iterable, lengths: Iterable, ids: Iterable
) -> pa.RecordBatch:
    name = f"{uuid4().hex}.s8b"
    lengths = np.concatenate(lengths)
    fs, path = _resolve_file_system(shards_uri)
    with fs.open_output_stream(f"{path}/{name}") as stream:
        stream.write(pack(np.concatenate(ids)).to_bytes())
    doc_ids = pa.ListArray.from_arrays([0, len(lengths)], pa.concat_arrays(doc_ids))
    return pa.record_batch(
        {
            "shard": [name],
            "doc_ids": doc_ids,
            "lengths": [lengths],
            "n_ids": [lengths.sum()],
        }
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode the shards into one `(doc_id, start, n_tokens, ids_crc32, ids)` row per document.

    `start` is the document's global token offset, and `ids_crc32` is the checksum of its ids as little-endian 32-bit
    integers. Pass `with_ids=False` to verify a directory without returning the `ids` column.
    """
    shards_uri = str(Location(spark, input_dir) / "shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_file_system(shards_uri)
        for name, doc_ids, lengths, start in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            with fs.open_input_stream(f"{path}/{name}") as stream:
                ids = unpack(PackedIntegers.from_bytes(stream.readall())).astype("<u4")
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            columns = {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths.values,
                "ids_crc32": [
                    zlib.crc32(ids[begin:end])
                    for begin, end in pairwise(offsets.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int64))
            yield pa.record_batch(columns)

    index = spark.read.schema(f"{_INDEX_SCHEMA}, position long").parquet(
        f"{input_dir}/index"
    )
    starts = totals_before(index.select("position", "n_ids"), [], start="n_ids").select(
        "position", "start"
    )
    # Set the partition count explicitly: Spark would size tasks by the index rows, which are tiny next to the shards.
    n_tasks = max(
        min(index.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    shards = (
        index.join(starts, "position")
        .select("shard", "doc_ids", "lengths", "start")
        .repartition(n_tasks, "shard")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return shards.mapInArrow(
        read_shards, f"{schema}, ids array<long>" if with_ids else schema
    )


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that matches the `tokenizers` output for `tokenizer_json`, without adding special tokens.

    For a plain byte-level BPE, only uncached words are sent to the tokenizer, which is several times faster.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level(config):
        return lambda texts: pa.array(encode(to_list(texts)), pa.list_(pa.int32()))

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[bytes]) -> list[bytes]:
        """Concatenate words where their boundaries are preserved, encode them, and split the ids by byte offset."""
        joined = b"".join(words)
        offsets = sizes_to_offsets(list(map(len, words)))
        can_join = _find_byte_level_splits(np.frombuffer(joined, np.uint8))[
            offsets[:-1]
        ]
        can_join[::_WORDS_PER_CALL] = False
        runs = [
            joined[begin:end].decode()
            for begin, end in pairwise([*offsets[:-1][~can_join].tolist(), len(joined)])
        ]
        ids = np.fromiter(chain.from_iterable(encode(runs)), np.int32)
        id_bytes = ids.tobytes()
        id_offsets = 4 * np.searchsorted(sizes_to_offsets(token_lengths[ids]), offsets)
        return [id_bytes[begin:end] for begin, end in pairwise(id_offsets.tolist())]

    return WordwiseEncoder(_find_byte_level_splits, encode_words)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_plain_tokens = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_standard
        and has_plain_tokens
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_BLANK = _byte_mask(whitespace.encode())
_LETTER = _byte_mask(ascii_letters.encode())
_STOP = _byte_mask(b".,;:!?")
# Leading bytes that cannot start a whitespace character or a special token.
_NON_WHITESPACE = ~_byte_mask(bytes(range(0x21)) + b"<\xc2\xe1\xe2\xe3")
_BYTE_CLASSES = (
    (_BLANK + 2 * _NON_WHITESPACE + 4 * _LETTER + 8 * _STOP).astype(np.uint8).tobytes()
)


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level regex always ends a match without looking further ahead.

    These are before the last whitespace character preceding a word, after that character unless it is a space, and
    between a letter and one of `.,;:!?`.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_last_whitespace = (before & 1 > 0) & (after & 2 > 0)
    is_split = np.zeros(len(data), bool)
    is_split[:-1] = is_last_whitespace
    is_split[1:] |= is_last_whitespace & (data[:-1] != ord(" ")) | (before & 4 > 0) & (
        after & 8 > 0
    )
    return is_split
