"""Helpers for running NumPy and Arrow code over a column in size-bounded chunks within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tiffin.llm.columns import with_struct_fields

CHUNK_BYTES = 1 << 20
# Fixed per-row overhead, which also bounds the row count of a chunk of very small rows.
_ROW_BYTES = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_BYTES


def _configure_small_batches(df: DataFrame) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Each batch is buffered off-heap several times during transfer, so the default size uses about 200 MB per task.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    chunk_ids = np.cumsum(sizes.astype(np.int64) + _ROW_BYTES) // CHUNK_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    )


def map_chunks(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `transform` via `mapInArrow` to chunks of about `CHUNK_BYTES` of `text`, never splitting a row."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return transform(
            batch[start:end]
            for batch in batches
            for start, end in _chunk_bounds(batch["text"])
        )

    _configure_small_batches(df)
    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Sequence]],
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF. Only `input_col` is transferred out of the JVM.

    `compute` is called once per task with the chunks of `input_col`, and yields one array per column for each chunk.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[start:end] for batch in batches for start, end in _chunk_bounds(batch)
        )
        for columns in compute(chunks):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    _configure_small_batches(df)
    return with_struct_fields(
        df, F.arrow_udf(process_partition, return_type)(input_col), return_type.names
    )


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the `len(values) + 1` offsets and the concatenated bytes of all non-null strings or binaries."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`, which must cover the whole array. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty))
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


class TokenizedChunk(NamedTuple):
    """A chunk's dictionary-encoded words, in order. `codes` indexes `vocabulary`; `rows` indexes the input texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedChunk:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return TokenizedChunk(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_list(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
