"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. `translate` is slow, so pure ASCII text uses `lower` as a fast path."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of `struct` as top-level columns, replacing existing columns with the same names."""
    tmp_col = f"_{uuid4().hex}"
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: F.col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def select_with_row_struct(df: DataFrame, *input_cols: Column | str) -> DataFrame:
    """Select `input_cols` and a `row` struct of all original columns, so operator outputs cannot overwrite them."""
    return df.select(*input_cols, F.struct("*").alias("row"))
