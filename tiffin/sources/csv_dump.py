r"""Lossless CSV dumps of the stored tables.

Each record is written on a single line so that files of any size are splittable. Line breaks and a few other
characters in string columns are therefore percent-encoded. Null is written as `\N` and the empty string as `""`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.model import get_schema

# The percent sign must come first so that it is encoded before the other characters and decoded after them.
ESCAPES = (("%", "%25"), ("\\", "%5C"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"))

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark writes millisecond precision by default; its reader accepts any precision.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _replace_substrings(
    column_name: str, replacements: Iterable[tuple[str, str]]
) -> Column:
    column = F.col(column_name)
    for old, new in replacements:
        column = F.replace(column, F.lit(old), F.lit(new))
    return column


def _replace_in_string_columns(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    return df.withColumns(
        {
            name: _replace_substrings(name, replacements)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def write_dump(df: DataFrame, output_dir: str) -> None:
    """Write `df` as CSV files with headers to `output_dir`, which must not already exist."""
    _replace_in_string_columns(df, ESCAPES).write.options(
        **CSV_OPTIONS, timestampNTZFormat=TIMESTAMP_FORMAT
    ).csv(output_dir)


def read_dump(spark: SparkSession, table: str, input_dir: str) -> DataFrame:
    """Read a dump using the declared schema of `table`. A header mismatch or malformed record fails the read."""
    df = (
        spark.read.schema(get_schema(table))
        .options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
        .csv(input_dir)
    )
    return _replace_in_string_columns(
        df, [(code, character) for character, code in reversed(ESCAPES)]
    )
