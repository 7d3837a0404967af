"""Parse the JSON payload of an edit and validate its values against the declared fields.

`with_payload_entries` parses the payload. The other functions build SQL expressions over the columns that it adds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model import TIME_OF_ENTRY, Field

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# The only formats accepted for each type; Spark's casts alone are much more lenient.
TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "decimal(5,2)": r"-?\d+(\.\d+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_VALUE = (
    rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+[-\d]))*+:\s*+)({_JSON_NUMBER})'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_payload_entries(edits: DataFrame, fields: Iterable[Field] = ()) -> DataFrame:
    """Add `payload_keys` (null unless the payload is one complete JSON object) and each field's last raw value.

    Spark's parser converts numbers to doubles and ignores any content after the first value. Numbers are therefore
    quoted first to preserve precision, and the payload is parsed in an array between two sentinel objects. The
    sentinels hold the payload's hash and only stay in position if the payload is well formed.
    """
    sentinel = F.expr("""concat('{"seal":"', seal, '"}')""")
    quoted = F.regexp_replace("payload", _NEXT_NUMBER_VALUE, '$1"$2"')
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        quoted,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, "items array<map<string,string>>, damage string", _STRICT_JSON_OPTIONS
    )
    payload_map = "if(damage is null and get(items, 0).seal = seal and get(items, 2).seal = seal, get(items, 1), null)"
    reversed_entries = f"struct(reverse(map_keys({payload_map})) as payload_keys, reverse(map_values({payload_map})) as payload_texts)"
    text_exprs = (
        f"get(payload_texts, int(array_position(payload_keys, '{field.name}')) - 1) as {_text_column_name(field)}"
        for field in fields
    )
    # Exploding single-element arrays stops the optimizer from duplicating the parse in every expression that uses it.
    return (
        edits.withColumn("seal", F.xxhash64("payload").cast("string"))
        .select("*", F.inline(F.array(parsed)))
        .selectExpr("*", f"inline(array({reversed_entries}))")
        .selectExpr(*edits.columns, "payload_keys", *text_exprs)
    )


def has_payload_key(field: Field) -> str:
    return f"array_contains(payload_keys, '{field.name}')"


def _text_column_name(field: Field) -> str:
    return f"text_of_{field.name}"


def default_text(field: Field) -> str:
    """Return SQL for the default string value of `field`, used when an insert omits the key."""
    if field.default == TIME_OF_ENTRY:
        return "substring_index(cast(edited_at as string), '.', 1)"
    return f"'{field.default}'"


def typed_value(field: Field, fill_default: bool) -> str:
    """Return SQL that casts the payload value of `field` to its declared type. Enum values are lowercased."""
    raw_value = _text_column_name(field)
    if fill_default and field.default is not None:
        raw_value = f"if({has_payload_key(field)}, {raw_value}, {default_text(field)})"
    return (
        f"lower({raw_value})"
        if field.values
        else f"try_cast({raw_value} as {field.type})"
    )


def rule_violation_conditions(field: Field, value: str) -> dict[str, str]:
    """Map each reject code to the SQL condition under which a non-null `value` violates a constraint on `field`."""
    conditions = {}
    if field.values:
        conditions["BAD_ENUM"] = (
            f"lower({value}) not in ({', '.join(map(repr, field.values))})"
        )
    if field.length is not None:
        conditions["TOO_LONG"] = f"length({value}) > {field.length}"
    if field.non_negative:
        conditions["OUT_OF_RANGE"] = f"try_cast({value} as {field.type}) < 0"
    return conditions


def _reject_code_expr(field: Field) -> str:
    text_col = _text_column_name(field)
    is_required = (
        has_payload_key(field)
        if field.default is not None
        else f"(kind = 'insert' or {has_payload_key(field)})"
    )
    branches = (
        []
        if field.nullable
        else [("NULL_VALUE", f"{text_col} is null and {is_required}")]
    )
    branches += rule_violation_conditions(field, text_col).items()
    if field.type in TYPE_PATTERNS:
        is_parseable = rf"{text_col} rlike r'\A{TYPE_PATTERNS[field.type]}\z' and try_cast({text_col} as {field.type}) is not null"
        branches.append(
            ("OUT_OF_RANGE", f"{text_col} is not null and not ({is_parseable})")
        )
    return (
        "case "
        + " ".join(f"when {condition} then '{code}'" for code, condition in branches)
        + " end"
    )


def violations_expr(fields: Iterable[Field]) -> str:
    """Return SQL that lists all payload violations, e.g. `age:OUT_OF_RANGE,sex:BAD_ENUM`; empty if there are none."""
    violations = ", ".join(
        f"concat('{field.name}:', {_reject_code_expr(field)})" for field in fields
    )
    return (
        f"if(payload_keys is null, 'payload:BAD_PAYLOAD', concat_ws(',', {violations}))"
    )
