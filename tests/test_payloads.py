"""Edge cases in payload parsing. All malformed JSON here is synthetic test data."""

import datetime as dt
import json
import random
from decimal import Decimal

from tests.support import assert_rows, collect_sorted_rows
from tiffin.model import get_schema
from tiffin.operators.edits import apply_defaults, check_columns, read_payloads

EDITED_AT = dt.datetime(2024, 3, 10, 2, 30, 15, 900_000)


def make_edits_df(spark, table, kind, payloads):
    edit = {"edited_at": EDITED_AT, "table_name": table, "kind": kind}
    rows = [
        edit | {"edit_id": edit_id, "payload": payload}
        for edit_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, get_schema("edits"))


def test_numbers_are_parsed_without_precision_loss(spark):
    cases = {
        "64.1249999999999999999": Decimal("64.12"),
        "0.00001": Decimal("0.00"),
        '"-64.125"': Decimal("-64.13"),
        "999.99" + "4" * 60: Decimal("999.99"),
        '"007"': Decimal(7),
    }
    parsed_df = read_payloads(
        make_edits_df(
            spark, "users", "update", [f'{{"weight_kg": {n}}}' for n in cases]
        ),
        "users",
        "update",
    )
    assert_rows(
        parsed_df.select("values.weight_kg", "violations"),
        [(value, "") for value in cases.values()],
    )


def test_rejects_invalid_integer_literals(spark):
    ages = [
        "1e2",
        "30.0",
        '"+30"',
        '"30\\n"',
        '"３０"',
        '""',
        "true",
        "[30]",
        "9223372036854775808",
    ]
    violations_df = check_columns(
        make_edits_df(spark, "users", "update", [f'{{"age": {age}}}' for age in ages])
    )
    assert_rows(
        violations_df,
        [(edit_id, "age", "users", "OUT_OF_RANGE") for edit_id in range(len(ages))],
    )


def test_duplicate_json_key_uses_last_value(spark):
    payloads = [
        '{"age": "x", "age": 3}',
        '{"age": 3, "age": null}',
        '{"age": 3, "\\u0061ge": "x"}',
        '{"Age": "x"}',
    ]
    violations_df = check_columns(make_edits_df(spark, "users", "update", payloads))
    assert collect_sorted_rows(violations_df, "edit_id", "reject_code") == [
        (1, "NULL_VALUE"),
        (2, "OUT_OF_RANGE"),
    ]


def test_json_like_strings_are_preserved(spark):
    texts = ['no: 12, "x": 5', "back\\", '\\": 7}', "😀" * 255]
    payloads = [
        json.dumps({"age": 1, "address": text, "height_cm": 2}) for text in texts
    ]
    parsed_df = read_payloads(
        make_edits_df(spark, "users", "update", payloads), "users", "update"
    )
    assert_rows(
        parsed_df.select("values.address", "values.height_cm", "violations"),
        [(text, 2, "") for text in texts],
    )


def test_parses_last_field_of_large_payload(spark):
    padding = {f"key {i}": [i, "x"][i % 2] for i in range(20_000)}
    payload = json.dumps(padding | {"ingredients": 'é"' * 100_000, "price": 7})
    parsed_df = read_payloads(
        make_edits_df(spark, "menus", "update", [payload]), "menus", "update"
    )
    assert_rows(
        parsed_df.selectExpr(
            "length(values.ingredients)", "values.price", "violations"
        ),
        [(200_000, 7, "")],
    )


def test_payload_is_valid_iff_single_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(11)
    valid_json = '{"a": -1.5e3, "b": "x\\"y: 1", "c": [0, {"d": 20}], "e": null}'
    payloads = [
        "{}{}",
        "{},{}",
        "{}]}",
        "{},{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        "null",
        " {} ",
        "{1: 2}",
        '{"a": 01}',
    ]
    payloads += ['{},{}],"more":[1', '{}],"items":[{},{"a": 1}']
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        payloads.append(
            valid_json[:pos]
            + rng.choice([*'{}[]",:\\0-.e \n', ""])
            + valid_json[pos + rng.randrange(3) :]
        )
    malformed_df = check_columns(
        make_edits_df(spark, "users", "update", payloads)
    ).filter("reject_code = 'BAD_PAYLOAD'")
    rejected_payloads = {
        payloads[edit_id] for (edit_id,) in collect_sorted_rows(malformed_df, "edit_id")
    }
    assert rejected_payloads == {
        payload for payload in payloads if not is_json_object(payload)
    }


def test_default_timestamp_is_edit_time_truncated_to_seconds(spark):
    defaults_df = apply_defaults(
        make_edits_df(
            spark, "meal_orders", "insert", ["{}", '{"ordered_at": null}', "{"]
        )
    )
    assert_rows(defaults_df, [(0, "ordered_at", "meal_orders", "2024-03-10 02:30:15")])
