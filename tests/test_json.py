"""Tests for strict JSON parsing: the entire input must be valid, and values are never coerced to another type."""

from pyspark.sql.functions import col, isnotnull

from libgauge.functions import json
from libgauge.schemas import COUNT, build_struct
from tests.support import make_df, collect_records, utc

# Deliberately malformed inputs, including some that try to close the wrapper array or object used during parsing.
INVALID_JSON_TEXTS = ["", " ", "{} x", "[1],[2]", "[]]", "[]]}", '[]],"x":[[]']
INVALID_JSON_TEXTS += ["{'a':1}", '[{"a":1},]', '[{"a":NaN}]', '[{"a":01}]']
INVALID_JSON_TEXTS += [
    '[{"a":1,"b":"\t"}]',
    '[{"a":1,"b":"\\q"}]',
    '[{"a":1}',
    "﻿[]",
    "[] // note",
    None,
]


def evaluate(spark, texts, add_columns, value_col) -> dict:
    df = add_columns(
        make_df(spark, "text string", [(text,) for text in texts]), col("text")
    )
    return {
        row["text"]: row["value"]
        for row in collect_records(df.select("text", value_col.alias("value")))
    }


def parse_typed_member(spark, literals, convert) -> list:
    texts = [f'{{"a":{literal}}}' for literal in literals]
    values = evaluate(
        spark, texts, json.with_document, convert(json.member("document", "a"))
    )
    return [values[text] for text in texts]


def test_with_document_parses_only_fully_valid_json(spark):
    valid = ["null", "7", '"x"', " {}\n", "[[]]", '{"a":1,"a":2}']
    parsed = evaluate(
        spark, valid + INVALID_JSON_TEXTS, json.with_document, isnotnull("document")
    )
    assert [text for text in valid + INVALID_JSON_TEXTS if parsed[text]] == valid


def test_as_integer_accepts_only_64_bit_integer_literals(spark):
    valid = ["7", "-0", str(2**63 - 1), str(-(2**63))]
    invalid = ['"7"', "7.0", "7e0", "true", "null", "[7]", str(2**63)]
    assert parse_typed_member(spark, valid + invalid, json.as_integer) == [
        *map(int, valid),
        *[None] * len(invalid),
    ]


def test_as_text_decodes_escapes_without_type_coercion(spark):
    literals = ['" \\u00e9\\n"', '""', "5", "null", "{}"]
    assert parse_typed_member(spark, literals, json.as_text) == [
        " é\n",
        "",
        None,
        None,
        None,
    ]


def test_as_instant_requires_valid_date_time_and_timezone(spark):
    valid = ['"2024-02-29T23:30:00Z"', '"2024-03-01T05:00:00+05:30"']
    valid += ['"2024-02-29T23:30Z"', '"2024-02-29T18:30:00.0-0500"']
    valid += ['"2024-02-29T23:30:00,0Z"', '"20240229T233000Z"', '"20240301T0130+02"']
    invalid = ['"2024-02-29T23:30:00"', '"2024-02-29"', '"2023-02-29T00:00:00Z"']
    invalid += ['"2024-02-29T23:30:00Z\\n"', "1709249400"]
    expected = [utc("2024-02-29T23:30")] * len(valid) + [None] * len(invalid)
    assert parse_typed_member(spark, valid + invalid, json.as_instant) == expected


def test_type_names(spark):
    literals = ["null", "false", "1", "1.0", "1e2", '"1"', "[]", "{}"]
    expected = [
        "null",
        "boolean",
        "integer",
        "float",
        "float",
        "string",
        "array",
        "object",
    ]
    assert parse_typed_member(spark, literals, json.type_name) == expected


def test_keys_are_case_sensitive_and_duplicate_keys_use_last_value(spark):
    value_col = json.as_integer(json.members("document", "a")["a"])
    expected = {'{"A":1}': None, '{"a":1,"a":2}': 2}
    assert evaluate(spark, expected, json.with_document, value_col) == expected


def test_permissive_array_parsing_keeps_valid_elements_and_nulls_type_mismatches(spark):
    expected = {
        "[]": [],
        '[{"a":1,"b":[2]},{"A":3},null]': [{"a": 1}, {"a": None}, None],
        '[{"a":1},{"a":"2"},5,[{"a":6}],{"a":7}]': [
            {"a": 1},
            {"a": None},
            None,
            None,
            {"a": 7},
        ],
        '[{"a":1,"a":2}]': [{"a": 2}],
        **dict.fromkeys(["{}", '{"a":1}', "null", *INVALID_JSON_TEXTS]),
    }

    def with_items(df, text_col):
        return json.parse_array_permissive(df, text_col, build_struct(a=COUNT))

    assert evaluate(spark, expected, with_items, col("items")) == expected
