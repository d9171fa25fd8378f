import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from weirhouse.functions.json import decode_json_table

# Synthetic, deliberately invalid payloads.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "42",
    '[{"n": 1}]',
    '{"n": 1',
    '{"n": 1, "inner": {"s": "cut"}',
    '{"n": 1} trailing',
    '{"n": 1}}',
    '{"n": 1}{"n": 2}',
    '{"n": 1}, "more": 2',
    '{"n": 1}],"x":[1',
    '{"n": 1}],"whole":true} junk',
    '{"n": 1}],"all":[{"n": 0},{"n": 2}',
    '{"n": 1},{"n": 2}',
    '{1.50: 1, "s": 1.50}',
    "{'n': 1}",
    '{"n": NaN}',
    '{"n": 1, "s": 01.5}',
    '{"n": 1, "inner": {"s": oops, "t": 2}}',
    '{"n": 1, "s": "raw\ttab"}',
]
JSON_SCHEMA = "n bigint, s string, inner struct<s string>"


def decode(spark, payloads, schema=JSON_SCHEMA, **derived_columns):
    df = frame(spark, "i int, body string", enumerate(payloads))
    return decode_json_table(df, "body", schema, derived_columns)


def test_skips_payloads_that_are_not_a_single_valid_object(spark):
    assert_rows_equal(decode(spark, INVALID_JSON_OBJECTS), [])


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        '{"n": "five", "s": "a", "inner": {"s": "b"}}',
        '{"n": 1.0, "inner": [1, {"s": "x"}], "s": "a"}',
        '{"n": 99999999999999999999, "inner": "", "s": "a"}',
        ' { "N": 1, "\\u006e" : 2, "unknown": {"n": 3} } ',
    ]
    assert_rows_equal(
        decode(spark, payloads, twice=F.col("n") * 2),
        [
            (0, None, "a", ("b",), None),
            (1, None, "a", None, None),
            (2, None, "a", None, None),
            (3, 2, None, None, 4),
        ],
    )


def test_numbers_read_as_strings_are_preserved_verbatim(spark):
    numbers = [
        "10.50",
        "12345678901234567.89",
        "1e3",
        "-0",
        "-0.0",
        "7",
        "1" + "0" * 30,
        "2.5E-10",
    ]
    payloads = [f'{{"s" : {number} , "inner":{{"s":{number}}}}}' for number in numbers]
    assert_rows_equal(
        decode(spark, payloads).select("s", "inner.s"), [(n, n) for n in numbers]
    )


def test_large_record_is_not_truncated(spark):
    text = '\\":1.50,' * 200_000
    (row,) = decode(
        spark, [json.dumps({"s": text})[:-1] + ', "inner": {"s": 2.50}}']
    ).collect()
    assert (row.s, row.inner.s) == (text, "2.50")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(alphabet='":,{}\\ 1.50e-é'), min_size=50, max_size=100))
def test_numeric_text_inside_strings_is_unchanged(spark, texts):
    payloads = [
        f'{{"n": 1, "s": {json.dumps(text)}, "inner": {{"s": 1.50}}}}' for text in texts
    ]
    assert_rows_equal(
        decode(spark, payloads),
        [(i, 1, text, ("1.50",)) for i, text in enumerate(texts)],
    )


def test_preserves_precision_regardless_of_whitespace_or_field_name(spark):
    payloads = [
        '{"m": {"a"'
        + " " * 500
        + ':12345678901234567.80, "p ":10.50, "\\\\":1.0, "":2.0}}'
    ]
    (row,) = decode(spark, payloads, "m map<string, string>").collect()
    assert row.m == {"a": "12345678901234567.80", "p ": "10.50", "\\": "1.0", "": "2.0"}


def test_numbers_in_nested_map_values_are_preserved_verbatim(spark):
    nested = '{"a":1.50,"b":[2.50,"3.50",1e3]}'
    payload = (
        f'{{"m": {{"x": {nested}, "y": 4.50, "z": {json.dumps(nested)}}}, "n": 7}}'
    )
    (row,) = decode(spark, [payload], "m map<string, string>, n bigint").collect()
    assert (row.m, row.n) == ({"x": nested, "y": "4.50", "z": nested}, 7)


def test_string_field_nulls_objects_and_arrays_but_keeps_json_like_strings(spark):
    payloads = [
        '{"n": 1, "s": {"a": 1}, "inner": {"s": 1.50}}',
        '{"n": 1, "s": "{\\"a\\":1}", "inner": {"s": [1, 2]}}',
        '{"n": "x", "s": "\\u005b1]", "other": {"twice": 1, "twice": 2}}',
    ]
    expected = [
        (0, 1, None, ("1.50",)),
        (1, 1, '{"a":1}', (None,)),
        (2, None, "[1]", None),
    ]
    assert_rows_equal(decode(spark, payloads), expected)
