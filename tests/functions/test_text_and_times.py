from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from weirhouse.functions import times
from weirhouse.functions.text import folder_name, parse_strict_integer, words


def check(spark, data_type, column_fn, cases):
    input_df = frame(spark, f"x {data_type}", [(value,) for value in cases])
    assert_rows_equal(input_df.select("x", column_fn(F.col("x"))), cases.items())


def test_strict_integer_requires_in_range_ascii_digits_with_optional_sign(spark):
    valid = {"7": 7, "+042": 42, "-0": 0, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid = ["", " 7", "7 ", "7\n", "7.0", "1e3", "+", "--1", "٧", "2147483648", None]
    check(
        spark,
        "string",
        lambda x: parse_strict_integer(x, "int"),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_words_splits_only_on_spaces_and_line_breaks(spark):
    check(
        spark,
        "string",
        words,
        {" a  b\r\nc\td, ": ["a", "b", "c\td,"], "": [], None: None},
    )


def test_invalid_folder_names_map_to_placeholder(spark):
    invalid = dict.fromkeys(["../up", "", "x" * 300, None], "-")
    check(spark, "string", folder_name, {"cart_info": "cart_info", **invalid})


def test_floor_division_is_exact(spark):
    cases = {19: 1, -1: -1, -10: -1, -11: -2, 2**63 - 1: (2**63 - 1) // 10}
    check(spark, "bigint", lambda x: times.floor_div(x, 10), cases)
    check(spark, "int", lambda x: times.floor_div(x, 5), {-(2**31): -(2**31) // 5})


def test_timestamp_formatting_uses_utc_and_returns_null_when_out_of_range(spark):
    cases = {
        -1: "1969-12-31 23:59:59",
        1_710_037_800: "2024-03-10 02:30:00",
        253_402_300_799: "9999-12-31 23:59:59",
        253_402_300_800: None,
        -(2**63): None,
    }
    check(spark, "bigint", times.clock_text, cases)
    check(
        spark,
        "bigint",
        times.date_id,
        {ts: text and text[:10] for ts, text in cases.items()},
    )


def test_timestamp_parsing_returns_null_for_invalid_input(spark):
    valid = {"2024-02-29 23:59:59": 1_709_251_199, "2024-03-10 02:30:00": 1_710_037_800}
    invalid = [
        "2023-02-29 00:00:00",
        "0000-00-00 00:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
        "2024-02-29T23:59:59",
        "2024-2-29 23:59:59",
        "2024-02-29 23:59:59\n",
        "2024-02-29",
        None,
    ]
    check(spark, "string", times.clock_seconds, {**valid, **dict.fromkeys(invalid)})
    dates = {text: text[:10] for text in valid}
    check(spark, "string", times.clock_date_id, {**dates, **dict.fromkeys(invalid)})
