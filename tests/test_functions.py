"""Test column expressions on individual values. The malformed inputs are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import create_df_from_columns
from tidebook.functions import bodies, paths, times, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that an expression maps each string to its expected value, with ANSI mode on and off."""

    def assert_expression(expression, expected: dict) -> None:
        input_df = create_df_from_columns(spark, text=pa.array(expected, pa.string()))
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect())
            == expected
        )

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_expression
    spark.conf.unset("spark.sql.ansi.enabled")


def test_to_integer_truncates_and_preserves_64_bit_precision(check):
    valid_cases = {
        " 12 ": 12,
        "12.0": 12,
        "-12.9": -12,
        "1.2E3": 1200,
        "9007199254740993.0": 2**53 + 1,
    }
    check(
        values.to_integer,
        valid_cases | dict.fromkeys(["", "x", "1,5", "NaN", "1e30", None]),
    )


def test_to_double_accepts_only_finite_decimals(check):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e999", "1,5", "4d", "0x1p3", None]
    )
    check(values.to_double, {" 4.5 ": 4.5, "-1e2": -100.0, "7": 7.0} | invalid_cases)


def test_to_boolean_accepts_only_true_and_false(check):
    check(
        values.to_boolean,
        {"true": True, " false ": False, "1": None, "yes": None, None: None},
    )


def test_partition_hour_must_be_zero_padded_and_valid(check):
    expected = {
        "raw/year=2026/month=03/day=08/hour=02": datetime(2026, 3, 8, 2),
        "year=2024/month=02/day=29/hour=23": datetime(2024, 2, 29, 23),
        "raw/year=2026/month=03/day=08/hour=7": None,
        "raw/year=2026/month=02/day=30/hour=00": None,
        "raw/year=2026/month=03/day=08/hour=24": None,
        "raw/year=0000/month=03/day=08/hour=00": None,
        "raw/year=2026/month=03/day=08/hour=02/more": None,
        "2026-03-08 02:00:00": None,
        "": None,
    }
    check(paths.hour_of_folder, expected)
    assert {folder: paths.parse_hour_folder(folder) for folder in expected} == expected


def test_partition_path_and_timestamp_are_zero_padded(check):
    def format_path_and_timestamp(text):
        timestamp = text.cast("timestamp_ntz")
        return F.concat_ws(
            " ",
            paths.hour_folder("raw", timestamp),
            paths.format_capture_timestamp(timestamp),
        )

    check(
        format_path_and_timestamp,
        {
            "2026-03-08 02:04:05.9": "raw/year=2026/month=03/day=08/hour=02 20260308_020405"
        },
    )


def test_parses_region_from_file_name(check):
    expected = {
        "a/order_data_20260101_120000_10000002.7.json": 10000002,
        "a/order_data_20260101_120000.7.json": None,
    }
    unnumbered_path = "a/order_data_20260101_120000_10000002.json"
    check(paths.region_of_file, expected | {unnumbered_path: None})
    check(
        lambda path: paths.region_of_file(path, unnumbered=True),
        expected | {unnumbered_path: 10000002},
    )


def test_custom_pattern_overrides_default_timestamp_formats(check):
    expected = {
        "08/03/2026 02:30": datetime(2026, 3, 8, 2, 30),
        "30/02/2026 02:30": None,
        "08/03/2026 02:30 and more": None,
        "2026-03-08T02:30:00Z": None,
        None: None,
    }
    check(
        lambda text: times.parse_timestamp(text, pattern="dd/MM/yyyy HH:mm"), expected
    )


def test_listing_accepts_only_integer_arrays(check):
    invalid_cases = dict.fromkeys(
        ["[1.5]", '["1"]', "[1, null]", "[[1]]", "[1", "[1]]", '{"items": [1]}']
    )
    valid_cases = {" [1, 2]\n": [1, 2], "[]": []}
    check(
        lambda body: bodies.parse_items(body, bodies.INTEGER),
        valid_cases | invalid_cases,
    )


def test_adds_metadata_without_modifying_records(check):
    def add_metadata(body):
        return bodies.wrap_with_metadata(body, [F.lit(7).alias("run_id")])

    expected = {
        '[{"price": 1.50}]': '{"items":[{"price": 1.50}],"run_id":7}',
        '{"items": [{"é": 1e3}]}\n': '{"items": [{"é": 1e3}],"run_id":7}',
    }
    check(add_metadata, expected)


@pytest.mark.parametrize("element", [bodies.ANY_OBJECT, bodies.ALL_FIELDS])
def test_rejects_trailing_content_even_if_it_mimics_parser_envelope(check, element):
    def count_items(body):
        return F.array_size(bodies.parse_items(body, element, allow_wrapper=True))

    malformed_bodies = [
        '[{"type_id":2}],"next":5',
        '{"items":[{"type_id":3}]},"x":1',
        '[1],"x":2',
        '[{}],"body":[{}]',
        '[{}],"frame_0":null}}',
        '[{}]},"x":{"y":1',
        '{"items":[{}]},"complete":true}',
        "[{}],[{}]",
        "[{}]}}",
    ]
    expected_counts = {
        "[{}]": 1,
        ' {"x": 1, "items": [{}, {}]}': 2,
        "null": None,
        '{"items": 1}': None,
    }
    check(
        bodies.is_json,
        dict.fromkeys(expected_counts, True) | dict.fromkeys(malformed_bodies, False),
    )
    check(count_items, expected_counts | dict.fromkeys(malformed_bodies))
