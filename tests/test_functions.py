"""Tests for column expressions. The edge-case and malformed strings are synthetic."""

import hashlib
import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitwright.functions import arrays, draws, errors, labels, numbers, text
from fitwright.operators.frames import create_local_df
from fitwright.operators.sampling import sample_exactly, sample_with_replacement
from tests.support import get_physical_plan, collect_sorted_rows

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)
numeric_like_strings = st.text("019.-", max_size=4) | st.text("19.+-e d", max_size=6)


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df.value)).collect()]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_tokenize(spark):
    cases = {
        "Bank's  Rates, Up! ": ["banks", "", "rates", "up!"],
        "": [""],
        "  ": [],
        " a": ["", "a"],
        "a ,": ["a", ""],
        "it’s\tA\nB": ["it’s\ta\nb"],
        "ΟΔΟΣ İ ÉTÉ": ["οδος", "i\N{COMBINING DOT ABOVE}", "été"],
        None: None,
    }
    assert_function_outputs(spark, text.tokenize, cases)


@pytest.mark.parametrize("separator", ["\t", ",", "|", ".", "^", "\\", "]", "x"])
def test_split_fields_drops_only_trailing_empty_fields(spark, separator):
    cases = {
        "a_b__": ["a", "b"],
        "_a__b": ["", "a", "", "b"],
        "__": [],
        "": [""],
        "a ": ["a "],
    }
    cases = {line.replace("_", separator): fields for line, fields in cases.items()}
    assert_function_outputs(
        spark, lambda line: text.split_fields(line, separator), cases | {None: None}
    )


def test_trim_trailing_hyphen(spark):
    cases = {
        "a-": "a",
        "a--": "a-",
        "-": "",
        "-a": "-a",
        "a-\n": "a-\n",
        "😀-": "😀",
        "a–": "a–",
    }
    assert_function_outputs(spark, text.trim_trailing_hyphen, cases | {None: None})


def test_trim_controls_and_strip_quotes(spark):
    assert_function_outputs(
        spark, text.trim_controls, {"\x00\t a\tb \r": "a\tb", "\xa0a": "\xa0a", " ": ""}
    )
    assert_function_outputs(
        spark, text.strip_quotes, {'"a ""b"""': "a b", "'a'": "'a'"}
    )


def test_hash_buckets(spark):
    cases = {"a": [3170], "abcd": [7100], "stocks": [3206], "été": [1572], "": [3372]}
    assert_function_outputs(
        spark, lambda token: text.hash_buckets(F.array(token), 10_000), cases
    )


def expected_number(candidate):
    decimal_match = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", candidate
    )
    return (
        float(candidate) if decimal_match and math.isfinite(float(candidate)) else None
    )


def test_parse_number(spark):
    valid_cases = {"1": 1.0, " -.5e1 ": -5.0, "+5.": 5.0, "007": 7.0, "1e-999": 0.0}
    invalid_inputs = [
        "",
        " ",
        "?",
        "NaN",
        "Infinity",
        "inf",
        "0,5",
        "1e999",
        "1f",
        "0x1p1",
        "1\n",
        "\t1",
        "１",
    ]
    assert_function_outputs(
        spark,
        numbers.parse_number,
        valid_cases | dict.fromkeys([*invalid_inputs, None]),
    )


@fast_settings
@given(st.lists(st.lists(numeric_like_strings), min_size=50))
def test_parse_numbers_matches_reference_grammar_on_both_code_paths(spark, records):
    expected = [list(map(expected_number, record)) for record in records]
    assert (
        apply_column_function(spark, numbers.parse_numbers, records, "array<string>")
        == expected
    )


def test_impute_missing(spark):
    texts = [["?", " ?", "1", None]]
    assert apply_column_function(
        spark, numbers.impute_missing, texts, "array<string>"
    ) == [["0", " ?", "1", None]]


def test_encode_and_decode_labels(spark):
    assert_function_outputs(
        spark,
        lambda code: labels.encode_label(code, "btem"),
        {"b": 0, "m": 3, "B": -1, "": -1},
    )
    expected_names = {1: "two", -1: "unknown", 2: "unknown", None: None}
    assert_function_outputs(
        spark,
        lambda label: labels.decode_label(label, ["one", "two"]),
        expected_names,
        "int",
    )


def test_array_literals_are_exact_and_constant_folded(spark):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -math.inf]
    df = spark.range(1).select(
        arrays.array_literal(values, "array<double>").alias("values")
    )
    assert df.first()[0] == values
    assert "from_json" not in get_physical_plan(df)


def test_one_hot(spark):
    assert_function_outputs(
        spark,
        lambda index: arrays.one_hot(index, 3),
        {0: [1, 0, 0], 2: [0, 0, 1]},
        "int",
    )


def test_logistic_functions_stay_finite(spark):
    assert_function_outputs(
        spark, errors.probability, {-1e9: 0.0, 0.0: 0.5, 1e9: 1.0}, "double"
    )
    expected_classes = {-1.0: 0.0, 0.0: 0.0, 1e-300: 1.0, math.nan: 0.0}
    assert_function_outputs(spark, errors.predicted_class, expected_classes, "double")


def test_draw_matches_seeded_md5_prefix(spark):
    cases = {
        key: int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in ["7", "", "é", "07"]
    }
    assert cases["7"] == 1219595150 / 2**32
    assert_function_outputs(spark, draws.draw, cases)


def test_last_fold_is_the_test_split(spark):
    key = F.col("id")
    fold_counts_df = (
        spark.range(5000)
        .groupBy(draws.assign_fold(key), draws.in_training_split(key))
        .count()
    )
    assert [row[:2] for row in collect_sorted_rows(fold_counts_df)] == [
        (fold, fold < 4) for fold in range(5)
    ]
    assert all(900 < row[2] < 1100 for row in collect_sorted_rows(fold_counts_df))


def test_sample_counts_are_poisson_in_train_and_test_splits(spark):
    df = spark.range(100_000).withColumn(
        "is_train", draws.in_training_split(F.col("id"))
    )
    sample_df = sample_with_replacement(df, "id", 0.5)
    counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(sample_df.groupBy("is_train", "copy_no").count())
    }
    for is_train, n_rows in [(True, 80_000), (False, 20_000)]:
        tail_probability = 1.0
        for copy_no in (1, 2, 3):
            tail_probability -= (
                math.exp(-0.5) * 0.5 ** (copy_no - 1) / math.factorial(copy_no - 1)
            )
            expected = n_rows * tail_probability
            assert abs(counts[is_train, copy_no] - expected) < 5 * math.sqrt(expected)


@pytest.mark.parametrize(("n_rows", "expected"), [(3, 3), (100_000, 40)])
def test_sample_exactly_returns_requested_size_or_all_rows(spark, n_rows, expected):
    assert (
        sample_exactly(spark.range(n_rows), "id", 40, n_rows, seed=1).count()
        == expected
    )


def test_sample_is_partition_independent_with_consecutive_copy_numbers(spark):
    df = spark.range(500).withColumn("note", F.lit(None).cast("string"))
    sample = collect_sorted_rows(sample_with_replacement(df, "id", 2.0))
    assert sample == collect_sorted_rows(
        sample_with_replacement(df.repartition(7), "id", 2.0)
    )
    assert sample != collect_sorted_rows(sample_with_replacement(df, "id", 2.0, seed=1))
    copy_counts = Counter(key for key, _, _ in sample)
    assert set(sample) == {
        (key, n + 1, None) for key in copy_counts for n in range(copy_counts[key])
    }
