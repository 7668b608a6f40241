import hashlib
import math
import time

import pytest
from pyspark.ml.linalg import SparseVector

from tablelab.functions import arrays, categories, numbers, sql, text
from tablelab.functions.hashing import unit_hash


@pytest.fixture
def evaluate(table):
    def evaluate_column(column, values, data_type="string"):
        return [
            row[0]
            for row in table(f"x {data_type}", zip(values)).select(column).collect()
        ]

    return evaluate_column


def test_parse_decimal_accepts_only_decimal_strings(evaluate):
    valid = {"70": 70, " 65.5 ": 65.5, "1e+05": 1e5, "+.5": 0.5, "5.": 5, "-1": -1}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "40,000",
        "7\n",
        "\t7",
        ".",
        "1e",
    ]
    parsed = evaluate(numbers.parse_decimal("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal_matches_sentinel_as_string(evaluate):
    assert evaluate(numbers.parse_decimal("x", "-1"), ["-1", "-1.0", " -1"]) == [
        None,
        -1,
        -1,
    ]


def test_parse_integer_rejects_decimals_and_overflow(evaluate):
    texts = [" +7 ", "7.0", "2147483647", "2147483648"]
    assert evaluate(numbers.parse_integer("x", "int"), texts) == [
        7,
        None,
        2**31 - 1,
        None,
    ]


def test_finite_nulls_non_finite_values_and_normalizes_negative_zero(evaluate):
    *missing, zero = evaluate(
        numbers.finite("x"), [None, math.nan, math.inf, -math.inf, -0.0], "double"
    )
    assert missing == [None] * 4
    assert math.copysign(1, zero) == 1


@pytest.mark.parametrize(
    "anywhere, expected", [(False, [1, 0, 0, None]), (True, [1, 1, 0, None])]
)
def test_like_flags(evaluate, anywhere, expected):
    flag = categories.like_flags("x", ["a / b"], anywhere)["x_ab"]
    assert evaluate(flag, ["a / b", "c, a / b", "A / B", None]) == expected


def test_category_label_helpers(evaluate):
    first_words = evaluate(categories.first_word("x"), ["I'm", "!a", "a_1é", None])
    assert first_words == ["I", "", "a_1", None]
    assert evaluate(categories.tidy_level("x"), [" ÉA\t "]) == ["Éa\t"]
    assert evaluate(categories.membership_flag("x", ["a"]), ["a", "A", None]) == [
        1,
        0,
        None,
    ]
    numbered = evaluate(
        categories.numbered_label("x", "Fold", 2), [1, 100, None], "int"
    )
    assert numbered == ["Fold01", "Fold100", None]


def test_number_to_category_avoids_scientific_notation(evaluate):
    levels = evaluate(
        categories.number_to_category("x", "c_"),
        [6, -0.0, 2.25, 1e7, 1e-5, math.nan],
        "double",
    )
    assert levels == ["c_6.0", "c_0.0", "c_2.25", "c_10000000.0", "c_0.00001", None]


def test_sql_literals_round_trip(spark):
    texts = ["it's", "a\\", "${env:HOME}", "%_", "\\%", "😀\n", ""]
    doubles = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, -math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(
            f"array({sql.string_literals(texts)})", sql.double_array_literal(doubles)
        )
        .first()
    )
    assert list(row) == [texts, doubles]


def test_unit_hash_matches_md5(evaluate):
    expected = int(hashlib.md5(b"42:split:-7").hexdigest()[:8], 16) / 2**32
    assert evaluate(unit_hash("x", "split", 42), [-7, None], "bigint") == [
        expected,
        None,
    ]


def test_concat_text_skips_nulls_but_keeps_empty_strings(table):
    df = table(
        "a string, b string, c string, d string", [("😀", None, "", "b"), [None] * 4]
    )
    actual = df.select(
        text.concat_text(df.columns), text.concat_text_length(df.columns)
    )
    assert actual.collect() == [("😀  b", 4), ("", 0)]


def test_text_cleaning_and_tokenization(evaluate):
    texts = ["a<br\n/>b&nbsp;café", "x < y&nbsp;😀|", "\N{KELVIN SIGN}elvin DON'T 4you"]
    assert evaluate(text.clean_text("x"), texts) == [
        "a b caf ",
        "x   y  |",
        " elvin DON'T  you",
    ]
    assert evaluate(text.tokenize_words("x", 4), texts) == [[], [], ["elvin", "don't"]]


def test_tokenize_words_supports_unicode_letters(evaluate):
    assert evaluate(text.tokenize_words("x", 4, r"\p{L}"), ["<b>Café</b> Мама"]) == [
        ["café", "мама"]
    ]


def test_unclosed_tags_do_not_take_quadratic_time(evaluate):
    start_time = time.monotonic()
    assert evaluate(text.tokenize_words("x", 4), ["<" * 1_000_000 + "last"]) == [
        ["last"]
    ]
    assert time.monotonic() - start_time < 30


def test_item_counts_are_computed_per_row(evaluate):
    counts = evaluate(
        arrays.item_counts("x"), [["b", "a", "b", "c"], ["a"], []], "array<string>"
    )
    assert counts == [[("a", 1), ("b", 2), ("c", 1)], [("a", 1)], []]


def test_sparse_vector_preserves_double_precision(evaluate):
    vector = arrays.sparse_vector(5, "array(1, 3)", "x")
    assert evaluate(vector, [[1 / 3, 1e-300]], "array<double>") == [
        SparseVector(5, [1, 3], [1 / 3, 1e-300])
    ]
