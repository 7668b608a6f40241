"""All passwords, keys and tokens in this file are synthetic test data."""

import hashlib
import random
import re
import tracemalloc
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tablelab.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, brute_force_bits

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "token",
        "api_key",
        "APIKEY",
        "ſecret",
        "to\u212aen",
        "pwd",
        "pin",
    ),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\t",
        "\n",
        " is ",
        "--",
        "Bearer ",
        "://u:",
        "@",
        "é😀",
    ),
    *("AKIA", "ABCDEFGH12", "0123456789abcdef", "deadbeef", "abc", "Qwerty1", "+/_.-"),
]


def reference_pattern_matches(text):
    keywords = "password|passwd|secret|token|api_?key"
    case_insensitive_keywords = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keywords
    )
    rules = [
        (
            rf"""({case_insensitive_keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("dragon1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("zxcvbnm,", ["walk"]),
        ("k9k9k9k9k9", ["repeat"]),
        ("chocolateeeeeeee", ["word", "repeat"]),
        ("horseX7#mQbattery", ["word", "brute", "word"]),
        ("", []),
    ],
)
def test_values_split_into_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in GuessCostEstimator().cheapest_split(value)[1]
    ] == patterns


def test_split_minimizes_guess_cost():
    rng = random.Random(1)
    estimator = GuessCostEstimator()
    for _ in range(300):
        value = "".join(
            rng.choices(["pass", "word", "19", "84", "asd", "f", "aa", "X", "!"], k=6)
        )
        candidates = [(s.start, s.end, s.bits) for s in estimator.matches(value)] + [
            (start, end, (end - start) * brute_force_bits(value))
            for end in range(len(value) + 1)
            for start in range(end)
        ]

        @cache
        def min_cost(offset):
            costs = (
                bits + SEGMENT_BITS + min_cost(end)
                for start, end, bits in candidates
                if start == offset
            )
            return min(costs, default=0)

        bits, segments = estimator.cheapest_split(value)
        assert bits == pytest.approx(min_cost(0))
        assert (
            "".join(value[segment.start : segment.end] for segment in segments) == value
        )


def test_peak_memory_per_character_is_bounded_for_long_values():
    estimator = GuessCostEstimator()
    value = "a" * 50_000
    tracemalloc.start()
    _, segments = estimator.cheapest_split(value)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [segment[:3] for segment in segments] == [("repeat", 0, len(value))]
    assert peak_bytes < 50 * len(value)
