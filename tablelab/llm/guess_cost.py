"""Password strength estimation by minimum-cost segmentation into patterns.

An attacker tries words, dates, repeats and keyboard walks before brute force (Wheeler, 2016). Every
substring that matches such a pattern gets a cost in bits, the base-2 logarithm of the number of
guesses, and dynamic programming finds the segmentation with the lowest total cost.
"""

from __future__ import annotations

import heapq
import re
import string
from array import array
from collections.abc import Iterator, Sequence
from math import inf, log2
from typing import NamedTuple

# Common password words, in roughly descending order of frequency.
COMMON_WORDS = """
    password admin welcome letmein iloveyou monkey dragon login abc football master sunshine
    princess baseball shadow superman secret hello freedom whatever trustno pass root test guest
    user default changeme love summer winter spring autumn hunter soccer hockey batman starwars
    michael jordan jennifer jessica ashley daniel thomas robert charlie andrew matthew george
    computer internet server database system access manager office company service backup temp
    flower orange banana apple cookie cheese coffee pepper chocolate purple silver golden diamond
    tiger lion eagle horse cat dog fish bear angel devil magic ninja pirate wizard king queen
    happy lucky money power super star moon sun blue red green black white house family friend
    correct battery staple open sesame world london paris berlin madrid abcd abcdef
    passwort hallo geheim schatz sommer bonjour soleil amour motdepasse hola amor clave secreto
""".split()

# US keyboard rows, unshifted and shifted. Each row starts half a key right of the one above.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Leetspeak characters and the letters they can replace.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_PATTERN = re.compile(
    rf"{_DAY}([-./]?){_MONTH}\1{_YEAR}|{_MONTH}([-./]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-./]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_YEAR_BITS = log2(200)
_DAY_BITS = log2(366)
_SEPARATOR_BITS = 2.0
_LONGEST_DATE = 10
_LONGEST_UNIT = 16
_LONGEST_WALK = 24
_SHORTEST_WALK = 3

# Per-segment overhead for choosing one of the five pattern types.
SEGMENT_BITS = log2(5)


class Segment(NamedTuple):
    """A substring matched as a ``word``, ``date``, ``repeat``, ``walk`` or ``brute`` force."""

    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Estimates guess costs using a word list ordered from most to least likely."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        ranked = dict.fromkeys(word.lower() for word in words)
        self._ranks = {word: rank for rank, word in enumerate(ranked, 1)}
        self._stems = {word[:end] for word in ranked for end in range(1, len(word) + 1)}

    def cheapest_split(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum guess cost of ``value`` in bits, and the corresponding segments.

        Matches are consumed lazily, so this takes linear time and stores three values per
        character: the minimum cost up to that position, and the last segment's start and pattern.
        """
        size = len(value) + 1
        char_bits = brute_force_bits(value)
        costs = array("d", [inf]) * size
        starts = array("q", [0]) * size
        patterns = [""] * size

        def update_cost(pattern: str, start: int, end: int, bits: float) -> None:
            if (cost := costs[start] + bits + SEGMENT_BITS) <= costs[end]:
                costs[end], starts[end], patterns[end] = cost, start, pattern

        matches = self.matches(value)
        costs[0], brute_start, match = 0.0, 0, next(matches, None)
        for pos in range(len(value)):
            while match and match.start == pos:
                update_cost(*match)
                match = next(matches, None)
            if costs[pos] < costs[brute_start] + (pos - brute_start) * char_bits:
                brute_start = pos
            update_cost(
                "brute", brute_start, pos + 1, (pos + 1 - brute_start) * char_bits
            )

        segments, end = [], len(value)
        while end:
            bits = costs[end] - costs[starts[end]] - SEGMENT_BITS
            segments.append(Segment(patterns[end], starts[end], end, bits))
            end = starts[end]
        return costs[-1], segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all pattern matches in ``value`` except brute force, ordered by start position."""
        periods = range(1, min(_LONGEST_UNIT, len(value) // 2) + 1)
        repeats = [self._repeats(value, period) for period in periods]
        match_iters = [
            self._words(value),
            _match_dates(value),
            _match_keyboard_walks(value),
            *repeats,
        ]
        return heapq.merge(*match_iters, key=lambda segment: segment.start)

    def _words(self, value: str) -> Iterator[Segment]:
        variants = {
            char: (char.lower(), *_LEET_SUBSTITUTIONS.get(char, ""))
            for char in set(value)
        }
        for start in range(len(value)):
            prefixes, end = [""], start
            while prefixes and end < len(value):
                prefixes = [
                    p + c
                    for p in prefixes
                    for c in variants[value[end]]
                    if p + c in self._stems
                ]
                end += 1
                for word in (prefix for prefix in prefixes if prefix in self._ranks):
                    bits = log2(self._ranks[word]) + _variation_bits(
                        value[start:end], word
                    )
                    yield Segment("word", start, end, bits)

    def _repeats(self, value: str, period: int) -> Iterator[Segment]:
        """Yield each repeat run, plus its prefixes and suffixes in case another match overlaps."""
        for run in re.finditer(rf"(?s)(.{{{period}}})\1++", value):
            unit, (run_start, run_end) = run[1], run.span()
            is_periodic = unit in (2 * unit)[1:-1]
            if is_periodic:
                continue
            unit_bits = self.cheapest_split(unit)[0] - SEGMENT_BITS
            for end in range(run_start + 2 * period, run_end, period):
                yield Segment(
                    "repeat",
                    run_start,
                    end,
                    unit_bits + log2((end - run_start) // period),
                )
            for start in range(run_start, run_end - period, period):
                yield Segment(
                    "repeat",
                    start,
                    run_end,
                    unit_bits + log2((run_end - start) // period),
                )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost in bits per character for the character classes in ``value``."""
    char_classes = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    chars = set(value)
    alphabet_size = sum(
        len(members) for members in char_classes if chars.intersection(members)
    )
    if chars.difference(*char_classes):
        alphabet_size += len(string.punctuation)
    return log2(max(alphabet_size, 1))


def _variation_bits(token: str, word: str) -> int:
    """Count one bit per leet substitution and per uppercase letter; all caps counts as one bit."""
    case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
    return case_bits + sum(a != b for a, b in zip(token.lower(), word))


def _match_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer(rf"(?=([0-9][-./0-9]{{3,{_LONGEST_DATE - 1}}}))", value):
        start, candidate = match.start(), match[1]
        if re.match(r"(19|20)\d\d", candidate):
            yield Segment("date", start, start + 4, _YEAR_BITS)
        for length in range(6, len(candidate) + 1):
            if _DATE_PATTERN.fullmatch(candidate, 0, length):
                separator_bits = 0 if candidate[:length].isdigit() else _SEPARATOR_BITS
                yield Segment(
                    "date",
                    start,
                    start + length,
                    _YEAR_BITS + _DAY_BITS + separator_bits,
                )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield sequences of adjacent keys, scored by starting key, length, turns and shift changes."""
    keys = [_KEY_POSITIONS.get(char) for char in value]
    for start in range(len(value)):
        bits, direction = log2(len(_KEY_POSITIONS)), None
        for end in range(start + 2, min(start + _LONGEST_WALK, len(value)) + 1):
            prev, curr = keys[end - 2], keys[end - 1]
            offset = prev and curr and (curr[0] - prev[0], curr[1] - prev[1])
            if offset not in _ADJACENT_KEY_OFFSETS:
                break
            bits += (offset != direction) * log2(len(_ADJACENT_KEY_OFFSETS)) + (
                prev[2] != curr[2]
            )
            direction = offset
            if end - start >= _SHORTEST_WALK:
                yield Segment("walk", start, end, bits + log2(end - start))
