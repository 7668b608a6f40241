"""Concatenate, clean and tokenize free text. All operations are linear in the text length."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelab.functions.sql import listed, quoted, string

# Word characters are ASCII letters, the apostrophe and the vertical bar.
# Java matches an enumerated character class several times faster than one that uses ranges.
WORD_CHARACTERS = ascii_letters + "'|"

# Matches a tag, or an unclosed "<" plus the remaining text, which is captured and restored.
# Consuming the remainder in one match avoids rescanning to the end for each later "<".
_TAG_PATTERN = "<(?:[^>]*+>|([^>]*+))"


def concat_text(columns: Sequence[str]) -> Column:
    """Concatenate non-null columns with single spaces. Return an empty string if all are NULL."""
    return F.expr(f"concat_ws(' ', {listed(columns)})")


def concat_text_length(columns: Sequence[str]) -> Column:
    """Return the length of the ``concat_text`` result in code points."""
    return F.char_length(concat_text(columns))


def blank_out(column: str, placeholder: str) -> Column:
    """Replace values that exactly match ``placeholder`` with an empty string."""
    return F.expr(f"if({quoted(column)} = {string(placeholder)}, '', {quoted(column)})")


def clean_text(column: str, word_chars: str = WORD_CHARACTERS) -> Column:
    r"""Replace each tag, ``&nbsp;`` and non-word code point with a space.

    ``word_chars`` is the body of a Java character class, such as ``\p{L}`` for any script.
    """
    non_word_pattern = string(f"[^{word_chars} ]")
    return F.expr(f"regexp_replace({_strip_markup(column)}, {non_word_pattern}, ' ')")


def tokenize_words(
    column: str, min_length: int, word_chars: str = WORD_CHARACTERS
) -> Column:
    """Return the lowercased words of ``clean_text`` with at least ``min_length`` characters."""
    word_pattern = string(f"[{word_chars}]{{{min_length},}}")
    # Lowercase after extraction, because lowercasing maps a few non-ASCII letters to ASCII.
    tokens = f"regexp_extract_all({_strip_markup(column)}, {word_pattern}, 0)"
    return F.expr(f"transform({tokens}, word -> lower(word))")


def _strip_markup(column: str) -> str:
    return f"regexp_replace(replace({quoted(column)}, '&nbsp;', ' '), {string(_TAG_PATTERN)}, ' $1')"
