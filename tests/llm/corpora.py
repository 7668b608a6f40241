"""Synthetic documents for tests."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLASHING_NAMES = """
    _key _salt _slice a.b bucket component_id count draw fingerprint leaks left place row score
    size taken found
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed: int, n_words: int, syllables: str = "th er an in ou ea st"
) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


LONG_TEXT = random_text(0, 120_000)

EDGE_CASE_DOCUMENTS = [
    (-(2**63), random_text(1, 40), "en", "a", 1),
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    (3, " \t\r\n\v\f", "en", "b", 6),
    (4, LONG_TEXT, "en", None, len(LONG_TEXT)),
    (5, random_text(1, 40), None, "b", 1),
    (6, random_text(2, 30), "en", "c", 1),
    (6, random_text(2, 30), "en", "c", 1),
    (7, "a first version", "en", "c", 1),
    (7, "z " + random_text(3, 30), "en", "c", 1),
    (8, "Größe\u00a0😀 \x00 12 \u2003日本語", "en", "", 1),
    (None, random_text(4, 30), "en", "a", 1),
    (None, None, None, None, None),
    (2**63 - 1, "THE", "en", "a", 3),
]

# The edge-case texts as seen by operators keyed on doc_id: one per non-NULL ID.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, *_ in EDGE_CASE_DOCUMENTS if doc_id is not None
}
