import random

import pyarrow as pa
import pytest

from tablelab.llm.arrays import iter_text_chunks
from tests.llm.corpora import random_text, split_words


def chunk_text(text, max_bytes, overlap):
    chunks = iter_text_chunks(pa.array([text], pa.string()), max_bytes, overlap)
    return [(first_word, chunk[0].as_py().decode()) for first_word, chunk in chunks]


def word_ngrams(text, n, first_word=0):
    words = split_words(text)
    return [(first_word + i, words[i : i + n]) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("overlap", [0, 1, 4])
def test_each_ngram_appears_in_exactly_one_chunk(overlap):
    rng = random.Random(overlap)
    for _ in range(300):
        text = "".join(
            rng.choices(["a", "é", " ", "\n\t", "b" * 20], k=rng.randint(0, 60))
        )
        chunks = chunk_text(text, rng.randint(1, 30), overlap)
        actual = [
            ngram
            for first_word, chunk in chunks
            for ngram in word_ngrams(chunk, overlap + 1, first_word)
        ]
        assert actual == word_ngrams(text, overlap + 1)
        assert len(chunks) == 1 or all(
            len(split_words(chunk)) > overlap for _, chunk in chunks
        )
        assert overlap or "".join(chunk for _, chunk in chunks) == text


def test_chunking_respects_max_bytes_and_treats_null_as_empty():
    assert (
        max(len(chunk) for _, chunk in chunk_text(random_text(1, 5000), 200, 3)) <= 200
    )
    assert chunk_text(None, 200, 3) == [(0, "")]
