import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablelab.llm import jobs, ppm
from tablelab.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, random_text
from tests.support import to_pandas

FRENCH = "eau é que ou ment aux"


def reference_ppm_bits(training_texts, text, order):
    """Return the code length of ``text`` in bits, using byte-wise PPM method C with exclusion."""

    def context_byte_pairs(sample):
        data = b"\n" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for sample in training_texts for pair in context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    for context, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(table):
    rows = [
        ("en", random_text(1, 3000)),
        ("fr", random_text(2, 3000, FRENCH)),
        (None, "zzz"),
        ("de", None),
    ]
    return fit_language_model(table("lang string, text string", rows))


@pytest.mark.parametrize("order", [0, 2, 4, ppm.MAX_ORDER])
def test_code_lengths_match_reference_ppm(monkeypatch, order):
    monkeypatch.setattr(ppm, "_BYTES_AT_ONCE", 37)
    training_texts = [random_text(1, 200), "", "a", "é\nth"]
    eval_texts = [
        random_text(2, 40),
        "",
        "t",
        "th",
        "",
        random_text(3, 10, FRENCH),
        "\x00😀",
    ]
    tree = ppm.ContextTree(*ppm.count_ngrams(pa.array(training_texts), order), order)
    expected = [reference_ppm_bits(training_texts, text, order) for text in eval_texts]
    assert ppm.code_lengths(pa.array(eval_texts), [tree])[:, 0] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("context", [b"ther", b"zzth", b"zzzz"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(-model.trees[0].bits(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample, documents):
    predictions = to_pandas(jobs.document_languages(spark, sample)).set_index("doc_id")
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert set(predictions.index[predictions.held_out]) == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions.lang_pred[row["doc_id"]] == row["lang"] for row in held_out]
        )
        >= 0.99
    )
    assert len(predictions) == len(documents) and predictions.score.between(0, 1).all()


def test_prediction_uses_full_text(model, texts):
    mostly_french = f"{random_text(5, 2000)} {random_text(6, 20_000, FRENCH)}"
    assert identify_languages(texts([mostly_french]), model).first().lang_pred == "fr"


def test_training_sample_is_bounded_and_covers_all_languages(table):
    rows = [("en", random_text(seed, 100)) for seed in range(300)] + [
        ("fr", random_text(1, 10, FRENCH))
    ]
    small_model = fit_language_model(
        table("lang string, text string", rows), sample_bytes=2000
    )
    large_model = fit_language_model(table("lang string, text string", rows))
    assert small_model.languages == ("en", "fr")
    bits = ppm.code_lengths(
        pa.array([random_text(-1, 500)]), [small_model.trees[0], large_model.trees[0]]
    )
    assert bits[0, 0] > 1.1 * bits[0, 1]


def test_ties_are_broken_alphabetically(table, texts):
    tied_model = fit_language_model(
        table("lang string, text string", [("b", "same"), ("a", "same")])
    )
    assert identify_languages(texts(["same"]), tied_model).first()[1:3] == ("a", 0.5)


def test_filter_keeps_only_confident_predictions_in_requested_languages(model, texts):
    docs = texts(
        [
            random_text(7, 20),
            random_text(8, 20, FRENCH),
            "Привет, как дела?",
            "12 + 7",
            None,
        ]
    )
    assert {row.doc_id for row in filter_by_language(docs, model).collect()} == {0, 1}
    assert {
        row.doc_id for row in filter_by_language(docs, model, ["fr"]).collect()
    } == {1}


def test_handles_edge_case_rows(odd):
    model = fit_language_model(odd)
    actual = Counter(row[:3] for row in identify_languages(odd, model).collect())
    assert actual == Counter(
        (doc_id, "en", 1.0) if (text or "").strip() else (doc_id, "und", 0.0)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    empty_model = fit_language_model(odd.where("lang IS NULL"))
    assert {
        row.lang_pred for row in identify_languages(odd, empty_model).collect()
    } == {"und"}
