"""Language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a PPM context tree over UTF-8 bytes. The trees are trained on a bounded sample of
labelled documents and then frozen, so scoring is a single scan with no shuffle and depends only on
the text.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.execution import spread
from tablelab.llm.corpus import limit_arrow_batches, uniform_hash
from tablelab.llm.ppm import MAX_ORDER, ContextTree, code_lengths, count_ngrams
from tablelab.operators.lookup import join_lookup
from tablelab.sources.tables import materialize_to_parquet

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, bits double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, sorted by code point, and their context trees."""

    languages: tuple[str, ...]
    trees: tuple[ContextTree, ...]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Classify a batch of texts. See ``identify_languages`` for the output columns."""
        bits = (
            code_lengths(texts, self.trees) if self.trees else np.zeros((len(texts), 1))
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_unknown = ~has_letter.to_numpy(zero_copy_only=False) | (not self.trees)
        min_bits = bits.min(axis=1)
        lang_indices = np.where(is_unknown, 0, 1 + bits.argmin(axis=1))
        n_bytes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(lang_indices),
            "score": pa.array(
                ~is_unknown / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            ),
            "bits": pa.array(min_bits, mask=is_unknown),
            "bits_per_byte": pa.array(min_bits / n_bytes, mask=is_unknown),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_language_model(
    labelled_docs: DataFrame, order: int = 4, sample_bytes: int = 8 * 2**20
) -> LanguageModel:
    """Train one context tree per ``lang`` value, with contexts of up to ``order`` bytes.

    ``sample_bytes`` bounds the training data and therefore the model size. It is split equally
    across languages. Each samples whole distinct texts in hash order until its budget is reached,
    so only the last text may exceed the budget. Rows with a NULL language or with NULL or empty
    text are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_lang_ngrams(sample: pa.Table) -> pa.Table:
        ngrams, counts = count_ngrams(sample["text"].combine_chunks(), order)
        return pa.table(
            {"lang": sample["lang"][:1], "grams": [ngrams], "counts": [counts]}
        )

    samples = _sample_training_texts(labelled_docs, sample_bytes).groupBy("lang")
    ngram_counts = samples.applyInArrow(
        count_lang_ngrams, "lang string, grams array<long>, counts array<long>"
    )
    table = ngram_counts.toArrow().sort_by("lang")
    trees = [
        ContextTree(ngrams.values.to_numpy(), counts.values.to_numpy(), order)
        for ngrams, counts in zip(table["grams"], table["counts"])
    ]
    return LanguageModel(tuple(table["lang"].to_pylist()), tuple(trees))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and scores per row, including duplicate and NULL ids.

    ``bits`` is the text's code length in the predicted language, normalized in ``bits_per_byte``.
    ``score`` is the posterior probability under a uniform prior over the trained languages. Ties
    are broken by code point order. Text that is NULL or has no letters is labelled ``und``, with
    score 0 and NULL bits. If the model has no languages, this applies to every row.
    """
    limit_arrow_batches(docs)
    classify_udf = F.arrow_udf(lambda texts: model.classify(texts), _PREDICTION_SCHEMA)
    texts = spread(docs.select("doc_id", F.col("text").cast("string")))
    return texts.select("doc_id", classify_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: any trained language).

    A row is dropped if it is ``und``, scores below ``min_score`` or exceeds ``max_bits_per_byte``.
    The default limit rejects text that even the best model would expand, such as noise or unseen
    scripts. Each row is evaluated on its text alone.
    """
    limit_arrow_batches(docs)
    allowed_langs = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )

    def passes_filter(texts: pa.Array) -> pa.Array:
        predictions = model.classify(texts)
        is_confident = pc.greater_equal(predictions.field("score"), min_score)
        is_compressible = pc.less_equal(
            predictions.field("bits_per_byte"), max_bits_per_byte
        )
        is_allowed = pc.is_in(
            predictions.field("lang_pred"), pa.array(allowed_langs, pa.string())
        )
        return pc.and_kleene(is_allowed, pc.and_kleene(is_confident, is_compressible))

    return docs.where(
        F.arrow_udf(passes_filter, "boolean")(F.col("text").cast("string"))
    )


def _sample_training_texts(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    texts = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    texts = texts.where("lang IS NOT NULL AND text != ''").withColumns(
        {"size": F.octet_length("text"), "draw": uniform_hash("text")}
    )
    by_lang = texts.drop("text").distinct().groupBy("lang")
    totals = by_lang.agg(F.sum("size").alias("total"), F.min("draw").alias("first"))
    totals = materialize_to_parquet(totals, "languages")
    lang_budget = sample_bytes / max(totals.count(), 1)
    # Pre-filter so only about twice each language's budget is shuffled, regardless of input size.
    thresholds = totals.select(
        "lang", F.greatest(2 * lang_budget / F.col("total"), "first").alias("cut")
    )
    sampled = (
        join_lookup(texts, thresholds, "lang", "inner", spread_by="draw")
        .where("draw <= cut")
        .distinct()
    )
    offset = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw", "text")
    ) - F.col("size")
    return (
        sampled.withColumn("before", offset)
        .where(F.col("before") < lang_budget)
        .select("lang", "text")
    )
