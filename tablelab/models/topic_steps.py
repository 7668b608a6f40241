"""Variational inference updates for latent Dirichlet allocation (LDA) on one block of documents.

A topic model consists of a ``mass`` per term and topic (the expected count plus a prior) and each
topic's total mass. Arrays have one row per topic. This module is pickled by value, so it is
shipped to executors with the tasks that use it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tablelab.models.term_blocks import SparseCounts, PaddedBatch, carried
from tablelab.models.term_packets import pack, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sparse document-topic prior makes the topics separate within a few iterations.
DOCUMENT_PRIOR = 0.05

# A document has converged once its topic counts change by less than this many tokens on average.
_CONVERGENCE_TOLERANCE = 1e-2
_MAX_UPDATES = 100

# A batch drops converged documents whenever its active fraction falls to _ACTIVE_FRACTION. Once it
# shrinks to _STRAGGLER_FRACTION of its initial size, the rest are rebatched. Neither affects results.
_ACTIVE_FRACTION = 0.8
_STRAGGLER_FRACTION = 0.15


def compute_count_packets(
    model_sizes: Sequence[int], documents: pa.Table, terms: pa.Table
) -> pa.Table:
    """Compute a block's ``expected_counts`` and pack them into one packet per term bucket."""
    return pack(expected_counts(model_sizes, documents, terms))


def compute_counts_from_packets(
    model_sizes: Sequence[int], documents: pa.Table, packets: pa.Table
) -> pa.Table:
    """Unpack a block's term packets and apply ``compute_count_packets``."""
    return (
        compute_count_packets(model_sizes, documents, unpack(packets))
        if len(packets)
        else packets
    )


def update_packet_masses(
    priors: Sequence[float], n_terms: int, packets: pa.Table
) -> pa.Table:
    """Replace the per-block counts in a bucket's packets with the updated term masses."""
    block_counts = unpack(packets)
    terms, masses = _sum_term_counts(priors, n_terms, block_counts)
    return pack(
        block_counts.drop_columns("mass").append_column(
            "mass", masses.take(terms.indices)
        )
    )


def compute_term_masses(
    priors: Sequence[float], n_terms: int, packets: pa.Table
) -> pa.Table:
    """Return each distinct ``term`` in a bucket with its updated ``mass``."""
    terms, masses = _sum_term_counts(priors, n_terms, unpack(packets))
    return pa.table({"term": terms.dictionary, "mass": masses})


def expected_counts(
    model_sizes: Sequence[int], documents: pa.Table, terms: pa.Table
) -> pa.Table:
    """Replace the terms' ``mass`` with their expected counts in this block.

    The row with a null term holds the topic totals. Topics from multiple models are concatenated,
    and ``model_sizes`` gives the number of topics in each model.
    """
    if not len(terms):
        return terms.drop_columns("mass").append_column(
            "mass", _to_list_array(np.zeros((1, 0)))
        )
    term_rows = terms.filter(terms["term"].is_valid())
    totals = terms.filter(terms["term"].is_null())
    weights = _compute_term_weights(
        _masses(term_rows, sum(model_sizes)), _masses(totals, sum(model_sizes))[:, 0]
    )
    doc_terms = SparseCounts.of(documents, term_rows)
    batches = list(doc_terms.stacks())
    model_weights = np.split(weights, np.cumsum(model_sizes)[:-1])
    counts = np.vstack(
        [_compute_term_topic_counts(doc_terms, batches, w) for w in model_weights]
    )
    ordered = pa.concat_tables([term_rows, totals]).drop_columns("mass")
    return ordered.append_column(
        "mass", _to_list_array(np.column_stack([counts, counts.sum(axis=1)]))
    )


def infer_document_topics(
    totals: Sequence[float], documents: pa.Table, terms: pa.Table
) -> pa.Table:
    """Return each document with ``n_tokens``, ``n_unknown``, topic ``weights`` and ``main_topic``."""
    doc_terms = SparseCounts.of(documents, terms)
    mixtures = _infer_topic_mixtures(
        doc_terms, _compute_term_weights(_masses(terms, len(totals)), np.array(totals))
    )
    columns = {
        "n_tokens": doc_terms.totals,
        "n_unknown": SparseCounts.of_tokens(documents).totals - doc_terms.totals,
        "weights": pc.if_else(doc_terms.sizes > 0, _to_list_array(mixtures), None),
        "main_topic": pa.array(
            mixtures.argmax(axis=0), pa.int32(), mask=doc_terms.sizes == 0
        ),
    }
    return pa.table(carried(documents) | columns)


def score_document_completion(
    totals: Sequence[float], documents: pa.Table, terms: pa.Table
) -> pa.Table:
    """Hold out a random half of each document's tokens and predict them from the other half.

    Returns the number of scored tokens and their log-likelihood. The split depends on each term's
    hash (``salt``) and on the document's length, so it is the same for every model.
    """
    doc_terms = SparseCounts.of(documents, terms)
    masses = _masses(terms, len(totals))
    entry_idx = np.arange(len(doc_terms.counts)).repeat(doc_terms.counts)
    occurrence_idx = (
        np.arange(len(entry_idx))
        - (doc_terms.counts.cumsum() - doc_terms.counts)[entry_idx]
    )
    hashes = terms["salt"].to_numpy()[doc_terms.terms] * (
        2 * doc_terms.totals + 1
    ).repeat(doc_terms.sizes)
    held_out = np.bincount(
        entry_idx[hashes[entry_idx] * (2 * occurrence_idx + 1) > 0],
        minlength=len(doc_terms.counts),
    )

    observed = doc_terms._replace(counts=doc_terms.counts - held_out).entries(
        doc_terms.counts > held_out
    )
    mixtures = _infer_topic_mixtures(
        observed, _compute_term_weights(masses, np.array(totals))
    )
    probabilities = sum(
        proportion.repeat(doc_terms.sizes) * (mass / total).take(doc_terms.terms)
        for proportion, mass, total in zip(mixtures, masses, totals)
    )
    scored_counts = held_out * (observed.sizes > 0).repeat(doc_terms.sizes)
    return pa.table(
        {
            "n": [scored_counts.sum()],
            "log_likelihood": [scored_counts @ np.log(probabilities)],
        }
    )


def _sum_term_counts(
    priors: Sequence[float], n_terms: int, block_counts: pa.Table
) -> tuple[pa.DictionaryArray, pa.ListArray]:
    """Return the dictionary-encoded terms and each distinct term's prior plus its summed counts."""
    terms = (
        block_counts["term"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    codes = terms.indices.to_numpy()
    counts = np.array(
        [
            np.bincount(codes, topic_counts)
            for topic_counts in _masses(block_counts, len(priors))
        ]
    )
    n_priors = pc.if_else(terms.dictionary.is_null(), n_terms, 1).to_numpy()
    return terms, _to_list_array(counts + np.outer(priors, n_priors))


def _compute_term_topic_counts(
    doc_terms: SparseCounts, batches: Sequence[PaddedBatch], weights: np.ndarray
) -> np.ndarray:
    """Allocate each document-term count across topics and sum the results by term."""
    doc_weights = _exp_digamma(_infer_topic_counts(doc_terms, batches, weights))
    sums = np.zeros(weights.shape)
    for documents, terms, counts in batches:
        batch_weights = doc_weights.take(documents, axis=1)
        terms = terms.astype(np.intp)
        scale = _normalize_counts(counts, batch_weights, weights.take(terms, axis=1))
        for term_sums, topic_weights in zip(sums, batch_weights):
            np.add.at(term_sums, terms.ravel(), (scale * topic_weights).ravel())
    return sums * weights


def _infer_topic_mixtures(doc_terms: SparseCounts, weights: np.ndarray) -> np.ndarray:
    """Infer each document's topic proportions. Empty documents get a uniform mixture."""
    counts = _infer_topic_counts(doc_terms, doc_terms.stacks(), weights)
    return counts / counts.sum(axis=0)


def _infer_topic_counts(
    doc_terms: SparseCounts, batches: Iterable[PaddedBatch], weights: np.ndarray
) -> np.ndarray:
    """Return the prior plus the expected token count per topic and document; 1 for empty documents.

    Convergence is checked per document, so documents do not affect each other. Stragglers from all
    batches are rebatched, so that no batch keeps iterating for just a few documents.
    """
    counts = np.ones((len(weights), len(doc_terms.sizes)))
    updates_left = np.where(doc_terms.sizes > 0, _MAX_UPDATES, 0)
    while updates_left.any():
        for batch in batches:
            _update_topic_counts(batch, weights, counts, updates_left)
        batches = doc_terms.stacks(updates_left > 0)
    return counts


def _update_topic_counts(
    batch: PaddedBatch,
    weights: np.ndarray,
    topic_counts: np.ndarray,
    updates_left: np.ndarray,
) -> None:
    """Update a batch's ``topic_counts`` in place, zeroing ``updates_left`` for converged documents."""
    doc_idx = batch.documents
    counts = batch.counts.astype(float)
    entry_weights = weights.take(batch.terms, axis=1)
    current = topic_counts.take(doc_idx, axis=1)
    remaining = updates_left[doc_idx]
    while len(doc_idx) > _STRAGGLER_FRACTION * len(batch.documents):
        active = remaining > 0
        while np.count_nonzero(active) > _ACTIVE_FRACTION * len(doc_idx):
            delta, current = current, _exp_digamma(current)
            current *= np.einsum(
                "ted,ed->td",
                entry_weights,
                _normalize_counts(counts, current, entry_weights),
            )
            current += DOCUMENT_PRIOR
            delta -= current
            remaining -= 1
            remaining *= np.abs(delta, out=delta).sum(
                axis=0
            ) >= _CONVERGENCE_TOLERANCE * len(weights)
            [finished_idx] = np.nonzero(active & (remaining == 0))
            topic_counts[:, doc_idx[finished_idx]], active[finished_idx] = (
                current.take(finished_idx, axis=1),
                False,
            )
        updates_left[doc_idx] = remaining * active
        [active_idx] = np.nonzero(active)
        doc_idx = doc_idx[active_idx]
        remaining = remaining[active_idx]
        counts = counts.take(active_idx, axis=1)
        current = current.take(active_idx, axis=1)
        entry_weights = entry_weights.take(active_idx, axis=2)
    topic_counts[:, doc_idx] = current


def _normalize_counts(
    counts: np.ndarray, doc_weights: np.ndarray, entry_weights: np.ndarray
) -> np.ndarray:
    """Divide each entry's count by its total weight across topics."""
    normalizer = np.einsum("td,ted->ed", doc_weights, entry_weights)
    return np.divide(counts, normalizer, out=normalizer)


def _compute_term_weights(masses: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return (
        np.array([_exp_digamma(mass) for mass in masses])
        / _exp_digamma(totals)[:, None]
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` using the asymptotic series at ``x + 6`` and the recurrence.

    The recurrence's sum of ``1 / (x + k)`` is evaluated over a common denominator. This runs on
    every update of every document, so the operations are done in place.
    """
    shifted, buffer = x + 6.0, x + 5.0
    correction = buffer + x
    buffer *= x
    correction *= _quadratic(buffer, 3, 20, 24)
    correction /= _quadratic(buffer, 1, 10, 24) * buffer
    inverse = np.divide(1, shifted, out=buffer)
    series = _quadratic(inverse * inverse, -1 / 252, 1 / 120, -1 / 12)
    series *= inverse
    series -= 0.5
    series *= inverse
    series -= correction
    shifted *= np.exp(series, out=series)
    return shifted


def _quadratic(x: np.ndarray, a: float, b: float, c: float) -> np.ndarray:
    values = x * a
    values += b
    values *= x
    values += c
    return values


def _masses(terms: pa.Table, n_topics: int) -> np.ndarray:
    return terms["mass"].combine_chunks().flatten().to_numpy().reshape(-1, n_topics).T


def _to_list_array(columns: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, columns.size + 1, len(columns)), columns.T.ravel()
    )
