"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

A page is a sequence of leaf blocks. Each block's features encode its tag path and hashed words,
and the model labels it using the whole page as context in both directions (Leonhardt, Anand and
Khosla, 2020). Extraction is a single pass with no shuffle.

No manual labels are needed. The model is trained on a bounded sample of crawled pages that have
article markup, and on synthetic pages that place the sample's words in other layouts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.execution import spread
from tablelab.llm.arrays import (
    WordSpans,
    hash_to_bucket,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    split_batches_by_bytes,
)
from tablelab.llm.corpus import limit_arrow_batches, text_or_empty, uniform_hash
from tablelab.llm.html_blocks import BLOCK_TAGS, TextBlock, Path, parse_leaf_blocks
from tablelab.llm.lstm import BiLstm, train
from tablelab.llm.page_layouts import SyntheticPageGenerator

# A page's blocks, with a label per block that is True for article content.
LabelledPage = tuple[Sequence[TextBlock], Sequence[bool]]

_WORD_BUCKETS = 32
_BATCH_BYTES = 2**20
_BLOCKS_PER_BATCH = 2**14


def fit_block_labeller(
    pages: DataFrame,
    examples: Sequence[LabelledPage] = (),
    max_sample_pages: int = 256,
    max_page_bytes: int = 2**17,
    n_synthetic_pages: int = 1024,
    epochs: int = 5,
    seed: int = 42,
) -> BiLstm:
    """Train the block labeller on a crawl sample, synthetic pages and hand-labelled ``examples``.

    Up to ``max_sample_pages`` distinct pages of at most ``max_page_bytes`` are sampled by the hash
    of their HTML, so the same input yields the same model regardless of partitioning.
    """
    sample = [
        parse_leaf_blocks(html)
        for html in _sample_html(pages, max_sample_pages, max_page_bytes)
    ]
    words = [word for page in sample for block in page for word in block.text.split()]
    generator = SyntheticPageGenerator(words, seed)
    auto_labelled = [
        (page, labels) for page in sample if any(labels := _labels_from_markup(page))
    ]
    train_set = [
        *examples,
        *auto_labelled,
        *(generator.labelled() for _ in range(n_synthetic_pages)),
    ]
    blocks = [block for page, _ in train_set for block in page]
    labels = np.array(
        [label for _, labels in train_set for label in labels], np.float32
    )
    offsets = lengths_to_offsets([len(page) for page, _ in train_set])
    return train(featurize_blocks(blocks), offsets, labels, epochs, seed)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` per row, including duplicate and NULL ids.

    Article blocks are joined with newlines in page order. A page with none (e.g. NULL ``html``)
    yields an empty string. ``n_blocks`` counts all blocks, including discarded ones.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES, "html"):
            raw_pages = batch["html"].cast(pa.binary()).to_pylist()
            parsed = [
                parse_leaf_blocks(html.decode(errors="replace")) for html in raw_pages
            ]
            texts = pa.array(predict_main_texts(parsed, labeller), pa.string())
            result = batch.drop_columns("html").append_column("text", texts)
            yield result.append_column(
                "n_blocks", pa.array(map(len, parsed), pa.int64())
            )

    limit_arrow_batches(pages)
    input_df = pages.select(
        "page_id", F.col("url").cast("string"), text_or_empty("html")
    )
    schema = input_df.drop("html").schema.add("text", "string").add("n_blocks", "long")
    return spread(input_df).mapInArrow(extract_batches, schema)


def predict_main_texts(
    pages: Sequence[Sequence[TextBlock]], labeller: BiLstm
) -> Iterator[str]:
    """Yield the predicted article text of each parsed page."""
    for start, stop in iter_chunk_ranges(
        lengths_to_offsets(list(map(len, pages))), _BLOCKS_PER_BATCH
    ):
        batch = pages[start:stop]
        offsets = lengths_to_offsets(list(map(len, batch)))
        features = featurize_blocks([block for page in batch for block in page])
        for page, mask in zip(
            batch, np.split(labeller.logits(features, offsets) > 0, offsets[1:])
        ):
            yield "\n".join(block.text for block in compress(page, mask))


def featurize_blocks(blocks: Sequence[TextBlock]) -> np.ndarray:
    """Build one feature row per block from its tag path, hashed words and text statistics."""
    fields = np.array([block.path for block in blocks], "<i8").reshape(
        -1, len(Path._fields)
    )
    path = Path(*np.ascontiguousarray(fields.T))
    words = WordSpans.of(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    n_words = np.diff(words.offsets)
    levels_closed = np.array([block.levels_left for block in blocks])
    scalar_features = [
        np.ones(len(blocks)),
        2 * (path.article > 0),
        path.article > 1,
        2 * path.nested,
        2 * path.enclosed,
        2 * path.content,
        4 * (path.furniture | path.form),
        np.minimum(path.depth, 8) / 4,
        np.minimum(levels_closed, 4) / 2,
        levels_closed > 1,
        np.log(np.clip(n_words, 1, 400)) / 2 - 1,
        [2 * block.link_share for block in blocks],
        [block.text[-1] in ".!?" for block in blocks],
        [2 * block.text.startswith(("©", "Copyright")) for block in blocks],
    ]
    feature_groups = [
        _unpack_bitmasks(1 << path.tag)[:, : len(BLOCK_TAGS)],
        _unpack_bitmasks(path.tags)[:, : len(BLOCK_TAGS)] / 2,
        _smoothed_frequencies(_unpack_bitmasks(path.names)) / 2,
        _smoothed_frequencies(_hashed_word_counts(words)),
        np.array(scalar_features).T,
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _unpack_bitmasks(masks: np.ndarray) -> np.ndarray:
    return np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _smoothed_frequencies(counts: np.ndarray) -> np.ndarray:
    """Return relative frequencies, smoothed towards zero for rows with low counts."""
    return counts / (counts.sum(axis=1, keepdims=True) + 2)


def _hashed_word_counts(words: WordSpans) -> np.ndarray:
    """Count each text's words per hash bucket, hashing the first eight bytes of each word."""
    prefixes = np.ndarray(
        len(words.data), "<u8", words.data.tobytes() + bytes(8), 0, 1
    )[words.starts]
    excess_bits = 8 * np.maximum(8 - (words.ends - words.starts), 0).astype(np.uint64)
    buckets = hash_to_bucket(prefixes << excess_bits >> excess_bits, _WORD_BUCKETS)
    indices = _WORD_BUCKETS * offsets_to_segment_ids(words.offsets) + buckets
    n_texts = len(words.offsets) - 1
    return np.bincount(indices, minlength=_WORD_BUCKETS * n_texts).reshape(
        -1, _WORD_BUCKETS
    )


def _labels_from_markup(page: Sequence[TextBlock]) -> list[bool]:
    """Label article blocks from the markup, excluding boilerplate, link-only blocks and bylines.

    All labels are False if multiple articles remain, since the main one is then ambiguous.
    """
    title_tag_id = BLOCK_TAGS.index("h1")
    labels = [
        path.article > 0
        and not (path.furniture or path.form)
        and (
            path.tag == title_tag_id or link_density < 0.9 and not path.within("header")
        )
        for _, path, link_density, _ in page
    ]
    paths = [block.path for block in compress(page, labels)]
    is_unambiguous = all(
        path.article == paths[0].article and not path.enclosed for path in paths
    )
    return [label and is_unambiguous for label in labels]


def _sample_html(pages: DataFrame, n_pages: int, max_bytes: int) -> list[str]:
    sample_hash = uniform_hash("html")
    # Filter during the scan so that only a small multiple of the sample size goes downstream.
    fraction = 4 * n_pages / max(pages.count(), 1)
    sampled = pages.select(text_or_empty("html")).where(sample_hash < fraction)
    candidates = sampled.where(F.octet_length("html") <= max_bytes).distinct()
    return [
        row.html
        for row in candidates.orderBy(sample_hash, "html").limit(n_pages).collect()
    ]
