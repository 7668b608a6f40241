"""Detection of training documents that leak benchmark items.

Each text is split into passages with 50% overlap, so every occurrence of an item fits entirely in
one passage; longer items are matched against longer passages. Each passage is a query to a BM25
index of the items. Candidates that score above a threshold are then verified by measuring the
n-gram overlap of the item's question and answer with the passage.

Words are runs of letters and digits, compared in lowercase; each Chinese or Japanese character is
a word. Every row is checked on its text alone, including rows with duplicate or NULL ids, and a
NULL text never leaks. The corpus is never shuffled. A benchmark too large for one index is sharded,
with one pass over the corpus per shard. All shards score with the statistics of the whole
benchmark, so the result does not depend on the sharding.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablelab.frames import aggregate
from tablelab.llm.arrays import (
    WordSpans,
    build_byte_class,
    flatten_to_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    concat_ranges,
    iter_text_chunks,
)
from tablelab.llm.bm25 import CollectionStats, ItemIndex
from tablelab.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    limit_arrow_batches,
    text_or_empty,
)
from tablelab.sources.tables import materialize_to_parquet

_WORD_BYTES = build_byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_BATCH_BYTES = 2**20
_WORDS_AT_ONCE = 2**19
_STRIDE_GROWTH = 4


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds that determine whether a passage leaks an item.

    The passage must reach ``min_score`` of the item's BM25 self-score. A word of the item overlaps
    if it is in an n-gram of ``run_words`` words that also occurs in the passage; a shorter question
    or answer must match in full. The item leaks if both its question and answer reach
    ``min_overlap``, or its question reaches ``min_question_alone``. An item with fewer than
    ``run_words`` words is too short to be conclusive and is never reported.

    A passage starts every ``stride_words`` words and spans two strides. For a longer item the
    stride is multiplied by four until the item fits. A task holds about ``index_bytes`` of items.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_question_alone: float = 0.8
    stride_words: int = 64
    index_bytes: int = 8 * 2**20

    def __post_init__(self):
        if min(self.run_words, self.stride_words, self.index_bytes) < 1:
            raise ValueError("Runs, strides and indexes must have a positive size.")

    def stride_for(self, n_words: int) -> int:
        """Return the passage stride used to search for an item of ``n_words`` words."""
        stride = self.stride_words
        while stride < n_words:
            stride *= _STRIDE_GROWTH
        return stride


def split_question_answer(
    benchmark: DataFrame, answer_fraction: float = 1 / 3
) -> DataFrame:
    """Split each item's ``text`` into a completion task, using the trailing words as the answer."""
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )
    n_answer = F.floor(F.size(words) * answer_fraction).cast("int")
    n_question = F.size(words) - n_answer
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, n_question), " ").alias("question"),
        F.array_join(F.slice(words, n_question + 1, n_answer), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``leaks`` array with one entry per leaked item.

    ``items`` has ``item_id``, ``question`` and ``answer``; NULL text is treated as empty, and
    duplicate rows count once. An entry has the ``item_id`` and the best passage's ``score``,
    ``question_overlap``, ``answer_overlap`` (NULL if that field is empty) and ``first_word``.
    """
    unchecked = docs.select(
        "doc_id", "text", F.array().cast(_leaks_type(items)).alias("leaks")
    )

    def append_leaks(df: DataFrame, leaks: Column) -> DataFrame:
        return df.withColumn("leaks", F.concat("leaks", leaks))

    checked = _apply_leak_detectors(unchecked, items, rules, append_leaks)
    return checked.select("doc_id", F.sort_array("leaks").alias("leaks"))


def drop_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no leaks."""
    return _apply_leak_detectors(
        docs, items, rules, lambda df, leaks: df.where(F.size(leaks) == 0)
    )


class _LeakDetector:
    """Detects leaks of one benchmark shard, using an index per stride and n-gram verification."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: pa.Array,
        stats: CollectionStats,
        rules: LeakThresholds,
    ):
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = vocabulary
        words = items["words"].combine_chunks()
        lengths = words.value_lengths().to_numpy()
        self._terms = pc.index_in(words.flatten(), vocabulary).to_numpy()
        self._offsets = lengths_to_offsets(lengths)
        self._n_question = items["n_question"].to_numpy()
        strides = np.array([rules.stride_for(length) for length in lengths])
        self._indexes = []
        for stride in np.unique(strides).tolist():
            members = np.flatnonzero(strides == stride)
            terms = self._terms[concat_ranges(self._offsets[members], lengths[members])]
            index = ItemIndex(
                terms, lengths_to_offsets(lengths[members]), rules.min_score, stats
            )
            self._indexes.append((stride, members, index))

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leak entries for each text, as described in ``find_leaks``."""
        leaks_by_text = [{} for _ in range(len(texts))]
        for start, stop in iter_chunk_ranges(flatten_to_bytes(texts)[1], _BATCH_BYTES):
            for text_idx, first_word, passage, item, score in self._retrieve(
                texts[start:stop]
            ):
                if overlaps := self._verify(passage, item):
                    sort_key = (sum(filter(None, overlaps)), score, -first_word)
                    leak = sort_key, (self._ids[item], score, *overlaps, first_word)
                    best = leaks_by_text[start + text_idx]
                    best[item] = max(best.get(item, leak), leak)
        return [[leak for _, leak in best.values()] for best in leaks_by_text]

    def _retrieve(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int, list[int], int, float]]:
        """Yield (text index, first word, passage terms, item, score) for each BM25 candidate."""
        terms, offsets = self._terms_of(texts)
        for stride, members, index in self._indexes:
            for text_idx, starts, stops in _iter_passage_batches(offsets, stride):
                queries = _distinct_terms(terms, starts, stops, len(self._vocabulary))
                for passage, member, score in index.search(*queries):
                    first_word = int(starts[passage] - offsets[text_idx[passage]])
                    passage_terms = terms[starts[passage] : stops[passage]].tolist()
                    yield text_idx[passage], first_word, passage_terms, members[
                        member
                    ], score

    def _terms_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened term ids (-1 if out of vocabulary) and the offset of each text."""
        terms, offsets = [], 0
        for _, chunk in iter_text_chunks(texts, _BATCH_BYTES):
            words = _words(chunk.cast(pa.string()))
            terms.append(
                pc.index_in(words.values(), self._vocabulary).fill_null(-1).to_numpy()
            )
            offsets += words.offsets
        return np.concatenate(terms), offsets

    def _verify(
        self, passage: list[int], item: int
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlaps if the passage leaks the item, else None."""
        start, stop = self._offsets[item : item + 2]
        answer_start = start + self._n_question[item]
        rules = self._rules
        question = _overlap_ratio(
            self._terms[start:answer_start].tolist(), passage, rules.run_words
        )
        answer = _overlap_ratio(
            self._terms[answer_start:stop].tolist(), passage, rules.run_words
        )
        both_match = all(
            ratio is None or ratio >= rules.min_overlap for ratio in (question, answer)
        )
        question_matches = (
            answer_start - start >= rules.run_words
            and question >= rules.min_question_alone
        )
        return (
            (question, answer)
            if question_matches or both_match and stop - start >= rules.run_words
            else None
        )


def _apply_leak_detectors(
    df: DataFrame,
    items: DataFrame,
    rules: LeakThresholds,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``df`` with each detector's leaks column, one detector at a time."""
    limit_arrow_batches(df)
    leaks_type = _leaks_type(items)
    for shard, detector in enumerate(_iter_detectors(items, rules)):
        df = transform(
            materialize_to_parquet(df, "screened") if shard else df,
            _build_leaks_column(detector, leaks_type),
        )
    return df


def _iter_detectors(items: DataFrame, rules: LeakThresholds) -> Iterator[_LeakDetector]:
    """Yield a detector per benchmark shard, collecting only its items and terms to the driver."""
    items = materialize_to_parquet(_tokenize_items(items), "benchmark")
    summary = aggregate(
        items, [], n="count(*)", length="avg(size(words))", size="sum(size)"
    ).first()
    n_shards = math.ceil((summary.size or 0) / rules.index_bytes)
    item_terms = items.select(
        "hash", F.explode(F.array_distinct("words")).alias("term")
    )
    for shard in range(n_shards):
        in_shard = F.pmod("hash", F.lit(n_shards)) == shard
        if len(shard_items := items.where(in_shard).toArrow()):
            doc_freqs = item_terms.groupBy("term").agg(
                F.count("*").alias("n"), F.max(in_shard).alias("own")
            )
            terms = doc_freqs.where("own").toArrow()
            stats = CollectionStats(summary.n, summary.length, terms["n"].to_numpy())
            yield _LeakDetector(
                shard_items, terms["term"].combine_chunks(), stats, rules
            )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize distinct, non-empty items; the first ``n_question`` ``words`` are the question."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        return pa.ListArray.from_arrays(words.offsets, words.values().cast(pa.string()))

    items = items.select(
        "item_id", text_or_empty("question"), text_or_empty("answer")
    ).distinct()
    tokenized = items.select(
        "item_id",
        F.concat(tokenize("question"), tokenize("answer")).alias("words"),
        F.size(tokenize("question")).alias("n_question"),
        F.xxhash64(*items.columns).alias("hash"),
        F.octet_length(F.to_json(F.struct("*"))).alias("size"),
    )
    return tokenized.where(F.size("words") > 0)


def _build_leaks_column(detector: _LeakDetector, leaks_type: DataType) -> Column:
    arrow_type = to_arrow_type(leaks_type)
    leaks_udf = F.arrow_udf(
        lambda texts: pa.array(detector.leaks(texts), arrow_type), leaks_type
    )
    return leaks_udf(F.col("text").cast("string"))


def _leaks_type(items: DataFrame) -> DataType:
    return DataType.fromDDL(
        f"array<struct<item_id {items.schema['item_id'].dataType.simpleString()}, score double,"
        " question_overlap double, answer_overlap double, first_word long>>"
    )


def _words(texts: pa.Array) -> WordSpans:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    segmented = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return WordSpans.of(segmented, _WORD_BYTES)


def _iter_passage_batches(
    offsets: np.ndarray, stride: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (text index, start, stop) for sliding passages two strides long."""
    counts = np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
    starts = offsets[text_idx] + stride * concat_ranges(np.zeros_like(counts), counts)
    stops = np.minimum(starts + 2 * stride, offsets[text_idx + 1])
    for start, stop in iter_chunk_ranges(
        lengths_to_offsets(stops - starts), _WORDS_AT_ONCE
    ):
        yield text_idx[start:stop], starts[start:stop], stops[start:stop]


def _distinct_terms(
    terms: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct in-vocabulary terms, flattened, and the passage offsets."""
    in_vocab = starts[0] + np.flatnonzero(terms[starts[0] : stops[-1]] >= 0)
    first = np.searchsorted(in_vocab, starts)
    n_in_vocab = np.searchsorted(in_vocab, stops) - first
    pairs = (
        offsets_to_segment_ids(lengths_to_offsets(n_in_vocab)) * n_terms
        + terms[in_vocab][concat_ranges(first, n_in_vocab)]
    )
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs, n_terms * np.arange(len(starts) + 1))
    return pairs - n_terms * offsets_to_segment_ids(offsets), offsets


def _overlap_ratio(
    terms: Sequence[int], passage: Sequence[int], ngram_size: int
) -> float | None:
    if not terms:
        return None
    n = min(ngram_size, len(terms))
    passage_ngrams = set(_runs(passage, n))
    match_starts = [
        start for start, ngram in enumerate(_runs(terms, n)) if ngram in passage_ngrams
    ]
    return len({start + i for start in match_starts for i in range(n)}) / len(terms)


def _runs(terms: Sequence[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[i:] for i in range(n)))
