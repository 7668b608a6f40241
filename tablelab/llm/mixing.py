"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each source's documents are ordered by a hash of their ids and split into hash ranges. Running
totals are computed over the ranges in parallel, so a source of any size is distributed across the
cluster. A source is repeated for as many full epochs as fit in its word budget, followed by a
partial epoch that uses up the remainder.

A document's size is its word count, splitting on ASCII whitespace; NULL text has size 0. A NULL
source is treated like any other source. Rows with a NULL id are dropped, and rows that share an id
are deduplicated (``deduplicate_by_key``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.execution import get_shuffle_partitions
from tablelab.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    WHITESPACE_PATTERN,
    deduplicate_by_key,
    text_or_empty,
    uniform_hash,
)
from tablelab.operators.lookup import join_lookup
from tablelab.operators.ordering import SLICE, add_row_numbers, add_running_totals
from tablelab.sources.tables import materialize_to_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    _validate_weights([*weights.values(), others])
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(others)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, NULL last."""
    _validate_weights(cycle)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [F.col("source").asc_nulls_last()], "place", start=0
        )
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        return numbered.withColumn("weight", weights[F.col("place") % len(cycle)]).drop(
            "place"
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each document.

    A budget of ``share`` times the corpus size is allocated to sources by weight. Each ``target``
    is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight to
    the other sources, up to their caps. ``taken`` is the number of words sampled from the document,
    including repeats, and sums to the source's rounded target.
    """
    doc_sizes = deduplicate_by_key(
        docs.select("doc_id", "source", text_or_empty())
    ).select(
        "doc_id",
        F.col("source").cast("string"),
        F.regexp_count("text", F.lit(f"{NON_WHITESPACE_PATTERN}+"))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize_to_parquet(doc_sizes, "sizes")
    sources = materialize_to_parquet(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    targets = _with_capped_targets(weighting(sources), share, max_epochs)

    # Hashes are uniform, so equal-width ranges need no sampling and are stable across retries.
    sample_hash = uniform_hash(F.lit(seed), "doc_id")
    hash_range = F.floor(sample_hash * get_shuffle_partitions(docs.sparkSession))
    bucketed = doc_sizes.withColumns(
        {"draw": F.struct(sample_hash, "doc_id"), SLICE: hash_range}
    )
    running_totals = add_running_totals(bucketed, ["source"], "draw", ["size"])

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    joined = join_lookup(
        running_totals.select("*", join_key),
        targets.select(join_key, "target"),
        "origin",
        spread_by="doc_id",
    )
    size = F.col("size")
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("size_total", F.lit(1))
    remaining = budget % epoch_size - (F.col("size_so_far") - size)
    n_sampled = F.call_function("div", budget, epoch_size) * size + F.greatest(
        F.least(remaining, size), F.lit(0)
    )
    source_size = F.col("size_total").alias("source_size")
    return joined.select(
        "doc_id", "size", source_size, "target", n_sampled.alias("taken"), "source"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, with the columns of ``docs`` and one row per sampled document copy.

    Repeats keep their ``doc_id``, and documents with no words are excluded. At most one row per
    source is truncated to fit the word budget; its ``n_chars`` is updated if that column exists.
    """
    rows = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    sampled = plan.where("taken > 0").select("doc_id", "size", "taken")
    remaining = F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias("left")
    copies = join_lookup(rows, sampled, "doc_id", "inner").select(
        "row", "size", remaining
    )
    text = _truncate_to_words(
        F.col("row.text").cast("string"), F.col("left").cast("int")
    )
    truncated = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.col("left") < F.col("size"), truncated).otherwise(F.col("row"))
    return copies.select(F.inline(F.array(row)))


def _with_capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            F.try_divide(
                F.sum("source_size") * float(share)
                - F.sum(F.when(is_capped, cap).otherwise(0.0)),
                F.sum(F.when(~is_capped, weight)),
            ).alias("per_weight"),
        ).first()
        if stats.n_capped <= n_capped or stats.per_weight is None:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        n_capped, words_per_weight = stats


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    word_end_pattern = f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"
    return F.array_join(F.slice(F.split(text, word_end_pattern), 1, n_words), "")


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError("Give at least one weight, and none below zero.")
