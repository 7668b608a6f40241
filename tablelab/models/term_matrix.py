"""A document-term matrix for models that store their weights in a table keyed by term.

Documents are stored in blocks, each with its own vocabulary. The term table is joined to those
vocabularies, so a block receives only the weights it needs. A term has at most one row per block
regardless of its frequency, which avoids join key skew, requires no broadcast, and supports any
vocabulary size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablelab.execution import get_shuffle_partitions
from tablelab.frames import aggregate, derive
from tablelab.functions.sql import double_array_literal, over
from tablelab.models.term_blocks import BLOCK_COLUMNS, TOKEN_SEPARATOR, into_blocks
from tablelab.operators.terms import MIN_DOCUMENTS
from tablelab.sources.tables import materialize_to_parquet

BLOCK_BYTES = 16 * 2**20


@dataclass(frozen=True)
class TermMatrix:
    """Documents grouped by block (``rows``) and the vocabulary of each block (``listings``)."""

    rows: DataFrame
    listings: DataFrame
    n_partitions: int

    @classmethod
    def of(cls, documents_df: DataFrame) -> TermMatrix:
        """Count each document's ``tokens`` once and materialize the result as Parquet."""
        n_cores = documents_df.sparkSession.sparkContext.defaultParallelism
        max_partitions = n_cores * math.ceil(
            get_shuffle_partitions(documents_df.sparkSession) / n_cores
        )
        schema = StructType(
            [*documents_df.drop("tokens").schema, *StructType.fromDDL(BLOCK_COLUMNS)]
        )
        count_tokens = partial(into_blocks, max_partitions, BLOCK_BYTES)
        packed_df = _with_joined_tokens(documents_df)
        counts_df = materialize_to_parquet(
            packed_df.coalesce(max_partitions).mapInArrow(count_tokens, schema),
            "term-counts",
        )
        blocks_df, n_blocks = _renumber_blocks(counts_df, max_partitions)
        n_partitions = min(max_partitions, max(n_blocks, 1))
        # Re-alias ``_block`` so Spark can disambiguate it from the same column in ``rows_df``.
        vocab_df = blocks_df.selectExpr(
            "_block AS _block", "posexplode(_listing) AS (_place, _entry)"
        )
        partitioned_df = blocks_df.drop("_listing").repartitionById(
            n_partitions, "_block"
        )
        rows_df = partitioned_df.sortWithinPartitions("_block")
        return cls(
            rows_df, vocab_df.select("_block", "_place", "_entry.*"), n_partitions
        )

    @property
    def carried(self) -> StructType:
        """Schema of the passthrough columns: all original columns except ``tokens``."""
        return self.rows.drop("_block", "_places", "_counts").schema

    def own_terms(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Filter block vocabularies to terms in at least ``min_documents`` documents overall."""
        doc_freq_df = derive(
            self.listings, n_documents=f"sum(n_documents) {over(['term'])}"
        )
        return doc_freq_df.where(f"n_documents >= {min_documents}").drop("n_documents")

    def listed(self, terms_df: DataFrame) -> DataFrame:
        """Inner-join the block vocabularies to ``terms_df``, which must have one row per term."""
        return self.listings.drop("n_documents").join(terms_df.hint("merge"), "term")

    def map_blocks(
        self,
        vocab_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the documents with ``vocab_df`` by block and apply ``func`` to each group."""
        grouped_vocab = vocab_df.repartitionById(self.n_partitions, "_block").groupBy(
            "_block"
        )
        cogrouped = self.rows.groupBy("_block").cogroup(grouped_vocab)
        return cogrouped.applyInArrow(
            lambda documents, terms: func(documents, terms), schema
        )


def _with_joined_tokens(documents_df: DataFrame) -> DataFrame:
    """Concatenate each document's tokens, since Spark converts arrays to Arrow element-wise."""
    concat_expr = f"binary(concat_ws(string(X'{TOKEN_SEPARATOR.hex()}'), tokens))"
    return derive(documents_df, tokens=f"if(size(tokens) > 0, {concat_expr}, NULL)")


def _renumber_blocks(blocks_df: DataFrame, stride: int) -> tuple[DataFrame, int]:
    """Assign contiguous block IDs and return the renumbered blocks and their count.

    Input IDs start at each task's partition ID and increase by ``stride``. New IDs cover every
    task's first block, then every second block, and so on, so that round-robin assignment balances
    the partitions regardless of how the input was split.
    """
    task_expr = f"_block % {stride}"
    round_expr = f"int(_block DIV {stride})"
    task_counts_df = aggregate(
        derive(blocks_df, _task=task_expr), ["_task"], n=f"max({round_expr}) + 1"
    )
    blocks_per_task = Counter(dict(task_counts_df.collect()))
    tasks_by_size = sorted(range(stride), key=lambda task_id: -blocks_per_task[task_id])
    blocks_per_round = Counter(i for n in blocks_per_task.values() for i in range(n))
    offsets = accumulate(blocks_per_round.values(), initial=0)
    id_expr = f"{double_array_literal(offsets)}[{round_expr}] + array_position({double_array_literal(tasks_by_size)}, {task_expr}) - 1"
    return derive(blocks_df, _block=f"int({id_expr})"), blocks_per_task.total()
