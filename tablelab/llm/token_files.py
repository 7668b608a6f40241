"""Read and write a corpus as compressed token id files, ordered by document id.

Texts are range-partitioned by id in a single shuffle. Each task tokenizes and encodes its partition
block by block (``token_blocks``) and writes files whose names sort in corpus order. A manifest
lists the files and their token counts, which give each file's offset in the global token stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from tablelab.llm.corpus import limit_arrow_batches, text_or_empty, total_bytes
from tablelab.llm.outputs import (
    MANIFEST,
    batch_by_size,
    write_manifest,
    list_files,
    create_output_folder,
)
from tablelab.llm.token_blocks import TokenBlock, pack_block, unpack_blocks
from tablelab.llm.tokenizing import Encoder
from tablelab.operators.ordering import SLICE, add_running_totals
from tablelab.sources.files import qualify_path
from tablelab.sources.tables import materialize_to_parquet
from tablelab.sources.task_files import open_file, write_files

_SUFFIX = ".tokens"
_SHARDS_PER_SLICE = 1024
_IDS_PER_READER = 2**24


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_bytes: int = 4 * 2**20,
    shard_bytes: int = 64 * 2**20,
    file_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write the token ids to a new folder.

    NULL text is treated as empty. Rows with a NULL id are dropped; rows that share an id are all
    written, ordered by text. A block holds up to ``block_bytes`` of text, or one larger document,
    and each task processes about ``shard_bytes``. Files roll over once they reach ``file_bytes``.
    Task retries write identical files.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens`` and ``start`` (the token offset).
    """
    limit_arrow_batches(docs)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    output_dir = create_output_folder(docs.sparkSession, folder)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).where(
        "doc_id IS NOT NULL"
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = n_cores * max(math.ceil(total_bytes(texts) / shard_bytes / n_cores), 1)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        blocks = _encode_blocks(
            split_batches_by_bytes(batches, block_bytes), tokenizer_json, end_id
        )
        for file_idx, file_blocks in enumerate(
            batch_by_size(blocks, file_bytes, lambda block: len(block[0]))
        ):
            contents, n_documents, n_tokens = zip(*file_blocks)
            filename = f"ids-{shard_id:010d}-{file_idx:06d}{_SUFFIX}"
            write_files([(f"{output_dir}/{filename}", b"".join(contents))])
            counts = {"n_documents": [sum(n_documents)], "n_tokens": [sum(n_tokens)]}
            yield pa.record_batch(
                {"file": [filename], **counts, SLICE: [shard_id // _SHARDS_PER_SLICE]}
            )

    shards = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    files = shards.mapInArrow(
        write_partition, f"file string, n_documents long, n_tokens long, {SLICE} long"
    )
    with_totals = add_running_totals(
        materialize_to_parquet(files, "token-files"), [], "file", ["n_tokens"]
    )
    start = (F.col("n_tokens_so_far") - F.col("n_tokens")).alias("start")
    return write_manifest(
        with_totals.select("file", "n_documents", "n_tokens", start), output_dir
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the token stream. ``ids`` holds little-endian uint32
    values, including the end id. Raises if a file is corrupt or truncated, or if the folder's files
    do not match its manifest. Only the manifest is shuffled: each task opens the files listed in
    its partition, and rows are returned in stream order.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}").select(
        "file", "start", "n_tokens"
    )
    n_files, n_tokens = manifest.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    if list_files(spark, folder, f"*{_SUFFIX}").count() != n_files:
        raise ValueError(f"The token files in {folder} are not those of its manifest.")
    n_partitions = max(
        math.ceil(n_tokens / _IDS_PER_READER), spark.sparkContext.defaultParallelism
    )
    partitioned = manifest.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    read_partition = partial(_read_document_batches, qualify_path(spark, folder))
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the serialized block, document count and token count for each batch."""
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json)
        ids, offsets = encoder.encode(batch["text"])
        pa.default_memory_pool().release_unused()
        ids = np.insert(ids, offsets[1:], end_id)
        block = TokenBlock(batch["doc_id"].to_numpy(), np.diff(offsets) + 1, ids)
        yield pack_block(block, max(encoder.n_symbols, end_id + 1)), len(batch), len(
            ids
        )


def _read_document_batches(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in manifest:
        for entry in batch.to_pylist():
            with open_file(f"{folder}/{entry['file']}") as stream:
                content, start = stream.read(), entry["start"]
            for doc_ids, lengths, ids in unpack_blocks(content):
                offsets = lengths_to_offsets(lengths)
                metadata = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": lengths,
                }
                yield pa.record_batch(
                    {**metadata, "ids": to_binary_array(ids, ids.itemsize * offsets)}
                )
                start += len(ids)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not have the length in the manifest."
                )
