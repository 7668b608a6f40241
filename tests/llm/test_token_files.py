import os
import random
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelab.llm import jobs, range_coder, tokenizing
from tablelab.llm.token_blocks import TokenBlock, pack_block, unpack_blocks
from tablelab.llm.token_files import read_token_files, write_token_files
from tablelab.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, random_text
from tests.support import assert_same_rows


def tokenizer_file(name=jobs.DEFAULT_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=jobs.DEFAULT_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def expected_token_stream(rows):
    rows, start = (
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        0,
    )
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        yield doc_id, start, len(ids) + 1, np.array([*ids, 0], "<u4").tobytes()
        start += len(ids) + 1


@pytest.mark.parametrize("name", [jobs.DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_BYTES_AT_ONCE", 5000)
    rng = random.Random(2)
    fragments = [
        *"ab Z'  \n\t.,1é日😀\x00\x1c\x85\xa0\u1680\u2003\u3000",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(tokenizer_file(name)).read_text())
    for _ in range(3):
        texts = [
            None,
            "",
            *("".join(rng.choices(fragments, k=20)) for _ in range(1500)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == reference_token_ids(texts, name)


@pytest.mark.parametrize("n_symbols", [1, 2, 50_257, range_coder.MAX_SYMBOLS])
@pytest.mark.parametrize("n_ids", [0, 1, 383, 384, 385, 30_000])
def test_range_coder_round_trips_token_ids(n_symbols, n_ids):
    rng = np.random.default_rng(n_ids)
    ids = rng.integers(n_symbols, size=n_ids)
    ids[: n_ids // 2] = np.where(rng.random(n_ids // 2) < 0.999, n_symbols - 1, 0)
    assert (
        range_coder.decode(range_coder.encode(ids, n_symbols), n_ids, n_symbols) == ids
    ).all()


@pytest.mark.parametrize("order, most_bits", [(0, 6.6), (1, 1.0), (2, 1.7)])
def test_range_coder_compresses_sequences_of_each_context_order(order, most_bits):
    rng = random.Random(order)
    ids, successor = [0, 1], rng.sample(range(64), 64)
    for _ in range(200_000):
        next_id_by_order = (
            rng.randrange(64),
            (ids[-1] + 1) % 64,
            (successor[ids[-1]] + ids[-2]) % 64,
        )
        ids.append(next_id_by_order[order])
    assert 8 * len(range_coder.encode(np.array(ids), 50_257)) / len(ids) < most_bits


def test_blocks_decode_independently_and_corruption_is_detected():
    first, second = (
        pack_block(TokenBlock(np.array([n]), np.array([n]), np.arange(n)), 50)
        for n in (5, 9)
    )
    assert [block.ids.tolist() for block in unpack_blocks(second + first)] == [
        [*range(9)],
        [*range(5)],
    ]
    # Deliberately corrupt copies of the block by truncating them or flipping a bit.
    for offset in range(1, len(first)):
        flipped = first[:offset] + bytes([first[offset] ^ 4]) + first[offset + 1 :]
        for corrupted in (first[:offset], flipped):
            with pytest.raises(ValueError, match="token block"):
                list(unpack_blocks(corrupted))


def test_job_output_matches_reference_tokenizer(spark, sample, documents, tmp_path):
    stream = list(
        expected_token_stream((row["doc_id"], row["text"]) for row in documents)
    )
    actual = jobs.document_tokens(spark, sample, str(tmp_path / "ids"))
    assert_same_rows(
        actual, [(*metadata, zlib.crc32(ids)) for *metadata, ids in stream]
    )
    bytes_written = sum(
        file.stat().st_size for file in (tmp_path / "ids").glob("*.tokens")
    )
    assert bytes_written < 1.05 * sum(n_tokens for _, _, n_tokens, _ in stream)


def test_files_are_ordered_by_doc_id_and_missing_file_raises(spark, texts, tmp_path):
    docs = texts(random_text(n, n % 50) for n in range(120)).repartition(3)
    folder = tmp_path / "a b"
    write_token_files(
        docs, str(folder), tokenizer_file(), block_bytes=2000, file_bytes=1500
    )
    files = sorted(folder.glob("*.tokens"))
    blocks = [block for file in files for block in unpack_blocks(file.read_bytes())]
    assert len(blocks) > len(files) > 4
    assert np.concatenate([block.doc_ids for block in blocks]).tolist() == [*range(120)]
    assert read_token_files(spark, str(folder)).collect() == list(
        expected_token_stream(docs.collect())
    )
    files[1].unlink()
    with pytest.raises(ValueError, match="manifest"):
        read_token_files(spark, str(folder))


def test_handles_edge_case_rows(spark, odd, tmp_path, without_broadcasts):
    write_token_files(odd, str(tmp_path / "ids"), tokenizer_file(), block_bytes=100_000)
    expected = expected_token_stream(row[:2] for row in EDGE_CASE_DOCUMENTS)
    assert_same_rows(read_token_files(spark, str(tmp_path / "ids")), expected)
