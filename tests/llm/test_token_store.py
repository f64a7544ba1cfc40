"""Test lossless round trips and corrupt block detection in the entropy coder and token store."""

import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from plazaflow.errors import JobError
from plazaflow.llm.corpus import resolve_tokenizer_path
from plazaflow.llm.rans import (
    PRECISION,
    BlockCodec,
    CorruptBlockError,
    quantize_frequencies,
)
from plazaflow.llm.token_store import read_token_store, write_token_store
from tests.helpers import to_sorted_tuples
from tests.llm.test_tokenizing import WORDS, reference_token_ids
from tests.llm.texts import documents, make_edge_case_documents, make_edge_case_rows


def generate_skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.3, count) % 70_000


@pytest.mark.parametrize(
    "count", [1, 2, 1_023, 1_024, 1_025, 40_000, 524_289, 1_600_001]
)
def test_blocks_of_any_length_round_trip(count):
    ids = generate_skewed_ids(count)
    codec = BlockCodec(quantize_frequencies(np.bincount(ids)))
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)


def test_encoded_block_size_is_close_to_entropy_bound():
    ids = generate_skewed_ids(1_000_000)
    counts = np.bincount(ids)
    assert (
        8 * len(BlockCodec(quantize_frequencies(counts)).encode(ids))
        < -1.02 * np.log2(counts[ids] / len(ids)).sum()
    )


def test_rare_ids_keep_nonzero_frequency_and_unknown_ids_are_rejected():
    frequencies = quantize_frequencies(np.array([10**15, 0, 1, 3]))
    assert frequencies.sum() == 1 << PRECISION and frequencies[1:].tolist() == [0, 1, 1]
    codec = BlockCodec(frequencies)
    ids = np.array([2, 3, 0] * 500)
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)
    with pytest.raises(JobError, match="missing"):
        codec.encode(np.array([1]))


def test_detects_block_corruption_at_any_offset():
    ids = generate_skewed_ids(100)
    codec = BlockCodec(quantize_frequencies(np.bincount(ids)))
    block = codec.encode(ids)
    # Deliberately corrupt the block by truncating it or flipping a bit.
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                codec.decode(corrupt_block)
    with pytest.raises(CorruptBlockError, match="another frequency table"):
        BlockCodec(quantize_frequencies(np.bincount(ids) + 1)).decode(block)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_are_stored_in_order_and_round_trip(spark, tmp_path):
    write_token_store(
        make_edge_case_documents(spark, "shard", "start"),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
        block_tokens=40,
    )
    rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*reference_token_ids(WORDS, text), 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples((row.doc_id, row.ids) for row in rows) == to_sorted_tuples(
        expected
    )
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        sum(len(row.ids) for row in rows[:n]) for n in range(len(rows))
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in rows
    )
    files = sorted(tmp_path.glob("blocks/*/*.parquet"))
    starts = [
        start
        for file in files
        for start in pq.ParquetFile(file).read()["start"].to_pylist()
    ]
    assert len(starts) > len(files) > 1 and starts == sorted(starts)


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORDS), 2
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_reading_corrupt_store_raises_checksum_error(spark, tmp_path):
    write_token_store(
        documents(spark, ["a few words"]),
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        2,
    )
    # Append a deliberately corrupted copy of the block.
    corrupt_df = spark.read.parquet(f"{tmp_path}/blocks").withColumn(
        "block", F.concat("block", F.lit(b"\0"))
    )
    corrupt_df.write.parquet(f"{tmp_path}/blocks", "append", partitionBy="run")
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()
