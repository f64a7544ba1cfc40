"""Store a corpus as one stream of entropy-coded token ids, in ascending ``doc_id`` order, and read it back.

A store is a directory with two Parquet tables, so Spark can commit it safely on any storage backend:

* ``frequencies``: one row with the frequency table shared by all blocks.
* ``blocks``: one row per block with its encoded bytes (see ``rans``), the ``start`` offset of its first token in the
  stream, and the ``doc_ids`` and ``lengths`` of its documents. Each file holds a run of consecutive blocks, and the
  table is partitioned by the run's start offset, so reading the files in path order yields rows in stream order.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    list_offsets,
    counts_to_offsets,
    row_slices,
    to_list_array,
)
from plazaflow.llm.pretokens import (
    LOOKUP_BYTES,
    PretokenCache,
    encode_texts,
    build_library_encoder,
    read_tokenizer,
)
from plazaflow.llm.rans import BlockCodec, compute_crc32, quantize_frequencies
from plazaflow.llm.tasks import WorkerResource, text_slices, text_or_empty
from plazaflow.settings import overridden
from plazaflow.sources.scratch import materialize, workspace

# Maximum tokens per block. Documents are never split, so a longer document gets its own block.
BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = (
    "start bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
)
STAGED_BLOCK_SCHEMA = "shard int, start bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary"
# Rows are about 1 MB each, and by default Parquet buffers 100 rows before checking their size.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def _build_staged_blocks(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, block_tokens: int
) -> DataFrame:
    """Tokenize documents into blocks staged for entropy coding, with one ``doc_id`` range (*shard*) per task."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    cache = WorkerResource(
        docs.sparkSession,
        lambda definition: PretokenCache(build_library_encoder(definition)),
        tokenizer_json,
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in text_slices(input_batch["text"], LOOKUP_BYTES)
        ):
            encoded = encode_texts(batch["text"], cache.get())
            offsets = list_offsets(encoded)
            ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], eos_id).astype(
                "<u4"
            )
            offsets += np.arange(len(offsets))
            for rows in row_slices(offsets, block_tokens):
                doc_offsets = offsets[rows.start : rows.stop + 1]
                yield pa.record_batch(
                    {
                        "shard": batch["shard"][:1],
                        "start": [start + doc_offsets[0]],
                        "tokens": [doc_offsets[-1] - doc_offsets[0]],
                        "doc_ids": to_list_array(
                            batch["doc_id"][rows], [0, len(doc_offsets) - 1]
                        ),
                        "lengths": [np.diff(doc_offsets)],
                        "ids": [_compress_ids(ids[doc_offsets[0] : doc_offsets[-1]])],
                    }
                )
            start += len(ids)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
        tokenize_partition, STAGED_BLOCK_SCHEMA
    )


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress token ids for staging by splitting them into byte planes and applying fast Zstandard compression."""
    return zstandard.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_ids(compressed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed.as_py()), np.uint8).reshape(
        4, -1
    )
    return np.column_stack(planes).view("<u4").reshape(-1)


def _build_frequency_table(staged_blocks: DataFrame) -> np.ndarray:
    """Compute quantized token frequencies. Tasks emit one count per id, so vocabulary size bounds the collected data."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for compressed in (
            compressed for batch in batches for compressed in batch["ids"]
        ):
            counts = np.bincount(_decompress_ids(compressed), minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = staged_blocks.select("ids").mapInArrow(
        count_partition, "id bigint, uses bigint"
    )
    ids, occurrences = (
        column.to_numpy()
        for column in partial_counts.groupBy("id").sum("uses").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = occurrences
    return quantize_frequencies(counts)


def _compute_shard_offsets(staged_blocks: DataFrame) -> np.ndarray:
    """Return each shard's start offset in the token stream, collecting only one total per task."""
    shards, token_counts = (
        column.to_numpy()
        for column in staged_blocks.groupBy("shard").sum("tokens").toArrow().columns
    )
    sizes = np.zeros(shards.max(initial=0) + 1, np.int64)
    sizes[shards] = token_counts
    return counts_to_offsets(sizes)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    eos_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode each text in full with a ``tokenizers`` file, append ``eos_id``, and write a new store.

    All rows are stored, including duplicates. Null ids sort last, and ties on id are broken by a hash of the text.
    Null or empty text is stored as just ``eos_id``. Empty input gives a store with no blocks. Fails if the store already
    exists. A text longer than ``block_tokens`` gets its own oversized block. Other columns are ignored.
    """
    spark = docs.sparkSession
    with workspace(spark) as scratch_dir, overridden(spark, LARGE_ROW_WRITE_OPTIONS):
        staged_blocks = materialize(
            _build_staged_blocks(docs, tokenizer_path, eos_id, block_tokens),
            under=scratch_dir,
        )
        frequencies = _build_frequency_table(staged_blocks)
        codec = WorkerResource(spark, BlockCodec, frequencies)
        shard_offsets = spark.sparkContext.broadcast(
            _compute_shard_offsets(staged_blocks)
        )

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            run, end = None, None
            for staged in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                start = (
                    shard_offsets.value[staged["shard"][0].as_py()]
                    + staged["start"][0].as_py()
                )
                run = run if start == end else f"{start:019}"
                end = start + staged["tokens"][0].as_py()
                block = codec.get().encode(_decompress_ids(staged["ids"][0]))
                columns = [start], staged["doc_ids"], staged["lengths"], [block], [run]
                yield pa.record_batch(
                    list(columns), ["start", "doc_ids", "lengths", "block", "run"]
                )

        blocks = staged_blocks.mapInArrow(
            encode_blocks, f"{BLOCK_SCHEMA}, run string"
        ).sortWithinPartitions("run", "start")
        blocks.write.parquet(f"{path}/blocks", partitionBy="run", compression="none")
        # Write the frequency table last, so its presence marks the store as complete.
        spark.createDataFrame(pa.table({"frequencies": [frequencies]})).write.parquet(
            f"{path}/frequencies"
        )


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a store's blocks in parallel into one row per document. A corrupt block fails the query.

    ``start`` is the document's offset in the token stream, ``n_tokens`` includes the EOS token, and ``ids_crc32`` is
    the CRC-32 of the decoded ids. The ``ids`` column is included only if ``with_ids`` is true.
    """
    frequency_table = spark.read.parquet(f"{path}/frequencies").toArrow()
    codec = WorkerResource(
        spark, BlockCodec, frequency_table["frequencies"][0].values.to_numpy()
    )
    column_types = dict.fromkeys(("doc_id", "start", "n_tokens", "ids_crc32"), "bigint")
    column_types |= {"ids": "array<int>"} if with_ids else {}

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids, offsets = codec.get().decode(row["block"].as_py()), counts_to_offsets(
                row["lengths"].values.to_numpy()
            )
            documents = {
                "doc_id": row["doc_ids"].values,
                "start": row["start"].as_py() + offsets[:-1],
                "n_tokens": row["lengths"].values,
                "ids_crc32": [
                    compute_crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
                "ids": to_list_array(ids, offsets),
            }
            yield pa.record_batch({name: documents[name] for name in column_types})

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return (
        spark.read.schema(BLOCK_SCHEMA)
        .parquet(f"{path}/blocks")
        .mapInArrow(decode_blocks, schema)
    )
