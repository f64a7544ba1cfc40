"""Compute exact per-document token counts during the scan.

A pre-token's token count is looked up in two tiers: a small broadcast hash table of frequent pre-tokens, then a
per-worker cache that calls the tokenizer on a miss. Lookups never require a shuffle.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plazaflow.errors import JobError
from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    get_byte_buffers,
    sliding_uint64_view,
    mix64,
    row_sums,
)
from plazaflow.llm.pretokens import (
    LOOKUP_BYTES,
    PROBE_TEXT,
    Encoder,
    PretokenCache,
    build_library_encoder,
    read_tokenizer,
    split_pretokens,
)
from plazaflow.llm.tasks import (
    WorkerResource,
    apply_text_udf,
    text_slices,
    text_or_empty,
)

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Keys store the full bytes and length of pre-tokens up to this size, so lookups have no false positives.
KEY_BYTES = 15


class Vocabulary(NamedTuple):
    """A serialized SentencePiece model (bytes) or a ``tokenizers`` JSON definition (str)."""

    model: bytes | str

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        if Path(path).suffix == ".json":
            return cls(read_tokenizer(path))
        vocabulary = cls(Path(path).read_bytes())
        processor = SentencePieceProcessor(model_proto=vocabulary.model)
        pieces = pa.array(
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in range(len(processor))
        )
        probe_token_count = pc.sum(
            vocabulary.counter()(vocabulary.split(pa.array([PROBE_TEXT]))[0])
        ).as_py()
        if len(split_pretokens(pieces)[0]) > len(pieces) or probe_token_count != len(
            processor.encode(PROBE_TEXT)
        ):
            raise JobError(
                f"{path} does not encode the words of a text independently of each other"
            )
        return vocabulary

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if isinstance(self.model, bytes):
            # SentencePiece implicitly prepends a space to non-empty text.
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        return split_pretokens(texts)

    def counter(self) -> Encoder:
        """Return a function that uses the tokenizer to count the tokens in each pre-token."""
        if isinstance(self.model, str):
            encode = build_library_encoder(self.model)
            return lambda pretokens: encode(pretokens).value_lengths()
        encode_one = SentencePieceProcessor(model_proto=self.model).encode
        # Prepend a dummy word so each pre-token is encoded as it would be mid-text.
        prefix_length = len(encode_one("a"))

        def count(pretokens: pa.Array) -> pa.Array:
            return pa.array(
                [
                    len(encode_one("a" + pretoken)) - prefix_length
                    for pretoken in pretokens.to_pylist()
                ],
                pa.int32(),
            )

        return count


def _keys(pretokens: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's slot and both halves of its key. Pre-tokens over ``KEY_BYTES`` match no stored key."""
    data, offsets = get_byte_buffers(pretokens)
    view = sliding_uint64_view(data)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    head = view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    tail = (view[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]) | (
        sizes.view(np.uint64) << 56
    )
    return (
        (mix64(head + tail * GOLDEN_GAMMA) & np.uint64(slots - 1)).view(np.int64),
        head,
        tail,
    )


class LengthTable(NamedTuple):
    """A hash table mapping short pre-tokens to token counts, with one 17-byte entry per slot."""

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array, lengths: np.ndarray, slots: int) -> "LengthTable":
        """Build the table, keeping the first pre-token on a slot collision."""
        slot, head, tail = _keys(pretokens, slots)
        occupied, first_idx = np.unique(slot, return_index=True)
        table = cls(
            np.zeros(slots, np.uint64),
            np.zeros(slots, np.uint64),
            np.zeros(slots, np.uint8),
        )
        table.heads[occupied], table.tails[occupied], table.lengths[occupied] = (
            head[first_idx],
            tail[first_idx],
            lengths[first_idx],
        )
        return table

    def look_up(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts and the indices of pre-tokens missing from the table."""
        slot, head, tail = _keys(pretokens, len(self.lengths))
        is_miss = (self.heads[slot] != head) | (self.tails[slot] != tail)
        return self.lengths[slot].astype(np.int32), np.flatnonzero(is_miss)


def build_length_table(
    docs: DataFrame, vocabulary: Vocabulary, slots: int
) -> LengthTable:
    """Build a lookup table of the most frequent pre-tokens across all documents.

    Each task keeps its top ``slots`` pre-tokens. Counts are summed across tasks, and each slot stores its most
    frequent pre-token.
    """

    def aggregate_top_k(counts: pa.Table) -> pa.Table:
        totals = counts.group_by("pretoken", use_threads=False).aggregate(
            [("uses", "sum")]
        )
        return totals.rename_columns({"uses_sum": "uses"}).sort_by(
            [("uses", "descending")]
        )[:slots]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = pa.schema({"pretoken": pa.string(), "uses": pa.int64()}).empty_table()
        for batch in batches:
            for rows in text_slices(batch["text"], LOOKUP_BYTES):
                counts = pc.value_counts(vocabulary.split(batch["text"][rows])[0])
                counts = counts.filter(
                    pc.less_equal(pc.binary_length(counts.field(0)), KEY_BYTES)
                )
                top_k = aggregate_top_k(
                    pa.concat_tables(
                        [top_k, pa.table(counts.flatten(), schema=top_k.schema)]
                    )
                )
        if len(top_k):
            yield from top_k.append_column(
                "slot", [_keys(top_k["pretoken"].combine_chunks(), slots)[0]]
            ).to_batches()

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "pretoken string, uses bigint, slot bigint"
    )
    totals = (
        partial_counts.repartition("slot")
        .groupBy("slot", "pretoken")
        .agg(F.sum("uses").alias("uses"))
    )
    top_per_slot = totals.groupBy("slot").agg(
        F.max(F.struct("uses", "pretoken"))["pretoken"].alias("pretoken")
    )
    pretokens = top_per_slot.toArrow()["pretoken"].combine_chunks()
    return LengthTable.of(pretokens, vocabulary.counter()(pretokens).to_numpy(), slots)


class TokenCounter:
    """A per-worker token counter that checks the broadcast table, then falls back to a local cache."""

    def __init__(self, model: bytes | str, *table_arrays: np.ndarray):
        self._vocabulary = Vocabulary(model)
        self._table = LengthTable(*table_arrays)
        self._cache = PretokenCache(self._vocabulary.counter())

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = self._vocabulary.split(texts)
        lengths, miss_indices = self._table.look_up(pretokens)
        lengths[miss_indices] = self._cache(pretokens.take(miss_indices)).to_numpy()
        return pa.array(row_sums(lengths, offsets))


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, table_bits: int = 18
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text, using a ``.json`` or ``.model`` tokenizer file.

    No BOS or EOS token is added. The broadcast table has ``2 ** table_bits`` slots and is built from all texts;
    it affects only performance, never the counts. All rows are preserved, including duplicates and null ids. Null or
    empty text has 0 bytes and 0 tokens, and empty input gives empty output. Existing output columns are overwritten.
    """
    vocabulary = Vocabulary.read(tokenizer_path)
    table = build_length_table(docs, vocabulary, 1 << table_bits)
    counter = WorkerResource(docs.sparkSession, TokenCounter, vocabulary.model, *table)
    token_count = apply_text_udf(
        lambda texts: counter.get().count(texts), "bigint", LOOKUP_BYTES
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": token_count,
        }
    )
