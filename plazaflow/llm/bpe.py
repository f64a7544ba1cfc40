"""Encode and decode documents map-side with the byte-pair encoding (BPE) vocabulary of a ``tokenizers`` file.

Merges are applied by this package's segment trees. The library only normalises and pre-tokenizes the text as the file
specifies, so that its Unicode tables define what counts as a letter. Each worker encodes each distinct pre-token once.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plazaflow.errors import JobError
from plazaflow.llm.arrays import (
    list_offsets,
    counts_to_offsets,
    row_sums,
    to_list_array,
)
from plazaflow.llm.corpus import with_struct_fields
from plazaflow.llm.merge_trees import NO_SYMBOL, MergeRules, merge_words
from plazaflow.llm.pretokens import (
    LOOKUP_BYTES,
    PretokenCache,
    WordSplitter,
    added_tokens_pattern,
    encode_texts,
    read_tokenizer,
)
from plazaflow.llm.tasks import WorkerResource, apply_text_udf

# Unsupported tokenizer file options that would change the token ids.
MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """Per-worker BPE encoder and decoder holding the vocabulary, merge rules and pre-token cache."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = WordSplitter(tokenizer)
        self._around_added = added_tokens_pattern(tokenizer)
        self._decoder = tokenizer.decoder

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = MergeRules(np.array(rules, np.int64).reshape(-1, 3))
        self._inner_ids = self._character_ids(vocab, "")
        self._final_ids = self._character_ids(
            vocab, model.get("end_of_word_suffix") or ""
        )
        self._cache = PretokenCache(self._encode_pretokens)

    @staticmethod
    def _character_ids(vocab: dict[str, int], suffix: str) -> np.ndarray:
        """Map each code point to the id of its character plus ``suffix``. The last entry covers all higher ones."""
        char_ids = {
            ord(token[0]): token_id
            for token, token_id in vocab.items()
            if token and token[1:] == suffix
        }
        lookup = np.full(max(char_ids, default=0) + 2, NO_SYMBOL)
        lookup[list(char_ids)] = list(char_ids.values())
        return lookup

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        words, word_offsets, added_ids = [], [0], {}
        for pretoken in pretokens.to_pylist():
            for part in self._around_added.split(pretoken):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append(part[0])
                else:
                    words += self._words(part)
            word_offsets.append(len(words))

        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
        last_char_idx = offsets[1:] - 1
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[last_char_idx] = self._final_ids.take(
            code_points[last_char_idx], mode="clip"
        )
        symbols[last_char_idx[list(added_ids)]] = list(added_ids.values())
        in_vocab = symbols != NO_SYMBOL
        ids, offsets = merge_words(
            symbols[in_vocab],
            counts_to_offsets(row_sums(in_vocab, offsets)),
            self._rules,
        )
        return to_list_array(ids, offsets[word_offsets])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_texts(texts, self._cache)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens, offsets = self._tokens.take(
            pc.if_else(in_range, flat_ids, None)
        ), list_offsets(ids)
        if tokens.null_count:
            tokens, offsets = tokens.drop_null(), counts_to_offsets(
                row_sums(np.asarray(tokens.is_valid()), offsets)
            )
        if self._decoder is None:
            return pc.binary_join(to_list_array(tokens, offsets), " ")
        return pa.array(
            (
                self._decoder.decode(row.as_py())
                for row in to_list_array(tokens, offsets)
            ),
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _broadcast_codec(
    df: DataFrame, tokenizer_path: str | Path
) -> WorkerResource[BytePairCodec]:
    tokenizer_json = read_tokenizer(tokenizer_path)
    spec = json.loads(tokenizer_json)
    if spec["model"]["type"] != "BPE":
        raise JobError(f"{tokenizer_path} is not a byte-pair vocabulary")
    unsupported = [name for name in MODEL_OPTIONS if spec["model"].get(name)]
    unsupported += [
        name
        for name in ADDED_TOKEN_OPTIONS
        if any(token[name] for token in spec["added_tokens"])
    ]
    if unsupported:
        raise JobError(
            f"{tokenizer_path} uses options that are not supported: {', '.join(unsupported)}"
        )
    return WorkerResource(df.sparkSession, BytePairCodec, tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add an ``ids`` column matching the library's encoding, without added special tokens, truncation or padding.

    Special tokens that appear in a text are encoded, and out-of-vocabulary characters are skipped. Every row is
    returned, including duplicates and null ids. A null or empty text has no token ids, and empty input gives empty
    output. Texts and words may have any length. An existing ``ids`` column is overwritten.
    """
    codec = _broadcast_codec(docs, tokenizer_path)
    return docs.withColumn(
        "ids",
        apply_text_udf(
            lambda texts: codec.get().encode(texts), "array<int>", LOOKUP_BYTES
        ),
    )


def decode_documents(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add a ``decoded`` column matching the library's decoding of ``ids``, keeping special tokens.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    codec = _broadcast_codec(df, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    ids = F.coalesce(
        F.col("ids").cast("array<bigint>"), F.array().cast("array<bigint>")
    )
    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids))


def encode_and_decode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass; equivalent to ``encode_documents`` followed by ``decode_documents``."""
    codec = _broadcast_codec(docs, tokenizer_path)
    result = apply_text_udf(
        lambda texts: codec.get().round_trip(texts),
        "ids array<int>, decoded string",
        LOOKUP_BYTES,
    )
    return with_struct_fields(docs, result)
