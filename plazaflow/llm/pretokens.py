"""Split texts into pre-tokens and cache the tokenizer output for each one.

A pre-token here is a word with its leading whitespace, or the punctuation that follows a word. Common tokenizers never
merge across these boundaries, so a text's token ids are the concatenation of its pre-tokens' ids. Most pre-tokens
repeat and only need to be encoded once.
"""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plazaflow.errors import JobError
from plazaflow.llm.arrays import get_byte_buffers, list_offsets, to_list_array

# Cache limits: the maximum number of pre-tokens and their maximum total size in bytes.
CACHE_ENTRIES = 1 << 19
CACHE_BYTES = 1 << 23
# Target input size per lookup, to amortize the cost of hashing the whole cache on every call.
LOOKUP_BYTES = 1 << 22

PUNCTUATION = b",.;:!?#$%&*"
# Most pre-tokens are one of these prefixes followed by a lowercase or capitalized Latin-1 word.
WORD_PREFIXES = ("", " ", ".\n")
PLAIN_WORD = re.compile(
    f"({'|'.join(map(re.escape, WORD_PREFIXES))})([A-Za-zÀ-ÖØ-öø-ÿ][a-zß-öø-ÿ]*)"
)

# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
# Edge cases used to detect tokenizers that merge across pre-token boundaries.
PROBE_TEXT = "One.\nÉté of Größe the  two,\tor 12 345 \n in a   row.\nIt's a.b,C?! <s> Ünï\xa0  x <|endoftext|> y "

Encoder = Callable[[pa.Array], pa.Array]


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offset into it.

    Splits before each space that doesn't follow whitespace, and before ``PUNCTUATION`` that follows an ASCII letter.
    """
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    prev_bytes = sum(
        data[after_non_ascii - 1 - lag].astype(np.int32) << 8 * lag for lag in range(3)
    )
    for space in (chr(code_point).encode() for code_point in UNICODE_SPACES):
        is_boundary[
            after_non_ascii[
                prev_bytes & (256 ** len(space) - 1) == int.from_bytes(space)
            ]
        ] = False
    before_punctuation = np.flatnonzero(
        np.logical_or.reduce([data[1:] == mark for mark in PUNCTUATION])
    )
    lower_case = data[before_punctuation] | 0x20
    is_boundary[before_punctuation + 1] = (lower_case >= ord("a")) & (
        lower_case <= ord("z")
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pretokens, np.searchsorted(boundaries, offsets)


class PretokenCache:
    """Bounded cache of ``encode`` results per pre-token, with least frequently used (LFU) eviction."""

    def __init__(self, encode: Encoder, entries: int = CACHE_ENTRIES):
        self._encode = encode
        self._entries = entries
        empty = pa.array([], pa.large_string())
        self._held = empty, encode(empty), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._held[0])

    def __call__(self, pretokens: pa.Array) -> pa.Array:
        keys, values, use_counts = self._held
        dict_encoded = pretokens.dictionary_encode()
        distinct = dict_encoded.dictionary
        codes = dict_encoded.indices.to_numpy()
        # Build the hash table on the distinct input pre-tokens, which are far fewer than the cached keys.
        matches = pc.index_in(keys, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(keys) + np.arange(len(misses))

        values = pa.concat_arrays([values, self._encode(misses)])
        use_counts = np.pad(use_counts, (0, len(misses)))
        use_counts[cache_indices] += np.bincount(codes)
        self._held = self._within_bounds(
            pa.concat_arrays([keys, misses]), values, use_counts
        )
        return values.take(cache_indices).take(codes)

    def _within_bounds(
        self, keys: pa.Array, values: pa.Array, use_counts: np.ndarray
    ) -> tuple:
        sizes = np.diff(get_byte_buffers(keys)[1])
        if len(keys) <= self._entries and sizes.sum() <= CACHE_BYTES:
            return keys, values, use_counts
        # Break ties in favor of newer entries. Evict down to 75% of capacity to avoid sorting on every lookup.
        retained = np.argsort(use_counts, kind="stable")[::-1][: self._entries * 3 // 4]
        retained = np.sort(retained[np.cumsum(sizes[retained]) <= CACHE_BYTES * 3 // 4])
        return keys.take(retained), values.take(retained), use_counts[retained]


def encode_texts(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    """Return each text's token ids, using ``encode`` to map pre-tokens to lists of ids."""
    pretokens, offsets = split_pretokens(texts)
    ids = encode(pretokens)
    return to_list_array(ids.flatten(), list_offsets(ids)[offsets])


class WordSplitter:
    """Normalizes a pre-token and splits it into words for the tokenizer model, matching the ``tokenizers`` library.

    In the library, this step is slower than the merges. As a fast path, the result for a ``PLAIN_WORD`` is assembled
    from precomputed library output for each prefix and each letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._letters = [
            "".join(self._by_library(chr(code_point))) for code_point in range(256)
        ]
        self._leads = {}
        for prefix in WORD_PREFIXES:
            *words, last = self._by_library(prefix + "a")
            self._leads[prefix] = words, last.removesuffix(self._letters[ord("a")])

    def _by_library(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pieces = (
            [(text, None)]
            if self._splitter is None
            else self._splitter.pre_tokenize_str(text)
        )
        return [word for word, _ in pieces if word]

    def plain(self, pretoken: str) -> list[str] | None:
        if match := PLAIN_WORD.fullmatch(pretoken):
            words, word_prefix = self._leads[match[1]]
            return [*words, word_prefix + match[2].translate(self._letters)]
        return None

    def __call__(self, pretoken: str) -> list[str]:
        return self.plain(pretoken) or self._by_library(pretoken)


def added_tokens_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Compile a regex with one capture group for the added tokens, which are matched before any other tokens."""
    contents = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    return re.compile(f"({'|'.join(map(re.escape, contents)) or '(?!)'})")


def build_library_encoder(tokenizer_json: str) -> Encoder:
    """Build a pre-token encoder that uses the ``tokenizers`` library and adds no special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    splitter = WordSplitter(tokenizer)
    added_re = added_tokens_pattern(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(pretoken: str) -> list[int]:
        if (words := splitter.plain(pretoken)) and not added_re.search(pretoken):
            return [token.id for word in words for token in tokenize(word)]
        return tokenizer.encode(pretoken, add_special_tokens=False).ids

    return lambda pretokens: pa.array(
        [tuple(encode(text)) for text in pretokens.to_pylist()], pa.list_(pa.int32())
    )


def read_tokenizer(path: str | Path) -> str:
    """Load a ``tokenizers`` file and return its JSON definition with truncation and padding disabled.

    Raises ``JobError`` if the tokenizer merges across pre-token boundaries.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_json = tokenizer.to_str()
    probe = PROBE_TEXT + "".join(
        f"{token.content} a " for token in tokenizer.get_added_tokens_decoder().values()
    )
    piecewise_ids = encode_texts(
        pa.array([probe]), build_library_encoder(tokenizer_json)
    )
    if (
        piecewise_ids[0].as_py()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise JobError(
            f"{path} does not encode the words of a text independently of each other"
        )
    return tokenizer_json
