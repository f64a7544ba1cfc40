"""Tokenize batches of texts into words and word n-grams, represented as 64-bit hashes with per-text offsets."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    get_byte_buffers,
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    concat_ranges,
    row_sums,
)

SPACE = ord(" ")
# Byte translation table that maps non-alphanumeric ASCII characters to spaces.
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
# Matches non-alphanumeric characters outside ASCII. Combining marks are kept as part of their base letter.
NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"


class Hashes(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. ``offsets`` marks text boundaries in words, not bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Hashes:
        view = sliding_uint64_view(self.data)
        values = mix64(view[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)])
        values += self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunks = (
            view[self.starts[word_indices] + chunk_offsets]
            & LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - chunk_offsets, 8)]
        )
        values[long_words] += row_sums(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            counts_to_offsets(chunk_counts),
            np.uint64,
        )
        return Hashes(mix64(values), self.offsets)

    def joined(self, separator: bytes) -> list[bytes]:
        """Join the words of each text with ``separator``."""
        data = self.data.tobytes()
        byte_offsets = np.append(self.starts, len(self.data))[self.offsets]
        return [
            separator.join(data[start:stop].split())
            for start, stop in pairwise(byte_offsets.tolist())
        ]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def _split(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    data = np.insert(data, offsets, SPACE)
    whitespace_mask = is_whitespace(data)
    boundaries = np.flatnonzero(whitespace_mask[1:] != whitespace_mask[:-1])
    starts = boundaries[0::2] + 1
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - boundaries[0::2],
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalizing. Every word in ``data`` is followed by whitespace."""
    return _split(*get_byte_buffers(texts))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), NON_ASCII_PUNCTUATION_PATTERN, " "
    )


def tokenize_normalized(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Tokenize like ``tokenize_words``, for texts already processed by ``normalize_texts``."""
    data, offsets = get_byte_buffers(texts)
    return _split(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    )


def tokenize_words(
    texts: pa.Array, translation_table: bytes = PUNCTUATION_TO_SPACE
) -> WordSpans:
    """Split texts into lowercase alphanumeric words. Every word in ``data`` is followed by a space."""
    return tokenize_normalized(normalize_texts(texts), translation_table)


def compute_rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` values starting at each position, zero-padding past the end."""
    hashes, width = values, 1
    for bit in f"{window_size:b}"[1:]:
        doubled = hashes * np.uint64(pow(int(GOLDEN_GAMMA), width, 2**64))
        doubled[:-width] += hashes[width:]
        hashes, width = doubled, 2 * width
        if bit == "1":
            hashes *= GOLDEN_GAMMA
            hashes[:-width] += values[width:]
            width += 1
    return mix64(hashes)


def hash_ngrams(words: Hashes, n: int) -> Hashes:
    """Hash each text's word n-grams in order, keeping duplicates. Texts with fewer than ``n`` words have none."""
    counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    return Hashes(
        compute_rolling_hashes(words.values, n)[
            concat_ranges(words.offsets[:-1], counts)
        ],
        counts_to_offsets(counts),
    )


def pad_hashes(words: Hashes, target_lengths: np.ndarray) -> Hashes:
    """Right-pad each text's word hashes with zeros to its target length."""
    offsets = counts_to_offsets(target_lengths)
    values = np.zeros(offsets[-1], np.uint64)
    values[concat_ranges(offsets[:-1], np.diff(words.offsets))] = words.values
    return Hashes(values, offsets)
