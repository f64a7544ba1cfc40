"""Train one zstandard dictionary per text class, and compare how well they compress each window of a text.

Toxic and non-toxic texts share nearly all their words. Dictionaries trained on the full texts differ mostly by noise,
which masks the few informative words. Each dictionary is therefore trained on texts reduced to their *discriminative
stems*: word prefixes that are far more frequent in that class than in the other.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    offsets_to_row_indices,
)
from plazaflow.llm.words import tokenize_words

# Allowed stem lengths. A stem is a prefix of a word followed by its trailing space.
STEM_BYTES = range(4, 9)
# Thresholds for a discriminative stem: frequency ratio between the classes, and log-likelihood ratio.
TELLING_RATIO, TELLING_EVIDENCE = 10, 10
DICTIONARY_BYTES = 8_192
# Two spaces between words let even the shortest stem match, while accidental matches inside words stay too short.
SEPARATOR = b"  "
MIN_MATCH_LENGTH = len(SEPARATOR) + STEM_BYTES[0]
# Windows overlap by more than a stem. Below 64 bytes zstandard stores literals uncompressed, so only matches count.
WINDOW_BYTES, WINDOW_STRIDE = 56, 44
# Appended to make every window compressible, so that even a single short match changes its compressed size.
PADDING = b"#" * 24
# Never appears in normalised text. The trainer needs a few samples even when a class has none.
FILLER = b"|"


class Stems(NamedTuple):
    """The text index and longest stem (as a little-endian integer) for each distinct word of each text."""

    texts: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Stems":
        words = tokenize_words(texts)
        text_idx = offsets_to_row_indices(words.offsets)
        unique_idx = np.sort(
            np.unique(
                words.hashes().values + text_idx.view(np.uint64) * GOLDEN_GAMMA,
                return_index=True,
            )[1]
        )
        unique_idx = unique_idx[words.lengths[unique_idx] + 1 >= STEM_BYTES[0]]
        mask = LOW_BYTE_MASKS[np.minimum(words.lengths[unique_idx] + 1, STEM_BYTES[-1])]
        return cls(
            text_idx[unique_idx],
            sliding_uint64_view(words.data)[words.starts[unique_idx]] & mask,
        )

    def telling(self, other: "Stems") -> dict[int, np.ndarray]:
        """Return the shortest stems that discriminate this class from ``other``, keyed by stem length."""
        prior = (len(self.heads) + 1) / (len(self.heads) + len(other.heads) + 2)
        prefixes = self.heads
        selected = {}
        for size in STEM_BYTES:
            stems, counts = np.unique(
                prefixes & LOW_BYTE_MASKS[size], return_counts=True
            )
            other_counts = (
                pd.Series(other.heads & LOW_BYTE_MASKS[size])
                .value_counts()
                .reindex(stems, fill_value=0)
                .to_numpy()
            )
            llr = counts * np.log(counts / prior) + other_counts * np.log(
                np.maximum(other_counts, 1) / (1 - prior)
            )
            llr -= (counts + other_counts) * np.log(counts + other_counts)
            selected[size] = stems[
                (llr > TELLING_EVIDENCE)
                & (counts / prior > TELLING_RATIO * other_counts / (1 - prior))
            ]
            prefixes = prefixes[
                ~np.isin(prefixes & LOW_BYTE_MASKS[size], selected[size])
            ]
        return selected

    def samples(
        self, class_stems: dict[int, np.ndarray], other_stems: dict[int, np.ndarray]
    ) -> list[bytes]:
        """Reduce each text to its class's stems, plus near misses of ``other_stems`` to cancel out partial matches."""
        selected = np.zeros(len(self.heads), np.uint64)
        for size in STEM_BYTES:
            stems = self.heads & LOW_BYTE_MASKS[size]
            near_misses = other_stems.get(size + 1, stems[:0]) & LOW_BYTE_MASKS[size]
            selected = np.where(
                np.isin(stems, np.append(class_stems[size], near_misses)),
                stems,
                selected,
            )
        stems_by_text = {}
        for text_idx, stem in zip(
            self.texts[selected > 0].tolist(),
            selected[selected > 0].tolist(),
            strict=True,
        ):
            stems_by_text.setdefault(text_idx, []).append(
                SEPARATOR
                + stem.to_bytes(8, "little").rstrip(b"\0").replace(b" ", SEPARATOR)
            )
        return [
            b"".join(stem + FILLER * MIN_MATCH_LENGTH for stem in stems)
            for stems in stems_by_text.values()
        ]


def _train(samples: list[bytes]) -> bytes:
    samples = samples + [FILLER * WINDOW_BYTES] * 8
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=64, d=MIN_MATCH_LENGTH, split_point=1.0
    ).as_bytes()


def train_dictionaries(
    toxic_texts: pa.Array, non_toxic_texts: pa.Array
) -> tuple[bytes, bytes]:
    """Train and return the (toxic, non-toxic) dictionaries. Either input may be empty."""
    toxic_stems = Stems.of(toxic_texts)
    non_toxic_stems = Stems.of(non_toxic_texts)
    discriminative = toxic_stems.telling(non_toxic_stems), non_toxic_stems.telling(
        toxic_stems
    )
    return _train(toxic_stems.samples(*discriminative)), _train(
        non_toxic_stems.samples(*reversed(discriminative))
    )


class CompressionGainScorer:
    """Score each window of a text by the bytes the toxic dictionary saves over the non-toxic one."""

    def __init__(self, toxic_dict: bytes, non_toxic_dict: bytes):
        self._toxic, self._ordinary = (
            self._compressor(toxic_dict).compress,
            self._compressor(non_toxic_dict).compress,
        )

    @staticmethod
    def _compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=MIN_MATCH_LENGTH,
            search_log=4,
            hash_log=13,
            chain_log=13,
            window_log=15,
        )
        # Load as raw content to use only the phrases; entropy tables would bias every window towards one class.
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one array of gains per text. Windows cover the whole text; a text without words has no windows."""

        def compute_gains(text: bytes) -> np.ndarray:
            windows = (
                text[start : start + WINDOW_BYTES] + PADDING
                for start in range(0, len(text), WINDOW_STRIDE)
            )
            return np.array(
                [
                    len(self._ordinary(window)) - len(self._toxic(window))
                    for window in windows
                ],
                np.int64,
            )

        return [
            compute_gains(text and SEPARATOR + text + SEPARATOR)
            for text in tokenize_words(texts).joined(SEPARATOR)
        ]
