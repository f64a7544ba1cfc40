"""MinHash sketches over character n-grams, used to find lexically similar lines.

SimHash is sensitive to a single changed word in a short line and to typos in a long one, while both leave most n-grams
intact. Unrelated lines share more n-grams the longer they are, so longer lines use longer n-grams.

A sketch has one byte per bin, and four bins form a *band*. Its *digest*, two bits per bin, is stored with each band.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    iter_range_pairs,
    row_slices,
)
from plazaflow.llm.words import Hashes, compute_rolling_hashes

BAND, BANDS = np.dtype("<u4"), 32
BINS = BANDS * BAND.itemsize
BIN_BITS = BINS.bit_length() - 1
DIGEST_LONGS = 2 * BINS // 64
# Expected number of differing digest bins at a Jaccard similarity of 0.29, versus 96 for lines with no shared n-grams.
MAX_DIFFERING_BINS = 68
# Maximum line length in characters per n-gram size. A pair is compared using the first size that fits its longer line.
NGRAM_LENGTH_LIMITS = {2: 12, 3: 40, 4: 160, 5: 1_024, 8: 8_192, 12: np.inf}
# The n-grams of a short line are rehashed until there are this many samples, so that few bins stay empty.
HASH_SAMPLES = 3 * BINS
HASH_SAMPLE_BATCH_SIZE = 1 << 17


def _compute_minhash_bins(grams: Hashes) -> np.ndarray:
    """Return a one-byte MinHash per line and bin, preferring earlier rounds (Dahlgaard, Knudsen and Thorup, 2017).

    Lines must be sorted by ascending length, so that those needing another hashing round always form a prefix.
    """
    counts = np.diff(grams.offsets)
    sentinel = np.iinfo(np.uint64).max
    rounds = np.arange(-(-HASH_SAMPLES // counts[0]))
    ends = grams.offsets[np.searchsorted(-HASH_SAMPLES // counts, -rounds)]
    factors = mix64(rounds.view(np.uint64) + GOLDEN_GAMMA) | 1
    row_starts = np.repeat(np.arange(len(counts)) * BINS, counts)
    min_hashes = np.full(len(counts) * BINS, sentinel, np.uint64)
    for round_index, end in enumerate(ends.tolist()):
        hashes = grams.values[:end] * factors[round_index]
        bin_indices = (hashes >> 64 - BIN_BITS).view(np.int64)
        bin_indices += row_starts[:end]
        hashes.view("<u2")[3::4] = round_index
        np.minimum.at(min_hashes, bin_indices, hashes)
    # Densify by filling each empty bin from the next non-empty one, or lines with few distinct n-grams would collide.
    empty_bins = np.flatnonzero(min_hashes == sentinel)
    while len(empty_bins):
        min_hashes[empty_bins] = min_hashes[
            (empty_bins & -BINS) | (empty_bins + 1 & BINS - 1)
        ]
        empty_bins = empty_bins[min_hashes[empty_bins] == sentinel]
    min_hashes = min_hashes.reshape(-1, BINS)
    min_hashes += np.arange(BINS, dtype=np.uint64)
    high_bytes = mix64(min_hashes).view(np.uint8)[:, 7::8]
    signatures = np.empty(min_hashes.shape, np.uint8)
    # Adjacent bins may be correlated after densification, so assign them to different bands.
    for byte_index in range(BAND.itemsize):
        signatures[:, byte_index :: BAND.itemsize] = high_bytes[
            :, byte_index * BANDS : (byte_index + 1) * BANDS
        ]
    return signatures


def _iter_char_ngrams(
    lines: np.ndarray, lengths: np.ndarray, size: int
) -> Iterator[Hashes]:
    """Yield the lines' character n-gram hashes in batches.

    Lines are padded so that every character appears in the same number of n-grams. Adjacent lines share padding.
    """
    padding = b"\n" * (size - 1)
    for batch in row_slices(
        counts_to_offsets(lengths + HASH_SAMPLES), HASH_SAMPLE_BATCH_SIZE
    ):
        text = padding.join([b"", *lines[batch].tolist(), b""])
        text, dtype = (
            (text, "u1")
            if text.isascii()
            else (text.decode().encode("utf-32-le"), "<u4")
        )
        offsets = counts_to_offsets(lengths[batch] + len(padding))
        yield Hashes(
            compute_rolling_hashes(np.frombuffer(text, dtype).astype(np.uint64), size)[
                : offsets[-1]
            ],
            offsets,
        )


def sketches(lines: pa.Array, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and their sketches. A line appears once per n-gram size that a similar line may require."""
    texts = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(lines).to_numpy()
    prev_limit = 0
    order = np.argsort(lengths)
    is_ascii = lengths == pc.binary_length(lines).to_numpy()
    line_indices = []
    signatures = [np.zeros((0, BINS), np.uint8)]
    for size, limit in NGRAM_LENGTH_LIMITS.items():
        eligible = order[
            ((lengths / (prev_limit + 1) >= threshold) & (lengths <= limit))[order]
        ]
        # Batch ASCII lines separately, since they need no decoding.
        for indices in eligible[is_ascii[eligible]], eligible[~is_ascii[eligible]]:
            signatures += map(
                _compute_minhash_bins,
                _iter_char_ngrams(texts[indices], lengths[indices], size),
            )
            line_indices.append(indices)
        prev_limit = limit
    return np.concatenate(line_indices), np.concatenate(signatures)


def digests(signatures: np.ndarray) -> np.ndarray:
    """Pack each sketch into a row of 64-bit words: the lowest bit of every bin, then the second lowest."""
    return np.packbits(np.hstack((signatures & 1, signatures & 2)), axis=1).view(
        np.uint64
    )


def near_digests(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether digests, laid out along the first axis, differ in at most ``MAX_DIFFERING_BINS`` bins."""
    diff_bits = left[:DIGEST_LONGS] ^ right[:DIGEST_LONGS]
    half = DIGEST_LONGS // 2
    return (
        np.bitwise_count(diff_bits[:half] | diff_bits[half:]).sum(
            axis=0, dtype=np.uint8
        )
        <= MAX_DIFFERING_BINS
    )


def filter_band_matches(
    signatures: np.ndarray, pair_batches: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Filter each batch of index pairs (one per column) to those that share a band and have similar digests."""
    digest_words = digests(signatures).T.copy()
    bands = signatures.view(BAND)
    for pairs in pair_batches:
        pairs = pairs.compress(
            near_digests(*(digest_words.take(side, axis=1) for side in pairs)), axis=1
        )
        yield pairs.compress(
            (bands.take(pairs[0], axis=0) == bands.take(pairs[1], axis=0)).any(axis=1),
            axis=1,
        )


def band_match_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a left-by-right boolean matrix marking the sketch pairs that share a band and have similar digests."""
    matches = np.zeros((len(left), len(right)), bool)
    stacked = np.vstack((left, right))
    for pairs in filter_band_matches(
        stacked,
        iter_range_pairs(
            np.full(len(left), len(left)), np.full(len(left), len(stacked))
        ),
    ):
        matches[pairs[0], pairs[1] - len(left)] = True
    return matches
