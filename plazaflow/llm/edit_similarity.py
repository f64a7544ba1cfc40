"""Exact threshold checks on the normalized Levenshtein similarity of text pairs."""

from collections.abc import Hashable, Sequence

import numpy as np

from plazaflow.llm.alignment import ANCHOR_LENGTH, ANCHOR_POSITIONS, Aligner
from plazaflow.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_slices,
    row_sums,
    union_components,
)

# Alignment attempts per line on each side of a pair. Lines too long for bulk comparison try all their candidates.
ALIGNMENT_TRIES, LONG_LINE = 2, 4_096
CHARACTERS_AT_ONCE = 1 << 16
# Columns per batch for a single dynamic programming (DP) table. Only rows within the edit budget are computed.
COLUMNS_AT_ONCE = 128
# Minimum number of pairs for the vectorized comparison, and maximum total characters per batch.
MANY_PAIRS, CHARACTERS_SIDE_BY_SIDE = 8, 1 << 25
# A pivot is cost-effective if it resolves this many pairs for each line it is compared with.
PAIRS_PER_MEASURE = 8
# DP tables are computed in blocks of STRIP rows by SPAN columns.
STRIP, SPAN = 64, 16
PATCHES_AT_ONCE, MASKS_AT_ONCE = 1 << 12, 1 << 23
ONE = np.uint64(1)
TOP_BIT = np.uint64(STRIP - 1)
ALL_BITS = np.uint64(2**STRIP - 1)


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high and left[low] == right[low]:
        middle = (low + high + 1) // 2
        if right.startswith(left[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _edits_at_most(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by recursively splitting both texts at a shared anchor substring."""
    left, right = _strip_common_affixes(left, right)
    for fraction in ANCHOR_POSITIONS if len(left) >= 2 * ANCHOR_LENGTH else ():
        split = int(fraction * len(left))
        radius = abs(len(left) - len(right)) + split // ANCHOR_LENGTH + ANCHOR_LENGTH
        pos = right.find(
            left[split : split + ANCHOR_LENGTH],
            max(0, split - radius),
            split + radius + ANCHOR_LENGTH,
        )
        if pos >= 0:
            return _edits_at_most(left[:split], right[:pos]) + _edits_at_most(
                left[split:], right[pos:]
            )
    return max(len(left), len(right))


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def edit_distance(left: str, right: str, max_edits: int | None = None) -> int:
    """Return the Levenshtein distance in code points, using the bit-parallel algorithm of Myers (1999).

    If the distance exceeds ``max_edits``, the result is only guaranteed to exceed it too. This allows computing just a
    band of the DP table (Ukkonen, 1985) and exiting early once the diagonal ending in the last cell exceeds the limit.
    """

    def sum_deltas(num_rows: int) -> int:
        row_mask = (1 << num_rows) - 1
        return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()

    short, long = sorted(_strip_common_affixes(left, right), key=len)
    code_points = np.frombuffer(long.encode("utf-32-le", "surrogatepass"), "<u4")
    match_masks = {char: _bits_to_int(code_points == ord(char)) for char in set(short)}
    max_edits = len(long) if max_edits is None else max_edits
    len_diff = len(long) - len(short)
    distance = len_diff
    margin = (max_edits - len_diff) // 2
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(short), COLUMNS_AT_ONCE):
        if distance > max_edits:
            break
        columns, shift = (
            short[start : start + COLUMNS_AT_ONCE],
            max(start - margin, 0) - top,
        )
        stop = start + len(columns)
        top_distance = top_distance + sum_deltas(shift) + len(columns)
        vp, vn = (vp | -1 << bottom - top) >> shift, vn >> shift
        top, bottom = top + shift, min(stop + len_diff + margin, len(long))
        band_mask = (1 << bottom - top) - 1
        vp, band_matches = vp & band_mask, {
            char: match_masks[char] >> top & band_mask for char in set(columns)
        }
        for eq in map(band_matches.get, columns):
            d0 = (((eq & vp) + vp) ^ vp) & band_mask | eq | vn
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp, vn = (hn | band_mask ^ (d0 | hp)) & band_mask, hp & d0
        distance = top_distance + sum_deltas(stop + len_diff - top)
    return distance


def are_similar(left: str, right: str, threshold: float) -> bool:
    """Return whether ``1 - distance / longer length`` meets the threshold. Two cheap bounds resolve most pairs."""
    max_len = max(len(left), len(right), 1)

    def meets_threshold(edits: int) -> bool:
        return (max_len - edits) / max_len >= threshold

    if not meets_threshold(abs(len(left) - len(right))):
        return False
    max_edits = int(max_len * (1 - threshold)) + 1
    return meets_threshold(_edits_at_most(left, right)) or meets_threshold(
        edit_distance(left, right, max_edits)
    )


def common_lengths(text: str, others: Sequence[str]) -> np.ndarray:
    """Return the longest common subsequence (LCS) length of ``text`` with each of ``others``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). All of ``others`` are packed into one integer, with a
    guard bit after each to stop carry propagation.
    """
    offsets = counts_to_offsets([len(other) + 1 for other in others])
    lengths = np.zeros(len(others), np.int64)
    for batch in row_slices(offsets, CHARACTERS_AT_ONCE):
        batch_offsets = offsets[batch.start : batch.stop + 1] - offsets[batch.start]
        code_points = np.frombuffer(
            " ".join([*others[batch], ""]).encode("utf-32-le"), "<i4"
        ).copy()
        code_points[batch_offsets[1:] - 1] = -1
        match_masks = {
            char: _bits_to_int(code_points == ord(char)) for char in set(text)
        }
        unmatched = valid_mask = _bits_to_int(code_points >= 0)
        for char in text:
            matched = unmatched & match_masks[char]
            unmatched = ((unmatched + matched) | (unmatched ^ matched)) & valid_mask
        lcs_bits = np.frombuffer(
            (valid_mask ^ unmatched).to_bytes(len(code_points) // 8 + 1, "little"),
            np.uint8,
        )
        lengths[batch] = row_sums(
            np.unpackbits(lcs_bits, bitorder="little"), batch_offsets
        )
    return lengths


def _encode_lines(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode characters as dense zero-based codes. Return the codes, one row per strip, and each line's row offset."""
    strip_counts = [-(-len(line) // STRIP) for line in lines]
    text = "".join(
        line.ljust(count * STRIP)
        for line, count in zip(lines, strip_counts, strict=True)
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    present = np.zeros(code_points.max() + 1, bool)
    present[code_points] = True
    code_lookup = (np.cumsum(present) - present).astype(
        np.min_scalar_type(present.sum())
    )
    return code_lookup[code_points].reshape(-1, STRIP), counts_to_offsets(strip_counts)


def _count_matching_strips(
    codes: np.ndarray, starts: np.ndarray, max_strips: np.ndarray
) -> np.ndarray:
    """Count consecutive identical strips from each pair of offsets (a column of ``starts``), up to ``max_strips``."""
    counts = np.zeros(len(max_strips), np.int64)
    active = np.flatnonzero(max_strips)
    while len(active):
        left, right = codes.take(starts.take(active, axis=1) + counts[active], axis=0)
        active = active[(left == right).all(axis=1)]
        counts[active] += 1
        active = active[counts[active] < max_strips[active]]
    return counts


def _build_match_masks(codes: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a bitmask of each character's positions within each strip."""
    masks = np.zeros(len(codes) * alphabet_size, np.uint64)
    batch_size = CHARACTERS_AT_ONCE // STRIP
    bits = np.tile(ONE << np.arange(STRIP, dtype=np.uint64), batch_size)
    for start in range(0, len(codes), batch_size):
        batch = codes[start : start + batch_size]
        mask_indices = (
            batch + alphabet_size * np.arange(start, start + len(batch))[:, None]
        )
        np.add.at(masks, mask_indices.reshape(-1), bits[: batch.size])
    return masks


def _fill_dp_blocks(
    match_masks: np.ndarray, tracked_rows: np.ndarray, *borders: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute DP blocks, given a match mask and a single tracked row for each column.

    ``borders`` holds the positive and negative vertical deltas along the left edge, then the horizontal deltas along
    the top edge, most significant bit first. Returns the tracked rows that cost an edit, the right border and the
    bottom border (in the low bits).
    """
    vp, vn, *h_border = borders
    h_border = np.array(h_border)
    h_deltas = np.empty((2, len(vp)), np.uint64)
    hp, hn = h_deltas
    for d0 in match_masks:
        h_in = h_border >> TOP_BIT
        d0 |= h_in[1]
        carry = d0 & vp
        carry += vp
        carry ^= vp
        d0 |= carry
        d0 |= vn
        np.bitwise_or(vn, ~(d0 | vp), out=hp)
        np.bitwise_and(vp, d0, out=hn)
        h_border += h_border
        h_border |= h_deltas >> TOP_BIT
        h_deltas += h_deltas
        h_deltas |= h_in
        vp, vn = hn | ~(d0 | hp), hp & d0
    return np.bitwise_or.reduce(tracked_rows & ~match_masks), vp, vn, *h_border


def similar_side_by_side(
    lines: Sequence[str], pairs: np.ndarray, threshold: float
) -> np.ndarray:
    """Evaluate ``are_similar`` for each column of ``pairs``, which holds the indices of two lines, not both empty.

    All DP tables are computed together, each limited to the diagonal band its edit budget allows. Each wavefront step
    fills the blocks whose left and upper neighbours are complete. Distances never decrease along the diagonal ending in
    the last cell, so a pair is pruned once it exceeds its budget there. Strips in the common prefix are skipped.
    """
    line_indices, inverse = np.unique(pairs, return_inverse=True)
    texts = [lines[index] for index in line_indices.tolist()]
    lengths, (codes, starts) = np.array(list(map(len, texts))), _encode_lines(texts)
    alphabet_size = int(codes.max()) + 1
    if len(codes) * alphabet_size > MASKS_AT_ONCE and pairs.shape[1] > 1:
        return np.concatenate(
            [
                similar_side_by_side(lines, half, threshold)
                for half in np.array_split(pairs, 2, 1)
            ]
        )
    masks = _build_match_masks(codes, alphabet_size)
    columns = codes.reshape(-1, SPAN)
    long, short = np.where(
        lengths[inverse[0]] >= lengths[inverse[1]], inverse, inverse[::-1]
    )
    max_len = lengths[long]
    len_diff = lengths[long] - lengths[short]
    skipped = _count_matching_strips(
        codes, np.array([starts[long], starts[short]]), lengths[short] // STRIP
    )
    height = max_len - skipped * STRIP
    long_starts = starts[long] + skipped
    short_starts = starts[short] + skipped
    num_strips = -(-height // STRIP)
    num_spans = -((len_diff - height) // SPAN)
    margin = (
        np.maximum((max_len * (1 - threshold)).astype(np.int64) + 1 - len_diff, 0) // 2
        + 1
    )
    lower_band = -(-(margin + len_diff) // SPAN)
    upper_band = -(-(margin + STRIP) // SPAN)
    stride = STRIP // SPAN + 1
    strip_offsets = counts_to_offsets(num_strips)
    span_offsets = counts_to_offsets(num_spans)
    vp = np.full(strip_offsets[-1], ALL_BITS)
    vn = np.zeros(strip_offsets[-1], np.uint64)
    hp = np.full(span_offsets[-1], 2**SPAN - 1, np.uint16)
    hn = np.zeros(span_offsets[-1], np.uint16)

    def compute_block_edits(
        pair: np.ndarray, strip: np.ndarray, span: np.ndarray
    ) -> np.ndarray:
        v_index = strip_offsets[pair] + strip
        h_index = span_offsets[pair] + span
        mask_indices = columns.take(
            short_starts[pair] * (STRIP // SPAN) + span, axis=0
        ).T.astype(np.int64, order="C")
        mask_indices += (long_starts[pair] + strip) * alphabet_size
        # Shifting by 64 or more yields zero, so no row is tracked where the diagonal is above or below the strip.
        tracked_rows = ONE << (
            span * SPAN + len_diff[pair] - strip * STRIP + np.arange(SPAN)[:, None]
        ).view(np.uint64)
        h_border = (
            border[h_index].astype(np.uint64) << STRIP - SPAN for border in (hp, hn)
        )
        edits, *borders = _fill_dp_blocks(
            masks.take(mask_indices), tracked_rows, vp[v_index], vn[v_index], *h_border
        )
        vp[v_index], vn[v_index], hp[h_index], hn[h_index] = borders
        return np.bitwise_count(
            edits & ~(ALL_BITS << (height[pair] - strip * STRIP).view(np.uint64))
        ).astype(np.int64)

    distance = len_diff.copy()
    active = np.flatnonzero(num_spans)
    step = 0
    while len(active):
        first = np.maximum(
            np.maximum((step - upper_band[active]) // stride, step - num_spans[active])
            + 1,
            0,
        )
        stop = np.minimum(
            np.minimum((step + lower_band[active]) // stride, step) + 1,
            num_strips[active],
        )
        counts = np.maximum(stop - first, 0)
        pair, strip = np.repeat(active, counts), concat_ranges(first, counts)
        for start in range(0, len(pair), PATCHES_AT_ONCE):
            batch = slice(start, start + PATCHES_AT_ONCE)
            np.add.at(
                distance,
                pair[batch],
                compute_block_edits(pair[batch], strip[batch], step - strip[batch]),
            )
        step += 1
        meets_threshold = (max_len[active] - distance[active]) / max_len[
            active
        ] >= threshold
        active = active[
            meets_threshold & (step < num_strips[active] + num_spans[active] - 1)
        ]
    return (max_len - distance) / max_len >= threshold


class _UnionFind:
    """Disjoint sets of indices, initially grouped by non-None label. Each set's root is its smallest index."""

    def __init__(self, labels: Sequence[Hashable]):
        label_roots = {}
        roots = [
            index if label is None else label_roots.setdefault(label, index)
            for index, label in enumerate(labels)
        ]
        self.roots = np.array(roots, np.int64)

    def open_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """Return the columns of ``pairs`` whose endpoints are in different components."""
        return pairs.compress(self.roots[pairs[0]] != self.roots[pairs[1]], axis=1)

    def link(self, pairs: np.ndarray) -> None:
        self.roots = union_components(self.roots, *pairs)


def _link_by_pivot(
    lines: Sequence[str],
    lengths: np.ndarray,
    pairs: np.ndarray,
    components: _UnionFind,
    threshold: float,
) -> tuple[np.ndarray, int]:
    """Resolve all pairs of the *pivot*, the line with the most candidates.

    Similar lines have a long LCS. If the pivot's neighbours have many other candidates, the pivot is compared with
    those too, using the bound ``LCS(a, b) <= LCS(pivot, b) + len(a) - LCS(pivot, a)``. A single pivot can therefore
    prune all pairs between two clusters of near-duplicates.

    Returns the unresolved pairs and the number of lines compared with the pivot.
    """
    pivot = np.bincount(pairs.reshape(-1)).argmax()
    targets = np.unique(pairs[:, (pairs == pivot).any(axis=0)])
    adjacent = pairs[:, np.isin(pairs, targets).any(axis=0)]
    if adjacent.shape[1] > PAIRS_PER_MEASURE * len(
        two_hop := np.flatnonzero(np.bincount(adjacent.reshape(-1)))
    ):
        targets = two_hop
    targets = targets[targets != pivot]
    lcs_lengths = lengths.copy()
    unmatched = lengths.copy()
    # For a single candidate, the banded edit distance is cheaper than the LCS bound.
    if len(targets) > 1:
        lcs_lengths[targets] = common_lengths(
            lines[pivot], [lines[index] for index in targets]
        )
        unmatched[targets], unmatched[pivot] = (
            lengths[targets] - lcs_lengths[targets],
            0,
        )
    upper_bound = (lcs_lengths[pairs] + unmatched[pairs[::-1]]).min(axis=0)
    pairs = pairs.compress(
        upper_bound / lengths[pairs].max(axis=0) >= threshold, axis=1
    )
    has_pivot = (pairs == pivot).any(axis=0)
    for left, right in pairs[:, has_pivot].T.tolist():
        if components.roots[left] != components.roots[right] and are_similar(
            lines[left], lines[right], threshold
        ):
            components.link(np.array([[left], [right]]))
    return components.open_pairs(pairs[:, ~has_pivot]), len(targets)


def _link_vectorized(
    lines: Sequence[str],
    lengths: np.ndarray,
    pairs: np.ndarray,
    components: _UnionFind,
    threshold: float,
) -> np.ndarray:
    """Resolve all but the few longest pairs, which would not benefit from batching. Return the unresolved pairs."""
    if pairs.shape[1] < MANY_PAIRS:
        return pairs
    max_len = lengths[pairs].max(axis=0)
    too_long = max_len > np.partition(max_len, -MANY_PAIRS)[-MANY_PAIRS]
    pairs, deferred = pairs.compress(~too_long, axis=1), pairs[:, too_long]
    for batch in row_slices(
        counts_to_offsets(lengths[pairs].max(axis=0) + STRIP), CHARACTERS_SIDE_BY_SIDE
    ):
        if (candidates := components.open_pairs(pairs[:, batch])).size:
            components.link(
                candidates[:, similar_side_by_side(lines, candidates, threshold)]
            )
    return components.open_pairs(deferred)


def _link_in_bulk(
    lines: Sequence[str], pairs: np.ndarray, components: _UnionFind, threshold: float
) -> None:
    """Resolve all pairs using pivots while cost-effective, then one vectorized pass, then pivots for the remainder."""
    lengths = np.array([len(line) for line in lines])
    pairs = components.open_pairs(pairs)
    can_vectorize = True
    while previous_count := pairs.shape[1]:
        pairs, num_compared = _link_by_pivot(
            lines, lengths, pairs, components, threshold
        )
        if (
            can_vectorize
            and previous_count - pairs.shape[1] < PAIRS_PER_MEASURE * num_compared
        ):
            pairs = _link_vectorized(lines, lengths, pairs, components, threshold)
            can_vectorize = False


def _link_by_alignment(
    lines: Sequence[str], pairs: np.ndarray, components: _UnionFind, threshold: float
) -> np.ndarray:
    """Prune pairs by length ratio and link near-duplicates by alignment. Return the unresolved pairs."""

    def align_and_link(pairs: np.ndarray, pair_indices: np.ndarray) -> np.ndarray:
        candidates = pairs[:, pair_indices]
        is_aligned = aligner.aligned(candidates, threshold)
        components.link(candidates[:, is_aligned])
        unaligned.append(candidates[:, ~is_aligned])
        return components.open_pairs(np.delete(pairs, pair_indices, axis=1))

    aligner, unaligned = Aligner(lines), []
    lengths = aligner.lengths[pairs]
    pairs = components.open_pairs(
        pairs.compress(lengths.min(axis=0) / lengths.max(axis=0) >= threshold, axis=1)
    )
    for side in (1, 0) * ALIGNMENT_TRIES:
        pairs = align_and_link(pairs, np.unique(pairs[side], return_index=True)[1])
    pairs = align_and_link(
        pairs, np.flatnonzero(aligner.lengths[pairs].max(axis=0) > LONG_LINE)
    )
    return np.hstack((pairs, *unaligned))


def find_spanning_pairs(
    lines: Sequence[str],
    labels: Sequence[Hashable],
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of edges that yields the same connected components as the similar candidate pairs.

    ``left`` and ``right`` hold indices of non-empty lines. Lines sharing a non-None label are already connected.
    """
    components = _UnionFind(labels)
    roots = np.flatnonzero(components.roots == np.arange(len(lines)))
    _link_in_bulk(
        lines,
        _link_by_alignment(lines, np.array([left, right]), components, threshold),
        components,
        threshold,
    )
    merged_roots = roots[components.roots[roots] != roots]
    return components.roots[merged_roots], merged_roots
