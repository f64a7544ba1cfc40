"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

A line is *normalized* to its lowercased runs of letters and digits, with every digit 0 to 9 mapped to 0. Its SimHash
over those words has twelve 16-bit blocks. Two lines are candidates if two blocks match and their Hamming distance is
small; by the pigeonhole principle that includes all pairs within a distance of ten. Many similar lines are further
apart, so lines are also candidates if their character n-gram sketches match in a band and in enough bins. Candidates
are linked if their edit similarity reaches the threshold. The first occurrence in each connected component is kept.

Signatures and sketches are computed in one scan. Identical normalized lines collapse into one item at the first
shuffle, so a line on every page costs no more than any other. Lines are packed many to a row for shuffling and storage.
Buckets are searched by the ``parcels`` module; skewed buckets are split separately, with one row per item. Candidates
are verified in batches of tiles, as most tiles hold a single pair.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazaflow.functions.text import evaluate_once
from plazaflow.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    list_offsets,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    iter_range_pairs,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    to_list_array,
)
from plazaflow.llm.corpus import doc_key_fields, unique_column_name, deduplicate_by_key
from plazaflow.llm.edit_similarity import find_spanning_pairs
from plazaflow.llm.line_bands import (
    BAND,
    BANDS,
    BINS,
    DIGEST_LONGS,
    filter_band_matches,
    digests,
    near_digests,
    sketches,
)
from plazaflow.llm.occurrences import (
    OCCURRENCE_DTYPE,
    FINGERPRINT_LONGS,
    PACKED_OCCURRENCES_SCHEMA,
    Occurrences,
    find_first_occurrences,
)
from plazaflow.llm.parcels import (
    SAMPLES_PER_BUCKET,
    GROUPS_SCHEMA,
    MEMBERS_SCHEMA,
    IndexSpec,
    find_skewed_cells,
    select_skewed_items,
    get_sampling_interval,
    batch_by_size,
    assign_sample_groups,
    pack_members_by_shard,
    find_near_groups,
    get_shard_size,
    get_shard_count,
    get_task_count,
    uncrowded_groups,
)
from plazaflow.llm.simhash import BLOCK_DTYPE, set_fingerprints
from plazaflow.llm.tasks import (
    exclude_loaded_modules_from_gc,
    text_batches,
    text_slices,
    rebatch_by_group,
    text_or_empty,
)
from plazaflow.llm.tiles import ITEMS_PER_BLOCK, Pairs, Tiles, connect_items_in_buckets
from plazaflow.llm.words import (
    PUNCTUATION_TO_SPACE,
    SPACE,
    Hashes,
    WordSpans,
    normalize_texts,
    tokenize_normalized,
    tokenize_words,
)
from plazaflow.operators.graphs import connected_components
from plazaflow.operators.joins import (
    join_group_values,
    force_shuffle_join,
    join_bitmasks,
)
from plazaflow.sources.scratch import materialize, workspace
from plazaflow.sources.tables import literal_column

NORMALIZATION_TABLE = PUNCTUATION_TO_SPACE.translate(
    bytes.maketrans(b"123456789", b"000000000")
)
BLOCKS = 8 * FINGERPRINT_LONGS // BLOCK_DTYPE.itemsize
MAX_DIFFERING_BITS = 40
# All blocks and bands are searched, this many per pass, to limit the copies of each item on disk at once.
TABLES_PER_PASS = 6
# Batch size that amortizes per-call overhead: normalization compiles a large regex, and sketching splits lines into many classes.
FOLDED_BYTES = 1 << 22
BAND_COLUMNS = [f"band{band}" for band in range(BANDS)]
# A line's location is the two fields of its document key plus its line number.
DOC = ["id", "hash"]
PLACE = "id bigint, hash bigint, line int"
SAMPLE_GROUPS_SCHEMA = (
    f"shard bigint, lot bigint, lines bigint, later array<struct<{PLACE}>>, "
    + ", ".join(
        f"{name} binary" for name in ("firsts", "signed", "digests", *BAND_COLUMNS)
    )
)
FIRST_OCCURRENCE_DTYPE = np.dtype(
    [
        (field, OCCURRENCE_DTYPE[field])
        for field in ("id", "hash", "line", "bytes", "sketches")
    ]
)
CANDIDATES_SCHEMA = f"{PLACE}, item bigint, bytes int, signed binary, sketches binary, buckets array<bigint>"


def _join_words(words: WordSpans) -> pa.Array:
    """Join the normalized words of each line with single spaces."""
    keep_mask = words.data != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lines = to_binary_array(
        words.data[keep_mask][:, None],
        counts_to_offsets(words.lengths + 1)[words.offsets],
    )
    return pc.ascii_rtrim(lines.view(pa.string()), " ")


def normalize_lines(lines: pa.Array) -> pa.Array:
    return _join_words(tokenize_words(lines, NORMALIZATION_TABLE))


def _hash_lines(words: Hashes) -> tuple[np.ndarray, Hashes, np.ndarray]:
    """Return the indices, word hashes and order-sensitive line hashes of the lines that contain a word."""
    nonempty_indices = np.flatnonzero(np.diff(words.offsets))
    words = Hashes(
        words.values, np.append(words.offsets[nonempty_indices], len(words.values))
    )
    positional_hashes = mix64(
        words.values
        + concat_ranges(0, np.diff(words.offsets)).view(np.uint64) * GOLDEN_GAMMA
    )
    return (
        nonempty_indices,
        words,
        np.add.reduceat(positional_hashes, words.offsets[:-1]),
    )


def _signatures_from_words(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    nonempty_indices, word_hashes, line_hashes = _hash_lines(words.hashes())
    return nonempty_indices, np.column_stack(
        (set_fingerprints(word_hashes, FINGERPRINT_LONGS), line_hashes)
    )


def compute_signatures(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signatures (SimHash, then order-sensitive line hash) of the lines that contain a word."""
    return _signatures_from_words(tokenize_words(lines, NORMALIZATION_TABLE))


def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Check which pairs are near-duplicate candidates, given signatures along the last axis."""
    diff_bits = left[..., :FINGERPRINT_LONGS] ^ right[..., :FINGERPRINT_LONGS]
    matching_blocks = np.count_nonzero(diff_bits.view(BLOCK_DTYPE) == 0, axis=-1)
    return (matching_blocks >= 2) & (
        np.bitwise_count(diff_bits).sum(axis=-1) <= MAX_DIFFERING_BITS
    )


def _are_near_signatures(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply ``are_candidates`` to signatures stored as columns, prefiltering by Hamming distance as few pairs match."""
    diff_bits = left[:FINGERPRINT_LONGS] ^ right[:FINGERPRINT_LONGS]
    is_near = (
        np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint8) <= MAX_DIFFERING_BITS
    )
    if len(indices := np.flatnonzero(is_near)):
        is_near[indices] = are_candidates(left.T[indices], right.T[indices])
    return is_near


def _unpack_signatures(items: pa.Array) -> np.ndarray:
    return get_byte_buffers(items)[0].view(np.uint64).reshape(len(items), -1)


def _sketch_lines(lines: pa.Array, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch count of each normalized line, and all sketches in line order."""
    line_indices, sketch_rows = sketches(lines, threshold)
    return np.bincount(line_indices, minlength=len(lines)), sketch_rows.take(
        np.argsort(line_indices, kind="stable"), axis=0
    )


def _fingerprint_and_normalize(
    lines: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Combine ``compute_signatures`` and ``normalize_lines`` for lines already processed by ``normalize_texts``."""
    nonempty_indices = []
    signatures = []
    normalized_lines = []
    for chunk in text_slices(lines):
        words = tokenize_normalized(lines[chunk], NORMALIZATION_TABLE)
        chunk_indices, chunk_signatures = _signatures_from_words(words)
        nonempty_indices.append(chunk.start + chunk_indices)
        signatures.append(chunk_signatures)
        normalized_lines.append(_join_words(words))
    return (
        np.concatenate(nonempty_indices),
        np.concatenate(signatures),
        pa.concat_arrays(normalized_lines),
    )


def _extract_occurrences(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[Occurrences]:
    """Yield occurrences of the lines that contain a word, in chunks. Exact duplicates within a chunk skip sketching."""
    lines_by_doc = pc.split_pattern(normalize_texts(batch["text"]), "\n")
    lines = lines_by_doc.flatten()
    offsets = list_offsets(lines_by_doc)
    line_to_doc, (doc_ids, doc_hashes) = offsets_to_row_indices(offsets), (
        batch[field].to_numpy() for field in DOC
    )
    for chunk in text_slices(lines, FOLDED_BYTES):
        nonempty_indices, signatures, normalized_lines = _fingerprint_and_normalize(
            lines[chunk]
        )
        records = np.zeros(len(nonempty_indices), OCCURRENCE_DTYPE)
        doc_indices = line_to_doc[chunk][nonempty_indices]
        records["fingerprint"], records["name"], records["leads"] = (
            signatures[:, :-1],
            signatures[:, -1].view(np.int64),
            True,
        )
        records["id"], records["hash"], records["line"] = (
            doc_ids[doc_indices],
            doc_hashes[doc_indices],
            chunk.start + nonempty_indices - offsets[doc_indices],
        )
        records["bytes"] = pc.binary_length(lines[chunk]).to_numpy()[nonempty_indices]
        indices, is_first = find_first_occurrences(records)
        records = records.take(indices)
        sketch_counts, sketch_rows = _sketch_lines(
            normalized_lines.take(nonempty_indices[indices[is_first]]), threshold
        )
        records["leads"], records["sketches"][is_first] = is_first, sketch_counts
        yield Occurrences(records, sketch_rows)


def _location_columns(facts: np.ndarray) -> dict[str, pa.Array]:
    return {field: pa.array(facts[field].copy()) for field in (*DOC, "line")}


def _build_sample_groups(packed_rows: pa.Table, sampling_interval: int) -> pa.Table:
    """Build the output rows of ``_get_distinct_lines`` from the occurrences of one shard."""
    occurrences = Occurrences.unpacked(packed_rows)
    indices, is_first = find_first_occurrences(occurrences.facts)
    group_ids, num_groups = assign_sample_groups(
        occurrences.facts["name"][indices], sampling_interval
    )
    group_ids += num_groups * ~is_first
    order = np.argsort(group_ids)
    group_offsets = counts_to_offsets(np.bincount(group_ids, minlength=2 * num_groups))
    records, sketch_rows = occurrences.take(indices[order], is_first[order])
    (first_records, duplicates), offsets = (
        np.split(records, [group_offsets[num_groups]]),
        group_offsets[: num_groups + 1],
    )
    line_hashes = first_records["name"].view(np.uint64)
    sketch_offsets = counts_to_offsets(first_records["sketches"])[offsets]
    columns = {
        "shard": pa.repeat(packed_rows["shard"][0], num_groups),
        "lot": np.arange(num_groups),
        "lines": np.diff(offsets),
        "later": to_list_array(
            pa.record_batch(_location_columns(duplicates)).to_struct_array(),
            group_offsets[num_groups:] - len(first_records),
        ),
        "firsts": to_binary_array(
            first_records[list(FIRST_OCCURRENCE_DTYPE.names)]
            .astype(FIRST_OCCURRENCE_DTYPE)[:, None]
            .view(np.uint8),
            offsets,
        ),
        "signed": to_binary_array(
            np.column_stack((first_records["fingerprint"], line_hashes)), offsets
        ),
        "digests": to_binary_array(
            np.column_stack(
                (
                    digests(sketch_rows),
                    np.repeat(line_hashes, first_records["sketches"]),
                )
            ),
            sketch_offsets,
        ),
    }
    bands = (
        to_binary_array(band[:, None], sketch_offsets)
        for band in sketch_rows.view(BAND).T
    )
    return pa.table(columns | dict(zip(BAND_COLUMNS, bands, strict=True)))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*doc_key_fields(), text_or_empty()).toDF(*DOC, "text")


def _estimate_line_count(docs: DataFrame) -> int:
    """Estimate the total line count, which is only used to choose the number of shards.

    Texts are sampled with probability proportional to size, so that none represents more lines than one shard holds.
    """
    text_bytes = F.octet_length("text")
    probability = F.least(
        (text_bytes + 1) / get_shard_size(docs.sparkSession), F.lit(1.0)
    )
    line_count = text_bytes - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    return round(
        docs.filter(F.rand(0) < probability)
        .agg(F.sum(line_count / probability))
        .first()[0]
        or 0
    )


def _get_distinct_lines(
    docs: DataFrame, num_shards: int, threshold: float
) -> DataFrame:
    """Deduplicate the lines that contain a word by line hash, returning a row per ``shard`` and sample group (``lot``).

    ``lines`` counts a row's distinct normalized lines, ``firsts`` holds their first occurrences, and ``later`` holds a
    share of the exact duplicates. Each row also has the signatures, sketch ``digests`` and bands of its first
    occurrences. Every band gets its own column so that a pass reads only the ones it needs.
    """
    sampling_interval = get_sampling_interval(docs.sparkSession)

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = (
            chunk
            for batch in text_batches(batches, FOLDED_BYTES)
            for chunk in _extract_occurrences(batch, threshold)
        )
        yield from (
            Occurrences.joined(chunks).parcels(num_shards)
            for chunks in batch_by_size(occurrences)
        )
        exclude_loaded_modules_from_gc()

    def deduplicate_shard(packed_rows: pa.Table) -> pa.Table:
        return _build_sample_groups(packed_rows, sampling_interval)

    packed_df = _select_keyed_texts(docs).mapInArrow(
        pack_occurrences, PACKED_OCCURRENCES_SCHEMA
    )
    return packed_df.groupBy("shard").applyInArrow(
        deduplicate_shard, SAMPLE_GROUPS_SCHEMA
    )


def _block_entries(
    batch: pa.RecordBatch, blocks: range
) -> tuple[np.ndarray, np.ndarray]:
    signatures = (
        get_byte_buffers(batch["signed"])[0]
        .view(np.uint64)
        .reshape(-1, FINGERPRINT_LONGS + 1)
    )
    return signatures, signatures.view(BLOCK_DTYPE)[:, blocks.start : blocks.stop]


def _block_pairs(first: int, signed: np.ndarray) -> Iterator[np.ndarray]:
    blocks = signed.view(BLOCK_DTYPE)
    high_bits = blocks[:, first].astype(np.uint32) << 8 * BLOCK_DTYPE.itemsize
    return (high_bits | blocks[:, second] for second in range(first + 1, BLOCKS))


def _band_columns(bands: range) -> list[str]:
    return ["digests", *BAND_COLUMNS[bands.start : bands.stop]]


def _band_entries(batch: pa.RecordBatch, bands: range) -> tuple[np.ndarray, np.ndarray]:
    items, *keys = (get_byte_buffers(batch[name])[0] for name in _band_columns(bands))
    return (
        items.view(np.uint64).reshape(-1, DIGEST_LONGS + 1),
        np.array([band.view(BAND) for band in keys]).T,
    )


def _iter_table_batches(num_tables: int) -> Iterator[range]:
    return (
        range(num_tables)[start : start + TABLES_PER_PASS]
        for start in range(0, num_tables, TABLES_PER_PASS)
    )


def _find_skewed_buckets(df: DataFrame, bucket: Column, folder: str) -> DataFrame:
    """Estimate from a sample which buckets are skewed (``crowded``) and how many ``slices`` each needs."""
    bucket_capacity = ITEMS_PER_BLOCK.get(df.sparkSession)
    sampling_interval = max(1, bucket_capacity // SAMPLES_PER_BUCKET)
    sample_df = df.filter(F.hash("item") % sampling_interval == 0)
    num_slices = F.ceil(F.count("*") * sampling_interval / bucket_capacity).alias(
        "slices"
    )
    return materialize(
        sample_df.groupBy(bucket.alias("crowded"))
        .agg(num_slices)
        .filter(F.col("slices") > 1),
        under=folder,
    )


def _with_slice_counts(
    df: DataFrame, bucket: Column, skewed_buckets: DataFrame
) -> DataFrame:
    return df.join(skewed_buckets, bucket == F.col("crowded"), "left").fillna(
        1, ["slices"]
    )


def _salt_buckets(df: DataFrame, bucket: Column, *bucket_columns: str) -> DataFrame:
    """Replicate items under a salted ``key`` per pair of bucket slices, then partition and sort by that key.

    The ``bucket`` expression may reference only ``item`` and ``bucket_columns``.
    """
    salt = F.pmod(F.xxhash64("item"), F.col("slices"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    pair_id = F.least(salt, "other") * F.col("slices") + F.greatest(salt, "other")
    salted_key = F.xxhash64(bucket, "pair")
    partitioned_df = df.select(
        "item", *bucket_columns, pair_id.alias("pair")
    ).repartition(salted_key)
    return partitioned_df.select("item", salted_key.alias("key")).sortWithinPartitions(
        "key"
    )


def _bucket_by_bands(items: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield buckets of bounded size for each pass, such that any two items with a matching band share a bucket."""

    def explode_bands(bands: range) -> DataFrame:
        df = items.withColumn("band", F.explode(F.lit(list(bands))))
        band_value = F.substring(
            "keys", F.col("band") * BAND.itemsize + 1, BAND.itemsize
        )
        return df.select("item", "band", band_value.alias("value"))

    bucket = F.xxhash64("band", "value")
    skewed_buckets = _find_skewed_buckets(explode_bands(range(BANDS)), bucket, folder)
    for bands in _iter_table_batches(BANDS):
        yield _salt_buckets(
            _with_slice_counts(explode_bands(bands), bucket, skewed_buckets),
            bucket,
            "band",
            "value",
        )


def _bucket_by_blocks(items: DataFrame, folder: str) -> DataFrame:
    """Assign items to buckets of bounded size, such that any two items with two matching blocks share a bucket.

    Items are bucketed by each possible ``first`` matching block. A skewed bucket is split by each possible ``second``
    block, and salted into pairs of slices if it is still skewed. Splitting affects only the cost, never the candidates,
    so a sample is enough to detect skew. Every item is then bucketed, whether or not it was sampled.
    """
    blocks = [
        F.substring(
            "item", F.col(name) * BLOCK_DTYPE.itemsize + 1, BLOCK_DTYPE.itemsize
        )
        for name in ("first", "second")
    ]
    bucket = F.xxhash64("first", "second", *blocks)
    first_block = F.col("first")
    df = items.select(
        "item", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 2))).alias("first")
    )
    df = df.withColumn("second", first_block)
    second_blocks = F.when(
        F.col("slices") > 1, F.sequence(first_block + 1, F.lit(BLOCKS - 1))
    ).otherwise(F.array(first_block))
    df = _with_slice_counts(df, bucket, _find_skewed_buckets(df, bucket, folder))
    df = df.select("item", "first", F.explode(second_blocks).alias("second"))
    df = _with_slice_counts(
        df,
        bucket,
        _find_skewed_buckets(df.filter(F.col("second") != first_block), bucket, folder),
    )
    return _salt_buckets(df, bucket, "first", "second")


def _refine_candidate_groups(
    are_near: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split buckets into connected components of candidates, each identified by its minimum line hash."""
    for batch, offsets in rebatch_by_group(batches, "key"):
        yield find_near_groups(
            _unpack_signatures(batch["item"]),
            [offsets_to_row_indices(offsets)],
            are_near,
        )


def _run_search_passes(
    lines: DataFrame,
    num_shards: int,
    index: IndexSpec,
    split_skewed: Callable,
    folder: str,
) -> Iterator[DataFrame]:
    """Yield the candidate groups of each pass. ``split_skewed`` splits skewed buckets into buckets of bounded size."""
    skewed_cells = find_skewed_cells(lines.coalesce(get_task_count(num_shards)), index)
    for tables in _iter_table_batches(index.tables):
        yield uncrowded_groups(lines, num_shards, index, tables, skewed_cells)
    if len(skewed_cells):
        for buckets in split_skewed(
            materialize(select_skewed_items(lines, index, skewed_cells), under=folder)
        ):
            groups = buckets.mapInArrow(
                partial(_refine_candidate_groups, index.are_near), GROUPS_SCHEMA
            ).distinct()
            yield groups.mapInArrow(
                lambda batches: (
                    pack_members_by_shard(batch, num_shards) for batch in batches
                ),
                MEMBERS_SCHEMA,
            )


def _find_candidate_groups(lines: DataFrame, num_shards: int, folder: str) -> DataFrame:
    """Return each distinct line that has a candidate, with its group per table, in ``pack_members_by_shard`` format."""
    block_index = IndexSpec(
        BLOCKS - 1,
        lambda _: ["signed"],
        _block_entries,
        _are_near_signatures,
        _block_pairs,
    )
    band_index = IndexSpec(BANDS, _band_columns, _band_entries, near_digests)
    search_passes = chain(
        _run_search_passes(
            lines,
            num_shards,
            block_index,
            lambda items: [_bucket_by_blocks(items, folder)],
            folder,
        ),
        _run_search_passes(
            lines,
            num_shards,
            band_index,
            lambda items: _bucket_by_bands(items, folder),
            folder,
        ),
    )
    return reduce(
        DataFrame.union,
        (materialize(groups, under=folder, compress=False) for groups in search_passes),
    )


def _build_shard_candidates(lines: pa.Table, groups: pa.Table) -> pa.Table:
    """Build the output rows of ``_candidates`` for one shard."""
    first_records, signatures, *bands = (
        get_byte_buffers(lines[name].combine_chunks())[0]
        for name in ("firsts", "signed", *BAND_COLUMNS)
    )
    first_records = first_records.view(FIRST_OCCURRENCE_DTYPE)
    signatures = signatures.view(np.int64).reshape(-1, FINGERPRINT_LONGS + 1)
    line_hashes, buckets = (
        get_byte_buffers(groups["members"].combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, 2)
        .T
    )
    order = np.lexsort((buckets, line_hashes))
    order = order[run_start_mask(line_hashes[order]) | run_start_mask(buckets[order])]
    starts = np.flatnonzero(run_start_mask(line_hashes[order]))
    hash_order = np.argsort(signatures[:, -1])
    candidate_indices = hash_order[
        np.searchsorted(signatures[hash_order, -1], line_hashes[order[starts]])
    ]
    sketch_counts = first_records["sketches"][candidate_indices]
    sketch_indices = concat_ranges(
        counts_to_offsets(first_records["sketches"])[candidate_indices], sketch_counts
    )
    columns = {
        "item": signatures[candidate_indices, -1],
        "bytes": first_records["bytes"][candidate_indices],
        "signed": to_binary_array(signatures[candidate_indices]),
        "sketches": to_binary_array(
            np.column_stack([band.view(BAND)[sketch_indices] for band in bands]),
            counts_to_offsets(sketch_counts),
        ),
        "buckets": to_list_array(buckets[order], np.append(starts, len(order))),
    }
    return pa.table(_location_columns(first_records[candidate_indices]) | columns)


def _candidates(lines: DataFrame, num_shards: int, folder: str) -> DataFrame:
    """Return a row per distinct line that has a candidate, with its line hash as ``item`` and groups as ``buckets``."""
    groups = (
        _find_candidate_groups(lines, num_shards, folder)
        .coalesce(get_task_count(num_shards))
        .groupBy("shard")
    )
    lines = lines.select("shard", "firsts", "signed", *BAND_COLUMNS).groupBy("shard")
    return lines.cogroup(groups).applyInArrow(
        _build_shard_candidates, CANDIDATES_SCHEMA
    )


def _find_candidate_pairs(tiles: Tiles) -> Pairs:
    """Return the line pairs in the tiles that are candidates by signature or by any of their sketches."""
    (starts, stops), num_rows = tiles.partners(), len(tiles.rows)
    fingerprints = _unpack_signatures(tiles.rows["signed"])[:, :-1].T.copy()
    pair_ids = []
    for left, right in iter_range_pairs(starts, stops):
        is_near = _are_near_signatures(
            fingerprints.take(left, axis=1), fingerprints.take(right, axis=1)
        )
        pair_ids.append(left[is_near] * num_rows + right[is_near])
    sketch_bytes, offsets = get_byte_buffers(tiles.rows["sketches"])
    sketch_rows = sketch_bytes.reshape(-1, BINS)
    offsets = offsets // BINS
    sketch_to_line = offsets_to_row_indices(offsets)
    for left, right in filter_band_matches(
        sketch_rows,
        iter_range_pairs(
            offsets[starts[sketch_to_line]], offsets[stops[sketch_to_line]]
        ),
    ):
        pair_ids.append(sketch_to_line[left] * num_rows + sketch_to_line[right])
    pair_ids = np.sort(np.concatenate(pair_ids))
    return np.divmod(pair_ids[run_start_mask(pair_ids)], num_rows)


def _find_linking_pairs(threshold: float, tiles: Tiles) -> Pairs:
    """Return enough pairs to connect all similar candidates. Lines that are already connected are not compared."""
    lines = tiles.rows["text"].to_numpy(zero_copy_only=False).tolist()
    heads = tiles.rows["head"].to_pylist()
    return find_spanning_pairs(lines, heads, *_find_candidate_pairs(tiles), threshold)


def _fetch_candidate_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each candidate ``item`` with its normalized ``text``, signature and ``sketches``.

    Possible candidate lines are extracted map-side with a bitmask filter, which avoids shuffling the documents.
    """

    def extract_marked_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, FOLDED_BYTES):
            lines_by_doc = pc.split_pattern(batch["text"], "\n")
            offsets = list_offsets(lines_by_doc)
            line_to_doc, line_numbers = offsets_to_row_indices(offsets), concat_ranges(
                0, np.diff(offsets)
            ).astype(np.int32)
            bitmasks, doc_hashes = (
                batch[name].to_numpy()[line_to_doc] for name in ("marks", "hash")
            )
            marked_indices = np.flatnonzero(
                bitmasks >> ((doc_hashes ^ line_numbers) & 63) & 1
            )
            locations = (
                batch.select(DOC)
                .take(line_to_doc[marked_indices])
                .append_column("line", pa.array(line_numbers[marked_indices]))
            )
            yield locations.append_column(
                "text", normalize_lines(lines_by_doc.flatten().take(marked_indices))
            )

    marked_docs = join_bitmasks(
        _select_keyed_texts(docs),
        F.col("hash"),
        candidates.selectExpr("hash", "hash ^ line"),
    )
    lines = deduplicate_by_key(
        marked_docs.mapInArrow(extract_marked_lines, f"{PLACE}, text string"),
        *DOC,
        "line",
    )
    texts = candidates.join(force_shuffle_join(lines), [*DOC, "line"])
    return texts.select("item", "signed", "sketches", "text", F.lit(1).alias("copies"))


def _find_duplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    """Return the line numbers to remove as ``lines``, keyed by the ``id`` and ``hash`` of each affected document."""
    num_shards = get_shard_count(docs.sparkSession, _estimate_line_count(docs))
    with workspace(docs.sparkSession) as folder:
        with workspace(docs.sparkSession) as search_folder:
            lines = materialize(
                _get_distinct_lines(docs, num_shards, threshold),
                under=search_folder,
                compress=False,
            )
            exact_duplicates = materialize(
                lines.select(F.inline("later")).coalesce(get_task_count(num_shards)),
                under=folder,
            )
            candidates = materialize(
                _candidates(lines, num_shards, search_folder),
                under=folder,
                compress=False,
            )

        texts = materialize(_fetch_candidate_texts(candidates, docs), under=folder)
        members = candidates.selectExpr(
            "explode(buckets) AS bucket", "item", "bytes", "size(buckets) AS buckets"
        )
        edges = connect_items_in_buckets(
            members,
            texts,
            partial(_find_linking_pairs, threshold),
            folder,
            batched=True,
        )
        components = connected_components(edges)

        location = F.struct(*DOC, "line")
        clustered_lines = candidates.join(components, F.col("item") == F.col("node"))
        first_locations = clustered_lines.groupBy("component").agg(
            F.min(location).alias("keeper")
        )
        near_duplicates = join_group_values(
            clustered_lines, first_locations, ["component"]
        ).filter(location != F.col("keeper"))
        duplicates = exact_duplicates.union(near_duplicates.select(*DOC, "line"))
        return materialize(
            duplicates.groupBy(DOC).agg(
                F.sort_array(F.collect_set("line")).alias("lines")
            )
        )


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, count_as: str | None = None
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text``; ``count_as`` names a column for the number removed.

    Lines are split on line feeds. The first occurrence, ordered by ``doc_key`` and then line number, is kept. Lines
    without a letter or digit are always kept, and the similarity threshold is inclusive. A null text stays null, and a
    text with every line removed becomes empty. Rows with the same id and text count as one document and are returned
    once. Lines and texts may have any length. Other columns are unchanged. Empty input produces empty output.
    """
    *key_columns, removed_column = (
        unique_column_name(docs, name) for name in (*DOC, "gone")
    )
    keyed_docs = deduplicate_by_key(
        docs.withColumns(dict(zip(key_columns, doc_key_fields(), strict=True))),
        *key_columns,
    )
    joined_df = keyed_docs.join(
        _find_duplicate_lines(docs, threshold).toDF(*key_columns, removed_column),
        key_columns,
        "left",
    )

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(removed_column)
        )
        return F.array_join(
            F.transform(keep_indices, lambda line_number: F.get(lines, line_number)),
            "\n",
        )

    text = F.when(F.col(removed_column).isNull(), F.col("text")).otherwise(
        evaluate_once(F.split("text", "\n"), join_remaining_lines)
    )
    columns = {name: literal_column(name) for name in docs.columns} | {"text": text}
    if count_as:
        columns[count_as] = F.zeroifnull(F.array_size(removed_column))
    return joined_df.select([column.alias(name) for name, column in columns.items()])
