"""Cluster near-duplicate documents with a Jaccard similarity self-join on word n-grams, using MinHash LSH.

1. A single scan computes a digest of each document's words and one hash per band of its MinHash signature.
2. Documents with the same digest are duplicates and are collapsed into a single item.
3. Items are shuffled by band hash. Those in the same bucket are compared on their full n-gram sets (see ``tiles``).
4. The similarity classes are the connected components of the verified links.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plazaflow.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    run_start_mask,
    to_list_array,
)
from plazaflow.llm.corpus import (
    DOC_TYPE,
    doc_key,
    unique_column_name,
    deduplicate_with_doc_key,
)
from plazaflow.llm.tasks import map_texts
from plazaflow.llm.tiles import Pairs, Tile, link_items_in_buckets
from plazaflow.llm.words import Hashes, hash_ngrams, pad_hashes, split_on_whitespace
from plazaflow.operators.graphs import connected_components
from plazaflow.operators.joins import join_group_values
from plazaflow.sources.scratch import materialize, workspace

# Cells per chunk when multiplying a tile's document-by-n-gram incidence matrix.
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on whitespace. A text with fewer than ``ngram`` words yields one n-gram containing
    all of them. ``recall`` is the probability of finding a pair exactly at the threshold; more similar pairs are found
    with higher probability.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 144

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` meeting the target recall, maximizing rows per band to minimize false positives."""
        if not (self.ngram > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"{self} is out of range")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(f"{self} needs more hashes")

    def ngrams_of(self, texts: pa.Array) -> Hashes:
        words = split_on_whitespace(pc.utf8_lower(texts)).hashes()
        counts = np.diff(words.offsets)
        return hash_ngrams(
            pad_hashes(words, np.where(counts > 0, np.maximum(counts, self.ngram), 0)),
            self.ngram,
        )


def _band_hashes(ngrams: Hashes, bands: int, rows: int) -> np.ndarray:
    """Return one row of LSH band hashes per text. The values are meaningless for texts without n-grams."""
    seeds = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(ngrams.offsets))
    values = ngrams.values.astype(np.uint32)
    starts = ngrams.offsets[non_empty]
    signatures = np.zeros((len(ngrams.offsets) - 1, bands * rows), np.uint64)
    permuted = np.empty_like(values)
    for hash_index, (multiplier, increment) in enumerate(
        zip(multipliers, increments, strict=True)
    ):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        signatures[non_empty, hash_index] = np.minimum.reduceat(permuted, starts)
    return mix64(signatures + seeds).reshape(-1, bands, rows).sum(axis=2).view(np.int64)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's ``item`` (a 128-bit digest, null if the text has no words) and LSH ``bands``."""
    bands, rows = similarity.banding()

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = similarity.ngrams_of(batch["text"])
        parts = np.split(ngrams.values, ngrams.offsets[1:-1])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc": batch["doc"],
                "item": pa.array(
                    (
                        xxhash.xxh3_128_digest(part) if len(part) else None
                        for part in parts
                    ),
                    pa.binary(),
                ),
                "bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "bands": to_list_array(
                    _band_hashes(ngrams, bands, rows).reshape(-1),
                    bands * np.arange(len(batch) + 1),
                ),
            }
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), doc_key().alias("doc"), "text")
    return map_texts(
        texts,
        sketch_batch,
        f"doc_id bigint, doc {DOC_TYPE}, item binary, bytes int, bands array<bigint>",
    )


def _find_similar_pairs(similarity: SimilarityConfig, tile: Tile) -> Pairs:
    """Return the tile's pairs that meet the Jaccard threshold.

    Intersection sizes come from multiplying the document-by-n-gram incidence matrix by its transpose.
    """
    ngrams = similarity.ngrams_of(tile.rows["text"])
    num_docs = len(tile.rows)
    cells = np.sort(
        np.unique(ngrams.values, return_inverse=True)[1] * num_docs
        + offsets_to_row_indices(ngrams.offsets)
    )
    ngram_ids, doc_indices = np.divmod(cells[run_start_mask(cells)], num_docs)
    set_sizes = np.bincount(doc_indices, minlength=num_docs)

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    doc_indices = doc_indices[is_shared]
    col_indices = np.cumsum(run_start_mask(ngram_ids[is_shared])) - 1
    size_sums = set_sizes[tile.left, None] + set_sizes[tile.right]
    intersection_sizes = np.zeros(size_sums.shape)
    chunk_width = math.ceil(MATRIX_CELLS / num_docs)
    for start in range(0, col_indices.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(col_indices, (start, start + chunk_width)))
        incidence = np.zeros((num_docs, col_indices[chunk][-1] - start + 1), np.float32)
        incidence[doc_indices[chunk], col_indices[chunk] - start] = 1
        intersection_sizes += incidence[tile.left] @ incidence[tile.right].T
    return tile.pairs(
        intersection_sizes / (size_sums - intersection_sizes) >= similarity.threshold
    )


def _assign_classes(
    docs: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Return each row's ``doc_id``, key (``doc``), ``class_id``, ``n_links`` and its class's lowest key (``first``)."""
    sketches = materialize(_compute_sketches(docs, similarity), under=scratch_dir)
    aggregations = (
        F.min("doc").alias("first"),
        F.min("doc_id").alias("class_id"),
        F.count("*").alias("copies"),
    )
    by_digest = sketches.filter(F.col("item").isNotNull()).groupBy("item")
    items = by_digest.agg(
        *aggregations, F.max("bytes").alias("bytes"), F.first("bands").alias("bands")
    )
    items = materialize(items, under=scratch_dir)

    def fetch_texts(requested_items: DataFrame) -> DataFrame:
        representatives = items.join(requested_items, "item").select(
            "item", "copies", "first"
        )
        texts = docs.select(doc_key().alias("first"), "text").join(
            representatives, "first"
        )
        return texts.select("item", "text", "copies").distinct()

    bucket_members = items.select(F.explode("bands").alias("bucket"), "item", "bytes")
    links = link_items_in_buckets(
        bucket_members,
        fetch_texts,
        partial(_find_similar_pairs, similarity),
        scratch_dir,
    )
    link_counts = links.groupBy(F.col("a").alias("item")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(links).select(
        F.col("node").alias("item"), "component"
    )

    enriched_items = items.join(link_counts, "item", "left").join(
        components, "item", "left"
    )
    members = enriched_items.select(
        "item",
        "first",
        "class_id",
        F.coalesce("component", "item").alias("component"),
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
    members = materialize(members.filter(F.col("n_links") > 0), under=scratch_dir)
    class_keys = members.groupBy("component").agg(
        F.min("first").alias("first"), F.min("class_id").alias("class_id")
    )
    item_classes = join_group_values(
        members.drop("first", "class_id"), class_keys, ["component"]
    )
    return sketches.join(item_classes, "item", "left").select(
        "doc_id",
        "doc",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first", "doc").alias("first"),
    )


def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (lowest id in its component) and ``n_links`` (other similar rows).

    The threshold is inclusive. Texts without words are never linked. Repeated rows count as duplicates of each other.
    Rows with a null id are included, and a class containing only such rows has a null id. Empty input yields empty
    output. Texts are compared without truncation, and other columns are ignored.
    """
    with workspace(docs.sparkSession) as scratch_dir:
        return materialize(
            _assign_classes(docs, similarity, scratch_dir).select(
                "doc_id", "class_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row by ``doc_key`` from each of the ``similarity_classes``, with its columns unchanged.

    All texts without words are retained, but rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "doc")
    with workspace(docs.sparkSession) as scratch_dir:
        duplicates = _assign_classes(docs, similarity, scratch_dir).filter(
            F.col("doc") != F.col("first")
        )
        duplicate_keys = materialize(
            duplicates.select(F.col("doc").alias(key_col)).distinct()
        )
    return (
        deduplicate_with_doc_key(docs, key_col)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )
