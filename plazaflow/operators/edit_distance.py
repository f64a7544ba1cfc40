"""Find all pairs of strings within edit distance two, using an equi-join on signatures instead of a cross join.

Neither signature scheme has false negatives: two matching strings always share a signature.

* Short strings: matching strings become equal after deleting at most two characters from each.
* Long strings have too many deletion variants, so they are split into segments. Two edits affect at most two
  segments, and the rest appear in a matching string, shifted by at most two characters. When many strings share the
  unedited segments, the two excluded segments are repeatedly halved until the signatures are selective.

The candidate search shuffles only signatures and numeric columns, and each candidate pair is compared once.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazaflow.operators.joins import (
    join_group_values,
    force_shuffle_join,
    union_with_source,
)
from plazaflow.sources.scratch import materialize

MAX_DISTANCE = 2
SHORT_TEXT_LENGTH = 40
INITIAL_SEGMENTS = 4
# A signature is a hot key if both its probe count and its target count exceed this threshold.
HOT_SIGNATURE_THRESHOLD = 4
# An edit hypothesis specifies the segments containing the two edits and the length change caused by each.
EDIT_HYPOTHESIS_COLUMNS = ("first", "second", "first_grew", "second_grew")


def join_by_edit_distance(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return all (``probe``, ``target``) pairs whose edit ``distance`` in code points is at most ``MAX_DISTANCE``.

    Each input must have a single column of distinct strings.
    """
    distance = F.levenshtein("probe", "target", MAX_DISTANCE)
    return (
        find_candidate_pairs(probes, targets)
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
    )


def find_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct (``probe``, ``target``) pairs that share a signature."""
    # Each string explodes into hundreds of signatures, so use more partitions than the input size suggests.
    num_partitions = probes.sparkSession.sparkContext.defaultParallelism
    texts = union_with_source(
        probe=probes.toDF("text"), target=targets.toDF("text")
    ).repartition(num_partitions)
    texts = materialize(texts.withColumn("id", F.monotonically_increasing_id()))

    length = F.length("text")
    tolerance = F.when(F.col("source") == "probe", MAX_DISTANCE).otherwise(0)
    short_texts = texts.filter(length <= SHORT_TEXT_LENGTH + tolerance)
    long_texts = texts.filter(length > SHORT_TEXT_LENGTH - tolerance)
    signatures = reduce(
        DataFrame.union,
        _iter_selective_signatures(long_texts),
        _build_deletion_signatures(short_texts),
    )
    sides = ("probe", "target")
    left, right = (
        signatures.filter(F.col("source") == side).select(
            "signature", F.col("id").alias(side)
        )
        for side in sides
    )
    pairs = left.join(force_shuffle_join(right), "signature").select(*sides).distinct()
    for side in sides:
        text_lookup = texts.select("id", F.col("text").alias(side))
        pairs = (
            pairs.withColumnRenamed(side, "id")
            .join(force_shuffle_join(text_lookup), "id")
            .drop("id")
        )
    return pairs.select(*sides)


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Build a signature for each deletion of up to two characters. A position past the end deletes nothing."""
    length = F.length("text")
    first = F.col("first")
    second = F.col("second")
    positions = texts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), length))
    ).withColumn(
        "second", F.explode(F.sequence(first + 1, F.greatest(first + 1, length)))
    )
    variant = F.concat(*_substrings_around_gaps(first, first + 1, second, second + 1))
    return positions.select("source", "id", F.xxhash64(variant).alias("signature"))


def _iter_selective_signatures(texts: DataFrame) -> Iterator[DataFrame]:
    """For each segment size, yield the signatures shared by both sides that are not hot or cannot be split further."""
    hypotheses = (
        texts.select(
            "*",
            _explode_pairs(
                combinations_with_replacement(range(INITIAL_SEGMENTS), 2),
                "first",
                "second",
            ),
        )
        .select(
            "*",
            _explode_pairs(product((-1, 0, 1), repeat=2), "first_grew", "second_grew"),
        )
        .filter("source = 'probe' OR first_grew = 0 AND second_grew = 0")
    )
    num_segments = INITIAL_SEGMENTS
    while not hypotheses.isEmpty():
        signatures = materialize(_build_segment_signatures(hypotheses, num_segments))
        min_side_count = F.least(
            *(F.count_if(F.col("source") == side) for side in ("probe", "target"))
        ).alias("fewer")
        shared_signatures = (
            signatures.groupBy("signature")
            .agg(min_side_count)
            .filter(F.col("fewer") > 0)
        )
        signatures = materialize(
            join_group_values(
                signatures, force_shuffle_join(shared_signatures), ["signature"]
            )
        )
        needs_split = F.expr(f"divisible AND fewer > {HOT_SIGNATURE_THRESHOLD}")
        yield signatures.filter(~needs_split).select("source", "id", "signature")

        pending = (
            signatures.filter(needs_split)
            .groupBy("id")
            .agg(F.collect_list(F.struct(*EDIT_HYPOTHESIS_COLUMNS)).alias("guesses"))
        )
        hypotheses = (
            texts.join(force_shuffle_join(pending), "id")
            .select(*texts.columns, F.inline("guesses"))
            .select(
                "*",
                _explode_pairs(product((0, 1), repeat=2), "first_half", "second_half"),
            )
            .withColumns(
                {
                    segment: 2 * F.col(segment) + F.col(f"{segment}_half")
                    for segment in ("first", "second")
                }
            )
            .filter(F.col("first") <= F.col("second"))
        )
        num_segments *= 2


def _build_segment_signatures(hypotheses: DataFrame, num_segments: int) -> DataFrame:
    """Hash the unedited segments of each hypothesis. ``divisible`` is true while segments exceed one character."""
    first, second, first_delta, second_delta = map(F.col, EDIT_HYPOTHESIS_COLUMNS)
    total_delta = first_delta + second_delta
    unedited_length = (F.length("text") - total_delta).cast("bigint")

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * unedited_length / num_segments).cast("int")

    unedited_parts = _substrings_around_gaps(
        get_offset(first),
        get_offset(first + 1) + first_delta,
        get_offset(second) + first_delta,
        get_offset(second + 1) + total_delta,
    )
    signature = F.xxhash64(
        F.lit(num_segments), unedited_length, first, second, *unedited_parts
    ).alias("signature")
    return hypotheses.select(
        "source",
        "id",
        *EDIT_HYPOTHESIS_COLUMNS,
        signature,
        (unedited_length > num_segments).alias("divisible"),
    )


def _explode_pairs(pairs, *names: str) -> Column:
    return F.inline(F.expr(f"array({', '.join(map(str, pairs))})")).alias(*names)


def _substrings_around_gaps(
    start: Column, end: Column, next_start: Column, next_end: Column
) -> list[Column]:
    """Return the substrings before, between and after two gaps specified by 0-based offsets."""
    text = F.col("text")
    return [
        F.substr(text, F.lit(1), start),
        F.substr(text, end + 1, next_start - end),
        F.substr(text, next_end + 1),
    ]
