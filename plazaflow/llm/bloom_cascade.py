"""Exact set membership using a Bloom filter cascade, built and queried with only built-in Spark functions.

Level 0 holds the listed keys. Level 1 holds level 0's false positives from the rest of the universe, level 2 holds
level 1's false positives among the listed keys, and so on until a level has none. Lookups are exact for every key in
the universe (Larisch et al., "CRLite", 2017). Keys outside the universe may produce false positives.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazaflow.errors import JobError
from plazaflow.sources.scratch import materialize, workspace

# The levels are embedded in the query plan, so their total size is capped (32 MB).
MAX_BITS = 1 << 28
# Number of hash functions for each level after the first, giving a false positive rate of 1/16.
LATER_PROBES = 4


def _bit_positions(
    key: Column, depth: int, num_hashes: int, num_bits: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(depth), F.lit(seed), key), F.lit(num_bits))
        for seed in range(num_hashes)
    ]


@dataclass(frozen=True)
class Level:
    """One Bloom filter in the cascade. ``words`` is its bitset, stored as a constant array of 64-bit words."""

    depth: int
    probes: int
    bits: int
    words: Column

    @classmethod
    def of(
        cls, keys_df: DataFrame, depth: int, num_hashes: int, num_bits: int
    ) -> "Level":
        positions_df = keys_df.select(
            F.explode(
                F.array(_bit_positions(F.col("key"), depth, num_hashes, num_bits))
            ).alias("position")
        )
        words_df = positions_df.groupBy(F.shiftright("position", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(position % 64)))")
        )
        words = [0] * (num_bits // 64)
        for word_index, word in words_df.collect():
            words[word_index] = word
        # Spark constant-folds this into a single literal, whereas a list would become one expression per word.
        return cls(
            depth,
            num_hashes,
            num_bits,
            F.from_json(F.lit(json.dumps(words)), "array<bigint>"),
        )

    def passes(self, key: Column) -> Column:
        def is_bit_set(position: Column) -> Column:
            return (
                F.getbit(
                    F.get(self.words, F.shiftright(position, 6).cast("int")),
                    (position % 64).cast("int"),
                )
                == 1
            )

        return reduce(
            and_,
            map(is_bit_set, _bit_positions(key, self.depth, self.probes, self.bits)),
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[Level, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key in the universe is listed. Each level corrects the previous level's false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bits: int = MAX_BITS
) -> BloomCascade:
    """Build a cascade that separates the ``listed`` keys from the rest of ``universe``. Both need a ``key`` column.

    The first level is sized to produce about as many false positives as there are listed keys, so the cascade grows
    with the list but only logarithmically with the universe. The universe is scanned twice, and only keys that pass
    the filter are shuffled. Raises ``JobError`` before building a level that would take the total over ``max_bits``.
    """
    with workspace(listed.sparkSession) as scratch_dir:
        include_df = materialize(listed.select("key").distinct(), under=scratch_dir)
        exclude_df, levels = universe.select("key"), []
        while num_keys := include_df.count():
            num_hashes = LATER_PROBES
            if not levels:
                (universe_size,) = exclude_df.agg(
                    F.approx_count_distinct("key")
                ).first()
                num_hashes = math.ceil(math.log2(max(universe_size / num_keys, 2)))
            num_bits = 64 * math.ceil(num_keys * num_hashes / math.log(2) / 64)
            if num_bits + sum(level.bits for level in levels) > max_bits:
                raise JobError(f"the list needs a cascade of more than {max_bits} bits")
            level = Level.of(include_df, len(levels), num_hashes, num_bits)
            matched_df = exclude_df.filter(level.passes(F.col("key")))
            include_df, exclude_df = (
                materialize(
                    matched_df if levels else _exclude_keys(matched_df, include_df),
                    under=scratch_dir,
                ),
                include_df,
            )
            levels.append(level)
    return BloomCascade(tuple(levels))


def _exclude_keys(keys_df: DataFrame, listed: DataFrame) -> DataFrame:
    flagged_df = keys_df.withColumn("listed", F.lit(False)).union(
        listed.withColumn("listed", F.lit(True))
    )
    return (
        flagged_df.groupBy("key")
        .agg(F.bool_or("listed").alias("listed"))
        .filter(~F.col("listed"))
        .select("key")
    )
