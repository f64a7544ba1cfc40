"""Join and union helpers for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a bitmap filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 22
# Size of the bitmaps that Spark aggregates, in 64-bit words.
WORDS_PER_BITMAP = 512


def join_group_values(
    df: DataFrame, group_values: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group values in a way that lets adaptive query execution split skewed partitions.

    Spark splits a skewed join only if both shuffles were introduced for the join itself and no later step relies on
    its partitioning. A plain join next to an aggregation on the same keys meets neither condition. A null-safe join
    meets both, and also matches null keys.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(group_values.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is collected into driver memory.

    Spark chooses broadcast joins based on compressed file size. This underestimates inputs that are exploded before
    the join, and broadcasts accumulate when every iteration of a loop joins tables that scale with the input.
    """
    return df.hint("merge")


def join_bitmasks(df: DataFrame, key: Column, key_bits: DataFrame) -> DataFrame:
    """Add each key's 64-bit mask as ``marks`` and drop rows with no bits set.

    Each row of ``key_bits`` has a key of the same type and an integer whose lowest six bits select the bit to set.
    Hash collisions may set extra bits. Allowing these false positives keeps the broadcast bitmap filter within 32 MB.
    """
    num_words = min(key_bits.count() + 1, SIEVE_WORDS)

    def locate_word(value: Column) -> tuple[Column, Column]:
        word = F.pmod(F.xxhash64(value), F.lit(num_words)).cast("int")
        return word - word % WORDS_PER_BITMAP, word % WORDS_PER_BITMAP

    page, word = locate_word(key_bits[0])
    # Words are read in big-endian byte order.
    bit = 64 * word + key_bits[1].bitwiseAND(63).bitwiseXOR(56)
    pages = (
        key_bits.select(page.alias("page"), bit.alias("bit"))
        .repartition("page")
        .groupBy("page")
    )
    bitmaps = pages.agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    page, word = locate_word(key)
    bitmask = (
        F.conv(F.hex(F.substring(bitmaps["bitmap"], 8 * word + 1, 8)), 16, -10)
        .cast("bigint")
        .alias("marks")
    )
    return (
        df.join(F.broadcast(bitmaps), page == bitmaps["page"])
        .select(df["*"], bitmask)
        .filter(F.col("marks") != 0)
    )


def prefilter_by_keys(df: DataFrame, key: Column, join_keys: DataFrame) -> DataFrame:
    """Reduce a join's shuffle by keeping rows whose key is in single-column ``join_keys``, plus false positives."""
    with_bitmasks = join_bitmasks(
        df, key, join_keys.select(join_keys[0], F.hash(join_keys[0]))
    )
    return with_bitmasks.filter(
        F.bit_get("marks", F.hash(key).bitwiseAND(63)) == 1
    ).drop("marks")


def union_with_source(**tables: DataFrame) -> DataFrame:
    """Union tables by column name, tagging each row with its table name as ``source``."""
    tagged = (df.withColumn("source", F.lit(name)) for name, df in tables.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
