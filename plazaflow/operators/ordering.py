"""Skew-tolerant window operations over ordered groups: lag values, as-of values, running totals and row numbers.

A plain window processes a whole group in one task. Here, a group that exceeds the per-task row limit or one core's
share of the data is split into blocks of roughly equal size. The window runs within each block, seeded with one row
that summarizes all preceding blocks. Other groups are not split and cost no more than in a plain window.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plazaflow.settings import ROWS_PER_BLOCK

MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class Ordering:
    """A window specification partitioned by ``keys`` and ascending by ``order``, with split points for large groups.

    ``cuts`` is a sorted array of split points, and ``cut_groups`` holds the hash of the group each one belongs to.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Column | None = None
    cut_groups: Sequence[int] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Choose split points from a random sample of up to roughly ``MAX_BLOCKS * SAMPLES_PER_BLOCK`` sort keys.

        Split points affect only how work is distributed, never the results. ``df`` may therefore be the stored
        source table of the rows to be ordered, as long as it has the same key and order columns.
        """
        spark, row_count = df.sparkSession, df.count()
        target_blocks = max(
            math.ceil(row_count / ROWS_PER_BLOCK.get(spark)),
            spark.sparkContext.defaultParallelism,
        )
        num_blocks = min(target_blocks, row_count, MAX_BLOCKS)
        if num_blocks <= 1:
            return cls(keys, order)
        stride = min(SAMPLES_PER_BLOCK, math.ceil(row_count / num_blocks))

        def hash_group(sort_key: Column) -> Column:
            return _group_hash(*(sort_key[key] for key in keys))

        def is_split_point(sort_key: Column, index: Column) -> Column:
            previous_group, next_group = (
                hash_group(F.get("drawn", index + step)) for step in (-stride, stride)
            )
            return (
                (index > 0)
                & (index % stride == 0)
                & hash_group(sort_key).isin(previous_group, next_group)
            )

        sample = df.select(F.struct(*keys, *order).alias("place")).sample(
            min(1.0, num_blocks * stride / row_count), seed=0
        )
        sorted_sample = sample.agg(F.sort_array(F.collect_list("place")).alias("drawn"))
        split_points = sorted_sample.select(
            F.filter("drawn", is_split_point).alias("cuts")
        )
        splits_json, group_hashes = split_points.select(
            F.to_json("cuts"), F.transform("cuts", hash_group)
        ).first()
        return cls(
            keys,
            order,
            F.sort_array(
                F.from_json(F.lit(splits_json), split_points.schema["cuts"].dataType)
            ),
            group_hashes,
        )

    def block(self) -> Column:
        """Return a row's block ID: in a split group, the number of split points up to its key, by binary search."""
        if not self.cut_groups:
            return F.lit(0)
        sort_key = F.struct(*self.keys, *self.order)
        steps = [
            2**power for power in reversed(range(len(self.cut_groups).bit_length()))
        ]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.cuts, index + step - 1) <= sort_key, index + step
            ).otherwise(index)

        return F.when(
            self._is_cut(), F.aggregate(F.lit(steps), F.lit(0), advance)
        ).otherwise(0)

    def look_back(
        self,
        df: DataFrame,
        last: Mapping[str, Column] | None = None,
        total: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add columns aggregated over the preceding rows of each group, excluding the current row.

        ``last`` gives an expression's latest non-null value; wrap it in a struct to get the previous row's value
        even when null. ``total`` gives its running sum, which is 0 for a group's first row.
        The ``order`` values must be unique within each group.
        """
        last, total = last or {}, total or {}
        df = df.withColumns({**last, **total})
        if not self.cut_groups:
            return _prefix_scan(df, self.keys, self.order, last, total)
        with_blocks = df.withColumns({"_block": self.block(), "_is_row": F.lit(True)})
        # Seed each block with a summary row of the preceding blocks, which sorts first and is dropped afterwards.
        seeded = with_blocks.unionByName(
            self._before_blocks(with_blocks, last, total), allowMissingColumns=True
        )
        scanned = _prefix_scan(
            seeded, ["_block", *self.keys], ["_is_row", *self.order], last, total
        )
        return scanned.filter("_is_row").drop("_block", "_is_row")

    def _is_cut(self) -> Column:
        return _group_hash(*self.keys).isin(set(self.cut_groups))

    def _before_blocks(
        self, with_blocks: DataFrame, last: Iterable[str], total: Iterable[str]
    ) -> DataFrame:
        """Return one row per block of a split group, summarizing the group's preceding blocks."""
        sort_key = F.struct(*self.order)
        summaries = (
            with_blocks.filter(self._is_cut())
            .groupBy("_block", *self.keys)
            .agg(
                *(
                    F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(
                        name
                    )
                    for name in last
                ),
                *(F.sum(name).alias(name) for name in total),
            )
        )
        return _prefix_scan(summaries, self.keys, ["_block"], last, total).withColumn(
            "_is_row", F.lit(False)
        )


def _group_hash(*keys: Column | str) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last: Iterable[str],
    total: Iterable[str],
) -> DataFrame:
    """Replace the named columns with their last non-null value, or their sum, over the group's preceding rows."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in last}
        | {name: F.zeroifnull(F.sum(name).over(window)) for name in total}
    )


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number, ascending by ``order``, without sorting in a single task.

    The input is read more than once, so it should be stored or materialized.
    """
    indexed = Ordering.fit(df, [], order).look_back(df, total={output_col: F.lit(1)})
    return indexed.withColumn(output_col, F.col(output_col) + 1)
