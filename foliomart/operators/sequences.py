"""Cumulative calculations over ordered groups that may be too large for one task.

A window function processes each group in a single task. To handle skew, large groups are first
range-partitioned by sort order into blocks of similar size. Windows then run within each block, and
one summary row per block propagates state across block boundaries. A non-skewed group is a single
block and costs the same as a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    lit,
    log,
    row_number,
    spark_partition_id,
    when,
)

from foliomart.functions.arithmetic import amount_sum, or_zero
from foliomart.operators.joins import lookup_join
from foliomart.operators.scratch import materialize, materialize_sized

LARGE_GROUP_ROWS = 50_000


class OrderedGroups:
    """Skew-aware calculations on rows grouped by non-null ``keys`` and sorted by ``order``."""

    def __init__(self, keys: Sequence[str], order: Sequence[Column | str]):
        self.keys = list(keys)
        self.order = list(order)

    def large(self, df: DataFrame, limit: int = LARGE_GROUP_ROWS) -> DataFrame:
        """Return the keys of groups with more than ``limit`` rows."""
        counts_df = df.groupBy(*self.keys).count()
        return materialize_sized(counts_df.filter(col("count") > limit).drop("count"))

    def split(
        self,
        df: DataFrame,
        large_keys: DataFrame,
        sums: Sequence[str],
        blocks: int | None = None,
    ) -> DataFrame:
        """Add the ``block`` column required by ``running_totals`` and ``final_state``.

        Groups in ``large_keys`` are range-partitioned into blocks numbered from 1; all others get
        block 0. Range partitioning cannot split rows with equal sort keys, so rows in large groups
        that differ only in the ``sums`` columns are pre-aggregated.

        Spark chooses the partition count unless ``blocks`` is given. Range boundaries are sampled,
        so the blocks are materialized to keep them consistent across readers. ``df`` is read once.
        """
        if large_keys.isEmpty():
            return df.withColumn("block", lit(0))
        df = materialize_sized(df)
        partition_args = [] if blocks is None else [blocks]
        large_groups_df = (
            df.join(large_keys, self.keys, "left_semi")
            .groupBy(*(name for name in df.columns if name not in sums))
            .agg(*(amount_sum(name).alias(name) for name in sums))
            .repartitionByRange(*partition_args, *self.keys, *self.order)
            .withColumn("block", spark_partition_id() + 1)
        )
        small_groups_df = df.join(large_keys, self.keys, "left_anti").withColumn(
            "block", lit(0)
        )
        return small_groups_df.unionByName(materialize(large_groups_df))

    def running_totals(self, df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
        """Add running and group totals for each of the ``amounts``, which must be non-null.

        ``<name>_before`` sums the group's preceding rows; ``<name>_total`` sums the whole group.
        """
        df = df.withColumns(dict(amounts))
        window = Window.partitionBy(*self.keys, "block")
        preceding_rows = window.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = {}
        for name in amounts:
            preceding_sum = or_zero(amount_sum(name).over(preceding_rows))
            totals[f"{name}_before"] = preceding_sum + or_zero(f"{name}_before")
            totals[f"{name}_total"] = coalesce(
                f"{name}_total", amount_sum(name).over(window)
            )
        # Safe to broadcast: at most two groups per block span other blocks, so each task
        # contributes at most two rows.
        offsets_df = broadcast(self._carried_totals(df, list(amounts)))
        return lookup_join(df, offsets_df, [*self.keys, "block"]).withColumns(totals)

    def _carried_totals(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Return the sum of preceding blocks and the group total, for multi-block groups only."""
        group_window = Window.partitionBy(*self.keys)
        preceding = group_window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            df.filter("block > 0")
            .groupBy(*self.keys, "block")
            .agg(*(amount_sum(name).alias(name) for name in names))
            .select(
                *self.keys,
                "block",
                count("*").over(group_window).alias("blocks"),
                *(
                    amount_sum(name).over(preceding).alias(f"{name}_before")
                    for name in names
                ),
                *(
                    amount_sum(name).over(group_window).alias(f"{name}_total")
                    for name in names
                ),
            )
            .filter("blocks > 1")
            .drop("blocks")
        )

    def final_state(self, df: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
        """Evaluate the recurrence ``state = factor * state + addend`` per group, starting from 0.

        ``df`` must contain the columns ``factor`` (0 to 1) and ``addend``. The result has one row
        per group with its final ``state`` and the totals of the ``sums`` columns.
        """
        blocks_df = _compose_linear_steps(df, [*self.keys, "block"], self.order, sums)
        groups_df = _compose_linear_steps(blocks_df, self.keys, ["block"], sums)
        return groups_df.drop("factor").withColumnRenamed("addend", "state")


def _compose_linear_steps(
    steps_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Sequence[str],
) -> DataFrame:
    """Compose each group's linear steps into one, scaling each addend by all later factors.

    Products are computed as sums of logarithms, accumulated in reverse order so that the most
    heavily weighted steps have the least floating-point error.
    """
    group_window = Window.partitionBy(*keys)
    later_steps = group_window.orderBy(desc("_step")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_factor = F.min("factor")
    log_product = F.sum(log("factor"))
    weight = when(min_factor.over(later_steps) == 0, 0.0).otherwise(
        exp(or_zero(log_product.over(later_steps)))
    )
    return (
        steps_df.withColumn("_step", row_number().over(group_window.orderBy(*order)))
        .withColumn("addend", col("addend") * weight)
        .groupBy(*keys)
        .agg(
            when(min_factor == 0, 0.0).otherwise(exp(log_product)).alias("factor"),
            F.sum("addend").alias("addend"),
            *(amount_sum(name).alias(name) for name in sums),
        )
    )
