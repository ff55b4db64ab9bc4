"""Running counts over sorted values that never sort a whole group in one task.

A group's distinct values are cut into slices of neighbouring ones. A small table of slice
totals tells what lies below each slice, and sums within a slice do the rest. Values are whole
numbers (readings in millionths), so a slice holds a bounded number of different ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Different values in a slice, as a power of two.
VALUE_BITS = 14


def millionths(value: str | Column) -> Column:
    """A number rounded to 6 decimals, as a whole number of millionths."""
    return (F.round(value, 6) * 1_000_000).cast("decimal(38,0)").cast("bigint")


def with_running_counts(
    counts: DataFrame, group: Sequence[str], value: str, columns: Sequence[str], slices: Column | None = None
) -> DataFrame:
    """Add ``<c>_below`` and ``<c>_total`` for each count column: its sum over the group's smaller values, and over all.

    ``counts`` has one row for each group and value. ``slices`` numbers the slices of values that are
    not whole numbers; it must never fall as the value rises.
    """
    sliced = counts.withColumn("_slice", F.shiftright(value, VALUE_BITS) if slices is None else slices)
    whole = Window.partitionBy(*group)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(*group, "_slice").agg(*[F.sum(c).alias(c) for c in columns])
    slices = sums.select(
        *group, "_slice",
        *[F.coalesce(F.sum(c).over(before(whole.orderBy("_slice"))), F.lit(0)).alias(f"_{c}") for c in columns],
        *[F.sum(c).over(whole).alias(f"{c}_total") for c in columns],
    )
    inside = before(Window.partitionBy(*group, "_slice").orderBy(value))
    placed = sliced.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"{c}_below") for c in columns])
    joined = placed.join(slices, [*group, "_slice"])
    return joined.select(
        *counts.columns, *[(F.col(f"_{c}") + F.col(f"{c}_below")).alias(f"{c}_below") for c in columns], *[f"{c}_total" for c in columns]
    )


def with_mean_rank(rows: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the rank of a whole-number column within its group, from 1; equal values share their mean rank."""
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("same"))
    ranks = with_running_counts(counts, group, value, ["same"])
    return rows.join(ranks.select(*group, value, (F.col("same_below") + (F.col("same") + 1) / 2).alias(name)), [*group, value])


def medians(rows: DataFrame, group: Sequence[str], value: str = "value", name: str = "median") -> DataFrame:
    """The group columns and the exact median of the non-null values, the mean of the middle two for an even number.

    Groups of any size are ranked in slices; groups without a value have no row.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("same"))
    ranks = with_running_counts(counts, group, value, ["same"], F.floor(F.col(value) * 64))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("same_below") < rank) & (rank <= F.col("same_below") + F.col("same")), F.col(value)))

    low, high = F.floor((F.col("same_total") + 1) / 2), F.floor(F.col("same_total") / 2) + 1
    return ranks.groupBy(*group).agg(((at(low) + at(high)) / 2).alias(name))
