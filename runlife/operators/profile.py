"""Data-quality profile of stored telemetry per fleet and split.

Counts come from one wide aggregate per (fleet, split); only fixed-size
buffers cross the shuffle. Exact distinct counts go through the long form:
one aggregate collapses (group, feature, value) combinations, partially
before its shuffle, and a second counts them. ``approx_distinct_counts`` keeps
a fixed-size HyperLogLog++ sketch per (group, feature) instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.functions.columns import nan_to_null, to_long
from runlife.layout import FLEET, LAYOUT, POSITION, SPLIT, dtype_of

GROUP = [FLEET, SPLIT]


def _layout_values(readings: DataFrame, columns: Sequence[str] = LAYOUT) -> DataFrame:
    """Layout columns as doubles with NaN as NULL, so 1 and 1.0 are one value."""
    return readings.select(*GROUP, *[nan_to_null(F.col(c)).alias(c) for c in columns])


def _layout_long(wide: DataFrame, stats: Sequence[str], columns: Sequence[str] = LAYOUT) -> DataFrame:
    """Unpivot per-column statistics named ``<stat>__<column>`` into rows."""
    return wide.select(
        *GROUP,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(POSITION[c]).alias("position"),
                        F.lit(c).alias("feature"),
                        F.lit(dtype_of(c)).alias("dtype"),
                        *[F.col(f"{s}__{c}").alias(s) for s in stats],
                    )
                    for c in columns
                ]
            )
        ),
    )


def table_shape(readings: DataFrame) -> DataFrame:
    """``fleet, split, n_rows, n_columns`` (the 26-column layout)."""
    counts = readings.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return counts.withColumn("n_columns", F.lit(len(LAYOUT)).cast("int"))


def column_counts(readings: DataFrame) -> DataFrame:
    """``fleet, split, position, feature, dtype, n_rows, n_non_null, n_null``."""
    vals = _layout_values(readings)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_rows")]
    aggs += [F.count(c).cast("bigint").alias(f"n_non_null__{c}") for c in LAYOUT]
    wide = vals.groupBy(*GROUP).agg(*aggs)
    out = wide.select(
        *GROUP,
        F.col("_rows").alias("n_rows"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(POSITION[c]).alias("position"),
                        F.lit(c).alias("feature"),
                        F.lit(dtype_of(c)).alias("dtype"),
                        F.col(f"n_non_null__{c}").alias("n_non_null"),
                    )
                    for c in LAYOUT
                ]
            )
        ),
    )
    return out.withColumn("n_null", (F.col("n_rows") - F.col("n_non_null")).cast("bigint"))


def column_profile(readings: DataFrame) -> DataFrame:
    """``fleet, split, position, feature, dtype, n_non_null``."""
    return column_counts(readings).select(*GROUP, "position", "feature", "dtype", "n_non_null")


def null_counts(readings: DataFrame) -> DataFrame:
    """``fleet, split, feature, n_null``, zeros included."""
    return column_counts(readings).select(*GROUP, "feature", "n_null")


def distinct_counts(readings: DataFrame) -> DataFrame:
    """``fleet, split, feature, n_distinct``: exact count of distinct non-null values.

    Every layout column gets a row, 0 when all its values are NULL.
    """
    long = to_long(_layout_values(readings), GROUP, LAYOUT)
    per_value = long.select(*GROUP, "feature", "value").distinct()
    return per_value.groupBy(*GROUP, "feature").agg(
        F.count("value").cast("bigint").alias("n_distinct")
    )


def approx_distinct_counts(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``fleet, split, feature, n_distinct_approx`` from HyperLogLog++ sketches.

    One sketch per (fleet, split, feature) over the long form: each group's
    buffer is fixed-size, and 26 narrow aggregates are far cheaper than one
    aggregate row holding 26 sketches. rsd 0.02 keeps the error well inside 10%.
    """
    long = to_long(_layout_values(readings), GROUP, LAYOUT)
    return long.groupBy(*GROUP, "feature").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_approx")
    )


def constant_columns(readings: DataFrame) -> DataFrame:
    """``fleet, split, feature, position`` of columns whose non-null values are all equal.

    min = max over the non-null values needs no distinct; an all-NULL column has
    no minimum and is not constant.
    """
    vals = _layout_values(readings)
    aggs = []
    for c in LAYOUT:
        aggs += [F.min(c).alias(f"lo__{c}"), F.max(c).alias(f"hi__{c}")]
    wide = vals.groupBy(*GROUP).agg(*aggs)
    long = _layout_long(wide, ["lo", "hi"])
    return long.where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))).select(
        *GROUP, "feature", F.col("position").cast("int").alias("position")
    )


def data_quality_profile(readings: DataFrame) -> DataFrame:
    """Per fleet, split and layout column: counts, distinct values, constancy and type."""
    counts = column_counts(readings)
    distinct = distinct_counts(readings)
    out = counts.join(distinct, on=GROUP + ["feature"], how="left").withColumn(
        "n_distinct", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint")
    )
    return out.select(
        *GROUP,
        F.col("position").cast("int").alias("position"),
        "feature",
        "dtype",
        "n_rows",
        "n_non_null",
        "n_null",
        "n_distinct",
        (F.col("n_distinct") == 1).alias("is_constant"),
    )
