"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlife.layout import POSITION


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    with_position: bool = False,
) -> DataFrame:
    """Unpivot features into ``feature, value`` rows, one per input row and feature.

    ``position`` is the feature's place in the 26-column layout when requested.
    """
    long = df.unpivot(list(ids), list(features), "feature", "value")
    if with_position:
        long = long.withColumn("position", feature_position(F.col("feature")))
    return long


def feature_position(feature: Column) -> Column:
    """Layout position of a feature name, as an int column."""
    mapping = F.create_map(*[x for name, pos in POSITION.items() for x in (F.lit(name), F.lit(pos))])
    return mapping[feature].cast("int")


def rank_key(c: str | Column, decimals: int = 6) -> Column:
    """Ranking key rounded to a fixed number of decimals, so float noise cannot swap ranks."""
    return F.round(col_of(c), decimals)


def ranked(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Add a dense 1..n ``rank`` within each partition, following ``order``.

    Ranked inputs are small aggregates (one row per fleet and feature), so the
    window's single-partition-per-fleet sort is cheap.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from centred co-moments; NULL when a side has no spread.

    ``try_divide`` keeps a zero variance from raising under ANSI mode, and the
    clamp keeps rounding from pushing |r| past 1.
    """
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is zero or either side is NULL."""
    return F.try_divide(num, den)
