"""Series of chosen engines and features: the data behind trend charts.

Engine filters are on the grouping key of the current-rows step, so Catalyst
pushes them down to the Parquet scan; lifetimes, where needed, are computed
on the whole engine after that filter and before any cycle filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlife.functions.columns import to_long
from runlife.layout import CYCLE, FLEET, PANEL_FEATURES, SENSORS, UNIT
from runlife.operators.lifecycle import with_rul


Units = Sequence[int] | DataFrame


def _only(rows: DataFrame, units: Units) -> DataFrame:
    """Rows of the chosen engines: a literal list, or a table of ``unit_id``."""
    if isinstance(units, DataFrame):
        return rows.join(units.select(UNIT).distinct(), on=UNIT, how="left_semi")
    return rows.where(F.col(UNIT).isin(list(units)))


def longest_engines(rows: DataFrame, per: Sequence[str] = (FLEET,)) -> DataFrame:
    """``unit_id`` of the longest-lived engine per group (ties: smallest id).

    Two aggregates with partial combining; no group is sorted as a whole.
    """
    lifetimes = rows.groupBy(*per, UNIT).agg(F.max(CYCLE).alias("_life"))
    best: Column = F.max(F.struct(F.col("_life"), (-F.col(UNIT)).alias("_neg")))
    chosen = lifetimes.groupBy(*per).agg(best.alias("_best"))
    return chosen.select((-F.col("_best._neg")).alias(UNIT))


def unit_trace(rows: DataFrame, unit_id: int, feature: str = "sensor_8") -> DataFrame:
    """``cycle, value`` of one engine, any split."""
    return rows.where(F.col(UNIT) == F.lit(unit_id)).select(CYCLE, F.col(feature).alias("value"))


def unit_sensor_panel(
    rows: DataFrame, unit_id: int | DataFrame, features: Sequence[str] = PANEL_FEATURES
) -> DataFrame:
    """``feature, cycle, value`` of several features of one engine."""
    one = _only(rows, unit_id if isinstance(unit_id, DataFrame) else [unit_id])
    return to_long(one, [CYCLE], features).select("feature", CYCLE, "value")


def multi_unit_traces(
    rows: DataFrame, unit_ids: Units, features: Sequence[str] = SENSORS
) -> DataFrame:
    """``unit_id, feature, cycle, value`` for the listed engines."""
    some = _only(rows, unit_ids)
    return to_long(some, [UNIT, CYCLE], features).select(UNIT, "feature", CYCLE, "value")


def sensor_vs_rul(rul_rows: DataFrame, feature: str = "sensor_9") -> DataFrame:
    """``fleet, unit_id, cycle, value, rul`` over all train rows (scatter points)."""
    return rul_rows.select(FLEET, UNIT, CYCLE, F.col(feature).alias("value"), "rul")


def rul_aligned_traces(
    rows: DataFrame, unit_ids: Units, feature: str = "sensor_21"
) -> DataFrame:
    """``unit_id, cycle, rul, value``: chosen engines lined up on cycles to failure."""
    some = _only(rows, unit_ids).select(UNIT, CYCLE, feature)
    return with_rul(some).select(UNIT, CYCLE, "rul", F.col(feature).alias("value"))
