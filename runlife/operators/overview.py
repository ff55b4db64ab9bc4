"""Fleet summaries and delivery monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlife.layout import CYCLE, FLEET, INGESTED_AT, RECORDED_AT, SPLIT, TEST, TRAIN, UNIT
from runlife.operators.lifecycle import usable_labels


def interval_seconds(iv: Column) -> Column:
    """Whole seconds of a day-time interval, rounded down."""
    total = (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * F.lit(86400)
        + F.extract(F.lit("HOUR"), iv).cast("decimal(20,6)") * F.lit(3600)
        + F.extract(F.lit("MINUTE"), iv).cast("decimal(20,6)") * F.lit(60)
        + F.extract(F.lit("SECOND"), iv).cast("decimal(20,6)")
    )
    return F.floor(total).cast("bigint")


def late_arrival_counts(readings: DataFrame, limit_hours: int = 24) -> DataFrame:
    """``fleet, day, n_rows, n_late, max_delay_seconds`` per fleet and arrival day.

    delay = ingested_at - recorded_at, as a wall-clock interval (no time zone
    applies to these timestamps); late means a delay above ``limit_hours``.
    Works on a batch table and, unchanged, on a stream.
    """
    delay = F.col(INGESTED_AT) - F.col(RECORDED_AT)
    limit = F.expr(f"INTERVAL '{int(limit_hours)}' HOUR")
    return (
        readings.select(FLEET, F.to_date(INGESTED_AT).alias("day"), delay.alias("_delay"))
        .groupBy(FLEET, "day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(F.col("_delay") > limit).cast("bigint").alias("n_late"),
            F.max("_delay").alias("_max"),
        )
        .select(FLEET, "day", "n_rows", "n_late", interval_seconds(F.col("_max")).alias("max_delay_seconds"))
    )


def fleet_overview(current: DataFrame, labels: DataFrame, fleets: DataFrame) -> DataFrame:
    """Engines, rows, cycle range and labels per fleet and split, empty ones included.

    Two aggregates (per engine, then per fleet and split) with partial
    combining; the grid of fleets x splits comes from the fleet dimension.
    """
    per_unit = current.groupBy(FLEET, SPLIT, UNIT).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(CYCLE).alias("_last")
    )
    label_units = usable_labels(labels).select(UNIT, F.lit(True).alias("_labelled"))
    per_unit = per_unit.join(label_units, on=UNIT, how="left")
    per_group = per_unit.groupBy(FLEET, SPLIT).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_engines"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.max("_last").cast("bigint").alias("max_cycle"),
        F.avg("_rows").alias("mean_cycles"),
        F.count_if(F.coalesce(F.col("_labelled"), F.lit(False)) & (F.col(SPLIT) == TEST))
        .cast("bigint")
        .alias("n_labelled"),
    )
    grid = fleets.select(
        FLEET, "n_conditions", F.explode(F.array(F.lit(TRAIN), F.lit(TEST))).alias(SPLIT)
    )
    out = grid.join(per_group, on=[FLEET, SPLIT], how="left")
    return out.select(
        FLEET,
        SPLIT,
        F.coalesce("n_engines", F.lit(0)).cast("bigint").alias("n_engines"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "max_cycle",
        "mean_cycles",
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
        F.col("n_conditions").cast("int").alias("n_conditions"),
    )
